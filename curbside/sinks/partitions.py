"""Single-writer appends and partition overwrites for partitioned Parquet tables."""

from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from curbside.operators.pruning import build_value_filter
from curbside.sinks import tables
from curbside.sinks.leases import confirm_leases, sole_writer
from curbside.workspace import resolve_hadoop_path, new_dir_path

# Table options that limit an overwrite to the partitions present in the incoming data.
DYNAMIC_OVERWRITE = {"partitionOverwriteMode": "dynamic"}


@dataclass(frozen=True)
class RewritableTable:
    """A table with crash-safe partition overwrites.

    Spark overwrites partitions one at a time, deleting the old files first. To prevent data loss,
    the new data is staged in the shared directory and registered as ``<name>_pending`` beforehand.
    A later writer that finds this staging table replays the overwrite.
    """

    name: str
    partition: str
    # Whether a load spans enough partitions to justify a shuffle on the partition column.
    fine_grained: bool = True

    @property
    def pending(self) -> str:
        return f"{self.name}_pending"

    def create(
        self,
        spark: SparkSession,
        schema: StructType,
        descriptions: Mapping | None = None,
    ) -> None:
        """Create the table if it does not exist."""
        layout = {"partition_by": [self.partition], "options": DYNAMIC_OVERWRITE}
        tables.create_table(
            spark, self.name, schema, descriptions=descriptions, **layout
        )

    @contextmanager
    def writing(
        self,
        spark: SparkSession,
        schema: StructType,
        descriptions: Mapping | None = None,
    ) -> Iterator[DataFrame]:
        """Acquire the write lock, recover any interrupted write and yield the table's contents."""
        with sole_writer(spark, self.name) as newly_acquired:
            if newly_acquired:
                table_existed = spark.catalog.tableExists(self.name)
                self.create(spark, schema, descriptions)
                if table_existed:
                    self._recover(spark)
            yield tables.read_table(spark, self.name)

    def is_empty(self, spark: SparkSession) -> bool:
        """Return whether no partitions are registered. Unlike a scan, this avoids file listing."""
        return not self._declared_partitions(spark)

    def append(self, df: DataFrame) -> int:
        """Append ``df`` as new files and return the number of rows written."""
        confirm_leases()
        rebalance_columns = [self.partition] if self.fine_grained else []
        return tables.append_rows(df, self.name, partition_by=rebalance_columns)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        spark = df.sparkSession
        staging_dir = new_dir_path(df.sparkSession, "pending")
        tables.rebalance_by_partition(df, [self.partition]).write.parquet(staging_dir)
        confirm_leases()
        tables.replace_external_table(
            spark, self.pending, df.schema, staging_dir, "parquet", {}
        )
        self._swap(spark)
        filesystem, path = resolve_hadoop_path(spark, staging_dir)
        filesystem.delete(path, True)

    def delete_where(self, spark: SparkSession, predicate: Column) -> None:
        """Delete matching rows by rewriting their partitions. ``predicate`` must never be null."""
        table_df = tables.read_table(spark, self.name)
        partition_column = col(self.partition)
        affected_df = table_df.filter(
            build_value_filter(table_df.filter(predicate), partition_column)
        )
        self.replace_partitions(affected_df.filter(~predicate))
        # Dynamic overwrite skips partitions in which every row matched, so drop those explicitly.
        remaining_df = (
            tables.read_table(spark, self.name)
            .filter(predicate)
            .select(partition_column.cast("string"))
        )
        partitions_to_drop = [row[0] for row in remaining_df.distinct().collect()]
        drop_partitions(spark, self.name, self.partition, partitions_to_drop)

    def _declared_partitions(self, spark: SparkSession) -> int:
        return len(
            spark.sql(f"SHOW PARTITIONS {tables.table_name(self.name)}").collect()
        )

    def _recover(self, spark: SparkSession) -> None:
        # A crash can leave a partition written to storage but not registered in the catalog.
        filesystem, path = resolve_hadoop_path(
            spark, tables.table_location(spark, self.name)
        )
        partition_dirs = filesystem.globStatus(path.suffix(f"/{self.partition}=*"))
        if len(partition_dirs) != self._declared_partitions(spark):
            spark.catalog.recoverPartitions(self.name)
        if spark.catalog.tableExists(self.pending):
            self._swap(spark)

    def _swap(self, spark: SparkSession) -> None:
        tables.overwrite_rows(tables.read_table(spark, self.pending), self.name)
        tables.drop_external_table(spark, self.pending)


def drop_partitions(
    spark: SparkSession, table: str, column: str, values: Collection[str | None]
) -> None:
    """Drop the partitions of ``table`` whose ``column`` value, as a string, is in ``values``."""
    literals = [
        "NULL" if value is None else tables.text_literal(value) for value in values
    ]
    if specs := ", ".join(f"PARTITION ({column} = {literal})" for literal in literals):
        confirm_leases()
        spark.sql(f"ALTER TABLE {tables.table_name(table)} DROP IF EXISTS {specs}")
