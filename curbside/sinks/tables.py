"""Manage Parquet tables in the Spark catalog. Concurrent writes to a table are not supported."""

import secrets
import threading
import uuid
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from curbside.functions.names import quoted
from curbside.workspace import resolve_hadoop_path

OBSERVATION_WAIT_SECONDS = 30
# Marks a fully written replacement until the old table is dropped, so a crash loses no data.
_REPLACEMENT_SUFFIX = "__replacement"


def create_table_statement(
    table: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    descriptions: Mapping[str, str] | None = None,
    source: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> str:
    """Build the ``CREATE TABLE IF NOT EXISTS`` statement for ``schema``."""
    column_defs = []
    for field in schema.toNullable():
        column_def = f"  {StructType().add(field.name, field.dataType).toDDL()}"
        if descriptions and field.name in descriptions:
            column_def += f" COMMENT {text_literal(descriptions[field.name])}"
        column_defs.append(column_def)
    clauses = [
        f"CREATE TABLE IF NOT EXISTS {table_name(table)} (",
        ",\n".join(column_defs),
        ")",
    ]
    clauses.append(f"USING {source}")
    if options:
        clauses.append(f"OPTIONS {_format_options(options)}")
    if partition_by:
        clauses.append(f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})")
    return "\n".join(clauses)


def create_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {table_name(namespace)}")


def create_table(spark: SparkSession, table: str, schema: StructType, **layout) -> None:
    """Create ``table`` and its namespace if they do not exist.

    ``layout`` is forwarded to :func:`create_table_statement`. Raises ``ValueError`` if the table
    exists with a different schema.
    """
    if namespace := table.rpartition(".")[0]:
        create_namespace(spark, namespace)
    if not spark.catalog.tableExists(table) and not _finish_replacing(spark, table):
        spark.sql(create_table_statement(table, schema, **layout))
    elif (
        existing_schema := spark.table(table).schema.simpleString()
    ) != schema.simpleString():
        raise ValueError(
            f"Table {table} is a {existing_schema}, not a {schema.simpleString()}"
        )


def replace_external_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    folder: str,
    source: str,
    options: Mapping[str, str],
) -> None:
    """Create or replace an external table at ``folder``, keeping the previous table's files."""
    drop_external_table(spark, table)
    filesystem, path = resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    table_options = {**options, "path": folder}
    create_table(spark, table, schema, source=source, options=table_options)


def replace_view(spark: SparkSession, view: str, query: str) -> None:
    spark.sql(f"CREATE OR REPLACE VIEW {table_name(view)} AS {query}")


def table_location(spark: SparkSession, table: str) -> str:
    metadata_rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table_name(table)}").collect()
    return unquote(
        [row.data_type for row in metadata_rows if row.col_name == "Location"][-1]
    )


def drop_external_table(spark: SparkSession, table: str) -> None:
    """Drop an external table if it exists, keeping its data files.

    Raises ``ValueError`` for other table types, since dropping them would delete their files.
    """
    if not spark.catalog.tableExists(table):
        return
    if spark.catalog.getTable(table).tableType != "EXTERNAL":
        raise ValueError(f"Table {table} exists and is not an external table")
    spark.sql(f"DROP TABLE {table_name(table)}")


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Refresh and read ``table`` so that writes from streams or other sessions are visible."""
    spark.catalog.refreshTable(table)
    return spark.table(table)


def replace_table(
    rows: DataFrame, table: str, batch_size: int = 0, partition_by: Sequence[str] = ()
) -> int:
    """Replace the data and schema of ``table`` and return the number of rows written.

    A positive ``batch_size`` limits the rows per data file. Data is written to a staging table
    first, so a failure leaves the old table intact and ``rows`` may be derived from ``table``.
    """
    spark = rows.sparkSession
    staging_table = f"{table}_draft_{uuid.uuid4().hex}"
    create_table(spark, staging_table, rows.schema, partition_by=partition_by)
    try:
        row_count = append_rows(rows, staging_table, batch_size, partition_by)
    except BaseException:
        spark.sql(f"DROP TABLE {table_name(staging_table)}")
        raise
    if _finish_replacing(spark, table) or spark.catalog.tableExists(table):
        _rename(spark, staging_table, f"{table}{_REPLACEMENT_SUFFIX}")
        _finish_replacing(spark, table)
    else:
        _rename(spark, staging_table, table)
    return row_count


def replace_with_empty(
    rows: DataFrame, table: str, partition_by: Sequence[str] = ()
) -> None:
    """Replace ``table`` with an empty table that has the schema of ``rows``."""
    spark = rows.sparkSession
    if _finish_replacing(spark, table) or spark.catalog.tableExists(table):
        if set(read_table(spark, table).inputFiles()) & set(rows.inputFiles()):
            raise ValueError(
                f"Table {table} cannot be replaced with rows that are read from it"
            )
        spark.sql(f"DROP TABLE {table_name(table)}")
    create_table(spark, table, rows.schema, partition_by=partition_by)


def append_rows(
    rows: DataFrame, table: str, batch_size: int = 0, partition_by: Sequence[str] = ()
) -> int:
    """Append ``rows`` by column name without deduplicating, and return the number written."""
    options = {
        "maxRecordsPerFile": str(batch_size),
        # Appends stage files in _temporary/<attempt id> and commit everything in that directory.
        # With the default id of 0, that would include orphaned files from a killed application.
        "mapreduce.job.application.attempt.id": str(secrets.randbelow(2**31 - 1) + 1),
    }
    observation = Observation()
    rows.sparkSession.sql(
        f"INSERT INTO {table_name(table)} WITH {_format_options(options)} BY NAME SELECT * FROM {{rows}}",
        rows=rebalance_by_partition(rows, partition_by).observe(
            observation, count("*").alias("rows")
        ),
    )
    return _observed_count(observation, rows)


def overwrite_rows(rows: DataFrame, table: str) -> None:
    """Overwrite an existing table with ``rows``, keeping the table definition."""
    rows.select(*rows.sparkSession.table(table).columns).write.insertInto(
        table, overwrite=True
    )


def store(rows: DataFrame, table: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace ``table`` with ``rows`` and read it back."""
    replace_table(rows, table, partition_by=partition_by)
    return read_table(rows.sparkSession, table)


def rebalance_by_partition(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Shuffle ``rows`` by the partition columns to reduce the number of output files.

    Unlike ``repartition``, a rebalance splits a skewed partition across multiple tasks.
    """
    return rows.hint("rebalance", *partition_by) if partition_by else rows


def _finish_replacing(spark: SparkSession, table: str) -> bool:
    """Swap in the fully written replacement for ``table``, and return whether one existed."""
    if not spark.catalog.tableExists(f"{table}{_REPLACEMENT_SUFFIX}"):
        return False
    spark.sql(f"DROP TABLE IF EXISTS {table_name(table)}")
    _rename(spark, f"{table}{_REPLACEMENT_SUFFIX}", table)
    return True


def _rename(spark: SparkSession, table: str, new_name: str) -> None:
    spark.sql(f"ALTER TABLE {table_name(table)} RENAME TO {table_name(new_name)}")


def _observed_count(observation: Observation, rows: DataFrame) -> int:
    """Return the observed row count, falling back to ``rows.count()`` on timeout.

    Observed metrics arrive as listener events, which Spark may drop under load.
    """
    metrics = {}
    thread = threading.Thread(
        target=lambda: metrics.update(observation.get), daemon=True
    )
    thread.start()
    thread.join(OBSERVATION_WAIT_SECONDS)
    return metrics["rows"] if metrics else rows.count()


def _format_options(options: Mapping[str, str]) -> str:
    pairs = [
        f"{text_literal(name)} = {text_literal(value)}"
        for name, value in options.items()
    ]
    return f"({', '.join(pairs)})"


def table_name(table: str) -> str:
    return ".".join(map(quoted, table.split(".")))


def text_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
