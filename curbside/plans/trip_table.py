"""Cumulative per-service trip table, populated by an insert-only merge."""

from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftright, xxhash64
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from curbside.functions.filenames import file_month_number
from curbside.functions.keys import (
    KEY_COL,
    key_hex,
    key_time,
    long_key,
    row_hash,
    short_key,
)
from curbside.functions.times import as_utc_instant, day_of, month_of
from curbside.operators.joins import WEIGHT, key_weight, skew_aware_join
from curbside.operators.merging import (
    keep_first_arrivals,
    compute_arrival_stats,
    find_unwritten_rows,
)
from curbside.operators.pruning import build_range_filter
from curbside.schemas import (
    COLUMN_DESCRIPTIONS,
    EXACT_TYPES,
    STRICT_TYPES,
    ColumnTypes,
    Service,
)
from curbside.sinks.partitions import RewritableTable
from curbside.sinks.tables import read_table
from curbside.workspace import materialize, working_files

CHECKSUM = "file_checksum"
PICKUP_DATE = "pickup_date"
KEY_MONTH = "key_month"


@dataclass(frozen=True)
class Layout:
    """Column types, merge key, partitioning and CSV parsing strictness for a trip table."""

    name: str
    types: ColumnTypes
    key: Callable[[Service], Column]
    key_type: DataType
    allow_surplus: bool
    # If true, partition by pickup date and store UTC timestamps; otherwise partition by key month.
    by_day: bool


STAGED = Layout(
    "staged", STRICT_TYPES, long_key, StringType(), allow_surplus=False, by_day=False
)
PARTITIONED = Layout(
    "partitioned", EXACT_TYPES, short_key, BinaryType(), allow_surplus=True, by_day=True
)
LAYOUTS = {layout.name: layout for layout in (STAGED, PARTITIONED)}


@dataclass(frozen=True)
class TripTable:
    """The insert-only table ``<namespace>.<service>_tripdata``.

    Parquet appends are not atomic, so an interrupted merge can leave a partial write. Each row
    therefore stores its source file's checksum. When the same content is merged again, the missing
    rows of partially written keys are inserted instead of being skipped as duplicates.
    """

    namespace: str
    service: Service
    layout: Layout

    @property
    def name(self) -> str:
        return f"{self.namespace}.{self.service.table}"

    @property
    def storage(self) -> RewritableTable:
        by_day = self.layout.by_day
        return RewritableTable(
            self.name, PICKUP_DATE if by_day else KEY_MONTH, fine_grained=by_day
        )

    @property
    def file_schema(self) -> StructType:
        """The schema of a source CSV file."""
        return self.service.schema(self.layout.types)

    @property
    def schema(self) -> StructType:
        schema = (
            StructType()
            .add(KEY_COL, self.layout.key_type)
            .add("filename", StringType())
        )
        for field in self.file_schema:
            store_as_utc = self.layout.by_day and isinstance(
                field.dataType, TimestampNTZType
            )
            schema.add(field.name, TimestampType() if store_as_utc else field.dataType)
        return schema.add(CHECKSUM, LongType()).add(self.storage.partition, DateType())

    def create(self, spark: SparkSession) -> None:
        """Create the namespace and table, with column descriptions, if they do not exist."""
        self.storage.create(spark, self.schema, COLUMN_DESCRIPTIONS)

    def writing(self, spark: SparkSession) -> AbstractContextManager[DataFrame]:
        """Hold the write lock for this table and its staging tables, creating it if needed."""
        return self.storage.writing(spark, self.schema, COLUMN_DESCRIPTIONS)

    def trips(self, spark: SparkSession) -> DataFrame:
        return self.published(read_table(spark, self.name))

    def published(self, stored_df: DataFrame) -> DataFrame:
        """Drop internal merge columns and hex-encode the key if it is binary."""
        trips = stored_df.drop(CHECKSUM, KEY_MONTH)
        is_binary = isinstance(self.layout.key_type, BinaryType)
        return trips.withColumn(KEY_COL, key_hex(col(KEY_COL))) if is_binary else trips

    def keyed(self, records: DataFrame) -> DataFrame:
        """Select ``file_id``, the computed merge key, ``filename`` and the trip columns.

        The integer ``file_id`` sets file order. If absent, it comes from the month in ``filename``.
        """
        if "file_id" not in records.columns:
            records = records.withColumn("file_id", file_month_number(col("filename")))
        key = self.layout.key(self.service).alias(KEY_COL)
        return records.select(
            col("file_id").cast("long"), key, "filename", *self.service.columns
        )

    @working_files()
    def merge(self, batch_df: DataFrame, files_differ: bool = False) -> int:
        """Merge complete :meth:`keyed` files as if sequentially and return the inserted row count.

        Duplicate files are dropped before keys are compared, to reduce key conflicts. With
        ``files_differ``, both steps share one scan. The result is the same either way.
        """
        with self.writing(batch_df.sparkSession):
            return self.storage.append(
                self.new_rows(batch_df, files_differ=files_differ)
            )

    def history_for(self, batch_df: DataFrame) -> DataFrame:
        """Read partitions that may hold keys from ``batch_df``, pruning on the key's timestamp."""
        existing_df = read_table(batch_df.sparkSession, self.name)
        partition = col(self.storage.partition)
        truncate_fn = day_of if self.layout.by_day else month_of
        in_range = build_range_filter(batch_df, truncate_fn(key_time(self.service)))(
            partition
        )
        return existing_df.filter(
            in_range | partition.isNull() if self.layout.by_day else in_range
        )

    def new_rows(
        self,
        batch_df: DataFrame,
        counted: Column | str = "true",
        files_differ: bool = False,
    ) -> DataFrame:
        """Return rows :meth:`merge` would insert, given only existing rows matching ``counted``."""
        is_empty = self.storage.is_empty(batch_df.sparkSession)
        existing_df = None if is_empty else self.history_for(batch_df).filter(counted)
        hash_parts = _split_row_hash(batch_df)
        if files_differ:
            stats_df, conflicts = compute_arrival_stats(
                batch_df, KEY_COL, "file_id", hash_parts, existing_df
            )
        else:
            hash_sums = [F.sum(part).alias(name) for name, part in hash_parts.items()]
            stats_df = batch_df.groupBy("file_id").agg(*hash_sums, key_weight())
            conflicts = None

        files_df = _deduplicate_files(stats_df)
        source_df = self._as_stored(skew_aware_join(batch_df, files_df, ["file_id"]))
        new_df = keep_first_arrivals(
            source_df, KEY_COL, "file_id", existing_df, conflicts
        ).drop("file_id")
        if is_empty:
            return new_df
        written_df = skew_aware_join(
            existing_df, files_df.drop("file_id"), [CHECKSUM], "left_semi"
        )
        if written_df.isEmpty():
            return new_df
        return new_df.unionByName(
            find_unwritten_rows(
                source_df.drop("file_id"), written_df, [KEY_COL, CHECKSUM]
            )
        )

    def _as_stored(self, df: DataFrame) -> DataFrame:
        if self.layout.by_day:
            pickup = self.service.pickup
            dropoff = self.service.dropoff
            utc_cols = {name: as_utc_instant(col(name)) for name in (pickup, dropoff)}
            df = df.withColumn(PICKUP_DATE, day_of(pickup)).withColumns(utc_cols)
        else:
            df = df.withColumn(KEY_MONTH, month_of(key_time(self.service)))
        typed_cols = [col(field.name).cast(field.dataType) for field in self.schema]
        return df.select("file_id", *typed_cols)


def _split_row_hash(df: DataFrame) -> dict[str, Column]:
    """Split each row's hash into high and low 32 bits so per-file sums do not overflow a long."""
    content_hash = row_hash(
        *[name for name in df.columns if name not in ("file_id", KEY_COL)]
    )
    return {
        "_high": shiftright(content_hash, 32),
        "_low": pmod(content_hash, lit(2**32)),
    }


def _deduplicate_files(stats_df: DataFrame) -> DataFrame:
    """Keep the first file for each content checksum, since later copies cannot add new rows."""
    hash_sum = col("_high").cast("decimal(20,0)") * 2**32 + col("_low")
    return materialize(
        stats_df.groupBy(xxhash64(hash_sum.cast("decimal(30,0)")).alias(CHECKSUM)).agg(
            F.min("file_id").alias("file_id"), F.max(WEIGHT).alias(WEIGHT)
        )
    )
