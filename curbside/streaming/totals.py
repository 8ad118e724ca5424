"""Streaming aggregations that maintain running totals."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, lit, year
from pyspark.sql.streaming import StreamingQuery

from curbside.functions.money import exact_sum
from curbside.functions.times import day_of, month_of
from curbside.operators.joins import broadcast_if_small
from curbside.operators.pruning import build_range_filter
from curbside.operators.zones import PICKUP, join_zones
from curbside.schemas import Service
from curbside.sinks.partitions import DYNAMIC_OVERWRITE
from curbside.sinks.tables import (
    rebalance_by_partition,
    create_table,
    overwrite_rows,
    read_table,
)
from curbside.sources.datasets import TRIP_IDENTITY
from curbside.streaming.runs import catch_up

PICKUP_MONTH = "pickup_month"


def write_totals_stream(
    totals: DataFrame, table: str, checkpoint: str
) -> StreamingQuery:
    """Write a low-cardinality streaming aggregation (e.g. by day or brand) to ``table``.

    Running totals live in Spark's state store. Each batch overwrites the whole table, so replays
    are idempotent.
    """
    create_table(totals.sparkSession, table, totals.schema)
    return catch_up(
        totals, checkpoint, lambda rows, _: overwrite_rows(rows, table), "complete"
    )


def daily_zone_totals(
    trips: DataFrame, zones: DataFrame, service: Service
) -> DataFrame:
    """Aggregate trip count, revenue and maximum tip by pickup date and zone name."""
    return (
        join_zones(trips, broadcast_if_small(zones), PICKUP)
        .groupBy(day_of(service.pickup).alias("pickup_date"), "pickup_zone")
        .agg(
            count("*").alias("trip_count"),
            exact_sum("total_amount").alias("total_amount"),
            F.max("tip_amount").alias("max_tip"),
        )
    )


@dataclass(frozen=True)
class YearlyTripCounts:
    """Maintain record and distinct trip counts per service and pickup year in ``table``.

    Duplicates can arrive years late, so every trip must be retained indefinitely, which is too
    much for the state store. Instead, ``<table>_seen`` stores each batch's distinct trips,
    partitioned by pickup month, and ``<table>_batches`` stores the counts each batch added. A batch
    overwrites only its own partitions in both tables and reads earlier trips only for the months
    it contains.
    """

    table: str

    def start(self, all_trips: DataFrame, checkpoint: str) -> StreamingQuery:
        """Start the query. ``all_trips`` is a stream with the ``union_services`` output schema."""
        spark = all_trips.sparkSession
        incoming_trips = all_trips.select("service", *TRIP_IDENTITY)
        trips = _deduplicate_trips(incoming_trips, incoming_trips)
        create_table(spark, self.table, _aggregate_by_year(trips).schema)
        for table, df, partition_cols in (
            (self._seen, trips, [PICKUP_MONTH, "batch_id"]),
            (self._batches, _aggregate_by_year(trips), ["batch_id"]),
        ):
            schema = _with_batch_id(df, 0).schema
            create_table(
                spark,
                table,
                schema,
                partition_by=partition_cols,
                options=DYNAMIC_OVERWRITE,
            )
        return catch_up(incoming_trips, checkpoint, self._add_batch)

    def seen_before(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return trips from earlier batches, pruned to the pickup months in ``batch_df``."""
        seen_trips = read_table(batch_df.sparkSession, self._seen).filter(
            col("batch_id") < batch_id
        )
        if batch_id == 0:
            return seen_trips
        month_filter = build_range_filter(batch_df, month_of("pickup_datetime"))
        return seen_trips.filter(month_filter(col(PICKUP_MONTH)))

    def _add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        batch_id_col = col("batch_id")
        trips = _deduplicate_trips(batch_df, self.seen_before(batch_df, batch_id))
        overwrite_rows(
            _with_batch_id(rebalance_by_partition(trips, [PICKUP_MONTH]), batch_id),
            self._seen,
        )

        batch_counts = _aggregate_by_year(
            read_table(spark, self._seen).filter(batch_id_col == batch_id)
        )
        overwrite_rows(_with_batch_id(batch_counts, batch_id), self._batches)

        sum_exprs = [
            F.sum(name).alias(name) for name in ("record_count", "distinct_trips")
        ]
        all_batch_counts = read_table(spark, self._batches).filter(
            batch_id_col <= batch_id
        )
        overwrite_rows(
            all_batch_counts.groupBy("service", "pickup_year").agg(*sum_exprs),
            self.table,
        )

    @property
    def _seen(self) -> str:
        return f"{self.table}_seen"

    @property
    def _batches(self) -> str:
        return f"{self.table}_batches"


def _deduplicate_trips(batch_df: DataFrame, seen_trips: DataFrame) -> DataFrame:
    """Return one row per trip in ``batch_df`` with a ``records`` count and an ``is_new`` flag."""
    return (
        batch_df.withColumn("arrived", lit(True))
        .unionByName(seen_trips.select(*batch_df.columns, lit(False).alias("arrived")))
        .groupBy(*batch_df.columns)
        .agg(count_if("arrived").alias("records"), bool_and("arrived").alias("is_new"))
        .filter(col("records") > 0)
        .withColumn(PICKUP_MONTH, month_of("pickup_datetime"))
    )


def _aggregate_by_year(trips: DataFrame) -> DataFrame:
    return trips.groupBy("service", year("pickup_datetime").alias("pickup_year")).agg(
        F.sum("records").alias("record_count"),
        count_if("is_new").alias("distinct_trips"),
    )


def _with_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.withColumn("batch_id", lit(batch_id).cast("long"))
