"""Approximate reports for large datasets that shuffle fixed-size summaries instead of records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from curbside.functions.keys import row_hash
from curbside.functions.times import month_label, month_of
from curbside.operators.joins import WEIGHT, key_weight, skew_aware_join
from curbside.operators.ranking import top_per_group
from curbside.sources.datasets import TRIP_IDENTITY
from curbside.workspace import materialize

# A theta sketch retains 2^14 hashes. It is exact up to that many trips, then has about 0.8% error.
THETA_BITS = 14
# A KLL sketch of this size has a normalized rank error of at most about 0.1%.
KLL_SIZE = 2_000
# Pre-merge each group's sketches in this many buckets so no single task receives them all.
SKETCH_MERGE_BUCKETS = 64
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
MEASURES = ("trip_distance", "fare_amount", "tip_amount")
# Oversampling factor: expected candidate rows per file, as a multiple of the sample size.
SHORTLIST_FACTOR = 4


def distinct_trips_by_month(all_trips: DataFrame) -> DataFrame:
    """Count records and estimate distinct trips per service and month.

    Theta sketches depend only on the set of trips, so row order and duplicates have no effect.
    Monthly sketches are merged into an ``all`` total per service, so the input is scanned once.
    """
    sketch = theta_sketch_agg(row_hash(*TRIP_IDENTITY), THETA_BITS)
    return (
        _with_merge_bucket(all_trips)
        .groupBy("service", month_of("pickup_datetime").alias("month"), "lane")
        .agg(F.count("*").alias("records"), sketch.alias("sketch"))
        .withColumn("pickup_month", explode(array(month_label("month"), lit("all"))))
        .groupBy("service", "pickup_month")
        .agg(
            F.sum("records").alias("record_count"),
            theta_sketch_estimate(theta_union_agg("sketch", THETA_BITS)).alias(
                "approx_trips"
            ),
        )
    )


def quantiles_by_zone(
    trips: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Estimate the median and upper quantiles of each measure per pickup zone ID.

    Every estimate is a value from the input. KLL sketches are randomized, so results for a large
    group can vary between runs within the error bound.
    """
    sketch = col("sketch")
    quantile_cols = [
        kll_sketch_get_quantile_double(sketch, lit(rank)).alias(name)
        for name, rank in QUANTILES.items()
    ]
    count = kll_sketch_get_n_double(sketch)
    return (
        _with_merge_bucket(trips)
        .groupBy("pulocationid", "lane")
        .agg(*[kll_sketch_agg_double(name, KLL_SIZE).alias(name) for name in measures])
        .unpivot("pulocationid", list(measures), "measure_name", "sketch")
        .groupBy("pulocationid", "measure_name")
        .agg(kll_merge_agg_double(sketch, KLL_SIZE).alias("sketch"))
        .filter(count > 0)
        .select(
            "pulocationid", "measure_name", count.alias("value_count"), *quantile_cols
        )
    )


def busiest_routes(trips: DataFrame, share_denominator: int = 1_000) -> DataFrame:
    """Return routes with at least ``1 / share_denominator`` of all trips with a non-null route.

    Route cardinality is bounded by the number of zone ID pairs. Counting every route uses about as
    much memory as a heavy-hitter sketch, so these counts are exact.
    """
    route_cols = ["pulocationid", "dolocationid"]
    counts_df = materialize(
        trips.dropna(subset=route_cols)
        .groupBy(*route_cols)
        .agg(F.count("*").alias("approx_trips"))
    )
    total_trips = counts_df.agg(F.sum("approx_trips")).first()[0] or 0
    busiest_df = counts_df.filter(
        col("approx_trips") * share_denominator >= total_trips
    )
    return busiest_df.withColumn("total_trips", lit(total_trips).cast("long"))


def sample_per_file(records: DataFrame, size: int = 100, seed: int = 0) -> DataFrame:
    """Return a uniform sample of ``size`` records per file, independent of row order.

    Select the records with the lowest hashed IDs, sorting only candidates below a hash cutoff.
    Fall back to sorting all records if there are too few candidates.
    """
    hash_score = xxhash64(lit(seed), "record_id") / 2.0**64 + 0.5

    def select_bottom_k(rows: DataFrame) -> DataFrame:
        ranked_df = top_per_group(
            rows, ["filename"], [hash_score, "record_id"], size, "_place"
        )
        return ranked_df.select(*records.columns)

    cutoff = (SHORTLIST_FACTOR * size / F.count("*")).alias("_cutoff")
    cutoffs_df = materialize(records.groupBy("filename").agg(cutoff, key_weight()))
    candidates_df = skew_aware_join(records, cutoffs_df, ["filename"]).filter(
        hash_score <= col("_cutoff")
    )
    sample_df = materialize(select_bottom_k(candidates_df))
    expected_count = cutoffs_df.agg(F.sum(least(WEIGHT, lit(size)))).first()[0] or 0
    return (
        sample_df if sample_df.count() == expected_count else select_bottom_k(records)
    )


def _with_merge_bucket(rows: DataFrame) -> DataFrame:
    return rows.withColumn("lane", spark_partition_id() % SKETCH_MERGE_BUCKETS)
