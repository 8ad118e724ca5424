"""Insert-only merging of many files at once.

Merging files sequentially inserts every row whose key was not in the table before that file. The
earliest file containing a key therefore keeps all of its rows with that key, including duplicates,
and matching rows in later files are dropped. These operators produce that result in one pass for
any number of files. An ``arrival`` column orders the files. Keys are never null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    startswith,
    when,
    xxhash64,
)

from curbside.operators.joins import (
    ROWS_PER_SHARD,
    WEIGHT,
    is_hot,
    key_weight,
    skew_aware_join,
)
from curbside.workspace import materialize

# Number of hash buckets used to detect skewed groups, regardless of table size.
GROUP_BUCKETS = 4096
# A bucket is skewed if its row count exceeds both this and twice the average per bucket.
MIN_CROWD_ROWS = 1000

_EXISTING_KEY_ARRIVAL = -(2**63)


def keep_first_arrivals(
    rows: DataFrame,
    key: str,
    arrival: str,
    known: DataFrame | None = None,
    conflicts: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that an insert-only merge adds to a table with the keys in ``known``.

    Only keys and integer arrivals are aggregated. Most keys occur in a single file and need no
    deduplication, so the lookup joined back to the rows holds only conflicting and hot keys.
    Pass ``conflicts`` to reuse the lookup returned by :func:`compute_arrival_stats`.
    """
    if conflicts is None:
        key_stats = _aggregate_key_arrivals(
            rows.select(key, arrival), key, arrival, key_weight(arrival), known
        )
        conflicts = materialize(
            key_stats.filter(_is_conflicting_or_hot()).drop("_last")
        )
    joined = skew_aware_join(rows, conflicts, [key], "left")
    return joined.filter(coalesce("_first", arrival) == col(arrival)).select(
        *rows.columns
    )


def compute_arrival_stats(
    rows: DataFrame,
    key: str,
    arrival: str,
    metrics: Mapping[str, Column],
    known: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return per-arrival row counts and sums of integer ``metrics``, plus conflicting or hot keys.

    Both results come from one scan. Keys are string or binary digests. Each sum is aggregated as
    the weight of a synthetic key named ``<metric><arrival>``, because a separate column would use
    memory for every real key. Rows with a null arrival are never inserted, so they are excluded.
    """
    all_metrics = {**metrics, "_rows": lit(1)}

    def build_key(*parts: Column | str) -> Column:
        return concat(*parts).cast(rows.schema[key].dataType)

    def is_metric_key(metric: Column) -> Column:
        # The prefix check rules out nearly every real key before a string is built for it.
        metric_key = build_key(metric, col("_first").cast("string"))
        return startswith(key, build_key(metric)) & (col(key) == metric_key)

    metric = col("_name")
    unpivoted = (
        rows.filter(col(arrival).isNotNull())
        .withColumns(
            {"_number": col(arrival).cast("string"), "_claim": lit(1), **all_metrics}
        )
        .unpivot(
            [key, arrival, "_number"], ["_claim", *all_metrics], "_name", "_amount"
        )
        .withColumn(
            key,
            when(metric == "_claim", col(key)).otherwise(build_key(metric, "_number")),
        )
    )
    key_stats = _aggregate_key_arrivals(
        unpivoted, key, arrival, F.sum("_amount").alias(WEIGHT), known
    )
    metric_names = [when(is_metric_key(lit(name)), name) for name in all_metrics]
    stats = materialize(
        key_stats.withColumn("_name", coalesce(*metric_names))
        .filter(metric.isNotNull() | _is_conflicting_or_hot())
        .drop("_last")
    )
    by_arrival = stats.filter(metric.isNotNull()).groupBy(col("_first").alias(arrival))
    totals = by_arrival.agg(
        *[F.sum(when(metric == name, col(WEIGHT))).alias(name) for name in all_metrics]
    )
    return totals.withColumnRenamed("_rows", WEIGHT), stats.filter(
        metric.isNull()
    ).drop("_name")


def arrival_totals(
    rows: DataFrame,
    key: Sequence[str],
    arrival: str,
    by: Sequence[str],
    *totals: Column
) -> DataFrame:
    """Aggregate ``totals`` per key, arrival and ``by``, flagging a key's first arrival as ``kept``.

    Reports over merged history use this instead of :func:`keep_first_arrivals` to scan only once.
    The ``by`` columns must have low cardinality per key, so that window partitions stay small.
    """
    earliest = F.min(arrival).over(Window.partitionBy(*key))
    return (
        rows.groupBy(*key, arrival, *by)
        .agg(*totals)
        .withColumn("kept", col(arrival) == earliest)
    )


def flag_single_arrival_groups(
    rows: DataFrame, group: Sequence[str], arrival: str, row_id: str
) -> DataFrame:
    """Add ``unrivalled``, which is true only if no other arrival has a row in the same ``group``.

    The rows are shuffled once. Rows in skewed buckets are distributed by ``row_id`` and are never
    flagged, so that a large group does not end up in a single task.
    """
    is_skewed = _in_skewed_bucket(rows, group)
    window = Window.partitionBy(*group, when(is_skewed, col(row_id)))
    is_single_arrival = (
        F.min(arrival).over(window).eqNullSafe(F.max(arrival).over(window))
    )
    return rows.withColumn("unrivalled", is_single_arrival & ~is_skewed)


def find_duplicate_key_rows(rows: DataFrame, key: str, arrival: str) -> DataFrame:
    """Return rows with duplicate keys, flagging those from a key's first arrival as ``kept``."""
    duplicate_keys = (
        rows.groupBy(key)
        .agg(F.min(arrival).alias("_first"), key_weight())
        .filter(col(WEIGHT) > 1)
    )
    joined = skew_aware_join(rows, materialize(duplicate_keys), [key])
    return joined.withColumn("kept", col(arrival) == col("_first")).drop("_first")


def find_unwritten_rows(
    rows: DataFrame, existing: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` that are missing from partially written groups in ``existing``.

    Both tables have the same columns. Groups are compared by row count first, so full rows are
    only compared for the few groups that an interrupted write left incomplete.
    """
    combined = rows.withColumn("_stored", lit(False)).unionByName(
        existing.withColumn("_stored", lit(True))
    )
    written_count = count_if("_stored")
    expected_count = count_if(~col("_stored"))
    partial_groups = materialize(
        combined.groupBy(*group)
        .agg(
            ((written_count > 0) & (written_count < expected_count)).alias("_cut"),
            key_weight(),
        )
        .filter("_cut")
    )
    if partial_groups.isEmpty():
        return rows.limit(0)
    missing = (
        skew_aware_join(combined, partial_groups, group, "left_semi")
        .groupBy(*rows.columns)
        .agg((expected_count - written_count).alias("_copies"))
        .filter(col("_copies") > 0)
    )
    return _replicate_rows(missing, col("_copies")).select(*rows.columns)


def _aggregate_key_arrivals(
    rows: DataFrame, key: str, arrival: str, weight: Column, known: DataFrame | None
) -> DataFrame:
    """Aggregate each key's ``weight`` and first and last arrival.

    Keys in ``known`` are treated as having arrived before every file.
    """
    if known is not None:
        rows = rows.unionByName(known.select(key), allowMissingColumns=True)
    return rows.groupBy(key).agg(
        F.min(coalesce(arrival, lit(_EXISTING_KEY_ARRIVAL))).alias("_first"),
        F.max(arrival).alias("_last"),
        weight,
    )


def _is_conflicting_or_hot() -> Column:
    return (col("_first") < col("_last")) | is_hot()


def _in_skewed_bucket(rows: DataFrame, group: Sequence[str]) -> Column:
    bucket = pmod(xxhash64(*group), lit(GROUP_BUCKETS))
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    threshold = max(2 * sum(bucket_sizes.values()) / GROUP_BUCKETS, MIN_CROWD_ROWS)
    return bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold]
    )


def _replicate_rows(rows: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row ``num_copies`` times.

    Unlike ``exceptAll``, this distributes a very large count across tasks.
    """
    shard_offsets = sequence(lit(0), num_copies - 1, lit(ROWS_PER_SHARD))
    shard_size = least(num_copies - col("_start"), lit(ROWS_PER_SHARD)).cast("int")
    return (
        rows.withColumn("_start", explode(shard_offsets))
        .repartition(rows.sparkSession.sparkContext.defaultParallelism)
        .withColumn("_copy", explode(array_repeat(lit(0), shard_size)))
    )
