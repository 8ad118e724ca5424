"""Audits of the insert-only merge: inserted records, ignored records and key collisions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from curbside.functions.filenames import file_month_number, filename_for_month
from curbside.functions.keys import (
    KEY_COL,
    key_hex,
    key_time,
    key_time_predicate,
    long_key,
    long_key_parts,
    short_key,
    short_key_parts,
)
from curbside.functions.money import exact_sum, from_hundredths, to_hundredths
from curbside.functions.times import day_of
from curbside.operators.joins import WEIGHT, is_hot, key_weight, skew_aware_join
from curbside.operators.merging import (
    arrival_totals,
    flag_single_arrival_groups,
    find_duplicate_key_rows,
)
from curbside.operators.pruning import build_range_filter
from curbside.schemas import Service
from curbside.workspace import materialize

ARRIVAL_COL = "arrival"
KEY_PARTS_COL = "key_parts"
CORRECTABLE_AMOUNTS = ("fare", "tip", "total")


def compute_row_keys(records: DataFrame, service: Service) -> DataFrame:
    """Compute each record's long and short key, for matching against tables built with either."""
    return records.select(
        "record_id",
        "filename",
        long_key(service).alias("key_seven"),
        key_hex(short_key(service)).alias("key_five"),
    )


def preview_merge(records: DataFrame, service: Service) -> DataFrame:
    """Dry-run a merge of the latest file on the long key and return each record's merge action."""
    latest_file = (
        records.select("filename").distinct().agg(F.max("filename")).first()[0]
    )
    is_staged = col("filename") == latest_file
    keyed = _with_key_parts(records, long_key_parts(service))
    staged = keyed.filter(is_staged)

    # The key includes a timestamp, so records from other dates cannot match and can be pruned.
    date_filter = build_range_filter(staged, day_of(key_time(service)))
    candidates = keyed.filter(key_time_predicate(service, date_filter))
    first_seen_month = col("known_from")
    key_stats = (
        candidates.groupBy(KEY_PARTS_COL)
        .agg(
            F.min(when(~is_staged, col(ARRIVAL_COL))).alias("known_from"),
            key_weight(when(is_staged, 1)),
        )
        .filter((first_seen_month.isNotNull() & (col(WEIGHT) > 0)) | is_hot())
    )
    return skew_aware_join(
        staged, materialize(key_stats), [KEY_PARTS_COL], "left"
    ).select(
        "record_id",
        long_key(service).alias(KEY_COL),
        when(first_seen_month.isNull(), "insert")
        .otherwise("ignore")
        .alias("merge_action"),
        filename_for_month(service, first_seen_month).alias("known_from"),
    )


def merge_outcomes(records: DataFrame, service: Service) -> DataFrame:
    """Count the records a merge inserts and ignores per file, under the long and short keys.

    Both keys include the timestamps, so a record whose timestamps appear in no other file is always
    inserted. These records are counted per file; keys are built and compared only for the few
    remaining records.
    """
    short_parts = short_key_parts(service)
    is_single_arrival = col("unrivalled")
    # If the pickup time is null, the drop-off time moves to the pickup column. Neither key changes.
    key_timestamps = {
        service.pickup: short_parts["key_first_time"],
        service.dropoff: short_parts["key_second_time"],
    }
    normalized = records.select(_arrival_month(), "*").withColumns(key_timestamps)
    flagged = flag_single_arrival_groups(
        normalized, list(key_timestamps), ARRIVAL_COL, "record_id"
    )

    def build_grouping_key(parts: dict[str, Column]) -> dict[str, Column]:
        masked_parts = {
            name: when(~is_single_arrival, part) for name, part in parts.items()
        }
        return {**masked_parts, "sole_file": when(is_single_arrival, col(ARRIVAL_COL))}

    long_key_cols = {**build_grouping_key(long_key_parts(service)), "long": lit(True)}
    short_key_cols = {**build_grouping_key(short_parts), "long": lit(False)}
    keyed = flagged.select(
        ARRIVAL_COL,
        inline(array(_named_struct(long_key_cols), _named_struct(short_key_cols))),
    )
    totals = arrival_totals(
        keyed, list(long_key_cols), ARRIVAL_COL, [], count("*").alias("records")
    )

    def count_records_if(condition: Column) -> Column:
        return F.sum(when(condition, col("records")).otherwise(0))

    is_long_key = col("long")
    is_inserted = col("kept")
    file_stats = totals.groupBy(ARRIVAL_COL).agg(
        count_records_if(is_long_key).alias("staged_rows"),
        count_records_if(is_long_key & is_inserted).alias("inserted_long"),
        count_records_if(is_long_key & ~is_inserted).alias("ignored_long"),
        count_records_if(~is_long_key & is_inserted).alias("inserted_short"),
        count_records_if(~is_long_key & ~is_inserted).alias("ignored_short"),
    )
    filename = filename_for_month(service, col(ARRIVAL_COL)).alias("filename")
    return file_stats.select(lit(service.name).alias("service"), filename, "*").drop(
        ARRIVAL_COL
    )


def find_duplicate_keys(records: DataFrame, service: Service) -> DataFrame:
    """Find duplicate short keys in the merged history and count the distinct rows for each."""
    duplicates = find_duplicate_key_rows(
        _with_key_parts(records, short_key_parts(service)), KEY_PARTS_COL, ARRIVAL_COL
    )
    return (
        duplicates.filter("kept")
        .groupBy(short_key(service).alias(KEY_COL), "filename")
        .agg(
            count("*").alias("copies"),
            count_distinct(struct(*service.columns)).alias("variants"),
            exact_sum("total_amount").alias("net_amount"),
        )
        .filter(col("copies") > 1)
        .withColumn(KEY_COL, key_hex(col(KEY_COL)))
    )


def find_key_collisions(records: DataFrame, service: Service) -> DataFrame:
    """Find short keys shared by distinct trips and count the records the merge drops for each."""
    key_parts = short_key_parts(service)
    trips = (
        records.select(*service.identity, _arrival_month())
        .groupBy(*service.identity)
        .agg(count("*").alias("records"), F.min(ARRIVAL_COL).alias(ARRIVAL_COL))
        .withColumns(key_parts)
    )
    # Only a few field combinations concatenate to the same key, so window partitions stay small.
    key_window = Window.partitionBy(*key_parts)
    first_arrival = F.min(ARRIVAL_COL).over(key_window)
    trips_per_key = count("*").over(key_window)
    dropped_count = when(col(ARRIVAL_COL) > col("first"), col("records")).otherwise(0)
    return (
        trips.withColumns({"first": first_arrival, "sharing": trips_per_key})
        .filter(col("sharing") > 1)
        .groupBy(key_hex(short_key(service)).alias(KEY_COL))
        .agg(
            count("*").alias("identities"),
            F.sum("records").alias("record_count"),
            filename_for_month(service, F.min(ARRIVAL_COL)).alias("first_filename"),
            F.sum(dropped_count).alias("lost_records"),
        )
    )


def find_unapplied_corrections(records: DataFrame, service: Service) -> DataFrame:
    """Find ignored records whose fare, tip and total match no inserted record with that short key.

    Deltas are computed against the inserted record with the lowest ``record_id``.
    """
    amounts = struct(
        *[to_hundredths(f"{name}_amount").alias(name) for name in CORRECTABLE_AMOUNTS]
    )
    keyed = _with_key_parts(records, short_key_parts(service)).select(
        KEY_PARTS_COL, ARRIVAL_COL, "record_id", "filename", amounts.alias("amounts")
    )
    duplicates = materialize(find_duplicate_key_rows(keyed, KEY_PARTS_COL, ARRIVAL_COL))

    inserted_id = when(col("kept"), col("record_id"))
    versions = materialize(
        duplicates.groupBy(KEY_PARTS_COL, "amounts").agg(
            F.min(inserted_id).alias("kept_record_id"),
            F.min(ARRIVAL_COL).alias("first"),
            key_weight(),
        )
    )
    ignored_versions = versions.filter(isnull("kept_record_id")).select(
        KEY_PARTS_COL, "amounts", WEIGHT
    )
    originals = versions.groupBy(KEY_PARTS_COL).agg(
        F.min("kept_record_id").alias("kept_record_id"),
        min_by("amounts", "kept_record_id").alias("original"),
        F.min("first").alias("first"),
        F.sum(WEIGHT).alias(WEIGHT),
    )

    def compute_delta(name: str) -> Column:
        return from_hundredths(col("amounts")[name] - col("original")[name])

    corrections = skew_aware_join(
        duplicates, ignored_versions, [KEY_PARTS_COL, "amounts"], "left_semi"
    )
    return skew_aware_join(corrections, materialize(originals), [KEY_PARTS_COL]).select(
        "record_id",
        "filename",
        "kept_record_id",
        filename_for_month(service, col("first")).alias("kept_filename"),
        *[compute_delta(name).alias(f"{name}_change") for name in CORRECTABLE_AMOUNTS],
    )


def _arrival_month() -> Column:
    return file_month_number(col("filename")).alias(ARRIVAL_COL)


def _named_struct(columns: dict[str, Column]) -> Column:
    return struct(*[column.alias(name) for name, column in columns.items()])


def _with_key_parts(records: DataFrame, key_parts: dict[str, Column]) -> DataFrame:
    """Add the key parts and arrival month. Packing the parts in a struct makes joins null-safe."""
    return records.select(
        _named_struct(key_parts).alias(KEY_PARTS_COL), _arrival_month(), "*"
    )
