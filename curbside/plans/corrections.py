"""Upserts into a trip table, where a redelivered trip replaces its earlier version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_sort,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    size,
)

from curbside.functions.filenames import file_month_number
from curbside.functions.keys import KEY_COL, key_hex, key_time, short_key
from curbside.functions.times import day_of
from curbside.operators.joins import is_hot, key_weight, skew_aware_join
from curbside.operators.pruning import build_value_filter
from curbside.schemas import Service
from curbside.sinks.partitions import RewritableTable
from curbside.workspace import materialize, working_files

TRIP_DAY = "trip_day"


@working_files()
def upsert_corrections(records: DataFrame, service: Service, table: str) -> None:
    """Upsert complete monthly files into ``table``, keeping each key's rows from its latest file.

    ``filenames`` lists every file that has contained the key. Files may arrive in any order and
    may be reapplied. All rows for a key are in the same daily partition. Only partitions in which
    an incoming key matches an existing one are rewritten; rows for all other days are appended.
    """
    batch = records.select(
        short_key(service).alias(KEY_COL),
        "*",
        array("filename").alias("filenames"),
        day_of(key_time(service)).alias(TRIP_DAY),
    )
    # A later file supersedes an earlier one, and a file's incoming rows supersede its stored rows.
    version = 2 * file_month_number(col("filename"))
    incoming = batch.withColumn("_version", version + 1)

    target = RewritableTable(table, TRIP_DAY)
    with target.writing(records.sparkSession, batch.schema) as existing:
        day = col(TRIP_DAY)
        needs_rewrite = lit(False)
        if not target.is_empty(records.sparkSession):
            matched_days = _find_days_with_shared_keys(
                batch, existing.filter(build_value_filter(batch, day))
            )
            needs_rewrite = build_value_filter(matched_days, day)
            if not matched_days.isEmpty():
                versions = existing.withColumn("_version", version).unionByName(
                    incoming
                )
                latest = _latest_versions(versions.filter(needs_rewrite))
                target.replace_partitions(latest.select(*batch.columns))
        new_rows = incoming.filter(~coalesce(needs_rewrite, lit(False)))
        target.append(_latest_versions(new_rows).select(*batch.columns))


def corrected_amounts(corrected_trips: DataFrame) -> DataFrame:
    """Return each record's current amounts, with the first filename and file count for its key."""
    return corrected_trips.select(
        "record_id",
        key_hex(col(KEY_COL)).alias(KEY_COL),
        "filename",
        array_min("filenames").alias("first_filename"),
        size("filenames").cast("long").alias("file_count"),
        "fare_amount",
        "tip_amount",
        "total_amount",
    )


def _find_days_with_shared_keys(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the days on which both inputs share a key. Keys are aggregated to avoid skew."""
    combined = batch.select(KEY_COL, TRIP_DAY, lit(True).alias("arrives")).union(
        existing.select(KEY_COL, TRIP_DAY, lit(False))
    )
    in_both = (bool_or("arrives") & ~bool_and("arrives")).alias("in_both")
    keys = combined.groupBy(KEY_COL, TRIP_DAY).agg(in_both)
    return materialize(keys.filter("in_both").select(TRIP_DAY).distinct())


def _latest_versions(versions: DataFrame) -> DataFrame:
    # The rows of a version share one list of files, so the set holds at most one list per version.
    filenames = array_sort(array_distinct(flatten(collect_set("filenames"))))
    version_lookup = (
        versions.groupBy(KEY_COL)
        .agg(
            F.min("_version").alias("_earliest"),
            F.max("_version").alias("_latest"),
            filenames.alias("_filenames"),
            key_weight(),
        )
        .filter((col("_earliest") < col("_latest")) | is_hot())
    )
    return (
        skew_aware_join(versions, materialize(version_lookup), [KEY_COL], "left")
        .filter(col("_version") == coalesce("_latest", "_version"))
        .withColumn("filenames", coalesce("_filenames", "filenames"))
    )
