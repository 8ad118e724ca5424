"""Roll back an incorrectly delivered monthly file from a merged trip table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, isnull, lit

from curbside.functions.keys import KEY_COL, key_time, key_time_predicate
from curbside.functions.times import day_of
from curbside.operators.joins import key_weight, skew_aware_join
from curbside.operators.pruning import build_range_filter
from curbside.periods import Month
from curbside.plans.trip_table import TripTable
from curbside.sinks.tables import append_rows, create_table, read_table
from curbside.workspace import materialize, stored_result


@stored_result
def retract_month(
    records: DataFrame, table: TripTable, year: int, month: int
) -> DataFrame:
    """Roll back the merge of a monthly file into ``table`` and return the changed rows.

    ``records`` holds the source files that were merged, oldest first. The retracted file's rows are
    deleted and returned with ``row_action`` "removed". Rows from later files that were skipped as
    duplicates of them are inserted and marked "restored". Retracted files are recorded in
    ``<table>_retracted`` so that later retractions never restore rows from them.

    Inserts run before deletes, so a rerun after an interruption can determine the remaining work.
    """
    spark = records.sparkSession
    filename = table.service.filename(Month(year, month))
    is_target_file = col("filename") == filename
    with table.writing(spark):
        retracted = _record_retraction(spark, f"{table.name}_retracted", filename)
        removed_df = materialize(read_table(spark, table.name).filter(is_target_file))

        date_filter = build_range_filter(
            records.filter(is_target_file), day_of(key_time(table.service))
        )
        later_df = records.filter(
            (col("filename") > filename) & ~col("filename").isin(retracted)
        )
        candidates_df = table.keyed(
            later_df.filter(key_time_predicate(table.service, date_filter))
        )
        duplicates_df = materialize(_filter_by_removed_keys(removed_df, candidates_df))
        restored_df = materialize(
            table.new_rows(duplicates_df, counted=~is_target_file)
        )

        table.storage.append(restored_df)
        table.storage.delete_where(spark, is_target_file)
    changes_df = removed_df.select(lit("removed").alias("row_action"), "*").unionByName(
        restored_df.withColumn("row_action", lit("restored"))
    )
    return table.published(changes_df)


def _record_retraction(
    spark: SparkSession, audit_table: str, filename: str
) -> list[str]:
    """Record ``filename`` in ``audit_table`` (at most one row per month); return all filenames."""
    entry_df = spark.range(1).select(lit(filename).alias("filename"))
    create_table(spark, audit_table, entry_df.schema)
    existing_filenames = [
        row.filename for row in read_table(spark, audit_table).collect()
    ]
    if filename not in existing_filenames:
        append_rows(entry_df, audit_table)
    return [*existing_filenames, filename]


def _filter_by_removed_keys(
    removed_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    keys_df = candidates_df.select(KEY_COL, "file_id")
    keys_df = keys_df.unionByName(removed_df.select(KEY_COL), allowMissingColumns=True)
    stats_df = keys_df.groupBy(KEY_COL).agg(
        bool_or(isnull("file_id")).alias("freed"), key_weight()
    )
    return skew_aware_join(
        candidates_df, materialize(stats_df.filter("freed")), [KEY_COL], "left_semi"
    )
