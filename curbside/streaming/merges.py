"""Merge each incoming monthly file into its trip table exactly once.

Files must appear atomically, so write them elsewhere and move them into place. Each run merges
the files it discovers in file order, and runs execute sequentially.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from curbside.plans.load_report import LoadReport
from curbside.plans.merge import stage_and_merge
from curbside.plans.trip_table import TripTable
from curbside.sources.csv_lines import read_listed_lines, stream_files
from curbside.streaming.runs import catch_up
from curbside.workspace import materialize, working_files


def merge_record_stream(
    records: DataFrame, table: TripTable, checkpoint: str
) -> StreamingQuery:
    """Merge a stream of typed records with a ``filename`` column, oldest file first."""

    @working_files()
    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # Materialize because the merge rescans its input and micro-batches lack column pruning.
        keyed_df = materialize(table.keyed(batch_df))
        # Without a file_id, files are identified by name, so there can be no duplicate files.
        inserted = table.merge(keyed_df, files_differ="file_id" not in batch_df.columns)
        LoadReport({table.name: inserted}).logged()

    table.create(records.sparkSession)
    return catch_up(records, checkpoint, merge_batch)


def merge_csv_stream(
    spark: SparkSession,
    inbox: str,
    table: TripTable,
    checkpoint: str,
    on_report: Callable[[LoadReport], object] | None = None,
    oldest_first: bool = False,
) -> StreamingQuery:
    """Merge the service's new CSV files from ``inbox``, reporting rejected files without failing.

    Within a run, files are merged in arrival order, or by month if ``oldest_first`` is set.
    """

    @working_files()
    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        report = stage_and_merge(read_listed_lines(batch_df, oldest_first), table)
        if on_report:
            on_report(report)

    table.create(spark)
    return catch_up(stream_files(spark, inbox, table.service), checkpoint, merge_batch)
