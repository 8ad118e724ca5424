"""Backfilling a range of months in a single merge, equivalent to merging them oldest first."""

from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from curbside.periods import Month
from curbside.plans.load_report import LoadReport
from curbside.plans.merge import stage_and_merge
from curbside.plans.trip_table import TripTable
from curbside.sources.csv_lines import get_file_months, read_lines
from curbside.sources.datasets import read_trips
from curbside.sources.scans import ensure_scan_parallelism
from curbside.workspace import working_files


def backfill_records(
    spark: SparkSession, data_dir: str, table: TripTable, first: Month, last: Month
) -> LoadReport:
    """Merge the service's published records for the months ``first`` to ``last`` into ``table``.

    Months are selected by filename, never by pickup time. Missing months are reported and skipped.
    """
    service = table.service
    months = first.through(last)
    filename_filter = col("filename").isin(
        [service.filename(month) for month in months]
    )
    records = read_trips(spark, data_dir, service).filter(filename_filter)
    missing_months = sorted(set(months) - get_file_months(records, service))
    inserted = table.merge(table.keyed(ensure_scan_parallelism(records, "filename")))
    return LoadReport({table.name: inserted}, None, missing_months).logged()


@working_files()
def backfill_csv(
    spark: SparkSession, inbox: str, table: TripTable, first: Month, last: Month
) -> LoadReport:
    """Merge the CSV files for the months ``first`` to ``last`` into ``table``.

    Files for the same month are merged in arrival order. Missing months are reported and skipped.
    """
    months = first.through(last)
    lines = read_lines(spark, inbox, table.service, months, oldest_first=True)
    missing_months = sorted(set(months) - get_file_months(lines, table.service))
    LoadReport({}, None, missing_months).logged()
    return replace(stage_and_merge(lines, table), missing_months=missing_months)
