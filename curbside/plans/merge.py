"""Merge monthly CSV files into a cumulative trip table.

Both load strategies are idempotent, reject an invalid file entirely and insert only new trips.
They differ in the intermediate tables kept for inspection: one staging table, or a set per month.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from curbside.periods import Month
from curbside.plans.load_report import LoadReport, describe_refusal, record_refusals
from curbside.plans.month_tables import replace_month_tables
from curbside.plans.trip_table import PARTITIONED, STAGED, TripTable
from curbside.schemas import YELLOW, Service
from curbside.sinks import tables
from curbside.sources.csv_lines import read_month_lines
from curbside.sources.csv_records import parse_by_position
from curbside.sources.downloads import LANDED, MISSING, download_files
from curbside.workspace import create_step_dir, working_files


class BadDelivery(Exception):
    """Raised when a monthly source file exists but cannot be loaded."""


@working_files()
def load_month_from_host(
    spark: SparkSession,
    base_uri: str,
    namespace: str,
    service: Service = YELLOW,
    year: int = 2019,
    month: int = 1,
) -> LoadReport:
    """Download ``<base_uri>/<service>/<filename>.gz`` and merge it as :func:`stage_and_merge` does.

    A missing, corrupt or rejected file raises an error and leaves the trip table unchanged.
    """
    period = Month(year, month)
    table = TripTable(namespace, service, STAGED)
    uri = f"{base_uri.rstrip('/')}/{service.name}/{service.filename(period)}.gz"
    inbox = create_step_dir(spark)
    status = (
        download_files(spark.range(1).select(lit(uri).alias("uri")), inbox)
        .first()
        .status
    )
    if status != LANDED:
        raise (FileNotFoundError if status == MISSING else BadDelivery)(
            f"{uri}: {status}"
        )

    lines = read_month_lines(spark, inbox, service, period)
    valid_df, rejected_df = _parse(lines, table)
    if rejection := rejected_df.withColumn("location", lit(uri)).first():
        raise BadDelivery(describe_refusal(rejection))
    return LoadReport({table.name: _merge_through_staging(valid_df, table)}).logged()


@working_files()
def merge_month_staged(
    spark: SparkSession,
    inbox: str,
    namespace: str,
    service: Service,
    year: int,
    month: int,
) -> LoadReport:
    """Merge one month into the table with a seven-column key. Raise if the file is missing."""
    lines = read_month_lines(spark, inbox, service, Month(year, month))
    return stage_and_merge(lines, TripTable(namespace, service, STAGED))


@working_files()
def merge_month_partitioned(
    spark: SparkSession,
    inbox: str,
    namespace: str,
    service: Service,
    year: int,
    month: int,
    landing: str | None = None,
) -> LoadReport:
    """Merge one month into the table partitioned by pickup date. Raise if the file is missing."""
    lines = read_month_lines(spark, inbox, service, Month(year, month))
    return land_and_merge(lines, TripTable(namespace, service, PARTITIONED), landing)


@working_files()
def stage_and_merge(lines: DataFrame, table: TripTable) -> LoadReport:
    """Overwrite ``<table>_staging`` with keyed records from valid files, then merge them."""
    valid_df, rejected_df = _parse(lines, table)
    return LoadReport(
        {table.name: _merge_through_staging(valid_df, table)}, rejected_df
    ).logged()


@working_files()
def land_and_merge(
    lines: DataFrame, table: TripTable, landing: str | None = None
) -> LoadReport:
    """Replace the :mod:`curbside.plans.month_tables` tables, then merge their keyed records."""
    valid_df, rejected_df = _parse(lines, table)
    with table.writing(lines.sparkSession):
        row_count = table.merge(
            replace_month_tables(table, lines, table.keyed(valid_df), landing)
        )
    return LoadReport({table.name: row_count}, rejected_df).logged()


def _parse(lines: DataFrame, table: TripTable) -> tuple[DataFrame, DataFrame]:
    valid_df, rejected_df = parse_by_position(
        lines, table.file_schema, table.layout.allow_surplus
    )
    return valid_df, record_refusals(rejected_df, table.name)


def _merge_through_staging(df: DataFrame, table: TripTable) -> int:
    spark = df.sparkSession
    staging_table = f"{table.name}_staging"
    keyed_df = table.keyed(df)
    with table.writing(spark):
        tables.create_table(spark, staging_table, keyed_df.schema)
        tables.overwrite_rows(keyed_df, staging_table)
        return table.merge(tables.read_table(spark, staging_table))
