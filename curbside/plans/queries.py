"""Run load jobs from a data directory into a new namespace. Each job returns its stored output."""

from pyspark.sql import DataFrame, SparkSession

from curbside.functions.keys import KEY_COL
from curbside.periods import Month
from curbside.plans.backfill import backfill_records
from curbside.plans.corrections import corrected_amounts, upsert_corrections
from curbside.plans.ingest import (
    ZONE_TABLE,
    append_files,
    first_rows,
    ingest_parquet_file,
)
from curbside.plans.merge import land_and_merge, stage_and_merge
from curbside.plans.retraction import retract_month
from curbside.plans.trip_table import PARTITIONED, STAGED, Layout, TripTable
from curbside.schemas import GREEN, YELLOW, Service
from curbside.sinks.database import Database
from curbside.sinks.tables import read_table
from curbside.sources import downloads
from curbside.sources.csv_lines import archived_lines, filter_by_service, read_lines
from curbside.sources.datasets import (
    union_services,
    dataset_path,
    read_dataset,
    read_trips,
)
from curbside.sources.zones import read_zones
from curbside.workspace import new_dir_path, create_namespace

FIRST_MONTH = Month(2019, 1)
LAST_MONTH = Month(2020, 12)


def ingest_parquet_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the monthly green file with rows numbered in file order, and replace the zone table."""
    namespace = create_namespace(spark)
    table = f"{namespace}.green_taxi_data"
    path = dataset_path(data_dir, "green_month_trips")
    ingest_parquet_file(
        path, read_zones(spark, data_dir), table, f"{namespace}.{ZONE_TABLE}"
    )
    return read_table(spark, table)


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the monthly green file and return its first five rows as a spot check."""
    return first_rows(ingest_parquet_month(spark, data_dir))


def append_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all yellow files to a truncated table and return a summary of each batch."""
    table = f"{create_namespace(spark)}.yellow_taxi_data"
    return append_files(read_trips(spark, data_dir, YELLOW), table)


def export_trips_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export monthly green trips to the database (embedded by default) and read them back."""
    database = Database.from_settings(spark) or Database.embedded(spark)
    database.replace_table(
        read_dataset(spark, data_dir, "green_month_trips"), "green_month_trips"
    )
    return database.read_table(spark, "green_month_trips", split_by="record_id")


def fetch_and_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each URI's latest recorded response into a landing directory and return its status."""
    responses_df = downloads.read_recorded_responses(spark, data_dir)
    return downloads.download_files(responses_df, new_dir_path(spark, "landing"))


def merge_downloaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download both services' files and merge on the seven-column key, oldest month first."""
    landing_dir = new_dir_path(spark, "landing")
    namespace = create_namespace(spark)
    status_df = downloads.download_files(
        downloads.read_recorded_responses(spark, data_dir), landing_dir
    )
    tables = [TripTable(namespace, service, STAGED) for service in (YELLOW, GREEN)]
    for table in tables:
        lines = read_lines(
            spark, landing_dir, table.service, oldest_first=True, landed=status_df
        )
        stage_and_merge(lines, table)
    return union_services(*[table.trips(spark) for table in tables])


def merge_partitioned_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all archived yellow CSV files into a table partitioned by pickup date."""
    return _merge_archive(spark, data_dir, YELLOW)


def merge_partitioned_green(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all archived green CSV files into a table partitioned by pickup date."""
    return _merge_archive(spark, data_dir, GREEN)


def backfill_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill 2019 and 2020 into the yellow table with a seven-column key."""
    return _backfill(spark, data_dir, YELLOW, STAGED)


def backfill_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill 2019 and 2020 into the green table partitioned by pickup date."""
    return _backfill(spark, data_dir, GREEN, PARTITIONED)


def upsert_trip_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert green trips, keeping each trip's version from its latest file, and return amounts."""
    table = f"{create_namespace(spark)}.green_corrected"
    upsert_corrections(read_trips(spark, data_dir, GREEN), GREEN, table)
    return corrected_amounts(read_table(spark, table))


def retract_monthly_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract March 2019 from the merged green table and return the removed and restored rows."""
    table = TripTable(create_namespace(spark), GREEN, PARTITIONED)
    records = read_trips(spark, data_dir, GREEN)
    table.merge(table.keyed(records))
    return retract_month(records, table, year=2019, month=3).select(
        "row_action",
        KEY_COL,
        "filename",
        "pickup_date",
        "fare_amount",
        "tip_amount",
        "total_amount",
    )


def _merge_archive(spark: SparkSession, data_dir: str, service: Service) -> DataFrame:
    archive_df = read_dataset(spark, data_dir, "trip_csv_lines")
    table = TripTable(create_namespace(spark), service, PARTITIONED)
    land_and_merge(archived_lines(filter_by_service(archive_df, service)), table)
    return table.trips(spark)


def _backfill(
    spark: SparkSession, data_dir: str, service: Service, layout: Layout
) -> DataFrame:
    table = TripTable(create_namespace(spark), service, layout)
    backfill_records(spark, data_dir, table, FIRST_MONTH, LAST_MONTH)
    return table.trips(spark)
