"""Entry points that run each audit on a data directory with default parameters."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from curbside.audits import csv_files, row_keys, trip_values
from curbside.audits.profiles import profile_table
from curbside.audits.stored_tables import inventory_by_day
from curbside.periods import Month
from curbside.plans.trip_table import PARTITIONED, TripTable
from curbside.schemas import YELLOW
from curbside.sinks.tables import store
from curbside.sources.csv_lines import archived_lines
from curbside.sources.datasets import (
    for_each_service,
    read_all_trips,
    read_dataset,
    read_trips,
)
from curbside.sources.zones import read_zones
from curbside.workspace import create_namespace

log = logging.getLogger(__name__)

TRIP_DATASETS = ("yellow_trips", "green_trips", "green_month_trips")


def monthly_file_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file coverage for each service and month of 2019 and 2020."""
    archive = read_dataset(spark, data_dir, "trip_csv_lines")
    return csv_files.build_file_coverage(archive, Month(2019, 1), Month(2020, 12))


def csv_file_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 records of each archived CSV file."""
    return csv_files.preview(_lines(spark, data_dir))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each archived CSV file."""
    return csv_files.infer_schemas(_lines(spark, data_dir))


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each archived CSV file would pass the strict and tolerant loads."""
    return csv_files.validate(_lines(spark, data_dir))


def csv_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all lines rejected by the strict load to a quarantine table and return it."""
    invalid_lines = csv_files.lines_to_repair(_lines(spark, data_dir))
    return store(invalid_lines, f"{create_namespace(spark)}.csv_quarantine")


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where archived CSV headers differ from the declared column order."""
    return csv_files.header_drift(_lines(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the types, null counts and ranges of the three trip datasets and log their DDL."""
    profiles = [
        profile_table(read_dataset(spark, data_dir, name, own_schema=True), name)
        for name in TRIP_DATASETS
    ]
    for profile in profiles:
        log.info("%s", profile.create_statement)
    return reduce(DataFrame.unionByName, [profile.columns for profile in profiles])


def trip_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the long and short row keys for each yellow trip record."""
    return row_keys.compute_row_keys(read_trips(spark, data_dir, YELLOW), YELLOW)


def preview_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a merge of the latest yellow trip file against all earlier files."""
    return row_keys.preview_merge(read_trips(spark, data_dir, YELLOW), YELLOW)


def merge_audit_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserted and ignored records per file under each merge key, for both services."""
    return for_each_service(spark, data_dir, row_keys.merge_outcomes)


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate row keys in the merged yellow trip history."""
    return row_keys.find_duplicate_keys(read_trips(spark, data_dir, YELLOW), YELLOW)


def fingerprint_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find row key collisions between distinct yellow trips."""
    return row_keys.find_key_collisions(read_trips(spark, data_dir, YELLOW), YELLOW)


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redelivered yellow trips whose updated amounts are ignored by the merge."""
    return row_keys.find_unapplied_corrections(
        read_trips(spark, data_dir, YELLOW), YELLOW
    )


def day_partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all yellow files into a table partitioned by pickup date and summarize each day."""
    table = TripTable(create_namespace(spark), YELLOW, PARTITIONED)
    table.merge(table.keyed(read_trips(spark, data_dir, YELLOW)))
    return inventory_by_day(table.trips(spark))


def out_of_month_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving and misdated trips per file, for both services."""
    return trip_values.find_out_of_month_pickups(read_all_trips(spark, data_dir))


def code_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find undocumented code values for both services."""
    return for_each_service(spark, data_dir, trip_values.undocumented_codes)


def fare_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile billed totals against itemized charges per file and vendor, for both services."""
    return trip_values.reconcile_fare_totals(read_all_trips(spark, data_dir))


def unmatched_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the trips and revenue dropped by joins to the zone lookup, for both services."""
    trips = read_all_trips(spark, data_dir)
    return trip_values.find_unmatched_zone_ids(trips, read_zones(spark, data_dir))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return archived_lines(read_dataset(spark, data_dir, "trip_csv_lines"))
