"""Entry points that run each report on a data directory with default parameters."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbside.periods import Month, Period
from curbside.plans.trip_table import PARTITIONED, TripTable
from curbside.reports import demand, distances, estimates, history, network, zones
from curbside.schemas import GREEN, YELLOW
from curbside.sinks.tables import read_table, store
from curbside.sources.datasets import (
    for_each_service,
    read_all_trips,
    read_dataset,
    read_trips,
)
from curbside.sources.zones import read_zones
from curbside.workspace import create_namespace

REPORT_MONTH = Period.of_month(Month(2025, 11))
REPORT_DAY = Period.of_day(date(2025, 11, 18))
REPORT_ZONE = "Upper Velmoor"
REPORT_YEAR = 2020


def short_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count green trips of at most one mile in November 2025."""
    return distances.count_short_trips(
        _read_green_month(spark, data_dir), GREEN, REPORT_MONTH
    )


def top_distance_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup date with the highest total distance in the monthly green file."""
    return distances.top_distance_days(_read_green_month(spark, data_dir), GREEN)


def daily_distance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize short trips, total distance and longest trip by day for the monthly green file."""
    return distances.daily_distances(_read_green_month(spark, data_dir), GREEN)


def top_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the green pickup zone with the highest revenue on 18 November 2025."""
    trips = _read_green_month(spark, data_dir)
    return zones.top_pickup_zones(trips, read_zones(spark, data_dir), GREEN, REPORT_DAY)


def top_tip_dropoff_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the green trip from Upper Velmoor with the largest tip of November 2025 ended."""
    trips = _read_green_month(spark, data_dir)
    lookup = read_zones(spark, data_dir)
    return zones.top_tip_dropoff_zones(trips, lookup, GREEN, REPORT_MONTH, REPORT_ZONE)


def daily_top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three yellow pickup zones by revenue for each day."""
    trips = read_trips(spark, data_dir, YELLOW)
    return zones.top_pickup_zones_by_day(trips, read_zones(spark, data_dir), YELLOW)


def monthly_top_tip_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drop-off zone with the largest single tip per month and yellow pickup zone."""
    trips = read_trips(spark, data_dir, YELLOW)
    return zones.top_tip_routes_by_month(trips, read_zones(spark, data_dir), YELLOW)


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip counts and revenue by borough pair for both services."""
    return zones.borough_flows(
        read_all_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def trips_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of both services' trips enriched with zone names."""
    enriched = zones.with_zone_names(
        read_all_trips(spark, data_dir), read_zones(spark, data_dir)
    )
    return store(enriched, f"{create_namespace(spark)}.trips_with_zones")


def green_year_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count merged green trips picked up in 2020."""
    records = read_trips(spark, data_dir, GREEN)
    return history.count_merged_trips(records, GREEN, Period.of_years(REPORT_YEAR))


def yellow_year_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count merged yellow trips picked up in 2020."""
    records = read_trips(spark, data_dir, YELLOW)
    count_df = history.count_merged_trips(records, YELLOW, Period.of_years(REPORT_YEAR))
    return count_df.toDF("count_of_rows")


def stored_year_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merged green table and count its 2020 trips using partition pruning."""
    table = TripTable(create_namespace(spark), GREEN, PARTITIONED)
    table.merge(table.keyed(read_trips(spark, data_dir, GREEN)))
    return history.count_stored_trips(
        read_table(spark, table.name), Period.of_years(REPORT_YEAR)
    )


def year_over_year_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly merged trip counts between 2020 and 2019 for both services."""
    return for_each_service(spark, data_dir, history.year_over_year, year=REPORT_YEAR)


def monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return merged trip counts and revenue by service, month and pickup zone."""
    lookup = read_zones(spark, data_dir)
    revenue = for_each_service(
        spark, data_dir, history.zone_revenue_by_month, zones=lookup
    )
    return store(revenue, f"{create_namespace(spark)}.monthly_zone_revenue")


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yellow pickup counts and median trip duration by zone, weekday and hour."""
    return demand.hourly_profile(read_trips(spark, data_dir, YELLOW), YELLOW)


def daily_trip_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily trips per service in 2019-2020, with a 7-day moving average and YTD total."""
    period = Period.of_years(REPORT_YEAR - 1, REPORT_YEAR)
    return demand.daily_trend(read_all_trips(spark, data_dir), period)


def payment_tip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fares and tips by service, month and payment type."""
    return demand.tipping_by_payment(read_all_trips(spark, data_dir))


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record counts and approximate distinct trip counts by service and month."""
    return estimates.distinct_trips_by_month(read_all_trips(spark, data_dir))


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distance, fare and tip quantiles for each yellow pickup zone."""
    return estimates.quantiles_by_zone(read_trips(spark, data_dir, YELLOW))


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.1% of all yellow trips."""
    return estimates.busiest_routes(read_trips(spark, data_dir, YELLOW))


def sample_trips_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 100 records from each yellow file."""
    records = read_trips(spark, data_dir, YELLOW).select(
        "record_id",
        "filename",
        col(YELLOW.pickup).alias("pickup_datetime"),
        "pulocationid",
        "trip_distance",
        "total_amount",
    )
    return estimates.sample_per_file(records)


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's trip-weighted PageRank across both services."""
    return network.flow_ranks(
        read_all_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate zone-to-zone travel times from shortest paths over observed routes."""
    return network.travel_times(
        read_all_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def _read_green_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "green_month_trips")
