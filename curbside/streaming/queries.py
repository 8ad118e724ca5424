"""Streaming jobs that process all available input in a data directory and return the result."""

from pyspark.sql import DataFrame, SparkSession

from curbside.feeds.products import brand_prices
from curbside.functions.keys import KEY_COL
from curbside.plans.trip_table import STAGED, TripTable
from curbside.schemas import GREEN, YELLOW
from curbside.sinks.tables import read_table
from curbside.sources.datasets import union_services, stream_dataset, stream_trips
from curbside.sources.zones import read_zones
from curbside.streaming.index import IncrementalIndex
from curbside.streaming.merges import merge_record_stream
from curbside.streaming.runs import await_queries
from curbside.streaming.totals import (
    YearlyTripCounts,
    daily_zone_totals,
    write_totals_stream,
)
from curbside.workspace import new_dir_path, create_namespace


def scheduled_merge_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming monthly files on the seven-column key and return both services' trips."""
    namespace = create_namespace(spark)
    tables = [TripTable(namespace, service, STAGED) for service in (YELLOW, GREEN)]
    active_queries = []
    for table in tables:
        records = stream_trips(spark, data_dir, table.service)
        active_queries.append(
            merge_record_stream(records, table, _new_checkpoint_path(spark))
        )
    await_queries(*active_queries)
    return union_services(*[table.trips(spark) for table in tables]).select(
        "service", KEY_COL, "filename", "pickup_datetime", "tip_amount", "total_amount"
    )


def stream_daily_zone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate yellow trip counts and revenue by pickup date and zone."""
    trips = stream_trips(spark, data_dir, YELLOW)
    totals = daily_zone_totals(trips, read_zones(spark, data_dir), YELLOW)
    return _materialize_totals(totals, "daily_zone_totals")


def stream_brand_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the mean price per brand from a stream of catalog pages."""
    pages = stream_dataset(spark, data_dir, "product_pages")
    return _materialize_totals(brand_prices(pages), "brand_prices")


def stream_yearly_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count records and distinct trips by service and year."""
    trips = union_services(
        *[stream_trips(spark, data_dir, service) for service in (YELLOW, GREEN)]
    )
    counts = YearlyTripCounts(f"{create_namespace(spark)}.yearly_trip_counts")
    await_queries(counts.start(trips, _new_checkpoint_path(spark)))
    return read_table(spark, counts.table)


def stream_index_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the embedding index with new and revised release notes."""
    index = IncrementalIndex(f"{create_namespace(spark)}.release_note_index")
    await_queries(
        index.start(
            stream_dataset(spark, data_dir, "release_notes"),
            _new_checkpoint_path(spark),
        )
    )
    return index.passages(spark)


def _materialize_totals(totals: DataFrame, table_name: str) -> DataFrame:
    spark = totals.sparkSession
    table = f"{create_namespace(spark)}.{table_name}"
    await_queries(write_totals_stream(totals, table, _new_checkpoint_path(spark)))
    return read_table(spark, table)


def _new_checkpoint_path(spark: SparkSession) -> str:
    return new_dir_path(spark, "stream")
