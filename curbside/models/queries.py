"""Train and apply the models on the yellow taxi trips in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from curbside.models.fares import predict_fares
from curbside.models.forecast import forecast_boroughs
from curbside.models.tipping import predict_tipping
from curbside.periods import Month, Period
from curbside.schemas import YELLOW
from curbside.sources.datasets import read_trips
from curbside.sources.zones import read_zones

FIRST_SCORED = Month(2020, 1)


def predict_trip_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict fares for files from 2020 onwards, training on earlier files."""
    return predict_fares(read_trips(spark, data_dir, YELLOW), YELLOW, FIRST_SCORED)


def predict_card_tipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict tip probability for card trips in files from 2020 onwards, training on earlier files."""
    trips = read_trips(spark, data_dir, YELLOW)
    zones = read_zones(spark, data_dir)
    return predict_tipping(trips, zones, YELLOW, FIRST_SCORED)


def forecast_borough_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily pickups per borough for January 2021 from 2019 and 2020 data."""
    trips = read_trips(spark, data_dir, YELLOW)
    zones = read_zones(spark, data_dir)
    history = Period.of_years(2019, 2020)
    horizon = Period.of_month(Month(2021, 1))
    return forecast_boroughs(trips, zones, YELLOW, history, horizon)
