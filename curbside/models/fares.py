"""Predict trip fares.

Metered fares are linear in distance and time, so the model is a linear regression with separate
slopes for each tariff. Trips with identical meter readings are pre-aggregated, so the history is
scanned once and the regression runs on a small, weighted table.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    rint,
    when,
)

from curbside.functions.times import seconds_between
from curbside.models.holdout import split_by_file_month
from curbside.periods import Month
from curbside.schemas import DOCUMENTED_VALUES, IMPLAUSIBLE_MILES, Service
from curbside.workspace import materialize

MAX_FARE = 500.0
MAX_MINUTES = 180.0
MAX_MILES_PER_MINUTE = 1.5
# Fallback duration for validating a trip's distance when its duration is missing or invalid.
MAX_METERED_MINUTES = 60.0
STANDARD_TARIFF, *SPECIAL_TARIFFS = DOCUMENTED_VALUES["ratecodeid"]


def predict_fares(
    records: DataFrame, service: Service, cutoff_month: Month
) -> DataFrame:
    """Train on files before ``cutoff_month`` and return a ``predicted_fare`` for the other records.

    Only records with a pickup time and a plausible distance and fare are included. No monetary
    column is used as a feature. If there is no training data, the prediction is 0.
    """
    miles = col("trip_distance")
    fare = col("fare_amount")
    eligible = records.filter(
        col(service.pickup).isNotNull()
        & ((miles > 0) & (miles < IMPLAUSIBLE_MILES))
        & ((fare > 0) & (fare <= MAX_FARE))
    )
    training, holdout = split_by_file_month(
        eligible.withColumns(_meter_readings(service)), service, cutoff_month
    )
    prediction = least(greatest(_fit_fare_model(training), lit(0.0)), lit(MAX_FARE))
    return holdout.select(
        "record_id", "fare_amount", prediction.alias("predicted_fare")
    )


def _meter_readings(service: Service) -> dict[str, Column]:
    """Derive the tariff, minutes (nearest 0.25) and miles (nearest 0.1). Invalid readings become 0."""
    minutes = seconds_between(col(service.pickup), col(service.dropoff)) / 60
    miles = col("trip_distance")
    rate_code = col("ratecodeid")
    valid_minutes = when((minutes > 0) & (minutes <= MAX_MINUTES), minutes)
    is_valid_distance = miles <= MAX_MILES_PER_MINUTE * coalesce(
        valid_minutes, lit(MAX_METERED_MINUTES)
    )
    return {
        "tariff": when(rate_code.isin(SPECIAL_TARIFFS), rate_code).otherwise(
            STANDARD_TARIFF
        ),
        "minutes": coalesce(rint(valid_minutes * 4) / 4, lit(0.0)),
        "miles": when(is_valid_distance, rint(miles * 10) / 10).otherwise(0.0),
    }


def _build_features() -> list[Column]:
    """Return minutes, miles, and indicator and interaction terms per special tariff or missing reading."""
    minutes, miles = col("minutes"), col("miles")
    flags = [
        minutes == 0,
        miles == 0,
        *[col("tariff") == code for code in SPECIAL_TARIFFS],
    ]
    interactions = [
        when(flag, value).otherwise(0.0)
        for flag in flags
        for value in (1.0, minutes, miles)
    ]
    return [minutes, miles, *interactions]


def _fit_fare_model(training: DataFrame) -> Column:
    avg_fares = materialize(
        training.groupBy("tariff", "minutes", "miles").agg(
            avg("fare_amount").alias("label"), count("*").alias("trips")
        )
    )
    if avg_fares.isEmpty():
        return lit(0.0)
    features = _build_features()
    regression = LinearRegression(weightCol="trips", solver="normal", regParam=0.01)
    model = regression.fit(
        avg_fares.withColumn("features", array_to_vector(array(*features)))
    )
    terms = zip(features, model.coefficients.toArray().tolist(), strict=True)
    return sum(
        (feature * coefficient for feature, coefficient in terms), lit(model.intercept)
    )
