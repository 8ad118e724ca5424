"""Trip distance reports. Zero and negative distances and duplicate records are included."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, max_by, when

from curbside.functions.money import exact_sum, from_hundredths, to_hundredths
from curbside.functions.times import day_of, within
from curbside.periods import Period
from curbside.schemas import IMPLAUSIBLE_MILES, Service

SHORT_TRIP_MILES = 1.0


def count_short_trips(
    trips: DataFrame,
    service: Service,
    period: Period,
    max_miles: float = SHORT_TRIP_MILES,
) -> DataFrame:
    """Count trips picked up in ``period`` with a distance of at most ``max_miles``."""
    predicate = within(col(service.pickup), period) & (
        col("trip_distance") <= max_miles
    )
    return trips.filter(predicate).agg(F.count("*").alias("trip_count"))


def top_distance_days(
    trips: DataFrame,
    service: Service,
    k: int = 1,
    cutoff_miles: float = IMPLAUSIBLE_MILES,
) -> DataFrame:
    """Return the top ``k`` pickup dates by total distance, breaking ties by earliest date."""
    return (
        trips.filter(col("trip_distance") < cutoff_miles)
        .groupBy(day_of(service.pickup).alias("pickup_date"))
        .agg(exact_sum("trip_distance").alias("total_distance"))
        .orderBy(desc("total_distance"), asc_nulls_last("pickup_date"))
        .limit(k)
    )


def daily_distances(
    trips: DataFrame, service: Service, cutoff_miles: float = IMPLAUSIBLE_MILES
) -> DataFrame:
    """Return the trip count, short-trip count, total distance and longest trip per pickup date."""
    distance = col("trip_distance")
    count = col("trips")
    # Pre-aggregate by distance to break ties for the longest trip without sorting the records.
    by_distance_df = (
        trips.filter(distance < cutoff_miles)
        .groupBy(day_of(service.pickup).alias("pickup_date"), "trip_distance")
        .agg(F.count("*").alias("trips"), F.min("record_id").alias("first_record_id"))
    )
    return by_distance_df.groupBy("pickup_date").agg(
        F.sum(count).alias("trip_count"),
        F.sum(when(distance <= SHORT_TRIP_MILES, count).otherwise(0)).alias(
            "short_trips"
        ),
        from_hundredths(F.sum(to_hundredths(distance) * count)).alias("total_distance"),
        F.max(distance).alias("longest_distance"),
        max_by("first_record_id", distance).alias("longest_record_id"),
    )
