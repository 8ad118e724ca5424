"""Reports on trip demand over time and tipping by payment type."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hour,
    lit,
    weekday,
    when,
    year,
)

from curbside.functions.money import exact_sum, to_hundredths
from curbside.functions.times import (
    day_of,
    days_in,
    month_label,
    month_of,
    seconds_between,
    within,
)
from curbside.operators.medians import count_and_median
from curbside.periods import Period
from curbside.schemas import SERVICES, Service


def hourly_profile(trips: DataFrame, service: Service) -> DataFrame:
    """Count pickups by zone, weekday (Monday is 1) and hour, with the median positive duration."""
    pickup = col(service.pickup)
    duration_seconds = seconds_between(pickup, col(service.dropoff))
    durations_df = trips.dropna(subset=[service.pickup, "pulocationid"]).select(
        "pulocationid",
        (weekday(day_of(pickup)) + 1).alias("weekday_no"),
        hour(pickup).alias("pickup_hour"),
        when(duration_seconds > 0, duration_seconds).alias("seconds"),
    )
    group_cols = ["pulocationid", "weekday_no", "pickup_hour"]
    zone_total = F.sum("row_count").over(Window.partitionBy("pulocationid"))
    return count_and_median(durations_df, group_cols, "seconds").select(
        *group_cols,
        col("row_count").alias("trip_count"),
        (col("row_count") / zone_total).alias("zone_share"),
        col("median").alias("median_seconds"),
    )


def daily_trend(all_trips: DataFrame, period: Period) -> DataFrame:
    """Count trips per service and day, with a trailing seven-day average and year-to-date total.

    Every day in ``period`` has a row, so gaps in the loaded data appear as zero counts.
    """
    counts_df = (
        all_trips.filter(within(col("pickup_datetime"), period))
        .groupBy("service", day_of("pickup_datetime").alias("pickup_date"))
        .agg(count("*").alias("trip_count"))
    )
    services_df = all_trips.sparkSession.tvf.explode(lit(list(SERVICES))).toDF(
        "service"
    )
    date_spine_df = services_df.withColumn("pickup_date", explode(days_in(period)))
    daily_df = date_spine_df.join(counts_df, ["service", "pickup_date"], "left").fillna(
        0
    )

    rolling_window = (
        Window.partitionBy("service").orderBy("pickup_date").rowsBetween(-6, 0)
    )
    ytd_window = Window.partitionBy("service", year("pickup_date")).orderBy(
        "pickup_date"
    )
    return daily_df.withColumn(
        "avg_7_days", avg("trip_count").over(rolling_window)
    ).withColumn("year_to_date", F.sum("trip_count").over(ytd_window))


def tipping_by_payment(all_trips: DataFrame) -> DataFrame:
    """Aggregate fares and tips of positive-fare trips by service, month and payment type."""
    tip = coalesce("tip_amount", lit(0.0))
    return (
        all_trips.filter(col("pickup_datetime").isNotNull() & (col("fare_amount") > 0))
        .groupBy(
            "service", month_of("pickup_datetime").alias("pickup_month"), "payment_type"
        )
        .agg(
            count("*").alias("trip_count"),
            count_if(tip > 0).alias("tipped_trips"),
            (exact_sum("fare_amount") / count("*")).alias("avg_fare"),
            (F.sum(to_hundredths(tip)) / F.sum(to_hundredths("fare_amount"))).alias(
                "tip_rate"
            ),
            F.max(tip).alias("max_tip"),
        )
        .withColumn("pickup_month", month_label("pickup_month"))
    )
