"""Forecast the pickup counts expected in the next data load."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    explode,
    floor,
    get,
    lit,
    sort_array,
    when,
)

from curbside.functions.times import day_of, days_in, midnight, within
from curbside.operators.zones import PICKUP, join_zones
from curbside.periods import Period
from curbside.schemas import Service
from curbside.workspace import materialize

# Demand can halve within a month, so the level uses a short lookback window.
RECENT_WEEKS = 5


def forecast_boroughs(
    trips: DataFrame,
    zones: DataFrame,
    service: Service,
    history: Period,
    horizon: Period,
) -> DataFrame:
    """Return forecast and actual daily pickups per borough over ``horizon``.

    The forecast is the median of the borough's recent weekly totals, split by its average
    day-of-week shares. This makes it robust to a single missing or duplicated load. Data outside
    ``history`` does not affect the forecast.
    """
    day, count = col("day"), col("count")
    zone_counts = (
        trips.filter(within(col(service.pickup), Period(history.start, horizon.end)))
        .groupBy(day_of(service.pickup).alias("day"), "pulocationid")
        .count()
    )
    daily_counts = materialize(
        join_zones(zone_counts, zones.dropna(subset="borough"), PICKUP)
        .groupBy(col("pickup_borough").alias("borough"), "day")
        .agg(F.sum(count).alias("count"))
    )
    return (
        _compute_weekly_seasonality(daily_counts, history)
        .withColumn("day", explode(days_in(horizon)))
        .join(daily_counts, ["borough", "day"], "left")
        .select(
            "borough",
            day.alias("forecast_date"),
            coalesce(count, lit(0)).alias("actual_trips"),
            (col("level") * get("shares", F.weekday(day))).alias("forecast_trips"),
        )
    )


def _compute_weekly_seasonality(daily_counts: DataFrame, history: Period) -> DataFrame:
    """Compute each borough's weekly ``level`` and its day-of-week ``shares``, Monday to Sunday."""
    day = col("day")
    count = col("count")
    share = col("share")
    weeks_ago = floor((datediff(day_of(midnight(history.end)), day) - 1) / 7)
    week_total = F.sum(count).over(Window.partitionBy("borough", "weeks_ago"))
    n_full_weeks = history.days // 7
    daily_shares = (
        daily_counts.filter(within(day, history))
        .withColumn("weeks_ago", weeks_ago)
        .withColumn("share", when(col("weeks_ago") < n_full_weeks, count / week_total))
        .fillna({"share": 0.0})
    )

    n_weeks = max(1, min(RECENT_WEEKS, n_full_weeks))
    totals = [
        F.sum(when(col("weeks_ago") == lag, count).otherwise(0))
        for lag in range(n_weeks)
    ]
    # Additive smoothing: one extra uniform week prevents zero shares when the history is sparse.
    shares = [
        (F.sum(when(F.weekday(day) == weekday, share).otherwise(0)) + 1 / 7)
        / (F.sum(share) + 1)
        for weekday in range(7)
    ]
    return daily_shares.groupBy("borough").agg(
        sort_array(array(*totals))[n_weeks // 2].alias("level"),
        array(*shares).alias("shares"),
    )
