"""Reports on pickup and drop-off zones.

Reports group by zone name, not by ID, so zones that share a name are aggregated together and null
names form one group. Ties are broken by zone name in ascending order, with nulls last.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, desc_nulls_first

from curbside.functions.money import from_hundredths, to_hundredths
from curbside.functions.times import day_of, month_label, month_of, within
from curbside.operators.joins import broadcast_if_small
from curbside.operators.ranking import top_per_group
from curbside.operators.zones import DROPOFF, PICKUP, join_zones
from curbside.periods import Period
from curbside.schemas import Service


def top_pickup_zones(
    trips: DataFrame, zones: DataFrame, service: Service, period: Period, k: int = 1
) -> DataFrame:
    """Return the top ``k`` pickup zones by revenue in ``period``.

    Null totals rank first, matching PostgreSQL's descending sort order.
    """
    by_id = _aggregate_revenue(
        trips.filter(within(col(service.pickup), period)), "pulocationid"
    )
    return (
        _roll_up_revenue(join_zones(by_id, zones, PICKUP), "pickup_zone")
        .orderBy(desc_nulls_first("total_amount"), asc_nulls_last("pickup_zone"))
        .limit(k)
        .select("pickup_zone", "total_amount")
    )


def top_tip_dropoff_zones(
    trips: DataFrame,
    zones: DataFrame,
    service: Service,
    period: Period,
    pickup_zone: str,
    k: int = 1,
) -> DataFrame:
    """Return the top ``k`` drop-off zones by maximum tip for trips from ``pickup_zone``.

    Zones with only null tips rank first, matching PostgreSQL's descending sort order.
    """
    origins = broadcast_if_small(zones.filter(col("zone_name") == pickup_zone))
    origin_trips = join_zones(
        trips.filter(within(col(service.pickup), period)), origins, PICKUP
    )
    by_id = origin_trips.groupBy("dolocationid").agg(
        F.max("tip_amount").alias("max_tip")
    )
    return (
        join_zones(by_id, zones, DROPOFF)
        .groupBy("dropoff_zone")
        .agg(F.max("max_tip").alias("max_tip"))
        .orderBy(desc_nulls_first("max_tip"), asc_nulls_last("dropoff_zone"))
        .limit(k)
    )


def top_pickup_zones_by_day(
    trips: DataFrame, zones: DataFrame, service: Service, k: int = 3
) -> DataFrame:
    """Return the top ``k`` pickup zones by revenue per day, excluding trips with a null amount."""
    valid_trips = trips.dropna(subset=[service.pickup, "total_amount"]).withColumn(
        "pickup_date", day_of(service.pickup)
    )
    by_id = _aggregate_revenue(valid_trips, "pickup_date", "pulocationid")
    by_name = _roll_up_revenue(
        join_zones(by_id, zones, PICKUP), "pickup_date", "pickup_zone"
    )
    order_by = [desc("total_amount"), asc_nulls_last("pickup_zone")]
    return top_per_group(by_name, ["pickup_date"], order_by, k, "zone_rank").select(
        "pickup_date", "zone_rank", "pickup_zone", "total_amount", "trip_count"
    )


def top_tip_routes_by_month(
    trips: DataFrame, zones: DataFrame, service: Service
) -> DataFrame:
    """Return the maximum tip and that trip's drop-off zone for each month and pickup zone."""
    by_route = (
        trips.dropna(subset=[service.pickup, "tip_amount"])
        .groupBy(
            month_of(service.pickup).alias("month"), "pulocationid", "dolocationid"
        )
        .agg(F.max("tip_amount").alias("max_tip"))
    )
    routes = join_zones(by_route, zones, PICKUP, DROPOFF)
    order_by = [desc("max_tip"), asc_nulls_last("dropoff_zone")]
    return top_per_group(routes, ["month", "pickup_zone"], order_by, 1, "place").select(
        month_label("month").alias("pickup_month"),
        "pickup_zone",
        "dropoff_zone",
        "max_tip",
    )


def borough_flows(all_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trip count, revenue and share of origin trips by service and borough pair."""
    by_route = _aggregate_revenue(all_trips, "service", "pulocationid", "dolocationid")
    keys = ["service", "pickup_borough"]
    flows = _roll_up_revenue(
        join_zones(by_route, zones, PICKUP, DROPOFF), *keys, "dropoff_borough"
    )
    origin_total = F.sum("trip_count").over(Window.partitionBy(*keys))
    return flows.withColumn("origin_share", col("trip_count") / origin_total)


def with_zone_names(all_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add pickup and drop-off borough and zone names, dropping trips with an unmatched zone."""
    return join_zones(all_trips, broadcast_if_small(zones), PICKUP, DROPOFF).select(
        "service",
        "record_id",
        "pickup_datetime",
        "dropoff_datetime",
        "pickup_borough",
        "pickup_zone",
        "dropoff_borough",
        "dropoff_zone",
        "trip_distance",
        "tip_amount",
        "total_amount",
    )


def _aggregate_revenue(trips: DataFrame, *group_by: str) -> DataFrame:
    total_cents = F.sum(to_hundredths("total_amount"))
    return trips.groupBy(*group_by).agg(
        count("*").alias("trips"), total_cents.alias("cents")
    )


def _roll_up_revenue(subtotals: DataFrame, *group_by: str) -> DataFrame:
    return subtotals.groupBy(*group_by).agg(
        F.sum("trips").alias("trip_count"),
        from_hundredths(F.sum("cents")).alias("total_amount"),
    )
