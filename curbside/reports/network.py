"""Graph reports that model zones as nodes and trips as edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from curbside.functions.times import seconds_between
from curbside.operators.graphs import page_rank, shortest_paths
from curbside.operators.medians import count_and_median
from curbside.operators.zones import DROPOFF, PICKUP, join_zones
from curbside.workspace import materialize

ROUTE = ["pulocationid", "dolocationid"]


def flow_ranks(
    all_trips: DataFrame, zones: DataFrame, damping: float = 0.85
) -> DataFrame:
    """Compute each zone's trip-weighted PageRank and its pickup and drop-off counts."""
    edges = _build_edges(all_trips.groupBy(*ROUTE).count(), zones, "count")

    def count_trips_by(node_col: str, output_col: str) -> DataFrame:
        return edges.groupBy(col(node_col).alias("id")).agg(
            F.sum("weight").alias(output_col)
        )

    return (
        page_rank(_build_nodes(zones), edges, damping)
        .join(count_trips_by("source", "pickups"), "id", "left")
        .join(count_trips_by("target", "dropoffs"), "id", "left")
        .fillna(0, ["pickups", "dropoffs"])
        .withColumnsRenamed({"id": "locationid", "rank": "flow_rank"})
    )


def travel_times(
    all_trips: DataFrame, zones: DataFrame, min_trips: int = 3
) -> DataFrame:
    """Compute shortest-path travel times between zones, plus the direct time if an edge exists.

    An edge is a route with at least ``min_trips`` trips of positive duration, weighted by their
    median duration.
    """
    seconds = seconds_between(col("pickup_datetime"), col("dropoff_datetime"))
    durations = all_trips.select(*ROUTE, seconds.alias("seconds")).filter(
        (col("seconds") > 0) & (col("pulocationid") != col("dolocationid"))
    )
    medians = count_and_median(durations, ROUTE, "seconds").filter(
        col("row_count") >= min_trips
    )
    edges = _build_edges(medians, zones, "median")
    return (
        shortest_paths(_build_nodes(zones), edges)
        .join(edges, ["source", "target"], "left")
        .toDF("from_locationid", "to_locationid", "best_seconds", "direct_seconds")
    )


def _build_nodes(zones: DataFrame) -> DataFrame:
    return zones.select(col("locationid").alias("id"))


def _build_edges(routes: DataFrame, zones: DataFrame, weight_col: str) -> DataFrame:
    matched_routes = join_zones(routes, zones, PICKUP, DROPOFF)
    return materialize(
        matched_routes.select(*ROUTE, weight_col).toDF("source", "target", "weight")
    )
