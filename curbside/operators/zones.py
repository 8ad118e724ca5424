"""Enriching trips with pickup and dropoff zone names."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

PICKUP, DROPOFF = "pickup", "dropoff"
ZONE_ID = {PICKUP: "pulocationid", DROPOFF: "dolocationid"}


def join_zones(df: DataFrame, zones: DataFrame, *endpoints: str) -> DataFrame:
    """Add ``<endpoint>_borough`` and ``<endpoint>_zone``, dropping rows with a null or unknown id.

    The join key can be skewed, as one zone can account for a large share of all trips. Either
    aggregate ``df`` by zone id first, or pass ``broadcast_if_small(zones)``.
    """
    for endpoint in endpoints:
        zone_lookup = zones.select(
            col("locationid").alias(ZONE_ID[endpoint]),
            col("borough").alias(f"{endpoint}_borough"),
            col("zone_name").alias(f"{endpoint}_zone"),
        )
        df = df.join(zone_lookup, ZONE_ID[endpoint])
    return df
