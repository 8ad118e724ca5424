"""Read the zone lookup table: ``locationid``, ``borough``, ``zone_name`` and ``service_zone``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbside.functions.text import null_if_missing
from curbside.sources.csv_tables import read_text_csv, with_inferred_types
from curbside.sources.datasets import read_dataset

TEXT_COLUMNS = ("borough", "zone_name", "service_zone")


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``taxi_zones``, converting null markers to null. Several ids may share a name."""
    zones = read_dataset(spark, data_dir, "taxi_zones")
    return zones.withColumns(
        {name: null_if_missing(col(name)) for name in TEXT_COLUMNS}
    )


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the published lookup CSV, inferring types and converting null markers to null.

    Name columns remain strings even if all their values look numeric.
    """
    raw_df = read_text_csv(spark, path, multi_line=True)
    renamed_df = raw_df.toDF(*map(str.lower, raw_df.columns)).withColumnRenamed(
        "zone", "zone_name"
    )
    typed_df = with_inferred_types(renamed_df, keep_text=TEXT_COLUMNS)
    return typed_df.withColumn("locationid", col("locationid").cast("long"))
