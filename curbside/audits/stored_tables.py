"""Summary statistics for a merged trip table, by partition and by source file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from curbside.functions.keys import KEY_COL
from curbside.functions.money import exact_sum


def inventory_by_day(trips: DataFrame) -> DataFrame:
    """Summarize the trip count and source files of each pickup date partition."""
    return (
        trips.groupBy("pickup_date", "filename")
        .count()
        .groupBy("pickup_date")
        .agg(
            F.sum("count").alias("trip_count"),
            count("*").alias("file_count"),
            F.min("filename").alias("first_filename"),
            F.max("filename").alias("last_filename"),
        )
    )


def inventory_by_file(trips: DataFrame) -> DataFrame:
    """Return the stored row count, distinct key count and billed total per source file."""
    return trips.groupBy("filename").agg(
        count("*").alias("stored_rows"),
        count_distinct(KEY_COL).alias("distinct_keys"),
        exact_sum("total_amount").alias("total_amount"),
    )
