"""Exact medians computed without collecting a group's values in memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, struct, when

BAND_WIDTH = 1 << 18


def count_and_median(
    rows: DataFrame, group: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's ``row_count`` and the ``median`` of its non-null integers (null if none).

    The median is derived from a histogram of row counts per distinct value. Cumulative counts are
    computed in bands of values, so a window partition holds either one band or one row per band.
    """
    band = struct(*group, floor(col(value_col) / BAND_WIDTH).alias("_band_no"))
    histogram = rows.groupBy(*group, value_col).agg(count("*").alias("_rows"))
    histogram = histogram.withColumn("_band", band)
    non_null_count = F.sum(when(col(value_col).isNotNull(), col("_rows")))

    group_window = Window.partitionBy(*[col("_band")[name] for name in group])
    offset = F.sum("_counted").over(group_window.orderBy("_band._band_no")) - col(
        "_counted"
    )
    bands = histogram.groupBy("_band").agg(non_null_count.alias("_counted"))
    bands = bands.select(
        "_band", (2 * offset - F.sum("_counted").over(group_window)).alias("_start")
    )

    running_count = non_null_count.over(Window.partitionBy("_band").orderBy(value_col))
    lower = F.min(when(col("_past_middle") >= 0, col(value_col)))
    upper = F.min(when(col("_past_middle") > 0, col(value_col)))
    return (
        histogram.join(bands, "_band")
        .withColumn("_past_middle", col("_start") + 2 * running_count)
        .groupBy(*group)
        .agg(F.sum("_rows").alias("row_count"), ((lower + upper) / 2).alias("median"))
    )
