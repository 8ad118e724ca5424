"""Compute the target word count for each source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    least,
    lit,
    row_number,
    try_divide,
    when,
)

from curbside.functions.names import column_named


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``weights``, round-robin by name with nulls last."""
    sources = docs.select(column_named(source_column).alias("source")).distinct()
    index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return sources.withColumn(
        "weight", lit([float(w) for w in weights])[index % len(weights)]
    )


def with_targets(
    sources: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Add a ``target`` word count, given one row per source with ``source_size`` and ``weight``.

    Allocates ``budget_share`` of all words by weighted water-filling. Each source is capped at
    ``max_repeats`` times its size, and the excess is redistributed to the others by weight, so each
    target is ``min(cap, level * weight)`` for a common level. With sources sorted by when they hit
    their cap, that level is the maximum ratio of remaining budget to remaining weight.
    """
    weight = col("weight")
    cap = when(weight > 0, col("source_size") * max_repeats).otherwise(0)
    saturation_window = Window.orderBy(try_divide(cap, weight), "source")
    preceding_rows = saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    budget = F.sum("source_size").over(all_rows) * float(budget_share)
    remaining_budget = budget - coalesce(F.sum(cap).over(preceding_rows), lit(0))
    remaining_weight = F.sum(weight).over(all_rows) - coalesce(
        F.sum(weight).over(preceding_rows), lit(0)
    )
    levels = sources.withColumn("level", try_divide(remaining_budget, remaining_weight))
    target = least(cap, F.max("level").over(all_rows) * weight)
    return levels.withColumn("target", target.cast("double")).drop("level")
