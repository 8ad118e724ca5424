"""Top-k selection, deduplication by key and row numbering."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from curbside.workspace import materialize

# monotonically_increasing_id stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle, so a skewed group costs ``k`` rows
    per task. That holds for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000).
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key, using map-side aggregation."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*")


def add_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add a consecutive, zero-based row index, ordered by ``order_by``, as the first column.

    A global ``row_number`` would run in a single task. Instead, each task numbers one range
    partition, and only the partition sizes are collected to compute their starting offsets.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_slot", monotonically_increasing_id())
    )
    partition_id = shiftright("_slot", _ROW_OFFSET_BITS).cast("int")
    sizes = dict(partitioned.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    offset = get(from_json(lit(json.dumps(list(offsets))), "array<long>"), partition_id)
    row_index = offset + col("_slot") % (1 << _ROW_OFFSET_BITS)
    return partitioned.select(row_index.alias(index_col), "*").drop("_slot")
