"""Joins of a large table to a lookup table that has one row per join key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from curbside.functions.names import column_named

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 << 20
# A key with more rows than this is a hot key and is salted across several tasks.
ROWS_PER_SHARD = 250_000
MAX_HOT_KEYS = 100_000

WEIGHT = "_weight"


def key_weight(counted: Column | str = "*") -> Column:
    """Return the per-key row count aggregate that :func:`skew_aware_join` uses to detect skew."""
    return count(counted).alias(WEIGHT)


def is_hot() -> Column:
    """Return a predicate for keys whose :func:`key_weight` exceeds the per-task row limit."""
    return col(WEIGHT) > ROWS_PER_SHARD


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is within the row and byte limits."""
    return broadcast(lookup) if _is_small(lookup) else lookup


def skew_aware_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a materialized ``lookup`` that has a :func:`key_weight` column.

    A small lookup is broadcast to avoid shuffling ``rows``. A larger one falls back to
    :func:`salted_join`. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if _is_small(lookup):
        return rows.join(broadcast(lookup.drop(WEIGHT)), list(on), how)
    return salted_join(rows, lookup, on, how)


def salted_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting each hot key into shards in proportion to its row count."""
    num_shards = greatest(ceil(col(WEIGHT) / ROWS_PER_SHARD), lit(1)).cast("int")
    # A hot key outside the top MAX_HOT_KEYS has a tiny fraction of the rows and joins in shard 0.
    hot_keys = lookup.filter(is_hot()).orderBy(desc(WEIGHT), *on).limit(MAX_HOT_KEYS)
    # Salt by input partition rather than randomly, so a retried task routes rows the same way.
    salted = (
        rows.join(
            broadcast(hot_keys.select(*on, num_shards.alias("_shards"))),
            list(on),
            "left",
        )
        .withColumn("_salt", spark_partition_id() % coalesce("_shards", lit(1)))
        .drop("_shards")
    )
    replicated = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_shards - 1))
    ).drop(WEIGHT)
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def _is_small(lookup: DataFrame) -> bool:
    byte_lengths = [
        coalesce(octet_length(column_named(field.name).cast("string")), lit(0))
        for field in lookup.schema
        if isinstance(
            field.dataType, StringType | BinaryType | ArrayType | MapType | StructType
        )
    ]
    row_bytes = sum(byte_lengths, lit(8 * len(lookup.columns)).cast("long"))
    row_count, total_bytes = lookup.agg(count("*"), F.sum(row_bytes)).first()
    return row_count <= MAX_BROADCAST_ROWS and (total_bytes or 0) <= MAX_BROADCAST_BYTES
