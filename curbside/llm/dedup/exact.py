"""Exact deduplication that avoids shuffling the largest duplicate groups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    regexp_replace,
    row_number,
    sha2,
    struct,
)

from curbside.functions.names import column_named
from curbside.llm.columns import SPACES, text_or_empty, unique_column_name
from curbside.workspace import materialize

DEFAULT_NUM_COUNTERS = 1024


def text_digest(text_column: str = "text") -> Column:
    """Return the hex SHA-256 of the text after collapsing each whitespace run to one space."""
    return sha2(regexp_replace(text_or_empty(text_column), SPACES, " "), 256)


def find_exact_duplicates(
    docs: DataFrame,
    counters: int = DEFAULT_NUM_COUNTERS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Among rows with the same :func:`text_digest`, the one with the smallest id is kept. Duplicates
    of frequent texts are resolved by a broadcast join. Only the remaining rows are shuffled, and
    no digest among them accounts for more than ``1 / counters`` of the input.

    Null text is treated as empty, and text is never truncated. Exactly one row per group is kept,
    even with repeated rows or tied ids; null ids sort last. Other columns are ignored. Empty input
    produces an empty result.
    """
    digests = _materialize_digests(docs, id_column, text_column)
    joined = digests.join(
        broadcast(find_frequent_digests(digests, counters)), "text_sha256", "left"
    )
    is_known_duplicate = _is_known_duplicate(col("doc_id"), col("winner"))

    known_duplicates = joined.filter(is_known_duplicate).select(
        "doc_id",
        "winner.keep_id",
        "winner.group_size",
        lit(False).alias("kept"),
        "text_sha256",
    )
    rank_window = Window.partitionBy("text_sha256").orderBy(asc_nulls_last("doc_id"))
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = joined.filter(~is_known_duplicate).select(
        "doc_id",
        F.min("doc_id").over(group_window).alias("keep_id"),
        coalesce("winner.group_size", count("*").over(group_window)).alias(
            "group_size"
        ),
        (row_number().over(rank_window) == 1).alias("kept"),
        "text_sha256",
    )
    return ranked.unionByName(known_duplicates)


def drop_exact_duplicates(
    docs: DataFrame,
    counters: int = DEFAULT_NUM_COUNTERS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with their original columns."""
    digest_col, canonical_col, rank_col = (
        unique_column_name(docs, prefix) for prefix in ("digest", "winner", "place")
    )
    doc_id = column_named(id_column)
    frequent = find_frequent_digests(
        _materialize_digests(docs, id_column, text_column), counters
    )
    rank_window = Window.partitionBy(digest_col).orderBy(doc_id.asc_nulls_last())
    return (
        docs.withColumn(digest_col, text_digest(text_column))
        .join(broadcast(frequent.toDF(digest_col, canonical_col)), digest_col, "left")
        .filter(~_is_known_duplicate(doc_id, col(canonical_col)))
        .withColumn(rank_col, row_number().over(rank_window))
        .filter(col(rank_col) == 1)
        .select(*map(column_named, docs.columns))
    )


def find_frequent_digests(digests: DataFrame, counters: int) -> DataFrame:
    """Return each ``text_sha256`` repeated in over ``1 / counters`` of rows, with its ``winner``.

    ``freqItems`` is Spark's Misra-Gries summary: each task tracks ``counters`` counts and
    decrements them all when a new digest has no free slot, then the summaries are merged. It has
    false positives but no false negatives, so a second pass counts the candidates exactly. There
    are at most ``counters`` candidates, which bounds the size of both broadcasts.
    """
    summary = digests.freqItems(["text_sha256"], support=1 / counters)
    candidates = materialize(
        summary.select(explode(summary.columns[0]).alias("text_sha256"))
    )
    canonical = struct(F.min("doc_id").alias("keep_id"), count("*").alias("group_size"))
    return materialize(
        digests.join(broadcast(candidates), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(canonical.alias("winner"))
        .filter(col("winner.group_size") > max(digests.count() // counters, 1))
    )


def _materialize_digests(
    docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    digest = text_digest(text_column).alias("text_sha256")
    return materialize(docs.select(column_named(id_column).alias("doc_id"), digest))


def _is_known_duplicate(doc_id: Column, canonical: Column) -> Column:
    """Flag non-canonical rows of frequent digests. Canonical ids may repeat, so are ranked later."""
    return canonical.isNotNull() & ~doc_id.eqNullSafe(canonical["keep_id"])
