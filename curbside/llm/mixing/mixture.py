"""Mix corpus sources according to target weights."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    md5,
    pmod,
    rank,
    regexp_count,
    row_number,
    sequence,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from curbside.functions.names import column_named
from curbside.llm.columns import WORD, text_or_empty, unique_column_name
from curbside.llm.mixing.splitting import assign_blocks_to_shards
from curbside.llm.mixing.targets import with_targets
from curbside.operators.joins import (
    WEIGHT,
    broadcast_if_small,
    key_weight,
    skew_aware_join,
)
from curbside.session import shuffle_partitions
from curbside.workspace import materialize

# Each source is sorted within hash buckets, so no single task sorts an entire source.
MIN_BUCKETS = 256
ROWS_PER_BUCKET = 250_000


@dataclass(frozen=True)
class MixSettings:
    """Sampling and sharding settings for a mixture.

    ``budget_share`` is the mixture size as a fraction of all input words. No document is used more
    than ``max_repeats`` times.
    """

    budget_share: float = 1.0
    max_repeats: int = 3
    block_words: int = 1024
    shard_blocks: int = 1024
    min_shards: int = 16
    seed: int = 0


@dataclass(frozen=True)
class Mixture:
    """A mixture plan. See :func:`mix_sources`."""

    docs: DataFrame
    row_key: Column
    sizes: DataFrame
    sources: DataFrame
    placements: DataFrame

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` per input row."""
        sampled_words = self.placements.groupBy("key", "twin").agg(
            F.sum("words").alias("taken")
        )
        return (
            self.sizes.join(sampled_words, ["key", "twin"], "left")
            .join(broadcast_if_small(self.sources), "source_no")
            .select(
                "doc_id",
                "size",
                "source_size",
                "target",
                zeroifnull("taken").alias("taken"),
            )
        )

    def documents(self) -> DataFrame:
        """Return one row per sampled copy of a document, partitioned by shard and randomly ordered.

        The output has the same columns as the input. Texts are never truncated, so the one copy per
        source that crosses the target is included if at least half of its words fall within it.
        """
        key_column, shard_column, order_column = (
            unique_column_name(self.docs, name) for name in ("key", "shard", "order")
        )
        samples = self.placements.filter(2 * col("words") >= col("size"))
        return (
            self.docs.withColumn(key_column, self.row_key)
            .dropDuplicates([key_column])
            .join(
                samples.select("key", "shard", "order").toDF(
                    key_column, shard_column, order_column
                ),
                key_column,
            )
            .repartitionById(shuffle_partitions(self.docs.sparkSession), shard_column)
            .sortWithinPartitions(shard_column, order_column)
            .drop(key_column, shard_column, order_column)
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> Mixture:
    """Plan a mixture that meets each source's target word count exactly, without shuffling text.

    ``weights`` has one ``weight`` per ``source``; sources without a weight are not sampled. Each
    source's documents are concatenated in a seeded random order, repeated for as many epochs as its
    target requires, and split into blocks. A splitting tree assigns the blocks to shards. Each
    document goes to the shard containing its first word, and each shard is randomly ordered
    independently. The result, ``placements``, depends on the rows and the seed but not on the input
    partitioning.

    Null is treated as a regular source. Null, empty and blank texts have size 0 and are never
    sampled; long texts span multiple blocks. Ids may be null or non-unique, and duplicate rows are
    counted separately. Other columns are preserved regardless of name. Empty input returns an empty
    mixture.
    """
    source = column_named(source_column)
    text = text_or_empty(text_column)
    row_key = _row_key(docs, text_column, settings.seed)
    word_counts = docs.select(
        row_key.alias("key"),
        column_named(id_column).alias("doc_id"),
        _null_safe_key(source).alias("source"),
        regexp_count(text, lit(WORD)).cast("long").alias("size"),
    )
    word_counts = materialize(word_counts)
    sources = _compute_source_quotas(word_counts, weights, settings)
    with_source_no = skew_aware_join(
        word_counts, sources.select("source", "source_no", WEIGHT), ["source"]
    )
    n_buckets = max(MIN_BUCKETS, word_counts.count() // ROWS_PER_BUCKET)
    sizes = materialize(_with_word_offsets(with_source_no.drop("source"), n_buckets))

    n_blocks = sources.agg(zeroifnull(F.sum("blocks"))).first()[0]
    n_shards = max(settings.min_shards, -(-n_blocks // settings.shard_blocks))
    shard_assignments = assign_blocks_to_shards(
        sources.select("source_no", "blocks"), n_shards, settings.seed
    )
    samples = _explode_epochs(
        sizes.join(broadcast_if_small(sources), "source_no"), settings.block_words
    )
    # Force a sort-merge join: the blocks are exploded from a single row, so Spark would
    # underestimate their size and broadcast them.
    placements = materialize(
        samples.join(shard_assignments.hint("merge"), ["source_no", "block"])
    )
    return Mixture(docs, row_key, sizes, sources, placements)


def _row_key(docs: DataFrame, text_column: str, seed: int) -> Column:
    """Build a seeded hash shared only by identical rows. It also serves as a random sort key."""
    values = (
        xxhash64(column_named(name)) if name == text_column else column_named(name)
        for name in docs.columns
    )
    return unhex(md5(to_json(struct(lit(seed), *values))))


def _null_safe_key(source: Column) -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return struct(source.cast("string").alias("name"))


def _compute_source_quotas(
    word_counts: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute ``source_no``, ``source_size``, ``target``, ``quota`` and ``blocks`` per source."""
    totals = word_counts.groupBy("source").agg(
        F.sum("size").alias("source_size"), key_weight()
    )
    weights = weights.groupBy(_null_safe_key(col("source")).alias("source")).agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    weighted = totals.join(weights, "source", "left")
    weighted = weighted.withColumn("weight", greatest("weight", lit(0.0)))
    quota = F.round("target").cast("long")
    return materialize(
        with_targets(weighted, settings.budget_share, settings.max_repeats).withColumns(
            {
                "source_no": row_number().over(Window.orderBy("source")) - 1,
                "quota": quota,
                "blocks": ceil(quota / settings.block_words),
            }
        )
    )


def _with_word_offsets(sizes: DataFrame, n_buckets: int) -> DataFrame:
    """Add ``start`` (word offset within the source) and ``twin`` (index among duplicate rows)."""
    bucketed = sizes.withColumn("lane", pmod(xxhash64("key"), lit(n_buckets)))
    bucket_end = F.sum("words").over(Window.partitionBy("source_no").orderBy("lane"))
    bucket_offsets = (
        bucketed.groupBy("source_no", "lane")
        .agg(F.sum("size").alias("words"))
        .select("source_no", "lane", (bucket_end - col("words")).alias("lane_start"))
    )
    bucket_window = Window.partitionBy("source_no", "lane").orderBy("key")
    running_total = F.sum("size").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return bucketed.join(bucket_offsets, ["source_no", "lane"]).select(
        *sizes.columns,
        (col("lane_start") + running_total - col("size")).alias("start"),
        (row_number().over(bucket_window) - rank().over(bucket_window)).alias("twin"),
    )


def _explode_epochs(sizes: DataFrame, block_words: int) -> DataFrame:
    """Explode each document into one row per epoch in which it starts within its source's quota."""
    remaining_words = col("quota") - col("start")
    n_epochs = ceil(remaining_words / col("source_size"))
    start = col("start") + col("pass") * col("source_size")
    is_sampled = (col("size") > 0) & (remaining_words > 0)
    epochs = when(is_sampled, sequence(lit(0), n_epochs - 1))
    return sizes.withColumn("pass", explode(epochs)).select(
        "key",
        "twin",
        "doc_id",
        "source_no",
        "size",
        least("size", col("quota") - start).alias("words"),
        floor(start / block_words).alias("block"),
        xxhash64("key", "twin", "pass").alias("order"),
    )
