"""Assign blocks from multiple sources to shards, as a global random shuffle would.

Each node of the splitting tree is a range of shards with an exact block count per source. A
multivariate hypergeometric sample of those blocks goes to the left child and the remainder to the
right child. Only counts propagate through the tree; blocks are enumerated at the leaves.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    array_sort,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    try_element_at,
    xxhash64,
    zeroifnull,
    zip_with,
)

from curbside.session import shuffle_partitions

# Repartition the nodes after this many tree levels.
LEVELS_PER_STAGE = 6
# By Hoeffding's inequality, the successes in n draws deviate from their mean by
# TAIL_WIDTH * sqrt(n) with probability below 1e-21.
TAIL_WIDTH = 5
# 2**61 - 1: a prime larger than any block count, so modular multiplication permutes the blocks.
STRIDE = 2_305_843_009_213_693_951


def assign_blocks_to_shards(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Assign a ``shard`` to every zero-indexed ``block`` of every ``source_no``.

    ``quotas`` has a ``blocks`` count per ``source_no``; source numbers must be contiguous from 0.
    Shard sizes differ by at most one block. Each shard gets a disjoint range of each source's
    permuted blocks.
    """
    shard_quotas = compute_shard_quotas(quotas, n_shards, seed).join(
        quotas, "source_no"
    )
    ranks = sequence(col("first"), col("first") + col("quota") - 1)
    shifted = col("rank").cast("decimal(18,0)") * STRIDE + xxhash64(
        lit(seed), "source_no"
    )
    block = pmod(shifted, col("blocks")).cast("long").alias("block")
    return shard_quotas.withColumn("rank", explode(ranks)).select(
        "source_no", block, "shard"
    )


def compute_shard_quotas(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Compute the block ``quota`` per ``shard`` and ``source_no``, omitting zero quotas.

    ``first`` is the start offset: the sum of that source's quotas in all preceding shards.
    """
    counts_by_source = array_sort(collect_list(struct("source_no", "blocks")))["blocks"]
    nodes = quotas.agg(counts_by_source.alias("counts")).select(
        lit(0).alias("shard"),
        lit(n_shards).alias("shards"),
        "counts",
        array_repeat(lit(0).cast("long"), size("counts")).alias("firsts"),
    )
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = _split_nodes(nodes, seed)
        if level % LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition("shard")
    # The rows are tiny but explode into many blocks, so set the partition count explicitly.
    n_partitions = min(n_shards, shuffle_partitions(quotas.sparkSession))
    return (
        nodes.repartition(n_partitions, "shard")
        .select("shard", "firsts", posexplode("counts").alias("source_no", "quota"))
        .filter(col("quota") > 0)
        .select(
            "shard",
            "source_no",
            "quota",
            col("firsts")[col("source_no")].alias("first"),
        )
    )


def sample_hypergeometric(
    total: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of ``successes`` items appear in ``draws`` draws from ``total`` items.

    Deterministic for a given ``seed``. Uses the Gumbel-max trick: a single pass over the outcomes
    adds Gumbel noise to each log probability and takes the argmax. This samples exactly, without
    computing factorials or a normalizing constant.
    """
    mean = floor(draws.cast("double") * successes / greatest(total, lit(1)))
    max_deviation = ceil(TAIL_WIDTH * sqrt(least(draws, successes))) + 1
    lower_bound = greatest(mean - max_deviation, draws + successes - total, lit(0))
    upper_bound = least(mean + max_deviation, draws, successes)

    def update_argmax(state: Column, outcome: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, outcome), 12) + 0.5) / 2**52
        score = state["log_chance"] - log(-log(uniform))
        pmf_ratio = (successes - outcome) / (outcome + 1) * (draws - outcome)
        pmf_ratio /= total - successes - draws + outcome + 1
        best = greatest(state["best"], _named_struct(score=score, outcome=outcome))
        return _named_struct(log_chance=state["log_chance"] + log(pmf_ratio), best=best)

    initial_state = _named_struct(
        log_chance=lit(0.0),
        best=_named_struct(score=lit(-math.inf), outcome=lower_bound),
    )
    return aggregate(sequence(lower_bound, upper_bound), initial_state, update_argmax)[
        "best"
    ]["outcome"]


def _sample_multivariate_hypergeometric(
    counts: Column, total: Column, draws: Column, seed: Column
) -> Column:
    """Sample a multivariate hypergeometric with one conditional univariate sample per source."""

    def sample_source(state: Column, count: Column) -> Column:
        source_seed = xxhash64(seed, size(state["taken"]))
        # The remaining draws in the state lag by one source, so each sample is evaluated only once.
        remaining_draws = state["draws"] - zeroifnull(
            try_element_at(state["taken"], lit(-1))
        )
        sample = sample_hypergeometric(
            state["total"], count, remaining_draws, source_seed
        )
        samples = concat(state["taken"], array(sample))
        return _named_struct(
            taken=samples, total=state["total"] - count, draws=remaining_draws
        )

    initial_state = _named_struct(
        taken=array().cast("array<long>"), total=total, draws=draws
    )
    return aggregate(counts, initial_state, sample_source)["taken"]


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """Split each node into its two children. Single-shard nodes pass through unchanged."""
    shard, n_shards, counts, offsets = map(col, ("shard", "shards", "counts", "firsts"))
    left_shards = (n_shards / 2).cast("int")
    left_counts = col("left")
    total = col("total")
    draws = floor(total / n_shards) * left_shards + least(total % n_shards, left_shards)
    right_counts = zip_with(
        counts, left_counts, lambda count, left_count: count - left_count
    )
    right_offsets = zip_with(
        offsets, left_counts, lambda offset, left_count: offset + left_count
    )
    children = array(
        _named_struct(
            shard=shard, shards=left_shards, counts=left_counts, firsts=offsets
        ),
        _named_struct(
            shard=shard + left_shards,
            shards=n_shards - left_shards,
            counts=right_counts,
            firsts=right_offsets,
        ),
    )
    return (
        nodes.withColumn(
            "total", aggregate(counts, lit(0).cast("long"), lambda acc, x: acc + x)
        )
        .withColumn(
            "left",
            _sample_multivariate_hypergeometric(
                counts, total, draws, xxhash64(lit(seed), shard, n_shards)
            ),
        )
        .select(inline(children))
        .filter(n_shards > 0)
    )


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
