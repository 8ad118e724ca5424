import math
from collections import Counter
from fractions import Fraction
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, var_pop

from curbside.llm import queries
from curbside.llm.mixing.mixture import MixSettings, mix_sources
from curbside.llm.mixing.splitting import (
    assign_blocks_to_shards,
    sample_hypergeometric,
    compute_shard_quotas,
)
from curbside.llm.mixing.targets import assign_cyclic_weights
from tests.llm.corpora import documents, generate_text, stored_rows, split_words
from tests.support import collect_sorted_rows

SMALL_BLOCKS = MixSettings(block_words=16, shard_blocks=100, min_shards=3)
ROWS = [
    *((n, generate_text(1 + n % 40, n), "Big" if n % 3 else "b") for n in range(200)),
    (200, generate_text(3000, 0), "b"),
    (201, generate_text(30, 1), "small"),
    (202, generate_text(250, 2), "é"),
    (203, None, "wordless"),
    (204, " \n", "b"),
    *[(205, generate_text(9, 3), None)] * 3,
    (None, generate_text(400, 4), None),
]


def compute_expected_targets(rows):
    """Allocate words by weight, capping each source at 3x its size and reallocating the excess."""
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle((5, 2, 1))))
    targets = {}
    while True:
        scale = Fraction(sizes.total() - sum(targets.values()), sum(weights.values()))
        capped = [
            source
            for source, weight in weights.items()
            if scale * weight > 3 * sizes[source]
        ]
        if not capped:
            return sizes, targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_targets(report, rows):
    sizes, targets = compute_expected_targets(rows)
    docs_by_id = {doc_id: (text, source) for doc_id, text, source in rows}
    sampled_words = Counter()
    assert Counter(row[0] for row in report) == Counter(row[0] for row in rows)
    for doc_id, size, source_size, target, word_count in report:
        text, source = docs_by_id[doc_id]
        assert (size, source_size) == (len(split_words(text)), sizes[source])
        assert target == pytest.approx(targets[source])
        epochs = targets[source] / max(source_size, 1)
        assert (
            math.floor(epochs) * size
            <= word_count
            <= math.ceil(epochs) * size
            <= 3 * size
        )
        sampled_words[source] += word_count
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def build_mixture(docs):
    return mix_sources(docs, assign_cyclic_weights(docs, (5, 2, 1)), SMALL_BLOCKS)


def make_quota_df(spark, block_counts):
    return spark.createDataFrame(
        list(enumerate(block_counts)), "source_no int, blocks long"
    )


def test_word_targets_are_met_regardless_of_partitioning(spark):
    first, second = (
        build_mixture(documents(spark, ROWS, partitions)) for partitions in (1, 5)
    )
    assert_meets_targets(collect_sorted_rows(first.report()), ROWS)
    assert collect_sorted_rows(first.placements) == collect_sorted_rows(
        second.placements
    )


def test_mixture_repeats_whole_rows_in_shuffled_order(spark, nothing_is_small):
    conflicting_columns = {
        name: lit("own") for name in ("size", "key", "shard", "_order0")
    }
    docs = documents(spark, ROWS).withColumns(conflicting_columns)
    mixture = build_mixture(docs)
    mixed_rows = mixture.documents().collect()

    expected_counts = Counter()
    for doc_id, size, _, _, sampled_words in collect_sorted_rows(mixture.report()):
        expected_counts[doc_id] += (2 * sampled_words + size) // max(2 * size, 1)
    assert Counter(row.doc_id for row in mixed_rows) == +expected_counts
    assert set(mixed_rows) <= set(docs.collect())
    assert len({row.source for row in mixed_rows[:40]}) > 1


def test_mixture_skips_unweighted_sources_and_handles_empty_input(spark):
    docs = documents(spark, [(1, "a b", "x"), (2, "c d e f g h", "y")])
    weights = spark.createDataFrame(
        [("x", 1), ("absent", 9)], "source string, weight int"
    )
    assert collect_sorted_rows(mix_sources(docs, weights).report()) == [
        (1, 2, 2, 6.0, 6),
        (2, 6, 6, 0.0, 0),
    ]
    assert build_mixture(documents(spark, [])).documents().isEmpty()


def test_each_block_is_assigned_once_and_shards_are_balanced(spark):
    blocks = [700, 0, 1, 299]
    assigned = collect_sorted_rows(
        assign_blocks_to_shards(make_quota_df(spark, blocks), 77, seed=0)
    )
    assert [row[:2] for row in assigned] == [
        (i, b) for i, n in enumerate(blocks) for b in range(n)
    ]
    assert Counter(Counter(row[2] for row in assigned).values()) == {13: 76, 12: 1}


def test_shard_quota_variance_matches_global_shuffle(spark):
    quotas = compute_shard_quotas(
        make_quota_df(spark, [60_000, 30_000, 10_000]), 1000, seed=0
    )
    variances = collect_sorted_rows(quotas.groupBy("source_no").agg(var_pop("quota")))
    assert [variance for _, variance in variances] == pytest.approx(
        [24, 21, 9], rel=0.15
    )


def test_samples_follow_hypergeometric_distribution(spark):
    population, successes, draws = (lit(n).cast("long") for n in (20, 14, 9))
    samples = spark.range(40_000).select(
        sample_hypergeometric(population, successes, draws, col("id"))
    )
    frequencies = np.bincount(samples.toArrow().column(0), minlength=10) / 40_000
    expected_pmf = [
        math.comb(14, k) * math.comb(6, 9 - k) / math.comb(20, 9) for k in range(10)
    ]
    assert frequencies == pytest.approx(expected_pmf, abs=0.008)


def test_query_meets_targets(spark, medium_data):
    rows = stored_rows(medium_data, "documents", "doc_id", "text", "source")
    assert_meets_targets(
        collect_sorted_rows(queries.source_mixture(spark, medium_data)), rows
    )
