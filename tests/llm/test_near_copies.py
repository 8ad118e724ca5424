from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql.functions import lit

from curbside.llm import queries
from curbside.llm.dedup import near
from curbside.llm.dedup.components import connected_components
from curbside.llm.dedup.minhash import MinHash
from curbside.llm.dedup.near import drop_near_duplicates, find_near_copies
from curbside.llm.dedup.tiles import CHILD_BLOCKS, connect_within_groups
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    generate_text,
    stored_rows,
    split_words,
)
from tests.support import assert_rows_equal, collect_sorted_rows


def get_shingles(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def find_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def brute_force(rows, width):
    shingles = {doc_id: get_shingles(text, width) for doc_id, text in rows}

    def is_similar(left_id, right_id):
        sizes = sorted((len(shingles[left_id]), len(shingles[right_id])))
        if not sizes[0] or 5 * sizes[0] < 4 * sizes[1]:
            return False
        return 9 * len(shingles[left_id] & shingles[right_id]) >= 4 * sum(sizes)

    roots = find_connected_components(
        shingles, [pair for pair in combinations(shingles, 2) if is_similar(*pair)]
    )
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def test_query_matches_brute_force(spark, medium_data):
    expected = brute_force(stored_rows(medium_data, "documents", "doc_id", "text"), 4)
    assert_rows_equal(queries.near_copies(spark, medium_data), expected)


def test_multi_block_groups_preserve_connectivity(
    spark, monkeypatch, set_option, nothing_is_small
):
    monkeypatch.setattr(near, "SIGNATURES_PER_BLOCK", 8)
    monkeypatch.setattr(near, "TEXTS_PER_BLOCK", 4)
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    base_text = generate_text(150, 1)
    chain_words = generate_text(400, 2).split()
    long_text = generate_text(60_000, 3)
    threshold_words = [f"w{n}" for n in range(104)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        *(mutate_text(base_text, 1 + n % 5, n) for n in range(90)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)),
        *(" ".join(threshold_words[:size]) for size in (104, 84)),
        " ".join(threshold_words[21:]),
        long_text,
        mutate_text(long_text, 500, 4),
    ]
    rows = list(zip(Random(0).sample(range(-500, 500), len(texts)), texts, strict=True))
    assert_rows_equal(find_near_copies(documents(spark, rows)), brute_force(rows, 5))


def test_dedup_keeps_null_ids_and_treats_repeated_id_as_one_document(spark):
    text = generate_text(200, 1)
    other = generate_text(200, 2)
    rows = [
        (1, text),
        (1, text),
        (2, mutate_text(text, 1, 0)),
        (2, other),
        (3, other),
        (None, text),
    ]
    conflicting_columns = {name: lit("own") for name in ("kept", "node", "_loser0")}
    docs = documents(spark, rows).withColumns(conflicting_columns)
    deduped_df = drop_near_duplicates(docs)

    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df.select("doc_id", "_loser0")) == [
        (None, "own"),
        (1, "own"),
        (1, "own"),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input_has_no_near_duplicates(spark, rows):
    assert_rows_equal(find_near_copies(documents(spark, rows)), brute_force(rows, 5))


def test_large_group_has_linear_comparisons_and_bounded_row_replication(spark):
    comparisons = spark.sparkContext.accumulator(0)
    replica_counts = spark.sparkContext.accumulator(
        Counter(), AddingAccumulatorParam(Counter())
    )

    class MatchAllComparator:
        def __init__(self, rows):
            replica_counts.add(Counter(rows["node"].to_pylist()))

        def screen(self, rows, others):
            comparisons.add(len(rows))
            return np.ones(len(rows), bool)

        def confirm(self, row, other):
            return True

    members = spark.range(20_000).selectExpr("0L AS group", "id AS node", "8 AS bytes")
    components = connect_within_groups(
        members, members.select("node"), MatchAllComparator, block_rows=64
    )
    assert collect_sorted_rows(components.groupBy("parent").count()) == [(0, 19_999)]
    assert comparisons.value < 3 * 20_000
    assert max(replica_counts.value.values()) == CHILD_BLOCKS + 1


def test_connected_components_on_long_chains_and_random_edges(spark):
    rng = Random(1)
    edges = [*pairwise(rng.sample(range(150), 150)), (7, 7)]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(150)]
    expected = [
        pair
        for pair in find_connected_components(range(400), edges).items()
        if pair[0] != pair[1]
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "node long, parent long")
    )
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize("bits", [1, 2, 8])
@pytest.mark.parametrize("shared, similarity", [(0, 0.0), (60, 0.5), (80, 0.8)])
def test_minhash_is_unbiased_and_finds_pairs_at_threshold(bits, shared, similarity):
    minhash = MinHash(shingle_words=1, bits=bits)

    def compute_minima(start):
        texts = [
            " ".join(f"{pair}-{n}" for n in range(start, start + 90))
            for pair in range(500)
        ]
        return minhash.minima(minhash.shingle_sets(pa.array(texts)))

    left = compute_minima(0)
    right = compute_minima(90 - shared)
    estimates = minhash.estimate(minhash.signatures(left), minhash.signatures(right))
    assert minhash.signatures(left)[0].nbytes == 256 * bits // 8
    assert estimates.mean() == pytest.approx(similarity, abs=0.01)
    if similarity >= 0.8:
        assert estimates.min() > minhash.lowest_estimate
        assert (minhash.band_keys(left) == minhash.band_keys(right)).any(axis=1).all()
