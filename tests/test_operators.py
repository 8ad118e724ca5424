import math
import random
import statistics
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    lit,
    nullif,
    pmod,
    repeat,
    spark_partition_id,
    substring_index,
    when,
    xxhash64,
)

from curbside.operators import graphs, joins, medians, similarity
from curbside.operators.clustering import k_means
from curbside.operators.joins import broadcast_if_small, key_weight, skew_aware_join
from curbside.operators.medians import count_and_median
from curbside.operators.merging import (
    GROUP_BUCKETS,
    arrival_totals,
    keep_first_arrivals,
    flag_single_arrival_groups,
    compute_arrival_stats,
    find_unwritten_rows,
)
from curbside.operators.ranking import latest_per_key, add_row_index, top_per_group
from curbside.operators.user_code import map_documents
from curbside.reports.queries import zone_travel_times
from curbside.workspace import materialize
from tests.support import assert_rows_equal, get_query_plan, collect_sorted_rows


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request):
    if request.param == "salted":
        request.getfixturevalue("nothing_is_small")


def test_keep_first_arrivals_matches_sequential_merge(spark, either_join):
    rng = random.Random(3)
    rows = [
        (rng.choice([0, rng.randrange(150)]), rng.randrange(-2, 4), i)
        for i in range(400)
    ]
    existing_keys = {1, 2, 3, 999}

    seen_keys, expected = set(existing_keys), []
    for arrival in range(-2, 4):
        inserted = [
            row for row in rows if row[1] == arrival and row[0] not in seen_keys
        ]
        expected += inserted
        seen_keys |= {key for key, _, _ in inserted}

    staged_df = spark.createDataFrame(rows, "key long, arrival int, no long")
    existing_df = spark.createDataFrame(
        [(key,) for key in [*existing_keys, *existing_keys]], "key long"
    )
    assert_rows_equal(
        keep_first_arrivals(staged_df, "key", "arrival", known=existing_df), expected
    )


def test_arrival_stats_return_totals_and_multi_arrival_or_hot_keys(
    spark, nothing_is_small
):
    rows = [("resent", 1, 5), ("resent", 2, -7), ("once", 2, None), ("once", None, 9)]
    df = spark.createDataFrame(
        rows + [("hot", -1, 2)] * 3, "key string, arrival long, no long"
    )
    totals_df, key_stats_df = compute_arrival_stats(
        df, "key", "arrival", {"total": col("no")}
    )
    assert_rows_equal(totals_df, [(-1, 6, 3), (1, 5, 1), (2, -7, 2)])
    assert_rows_equal(key_stats_df, [("resent", 1, 2), ("hot", -1, 3)])


def test_arrival_totals_flag_first_arrival_per_key(spark):
    df = spark.createDataFrame(
        [("a", 2), ("a", 1), ("a", 1), ("b", 2)], "key string, arrival int"
    )
    totals_df = arrival_totals(df, ["key"], "arrival", [], F.count("*"))
    assert_rows_equal(
        totals_df, [("a", 1, 2, True), ("a", 2, 1, False), ("b", 2, 1, True)]
    )


@pytest.mark.parametrize("hot", [-1, None])
def test_flag_single_arrival_groups_avoids_partition_skew(spark, set_option, hot):
    set_option("spark.sql.adaptive.enabled", "false")
    set_option("spark.sql.shuffle.partitions", "16")
    group_key = when(col("id") % 2 == 0, hot).otherwise(col("id"))
    df = spark.range(20_000).withColumns({"group": group_key, "arrival": col("id") % 3})
    flagged_df = flag_single_arrival_groups(df, ["group"], "arrival", "id")
    partition_counts_df = flagged_df.groupBy(spark_partition_id()).agg(
        F.count("*"), count_if("unrivalled")
    )
    _, partition_sizes, flagged_counts = zip(
        *partition_counts_df.collect(), strict=True
    )
    bucket_counts_df = df.groupBy(pmod(xxhash64("group"), lit(GROUP_BUCKETS))).count()
    max_bucket_size = bucket_counts_df.agg(F.max("count")).first()[0]
    assert (sum(partition_sizes), sum(flagged_counts)) == (
        20_000,
        20_000 - max_bucket_size,
    )
    assert max(partition_sizes) < 20_000 / 12


def test_find_unwritten_rows_only_considers_partially_written_groups(
    spark, either_join
):
    schema = "key string, value int"
    rows = [
        ("cut", 1),
        ("cut", 1),
        ("cut", None),
        ("cut", None),
        ("whole", 1),
        ("absent", 1),
    ]
    existing_df = spark.createDataFrame([("cut", None), ("whole", 1)], schema)
    missing_df = find_unwritten_rows(
        spark.createDataFrame(rows, schema), existing_df, ["key"]
    )
    assert_rows_equal(missing_df, [("cut", 1), ("cut", 1), ("cut", None)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, nothing_is_small, monkeypatch, how):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 2)
    df = spark.range(0, 200, 1, 5).select(
        "id", nullif(col("id") % 9, lit(8)).alias("key")
    )
    lookup_df = materialize(
        df.filter("key < 6").groupBy("key").agg(F.max("id").alias("top"), key_weight())
    )
    expected_df = df.join(lookup_df.drop(joins.WEIGHT), "key", how)
    assert_rows_equal(
        skew_aware_join(df, lookup_df, ["key"], how), collect_sorted_rows(expected_df)
    )


def test_hot_key_is_spread_across_partitions(
    spark, nothing_is_small, monkeypatch, set_option
):
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 100)
    set_option("spark.sql.adaptive.enabled", "false")
    set_option("spark.sql.shuffle.partitions", "16")
    key = when(col("id") % 2 == 0, -1).otherwise(col("id"))
    df = spark.range(0, 20_000, 1, 32).select(key.alias("key"), lit(0).alias("arrival"))
    partition_counts_df = (
        keep_first_arrivals(df, "key", "arrival").groupBy(spark_partition_id()).count()
    )
    total_rows, max_partition_size = partition_counts_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == 20_000
    assert max_partition_size < total_rows / 6


def test_broadcast_if_small_respects_row_limit(spark, monkeypatch, set_option):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    assert "Broadcast" in get_query_plan(
        spark.range(99).join(broadcast_if_small(spark.range(10)), "id")
    )
    assert "Broadcast" not in get_query_plan(
        spark.range(99).join(broadcast_if_small(spark.range(11)), "id")
    )


def test_broadcast_if_small_respects_byte_limit(spark, monkeypatch, set_option):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    wide_df = spark.range(2).withColumn("path", repeat(lit("x"), 500))
    assert "Broadcast" not in get_query_plan(
        spark.range(99).join(broadcast_if_small(wide_df), "id")
    )


@pytest.mark.parametrize("count", [0, 1, 3, 1000])
def test_row_index_is_consecutive_across_partitions(spark, set_option, count):
    set_option("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(count).select((col("id") * 7919 % 1009).alias("value"))
    expected = enumerate(sorted((i * 7919 % 1009 for i in range(count)), reverse=True))
    assert_rows_equal(add_row_index(df, [desc("value")], "place"), expected)


def test_top_per_group_limits_rows_before_shuffle(spark):
    df = spark.range(10).withColumn("group", col("id") % 2)
    top_df = top_per_group(df, ["group"], [desc("id")], 2, "rank")
    assert "row_number(), 2, Partial" in get_query_plan(top_df)
    assert_rows_equal(top_df, [(9, 1, 1), (7, 1, 2), (8, 0, 1), (6, 0, 2)])


def test_latest_per_key_does_not_fill_nulls_from_older_rows(spark):
    rows = [("a", 1, 9, "old"), ("a", 2, 1, "tied"), ("a", 2, 2, None)]
    versions_df = spark.createDataFrame(
        rows, "key string, time int, no int, value string"
    )
    assert_rows_equal(
        latest_per_key(versions_df, ["key"], ["time", "no"]), [("a", 2, 2, None)]
    )


@pytest.mark.parametrize("band_width", [3, 1000])
def test_medians_match_standard_library(spark, monkeypatch, band_width):
    monkeypatch.setattr(medians, "BAND_WIDTH", band_width)
    rng = random.Random(4)
    groups = {
        size: [rng.choice([None, *range(8)]) for _ in range(size)]
        for size in range(1, 30)
    }
    groups[0] = [None, None]
    rows = [(key, value) for key, values in groups.items() for value in values]

    def median(values):
        non_null_values = [value for value in values if value is not None]
        return float(statistics.median(non_null_values)) if non_null_values else None

    actual_df = count_and_median(
        spark.createDataFrame(rows, "no int, value long"), ["no"], "value"
    )
    assert_rows_equal(
        actual_df,
        [(key, len(values), median(values)) for key, values in groups.items()],
    )


def test_k_means_converges_to_cluster_means_over_all_rows(spark):
    points_df = spark.range(0, 4000, 1, 3).select(
        array(col("id") % 2 * 100.0, col("id") / 4000).alias("point")
    )
    centroids = sorted(k_means(points_df, "point", 2).tolist())
    assert np.allclose(centroids, [[0, 1999 / 4000], [100, 2000 / 4000]])


def test_k_means_returns_at_most_one_centroid_per_distinct_point(spark):
    points_df = spark.range(50).select(array(col("id") % 2 * 1.0).alias("point"))
    assert sorted(k_means(points_df, "point", 16).tolist()) == [[0], [1]]


class TestGraphs:
    NODES = [10, 20, 30, 40, 50]
    EDGES = [
        (10, 20, 1.0),
        (20, 30, 2.5),
        (10, 30, 9.0),
        (30, 10, 1.0),
        (30, 30, 4.0),
        (30, 40, 1.0),
    ]

    @pytest.fixture(params=["matrix", "joins"])
    def graph(self, request, spark, monkeypatch):
        if request.param == "joins":
            monkeypatch.setattr(graphs, "MAX_MATRIX_NODES", 2)
        nodes_df = spark.createDataFrame([(node,) for node in self.NODES], "id long")
        edges_df = spark.createDataFrame(
            self.EDGES, "source long, target long, weight double"
        )
        return materialize(nodes_df), materialize(edges_df)

    def test_page_rank_converges_to_fixed_point(self, graph):
        damping = 0.85
        ranks = dict(graphs.page_rank(*graph, damping, tolerance=1e-7).collect())
        out_weights = Counter()
        for source, _, weight in self.EDGES:
            out_weights[source] += weight
        dangling_mass = sum(
            rank for node, rank in ranks.items() if not out_weights[node]
        )
        for node in self.NODES:
            inflow = sum(
                ranks[s] * weight / out_weights[s]
                for s, t, weight in self.EDGES
                if t == node
            )
            expected = (1 - damping + damping * dangling_mass) / len(
                self.NODES
            ) + damping * inflow
            assert ranks[node] == pytest.approx(expected, abs=1e-7)
        assert sum(ranks.values()) == pytest.approx(1)

    def test_shortest_paths_match_floyd_warshall(self, graph):
        costs = defaultdict(
            lambda: math.inf, {(s, t): weight for s, t, weight in self.EDGES}
        )
        for via in self.NODES:
            for s in self.NODES:
                for t in self.NODES:
                    costs[s, t] = min(costs[s, t], costs[s, via] + costs[via, t])
        expected = [
            (s, t, cost) for (s, t), cost in costs.items() if s != t and cost < math.inf
        ]
        assert_rows_equal(graphs.shortest_paths(*graph), expected)

    def test_travel_times_match_for_matrix_and_join_strategies(
        self, spark, large_data, monkeypatch
    ):
        matrix_rows = collect_sorted_rows(zone_travel_times(spark, large_data))
        monkeypatch.setattr(graphs, "MAX_MATRIX_NODES", 2)
        assert_rows_equal(zone_travel_times(spark, large_data), matrix_rows)


def test_top_k_search_peak_memory_does_not_scale_with_batch_size():
    def make_vector_table(id_col, count):
        rows = [{str((i * 7 + j) % 500): 1.0 for j in range(20)} for i in range(count)]
        embedding = pa.array(rows, pa.map_(pa.string(), pa.float32()))
        return pa.table(
            {id_col: range(count), "cell_no": [0] * count, "embedding": embedding}
        )

    def measure_peak_bytes(count):
        schema = pa.schema(
            {"asked": "int64", "item": "int64", "score": "f8", "_level": "f8"}
        )
        search = similarity._TopKSearch(3, "asked", ("item",), schema)
        queries = make_vector_table("asked", 80)
        items = make_vector_table("item", count)[::-1]
        tracemalloc.start()
        try:
            hits = pa.Table.from_batches(search.candidates(queries, items.to_batches()))
            _, peak = tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
        sort_keys = [
            ("asked", "ascending"),
            ("_level", "descending"),
            ("item", "ascending"),
        ]
        assert hits.sort_by(sort_keys)["item"][:3].to_pylist() == [0, 500, 1000]
        return peak

    assert measure_peak_bytes(10_000) < 1.5 * measure_peak_bytes(1_100)


class TestNearest:
    @pytest.fixture(params=["broadcast", "blocks"], autouse=True)
    def either_route(self, request, monkeypatch, set_option):
        set_option("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
        monkeypatch.setattr(similarity, "_TILE_QUESTIONS", 5)
        monkeypatch.setattr(similarity, "_TILE_ENTRIES", 40)
        if request.param == "blocks":
            monkeypatch.setattr(similarity, "MAX_BLOCK_ENTRIES", 20)

    @staticmethod
    def brute_force(queries, items, k, is_candidate=lambda query_id, item_id: True):
        hits = []
        for query_id, query in enumerate(queries):
            scored = [
                (
                    item_id,
                    float(query @ item / np.linalg.norm(query) / np.linalg.norm(item)),
                )
                for item_id, item in enumerate(items)
                if query.any() and item.any() and is_candidate(query_id, item_id)
            ]
            scored.sort(key=lambda hit: (-round(hit[1], 9), hit[0]))
            hits += [(query_id, *hit, rank) for rank, hit in enumerate(scored[:k], 1)]
        return hits

    @pytest.mark.parametrize("sparse", [False, True])
    def test_search_matches_brute_force_with_many_ties(self, spark, sparse):
        rng = np.random.default_rng(5)
        queries = rng.integers(-1, 2, (25, 3))
        items = rng.integers(-1, 3, (150, 3))

        def make_vector_df(vectors, id_col):
            if sparse:
                rows = [
                    {str(i): float(x) for i, x in enumerate(v) if x} for v in vectors
                ]
            else:
                rows = vectors.astype(float).tolist()
            embedding_type = "map<string,float>" if sparse else "array<float>"
            return spark.createDataFrame(
                enumerate(rows), f"{id_col} long, embedding {embedding_type}"
            )

        actual_df = similarity.find_nearest_neighbours(
            make_vector_df(queries, "asked"),
            make_vector_df(items, "item"),
            4,
            "asked",
            ["item"],
        )
        assert_rows_equal(actual_df, self.brute_force(queries, items, 4))

    def test_query_only_matches_items_in_probed_cells(self, spark):
        rng = np.random.default_rng(6)
        queries = rng.integers(1, 9, (6, 3))
        items = rng.integers(1, 9, (7, 3))
        schema = "{} long, cell_no int, embedding array<double>"
        query_rows = [
            (query_id, cell, v.astype(float).tolist())
            for query_id, v in enumerate(queries)
            for cell in (query_id, query_id + 1)
        ]
        item_rows = [
            (item_id, item_id % 4, v.astype(float).tolist())
            for item_id, v in enumerate(items)
        ]
        actual_df = similarity.find_nearest_neighbours(
            spark.createDataFrame(query_rows, schema.format("asked")),
            spark.createDataFrame(item_rows, schema.format("item")),
            3,
            "asked",
            ["item"],
        )
        assert_rows_equal(
            actual_df,
            self.brute_force(queries, items, 3, lambda q, i: i % 4 in (q, q + 1)),
        )


def test_map_documents_isolates_errors_per_document(spark):
    def parse_and_scale(body, by):
        return [float(token) * by for token in body.split()]

    documents_df = spark.createDataFrame(
        enumerate(["1 2", "x", None, "", "nan"]), "no int, body string"
    )
    results_df = map_documents(documents_df, parse_and_scale, by=2)
    assert_rows_equal(
        results_df.withColumn("error", substring_index("error", "(", 1)),
        [
            (0, False, 2, "[2.0, 4.0]", None),
            (1, True, None, None, "ValueError"),
            (2, True, None, None, "AttributeError"),
            (3, False, 0, "[]", None),
            (4, True, None, None, "ValueError"),
        ],
    )
