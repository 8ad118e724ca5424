"""Retrieval tests. All documents, questions and chat turns are synthetic."""

import json
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from curbside.retrieval import queries, sql
from curbside.retrieval.answering import answer_from_documents, answer_without_context
from curbside.retrieval.comparison import compare_answers
from curbside.retrieval.index import rebuild_index
from curbside.retrieval.models import NO_ANSWER, EmbeddingModel, quote_context
from tests.awkward_rows import PROMPTS
from tests.builders import at, make_dataframe, write_datasets
from tests.support import assert_matches_sql, assert_rows_equal, duck, get_query_plan

parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["medium_data", "awkward_data"], indirect=True
)


def notes(spark, *bodies):
    rows = [(i, f"doc:{body}", at("2025-01-01"), body) for i, body in enumerate(bodies)]
    return make_dataframe(spark, "release_notes", rows)


def read_unit_vectors(data_dir, table, id_col):
    rows = duck(data_dir).sql(
        f"SELECT {id_col}, embedding FROM {table} WHERE len(embedding) = 32"
    )
    vectors = {
        row_id: np.array(values, dtype=float) for row_id, values in rows.fetchall()
    }
    valid_vectors = {
        row_id: vector
        for row_id, vector in vectors.items()
        if np.isfinite(vector).all() and vector.any()
    }
    return {
        row_id: vector / np.linalg.norm(vector)
        for row_id, vector in valid_vectors.items()
    }


@parametrize_datasets
def test_index_contains_all_current_passages_with_distinct_embeddings(spark, data_dir):
    index_df = queries.rebuild_embedding_index(spark, data_dir)
    assert_matches_sql(index_df.drop("embedding"), sql.CURRENT_PASSAGES, data_dir)

    pairs = {(row.passage, tuple(row.embedding)) for row in index_df.collect()}
    vectors = dict(pairs)
    assert len(vectors) == len(pairs) == len(set(vectors.values()))
    assert np.isfinite(np.array(list(vectors.values()))).all()


def test_downloaded_documents_are_fully_indexed_by_uri(spark, medium_data):
    payloads_sql = (
        "SELECT uri, payload FROM remote_files WHERE uri LIKE '%.md' ORDER BY object_id"
    )
    latest_payloads = dict(duck(medium_data).sql(payloads_sql).fetchall())
    words_by_uri = defaultdict(list)
    for row in (
        queries.index_downloaded_documents(spark, medium_data)
        .sort("passage_no")
        .collect()
    ):
        words_by_uri[row.uri] += row.passage.encode().split()
    assert words_by_uri == {
        uri: payload.split() for uri, payload in latest_payloads.items() if payload
    }


def test_rebuild_index_drops_existing_index_unless_drop_is_false(spark, namespace):
    table = f"{namespace}.index"
    model = EmbeddingModel(lambda texts: np.ones((len(texts), 2)))
    rebuild_index(notes(spark, "first"), table, model)
    rebuild_index(notes(spark, "second"), table, model)
    index_df = rebuild_index(notes(spark, "third"), table, model, drop=False)
    assert_rows_equal(
        index_df.select("passage", "embedding"), [("second", [1, 1]), ("third", [1, 1])]
    )


@parametrize_datasets
def test_answers_use_passages_with_most_similar_token_counts(spark, data_dir):
    answers_df = queries.answer_with_retrieval(spark, data_dir)
    assert_matches_sql(answers_df.drop("answer"), sql.RETRIEVED_CONTEXTS, data_dir)
    non_blank_prompts_sql = r"SELECT prompt_id FROM chat_prompts WHERE regexp_matches(prompt, '[^ \t\n\r\f\v]')"
    assert_matches_sql(
        answers_df.dropna(subset="answer").select("prompt_id"),
        non_blank_prompts_sql,
        data_dir,
    )


def test_chat_model_receives_system_message_passages_and_question(spark, namespace):
    letter_count_model = EmbeddingModel(
        lambda texts: [[t.count("a"), t.count("b")] for t in texts], batch_size=2
    )
    prompts_df = make_dataframe(spark, "chat_prompts", [(1, "Be brief.", "a?", None)])
    documents_df = notes(spark, "ab", "b", "aa")
    table = f"{namespace}.index"

    (answer,) = answer_from_documents(
        documents_df, prompts_df, table, letter_count_model, json.dumps
    ).collect()

    assert (answer.passages_used, answer.best_score) == (2, 1.0)
    assert json.loads(answer.answer) == [
        {"role": "system", "content": "Be brief."},
        {"role": "user", "content": "aa\n\nab\n\na?"},
    ]


def test_answer_without_context_sends_only_the_question(spark):
    def build_expected_row(prompt_id, prompt):
        if prompt_id in (5, 6):
            return (prompt_id, "skipped", None, None)
        return (
            prompt_id,
            "answered",
            prompt,
            json.dumps([{"role": "user", "content": prompt}]),
        )

    answers_df = answer_without_context(
        make_dataframe(spark, "chat_prompts", PROMPTS), json.dumps
    )
    assert_rows_equal(
        answers_df,
        [build_expected_row(prompt_id, prompt) for prompt_id, _, prompt, _ in PROMPTS],
    )


def test_quote_context_quotes_only_relevant_sentences():
    context = "Fares rose. Tolls fell.\n\nDid tolls change?"
    assert quote_context([{"role": "user", "content": context}]) == "Tolls fell."
    assert (
        quote_context([{"role": "user", "content": "Fares rose.\n\nAny tolls?"}])
        == NO_ANSWER
    )
    assert "tolls" in quote_context([{"role": "user", "content": "Did tolls change?"}])


def test_compare_answers_prefers_higher_specificity_when_both_are_grounded(spark):
    index_df = spark.createDataFrame(
        [("it is new",)] * 2 + [("it is new tram",)], ["passage"]
    )
    prompts_df = spark.createDataFrame([(1, "What changed?")], ["prompt_id", "prompt"])
    vague_df, specific_df = (
        spark.createDataFrame([(1, answer)], ["prompt_id", "answer"])
        for answer in ("it is new", "it is new tram")
    )
    comparison_df = compare_answers(prompts_df, vague_df, specific_df, index_df).select(
        "specificity_with_context", "specificity_without_context", "better_answer"
    )
    common_token_weight = np.log(4 / 3) / np.log(4)
    assert_rows_equal(
        comparison_df,
        [
            (
                round(common_token_weight, 6),
                round((3 * common_token_weight + 1) / 4, 6),
                "without_context",
            )
        ],
    )


def test_feature_recall_uses_latest_document_version(spark, tmp_path):
    release_body = (
        "# Nine.\r\n## Night trams\r\nrun hourly. ## No heading.\n## Lower fares\n## \n"
    )
    documents = [
        (1, "doc:9", at("2025-01-01"), "## Old"),
        (2, "doc:9", at("2025-01-02"), release_body),
    ]
    questions = [
        (1, None, "Any hourly?", "doc:9"),
        (2, None, " ", "doc:9"),
        (3, "", "x", None),
    ]
    data_dir = write_datasets(
        tmp_path, release_notes=documents, release_questions=questions
    )
    expected = [
        (1, "doc:9", 2, 2, 1, 0),
        (2, "doc:9", 2, 0, 0, 0),
        (3, None, 0, 0, 0, 0),
    ]
    assert_rows_equal(queries.release_feature_recall(spark, data_dir), expected)


def test_compare_answers_prefers_grounded_answer_in_either_position(spark):
    index_df = spark.createDataFrame(
        [("The tram line opened in May.",), ("The fare rose.",)], ["passage"]
    )
    grounded = "The tram line opened in May."
    ungrounded = "Tram line? The answer is never."
    cases = [
        (1, grounded, ungrounded),
        (2, ungrounded, grounded),
        (3, grounded, grounded),
        (4, None, None),
    ]
    cases_df = spark.createDataFrame(cases, ["prompt_id", "first", "second"])
    prompts_df = cases_df.select(
        "prompt_id", lit("When was the tram line opened?").alias("prompt")
    )
    with_context_df, without_context_df = (
        cases_df.select("prompt_id", col(column).alias("answer"))
        for column in ("first", "second")
    )

    comparison_df = compare_answers(
        prompts_df, with_context_df, without_context_df, index_df
    )

    assert_rows_equal(
        comparison_df.select(
            "prompt_id",
            "grounding_with_context",
            "accuracy_with_context",
            "better_answer",
        ),
        [
            (1, 1.0, 1.0, "with_context"),
            (2, 0.0, 0.0, "without_context"),
            (3, 1.0, 1.0, "tie"),
            (4, 0.0, 0.0, "skipped"),
        ],
    )


def test_context_improves_nearly_all_answers(spark, medium_data):
    comparison_df = queries.compare_answers_with_context(spark, medium_data)
    outcome_counts = dict(comparison_df.groupBy("better_answer").count().collect())
    assert outcome_counts["with_context"] >= 0.9 * sum(outcome_counts.values())


def test_exact_search_avoids_joins_and_cartesian_products(spark, small_data):
    plan = get_query_plan(queries.retrieve_top_k(spark, small_data))
    assert "Join" not in plan
    assert "Cartesian" not in plan


def write_vectors(data_dir, table, id_col, vectors):
    embedding = pa.FixedSizeListArray.from_arrays(
        vectors.astype(np.float32).ravel(), 32
    )
    columns = {id_col: np.arange(len(vectors)), "embedding": embedding}
    pq.write_table(
        pa.table(columns), data_dir / f"{table}.parquet", row_group_size=20_000
    )
    return str(data_dir)


@pytest.fixture
def repetitive_store(tmp_path, medium_data):
    vectors = np.array(
        list(read_unit_vectors(medium_data, "manual_passages", "passage_id").values())
    )
    vectors_with_duplicates = vectors[np.arange(300_100).clip(0, 100)]
    return write_vectors(
        tmp_path, "manual_passages", "passage_id", vectors_with_duplicates
    )


def test_approx_search_has_full_recall_on_large_unclustered_store(spark, tmp_path):
    passages, prompts = np.split(
        np.random.default_rng(0).normal(size=(400_020, 32)), [400_000]
    )
    write_vectors(tmp_path, "chat_prompts", "prompt_id", prompts)
    data_dir = write_vectors(tmp_path, "manual_passages", "passage_id", passages)

    scores = prompts @ passages.T / np.linalg.norm(passages, axis=1)
    expected = [
        (prompt_id, passage_id)
        for prompt_id, row in enumerate(scores)
        for passage_id in np.argsort(row)[-3:]
    ]
    hits_df = queries.approx_retrieve_top_k(spark, data_dir)
    assert_rows_equal(hits_df.select("prompt_id", "passage_id"), expected)


@pytest.mark.parametrize(
    "data_dir",
    ["small_data", "medium_data", "large_data", "awkward_data"],
    indirect=True,
)
def test_approx_search_returns_top_k_passages(spark, data_dir):
    passages = read_unit_vectors(data_dir, "manual_passages", "passage_id")
    prompts = read_unit_vectors(data_dir, "chat_prompts", "prompt_id")
    passage_matrix = np.array(list(passages.values()))
    third_best_scores = {
        prompt_id: np.sort(passage_matrix @ vector)[-3]
        for prompt_id, vector in prompts.items()
    }

    hits = queries.approx_retrieve_top_k(spark, data_dir).collect()

    assert sorted((hit.prompt_id, hit.hit_rank) for hit in hits) == [
        (prompt_id, rank) for prompt_id in sorted(prompts) for rank in (1, 2, 3)
    ]
    assert [hit.score for hit in hits] == pytest.approx(
        [prompts[hit.prompt_id] @ passages[hit.passage_id] for hit in hits], abs=1e-12
    )
    assert all(hit.score >= third_best_scores[hit.prompt_id] - 1e-6 for hit in hits)


@pytest.mark.parametrize(
    "data_dir",
    ["medium_data", "large_data", "awkward_data", "repetitive_store"],
    indirect=True,
)
def test_clusters_are_compact_and_report_squared_distance_to_centroid(spark, data_dir):
    vectors = read_unit_vectors(data_dir, "manual_passages", "passage_id")
    passage_ids, cells, distances = zip(
        *queries.cluster_passage_vectors(spark, data_dir).collect(), strict=True
    )
    assert sorted(passage_ids) == sorted(vectors)
    assert set(cells) <= set(range(16))

    points, cells = np.array(
        [vectors[passage_id] for passage_id in passage_ids]
    ), np.array(cells)
    centroid_distances = {
        cell: ((points - points[cells == cell].mean(0)) ** 2).sum(1)
        for cell in set(cells)
    }
    assigned_distances = np.array(
        [centroid_distances[cell][i] for i, cell in enumerate(cells)]
    )
    assert distances == pytest.approx(assigned_distances, abs=1e-9)
    assert (
        np.mean(
            assigned_distances
            <= np.min(list(centroid_distances.values()), axis=0) + 1e-12
        )
        >= 0.95
    )
    assert assigned_distances.sum() <= 0.6 * ((points - points.mean(0)) ** 2).sum()


def test_embed_keeps_at_most_one_batch_of_python_vectors_in_memory(spark):
    live_count = [0]

    class Vector(dict):
        def __init__(self):
            live_count[0] += 1
            super().__init__(alive=live_count[0])

        def __del__(self):
            live_count[0] -= 1

    model = EmbeddingModel(
        lambda texts: [Vector() for _ in texts], sparse=True, batch_size=10
    )
    texts_df = spark.range(1005, numPartitions=1).select(
        col("id").cast("string").alias("text")
    )
    live_counts_df = texts_df.select(model.embed("text")["alive"].alias("held"))
    assert_rows_equal(live_counts_df.agg(count("held"), F.max("held")), [(1005, 10.0)])
