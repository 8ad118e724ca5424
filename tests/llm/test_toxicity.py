import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from curbside.llm import queries
from curbside.llm.filters.factorization import FactorizationMachine
from curbside.llm.filters.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, stored_rows
from tests.support import collect_sorted_rows

LABELS_SCHEMA = "doc_id long, toxic int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_factorization_machine_matches_pairwise_sum_and_numerical_gradients():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        *(rng.normal(0, 0.5, shape) for shape in (1, 4, (4, 3)))
    )
    x, label = rng.random((1, 4)), np.ones(1)
    interactions = sum(a @ b for a, b in combinations(x.T * model.factors, 2))
    logit = model.bias + x @ model.weights + interactions
    assert model.probabilities(x) == pytest.approx(1 / (1 + np.exp(-logit)))

    for param, gradient in zip(
        vars(model).values(), model.gradients(x, label), strict=True
    ):
        for index in np.ndindex(param.shape):
            base_probability = model.probabilities(x)[0]
            param[index] += 1e-7
            numerical_gradient = (
                np.log(base_probability / model.probabilities(x)[0]) / 1e-7
            )
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-5)


def test_learns_term_interactions_when_no_single_term_is_predictive(spark):
    # Fictional insults and groups. For each word, exactly half the texts containing it are toxic.
    pairs = ["grubby zorlings", "grubby velmites", "shifty zorlings", "shifty velmites"]
    rows = [
        (n, f"{generate_text(10, n)} {pairs[n % 4]}, {generate_text(10, -n)}")
        for n in range(1000)
    ]
    label_by_id = {n: int(n % 4 in (0, 3)) for n, _ in rows}
    docs = documents(spark, rows)
    labels = spark.createDataFrame(list(label_by_id.items())[:800], LABELS_SCHEMA)

    scored_df = score_toxicity(
        docs.filter("doc_id >= 800"), train_toxicity_model(docs, labels)
    )
    assert (
        np.mean(
            [
                (row.score >= 0.5) == label_by_id[row.doc_id]
                for row in scored_df.collect()
            ]
        )
        > 0.97
    )


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(3, 1)],
        [(0, 1), (1, 0), (3, 1), (3, 0), (4, None), (None, 1), (10, 0), (11, 1)],
    ],
)
def test_scores_are_between_0_and_1_for_edge_case_texts_and_labels(spark, labels):
    texts = [*EDGE_CASE_TEXTS, generate_text(100_000, 0), generate_text(50, 0)]
    docs = documents(spark, [*enumerate(texts), (3, "one"), (None, "one")])
    model = train_toxicity_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    scored_rows = score_toxicity(
        docs.withColumn("score", lit("replaced")), model
    ).collect()

    assert len(scored_rows) == len(texts) + 2
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert len({row.score for row in scored_rows if row.text in (None, "")}) == 1
    assert score_toxicity(docs.limit(0), model).isEmpty()


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, large_data
):
    rows_by_id = {
        row.doc_id: row for row in queries.toxicity_scores(spark, large_data).collect()
    }
    assert all(
        row.held_out == is_held_out(doc_id) for doc_id, row in rows_by_id.items()
    )

    labels = stored_rows(large_data, "labels", "doc_id", "toxic")
    outcomes = [
        (label, rows_by_id[doc_id].predicted)
        for doc_id, label in labels
        if is_held_out(doc_id)
    ]
    assert np.mean([predicted for label, predicted in outcomes if label]) > 0.88
    assert np.mean([predicted for label, predicted in outcomes if not label]) < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, small_data, tmp_path):
    labels = stored_rows(small_data, "labels", "doc_id", "toxic")
    flipped = [
        {"doc_id": doc_id, "toxic": label ^ is_held_out(doc_id)}
        for doc_id, label in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{small_data}/documents.parquet")
    scores = collect_sorted_rows(queries.toxicity_scores(spark, small_data))
    assert collect_sorted_rows(queries.toxicity_scores(spark, str(tmp_path))) == scores
