"""Tests for PII detection. All addresses and numbers are synthetic."""

import hashlib
import re
from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import inline, lit, size

from curbside.llm import queries
from curbside.llm.batches import starts_run
from curbside.llm.sensitive import personal_data, personal_patterns
from curbside.llm.sensitive.crf import (
    viterbi_decode,
    likelihood_gradients,
    may_contain_span,
)
from curbside.llm.sensitive.lstm import BiLstm
from curbside.llm.sensitive.personal_data import (
    find_personal_data,
    label_by_patterns,
    train_tagger,
)
from curbside.llm.sensitive.personal_patterns import pattern_spans
from curbside.llm.sensitive.spans import rows_matching
from curbside.llm.sensitive.tagger import CORE_CHARS, OTHER, SpanTagger
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, stored_rows
from tests.support import collect_sorted_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, text):
    digits = [int(digit) for digit in re.findall("[0-9]", text)]
    if kind == "ip":
        return max(map(int, text.split("."))) <= 255
    if kind == "card":
        luhn = sum(
            d * 2 - 9 * (d > 4) if i % 2 else d for i, d in enumerate(digits[::-1])
        )
        return 16 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def brute_force(text):
    matches = (
        (kind, m) for kind in PATTERNS for m in re.finditer(PATTERNS[kind], text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def compute_path_score(scores, transitions, tags):
    return scores[range(len(tags)), tags].sum() + sum(
        transitions[pair] for pair in pairwise(tags)
    )


@pytest.fixture(scope="module")
def tagger(spark, large_data):
    docs = queries.read_documents(spark, large_data)
    return train_tagger(label_by_patterns(docs.filter("doc_id % 4 != 0")))


def test_patterns_match_reference_regexes():
    rng = Random(0)
    parts = [
        *"..-_ +@(é",
        "a@b.c",
        "1.2",
        "0255",
        "256",
        "+1 (555) ",
        "41",
        "4111 1111 1111 1111",
    ]
    texts = ["".join(rng.choices(parts, k=25)) for _ in range(5000)]
    expected = [brute_force(text) for text in texts]
    assert {span[0] for spans in expected for span in spans} == set(PATTERNS)
    assert pattern_spans(pa.array(texts)) == expected


def test_patterns_take_linear_time_on_very_long_runs():
    text = f"{'a' * 500_000} {'7' * 500_000} 1.2.3.{'9' * 5000} a@b.co"
    assert pattern_spans(pa.array([text])) == [[("email", len(text) - 6, len(text))]]


def test_text_rejected_by_prefilter_is_searched_once(monkeypatch):
    searched_texts = []

    def spy_rows_matching(texts, pattern):
        searched_texts.extend(texts.to_pylist())
        return rows_matching(texts, pattern)

    monkeypatch.setattr(personal_patterns, "rows_matching", spy_rows_matching)
    assert pattern_spans(pa.array(["room 12", "a@b.co"])) == [[], [("email", 0, 6)]]
    assert searched_texts.count("room 12") == 1


@pytest.mark.parametrize(
    "texts",
    [
        [],
        [None, ""],
        [None, "a@b.c_d@e.f", "", "a@b.c_d@e.f", "a@@b@c.d 01.2.3.4.5.6.7.8"],
    ],
)
def test_patterns_preserve_null_empty_and_duplicate_rows(texts):
    assert pattern_spans(pa.array(texts, pa.string())) == [
        brute_force(text) for text in texts
    ]


def test_hard_negative_excerpt_is_anchored_at_first_digit_or_at_sign(spark):
    texts = [f"{'/:?A٣ ' * 10}{char} 7" for char in "0123456789@"]
    docs = documents(
        spark, [(1, text) for text in [*texts, *texts, None, "", "no mark"]]
    )
    excerpts = personal_data._sample_excerpts(label_by_patterns(docs), 1000, seed=0)
    offsets = [row.offset for row in excerpts if row.stratum == "lookalike"]
    assert offsets == [60 - personal_data.BEFORE_CHARS] * len(texts)


def test_gradients_match_finite_differences_of_brute_force_loss():
    rng = np.random.default_rng(0)
    network = BiLstm(
        *(param.astype(float) for param in BiLstm.initial(4, 2, 2, 3, rng))
    )
    transitions = rng.normal(size=(3, 3))
    symbols = rng.integers(4, size=(4, 1))
    tags = rng.integers(3, size=(4, 1))

    def loss():
        scores = network.scores(symbols)[:, :, 0]
        path_scores = [
            compute_path_score(scores, transitions, path)
            for path in product(range(3), repeat=4)
        ]
        return np.logaddexp.reduce(path_scores) - compute_path_score(
            scores, transitions, tags[:, 0]
        )

    scores, trace = network.traced_scores(symbols)
    d_scores, d_transitions = likelihood_gradients(scores, transitions, tags)
    gradients = [*network.gradients(symbols, trace, d_scores), d_transitions]
    for param, gradient in zip([*network, transitions], gradients, strict=True):
        for index in np.ndindex(param.shape):
            base_loss = loss()
            param[index] += 1e-7
            assert gradient[index] == pytest.approx(
                (loss() - base_loss) / 1e-7, abs=1e-5
            )


@pytest.mark.parametrize("steps, windows", [(1, 1), (2, 7), (5, 3), (320, 33)])
def test_in_place_scoring_matches_training_forward_pass(steps, windows):
    rng = np.random.default_rng(3)
    network = BiLstm.initial(60, 6, 8, 9, rng)
    network.bias[:] = rng.normal(size=network.bias.shape)
    symbols = rng.integers(60, size=(steps, windows), dtype=np.uint8)
    expected, _ = network.traced_scores(symbols)
    np.testing.assert_allclose(
        network.scores(symbols), expected, atol=1e-5, strict=True
    )


def test_viterbi_finds_highest_scoring_path():
    rng = np.random.default_rng(1)
    lengths = np.array([2, 5, 1, 4])
    scores = rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    expected = []
    for emissions in np.split(scores, lengths.cumsum()[:-1]):
        paths = [(0, *path, 0) for path in product(range(3), repeat=len(emissions))]
        path_scores = [
            compute_path_score(np.pad(emissions, ((1, 1), (0, 0))), transitions, path)
            for path in paths
        ]
        expected += paths[np.argmax(path_scores)][1:-1]
    assert viterbi_decode(scores, lengths, transitions).tolist() == expected


def test_window_is_pruned_only_if_best_path_has_no_span():
    rng = np.random.default_rng(2)
    scores = rng.normal(size=(4, 3, 200))
    transitions = rng.normal(size=(3, 3))
    scores[:, 0] += 3.5
    pruned_windows = np.flatnonzero(~may_contain_span(scores, transitions))
    assert 0 < len(pruned_windows) < 200
    for window in pruned_windows:
        paths = product(range(3), repeat=4)
        assert (
            np.argmax(
                [
                    compute_path_score(scores[:, :, window], transitions, p)
                    for p in paths
                ]
            )
            == 0
        )


def test_tagger_finds_held_out_spans_without_patterns(tagger, large_data):
    rows = stored_rows(large_data, "documents", "doc_id", "text")
    texts = pa.array([text for doc_id, text in rows if doc_id % 4 == 0])
    expected, predicted = (
        {(row, span) for row, spans in enumerate(spans_by_row) for span in spans}
        for spans_by_row in (pattern_spans(texts, checksums=False), tagger.find(texts))
    )
    assert len(expected & predicted) > 0.93 * max(len(expected), len(predicted))


@pytest.mark.parametrize(
    "kind, value",
    [
        ("email", "therin.52 [at] mail3 [dot] example [dot] com"),
        ("ip", "203[.]0[.]113[.]27"),
        ("card", "4111.1111.1111.1111"),
        ("phone", "(212) 555-0147"),
    ],
)
def test_alternate_formats_are_detected_across_window_boundaries(
    spark, tagger, kind, value
):
    starts = [*range(CORE_CHARS - len(value) - 1, CORE_CHARS + 2, 3), 300_000]
    filler = generate_text(60_000, 0)
    rows = [(start, f"{filler[: start - 1]} {value} {filler[:80]}") for start in starts]
    spans_df = find_personal_data(documents(spark, rows), tagger)
    expected = [(start, 0, kind, start, start + len(value)) for start in starts]
    assert (
        collect_sorted_rows(
            spans_df.select("doc_id", size("pattern_spans"), inline("spans"))
        )
        == expected
    )


def test_spans_are_extracted_only_from_decoded_windows(tagger, monkeypatch):
    input_sizes = []

    def spy_starts_run(values):
        input_sizes.append(len(values))
        return starts_run(values)

    monkeypatch.setattr("curbside.llm.sensitive.tagger.starts_run", spy_starts_run)
    filler = generate_text(20_000, 0)
    (spans,) = tagger.find(pa.array([f"{filler} 203.0.113.27 {filler[:80]}"]))
    assert ("ip", len(filler) + 1, len(filler) + 13) in spans
    assert max(input_sizes) < len(filler) / 2


def test_spans_end_at_text_boundary_and_use_code_point_offsets():
    network = BiLstm.initial(OTHER + 1, 2, 2, 3, np.random.default_rng(0))
    network.bias[2] = 50
    match_all_tagger = SpanTagger(("any",), network, np.zeros((3, 3), np.float32))
    texts = ["é🙂語", "", "é🙂語", "x" * CORE_CHARS, "x" * (2 * CORE_CHARS + 1)]
    expected = [[("any", 0, len(text))] if text else [] for text in texts]
    assert match_all_tagger.find(pa.array(texts)) == expected
    assert match_all_tagger.find(pa.array([], pa.string())) == []


def test_edge_case_texts_and_hard_negatives_have_no_spans(spark, tagger):
    hard_negatives = (
        "order 4111111111111112 of 2024-01-15, version 1.2.300.4, costs 1,299.50"
    )
    docs = documents(
        spark, [*enumerate([*EDGE_CASE_TEXTS, hard_negatives]), (None, ""), (None, "")]
    )
    spans_df = find_personal_data(docs.withColumn("spans", lit("replaced")), tagger)
    assert collect_sorted_rows(spans_df.select("spans")) == [([],)] * docs.count()


def test_long_email_list_caps_excerpts_but_returns_all_spans(spark, tagger):
    docs = documents(
        spark, [(1, " ".join(f"user.{n}@example.org" for n in range(4000)))]
    )
    assert (
        len(personal_data._sample_excerpts(label_by_patterns(docs), 1000, seed=0))
        == 16 + 1
    )
    assert len(find_personal_data(docs, tagger).first().spans) == 4000


def test_tagger_trained_on_empty_table_preserves_pattern_spans(spark):
    untrained_tagger = train_tagger(label_by_patterns(documents(spark, [])))
    spans_df = find_personal_data(
        documents(spark, [(1, "🙂 ann@example.org")]), untrained_tagger
    )
    assert collect_sorted_rows(spans_df.select(inline("spans"))) == [("email", 2, 17)]
    assert find_personal_data(documents(spark, []), untrained_tagger).isEmpty()


def test_query_keeps_every_pattern_span(spark, medium_data):
    rows_by_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, medium_data).collect()
    }
    for doc_id, text in stored_rows(medium_data, "documents", "doc_id", "text"):
        row, spans = rows_by_id.pop(doc_id), brute_force(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not rows_by_id
