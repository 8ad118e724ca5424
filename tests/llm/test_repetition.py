import re
from collections import defaultdict
from random import Random

from pyspark.sql.functions import lit

from curbside.llm import queries
from curbside.llm.filters.repetition import (
    NGRAM_COVERAGE_LIMITS,
    drop_repetitive,
    measure_repetition,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    stored_rows,
    split_words,
)
from tests.support import assert_rows_equal, get_query_plan, collect_sorted_rows


def find_repeated_ngram_positions(words, n, skip_count):
    starts_by_ngram = defaultdict(list)
    for start in range(len(words) - n + 1):
        starts_by_ngram[tuple(words[start : start + n])].append(start)
    repeat_starts = [
        start
        for starts in starts_by_ngram.values()
        if len(starts) > 1
        for start in starts[skip_count:]
    ]
    return {start + offset for start in repeat_starts for offset in range(n)}


def brute_force(doc_id, text):
    words = split_words(text)
    lines = (text or "").split("\n")
    char_count = len("".join(words))
    first_index = {line: i for i, line in reversed(list(enumerate(lines)))}
    duplicate_lines = [
        line
        for i, line in enumerate(lines)
        if first_index[line] < i and split_words(line)
    ]
    line_coverage = len("".join(split_words(" ".join(duplicate_lines)))) / max(
        char_count, 1
    )
    ngram_coverage = {
        n: sum(len(words[i]) for i in find_repeated_ngram_positions(words, n, 1))
        / max(char_count, 1)
        for n in NGRAM_COVERAGE_LIMITS
    }
    repeated_word_count = len(find_repeated_ngram_positions(words, 8, 0))
    base_failed = len(words) < 20 or 100 * repeated_word_count > 30 * len(words)
    within_limits = line_coverage <= 0.2 and all(
        ngram_coverage[n] <= NGRAM_COVERAGE_LIMITS[n] for n in ngram_coverage
    )
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    counts = (
        len(words),
        char_count,
        symbol_count,
        len(duplicate_lines),
        repeated_word_count,
    )
    return (
        doc_id,
        *counts,
        base_failed,
        within_limits and not base_failed,
        *ngram_coverage.values(),
        line_coverage,
    )


def test_metrics_match_brute_force(spark):
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(["a ", "é#\t", "b\n", "\n", " "], k=n))
            for n in range(0, 300, 3)
        ),
        generate_text(19, 1),
        *[generate_text(20, 1)] * 2,
        "same line\r\nsame line\nsame line\n \n \n" + generate_text(50, 2),
        f"{generate_text(15, 3)} {generate_text(70, 4)} {generate_text(15, 3)}",
        f"{generate_text(15, 3)} {generate_text(69, 4)} {generate_text(15, 3)}",
        f"{generate_text(500, 5)}\n{generate_text(50_000, 6)}\n{generate_text(500, 5)}",
        "x" * 3_000_000,
    ]
    rows = [*enumerate(texts), (None, generate_text(30, 7)), (0, None)]
    metrics_df = measure_repetition(documents(spark, rows)).drop("text", "source")
    assert_rows_equal(metrics_df, [brute_force(*row) for row in rows])


def test_short_repeated_phrases_fail_on_coverage_alone(spark):
    text = " ".join(
        f"buy our fine cheap watches {generate_text(4, n)}" for n in range(10)
    )
    result = measure_repetition(documents(spark, [(1, text)])).first()
    assert (result.base_failed, result.kept) == (False, False)


def test_conflicting_columns_are_overwritten_by_metrics_but_preserved_by_filter(spark):
    docs = documents(spark, [(1, generate_text(40, 1)), (2, "spam " * 40)]).withColumn(
        "KEPT", lit("own")
    )
    assert collect_sorted_rows(measure_repetition(docs).select("doc_id", "kept")) == [
        (1, True),
        (2, False),
    ]
    assert collect_sorted_rows(drop_repetitive(docs)) == [
        (1, generate_text(40, 1), None, "own")
    ]
    assert measure_repetition(docs.limit(0)).isEmpty()


def test_query_matches_brute_force_without_shuffle(spark, small_data):
    metrics_df = queries.repetition_quality(spark, small_data)
    rows = stored_rows(small_data, "documents", "doc_id", "text")
    assert_rows_equal(metrics_df, [brute_force(*row) for row in rows])
    assert "Exchange" not in get_query_plan(metrics_df)
