"""Quality rules that measure how much of a text is covered by duplicate word n-grams and lines."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from curbside.llm.batches import (
    map_chunks,
    parent_indices,
    local_indices,
    starts_run,
    struct_array,
)
from curbside.llm.columns import text_or_empty, with_struct_fields
from curbside.llm.words import (
    HASH_BASE,
    TokenizedTexts,
    dictionary_encode_tokens,
    splitmix64,
    split_words,
)

SYMBOLS = "[#*$%&|<>]"
# Maximum fraction of characters in duplicate n-grams, keyed by n (Rae et al. 2021, table A1).
NGRAM_COVERAGE_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for word count, repeated words, and duplicate line and n-gram coverage."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_line_coverage: float = 0.20
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=NGRAM_COVERAGE_LIMITS.copy
    )


def measure_repetition(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_column: str = "text"
) -> DataFrame:
    """Add repetition metrics and pass/fail flags to each row, without a shuffle.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in a window that occurs at least twice, first occurrence included.
    - ``dup_line_coverage`` and ``dup_<n>gram_coverage``: the fraction of ``word_chars`` in lines
      or n-grams that duplicate an earlier one. Characters in overlapping n-grams count once.
    - ``base_failed``: too few words or too many repeated words. ``kept``: passes every rule.

    Null, empty and blank texts have all-zero metrics and fail the minimum word count. Rows are
    evaluated independently, so duplicate rows get the same result. Existing columns with the names
    above are overwritten; all others are preserved, including nulls. Empty input returns an empty
    DataFrame.
    """
    return with_struct_fields(docs, _metrics_column(text_column, rules))


def drop_repetitive(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_column: str = "text"
) -> DataFrame:
    """Return the rows that :func:`measure_repetition` flags as ``kept``, with columns unchanged."""
    return docs.filter(_metrics_column(text_column, rules)["kept"])


def _metrics_column(text_column: str, rules: QualityRules) -> Column:
    coverage_fields = "".join(
        f"dup_{n}gram_coverage double, " for n in sorted(rules.max_ngram_coverage)
    )
    result_schema = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        f"base_failed boolean, kept boolean, {coverage_fields}dup_line_coverage double"
    )
    return map_chunks(
        text_or_empty(text_column),
        partial(_compute_metrics, rules=rules),
        result_schema,
    )


def _compute_metrics(texts: pa.Array, rules: QualityRules) -> pa.StructArray:
    words = split_words(texts)
    doc_indices = parent_indices(words.counts)
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.ids]
    symbol_counts = pc.count_substring_regex(words.distinct, SYMBOLS).to_numpy()[
        words.ids
    ]
    word_chars = _sum_by_group(doc_indices, word_lengths, len(texts))
    denominator = np.maximum(word_chars, 1)

    n_dup_lines, dup_line_chars = _count_duplicate_lines(texts)
    line_coverage = dup_line_chars / denominator
    within_limits = line_coverage <= rules.max_line_coverage
    coverages = {}
    max_n = max([rules.repeat_window, *rules.max_ngram_coverage])
    for n, starts, is_first in _find_repeated_ngrams(words, max_n):
        if n == rules.repeat_window:
            n_repeat_words = _sum_by_group(
                doc_indices[_covered_positions(starts, n)], None, len(texts)
            )
        if n in rules.max_ngram_coverage:
            covered = _covered_positions(starts[~is_first], n)
            coverage = (
                _sum_by_group(doc_indices[covered], word_lengths[covered], len(texts))
                / denominator
            )
            coverages[f"dup_{n}gram_coverage"] = coverage
            within_limits &= coverage <= rules.max_ngram_coverage[n]

    too_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * words.counts
    base_failed = (words.counts < rules.min_words) | too_repetitive
    return struct_array(
        n_words=words.counts,
        word_chars=word_chars,
        n_symbols=_sum_by_group(doc_indices, symbol_counts, len(texts)),
        n_dup_lines=n_dup_lines,
        n_repeat_words=n_repeat_words,
        base_failed=base_failed,
        kept=within_limits & ~base_failed,
        **coverages,
        dup_line_coverage=line_coverage,
    )


def _find_repeated_ngrams(
    words: TokenizedTexts, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n, the start positions of n-grams repeated in a text, and a first-occurrence mask.

    Uses a rolling hash that extends the hash of the (n-1)-gram at the same position. Only a
    repeated (n-1)-gram can start a repeated n-gram, so each iteration prunes the candidates.
    """
    word_hashes = splitmix64(
        parent_indices(words.counts) * len(words.distinct) + words.ids
    )
    remaining_words = np.repeat(words.counts, words.counts) - local_indices(
        words.counts
    )
    starts = np.arange(len(word_hashes))
    hashes = np.zeros(len(word_hashes), np.uint64)
    for n in range(1, max_n + 1):
        in_bounds = remaining_words[starts] >= n
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * HASH_BASE + word_hashes[starts + n - 1]
        # Dictionary encoding assigns ids in order of first occurrence.
        ngram_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
        is_first = starts_run(np.maximum.accumulate(ngram_ids))
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        yield n, starts, is_first[is_repeated]


def _covered_positions(starts: np.ndarray, n: int) -> np.ndarray:
    """Return the distinct word positions covered by n-grams at ``starts`` (sorted ascending)."""
    lengths = np.full(len(starts), n)
    lengths[:-1] = np.minimum(np.diff(starts), n)
    return np.repeat(starts, lengths) + local_indices(lengths)


def _count_duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count, per text, the non-blank lines that repeat an earlier one and their word characters."""
    lines = dictionary_encode_tokens(pc.split_pattern(texts, "\n"))
    doc_indices = parent_indices(lines.counts)
    _, first_indices = np.unique(
        doc_indices * len(lines.distinct) + lines.ids, return_index=True
    )
    dup_indices = np.delete(np.arange(len(doc_indices)), first_indices)
    words = pc.ascii_split_whitespace(lines.distinct.take(lines.ids[dup_indices]))
    word_lengths = pc.utf8_length(words.flatten()).to_numpy()
    line_chars = _sum_by_group(
        words.value_parent_indices().to_numpy(), word_lengths, len(dup_indices)
    )
    doc_indices = doc_indices[dup_indices]
    return _sum_by_group(doc_indices, line_chars > 0, len(texts)), _sum_by_group(
        doc_indices, line_chars, len(texts)
    )


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray | None, n_groups: int
) -> np.ndarray:
    return np.bincount(group_ids, values, n_groups).astype(np.int64)
