"""Personal data (PII) detection using regexes, plus a trained tagger for formats they miss."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    greatest,
    inline,
    length,
    lit,
    pmod,
    regexp_instr,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from curbside.llm.batches import map_chunks, struct_array
from curbside.llm.columns import text_or_empty, with_struct_fields
from curbside.llm.sensitive.personal_patterns import (
    ENTITY_TYPES,
    EntityType,
    pattern_spans,
)
from curbside.llm.sensitive.spans import SPANS_TYPE, Span, spans_to_arrow
from curbside.llm.sensitive.tagger import Example, SpanTagger, fit_tagger
from curbside.operators.joins import broadcast_if_small
from curbside.workspace import materialize, working_files

# Number of characters an excerpt includes before and after its anchor position.
BEFORE_CHARS, AFTER_CHARS = 24, 72
# Maximum training spans per text, so that a single address list cannot dominate the sample.
SPANS_PER_TEXT = 16
# Java regex matches enumerated characters by table lookup, twice as fast as a range plus a literal.
DIGIT_OR_AT = "[0123456789@]"


def label_by_patterns(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Return ``text`` and its regex-matched ``spans``, as weak labels in place of manual ones.

    Checksums are skipped: the tagger learns formats, so filtering on them would add label noise.
    """

    def label_texts(texts: pa.Array) -> pa.ListArray:
        return spans_to_arrow(pattern_spans(texts, checksums=False))

    text = text_or_empty(text_column)
    return docs.select(
        text.alias("text"), map_chunks(text, label_texts, SPANS_TYPE).alias("spans")
    )


def train_tagger(
    labelled_df: DataFrame, excerpts_per_kind: int = 1000, seed: int = 0
) -> SpanTagger:
    """Train a tagger on ``text`` and ``spans`` (structs of ``kind``, ``start`` and ``end``).

    Uses a hash-based stratified sample of up to ``excerpts_per_kind`` short excerpts per stratum:
    one stratum per span kind, one for general text, and one for hard negatives (unlabelled digits).
    Excerpts are augmented with alternative formats so the tagger generalizes beyond the labels.
    """
    rng = Random(seed)
    excerpts = [
        _build_example(row)
        for row in _sample_excerpts(labelled_df, excerpts_per_kind, seed)
    ]
    examples = excerpts + [
        _augment_example(text, spans, rng) for text, spans in excerpts if spans
    ]
    rng.shuffle(examples)
    return fit_tagger(examples, seed=seed)


def find_personal_data(
    docs: DataFrame, tagger: SpanTagger, text_column: str = "text"
) -> DataFrame:
    """Add ``pattern_spans`` (regex only) and ``spans`` (regex and tagger), without a shuffle.

    The regexes match email addresses, IP addresses, card numbers and phone numbers in standard
    formats. The tagger scans the full text. Its spans are kept if they overlap no regex match and
    pass validation for their kind, such as the Luhn check. Spans are sorted by kind, then start.

    Null and empty texts have no spans, and long texts are not truncated. Rows are processed
    independently, so duplicates get identical spans. Existing columns with the output names are
    overwritten; all others pass through, including nulls. Empty input produces empty output.
    """
    kind_order = [*ENTITY_TYPES, *tagger.kinds]

    def detect_spans(texts: pa.Array) -> pa.StructArray:
        regex_spans = pattern_spans(texts)
        combined_spans = []
        for row, (matched, predicted) in enumerate(
            zip(regex_spans, tagger.find(texts), strict=True)
        ):
            spans = (
                matched + _filter_tagger_spans(texts[row].as_py(), matched, predicted)
                if predicted
                else matched
            )
            combined_spans.append(
                sorted(spans, key=lambda s: (kind_order.index(s.kind), s.start))
            )
        return struct_array(
            pattern_spans=spans_to_arrow(regex_spans),
            spans=spans_to_arrow(combined_spans),
        )

    result_type = f"pattern_spans {SPANS_TYPE}, spans {SPANS_TYPE}"
    return with_struct_fields(
        docs, map_chunks(text_or_empty(text_column), detect_spans, result_type)
    )


def _filter_tagger_spans(
    text: str, regex_spans: list[Span], tagger_spans: list[Span]
) -> list[Span]:
    match_mask = bytearray(len(text))
    for _, start, end in regex_spans:
        match_mask[start:end] = b"\1" * (end - start)
    return [
        Span(kind, start, end)
        for kind, start, end in tagger_spans
        if not any(match_mask[start:end])
        and _is_valid_match(ENTITY_TYPES.get(kind), text[start:end])
    ]


def _is_valid_match(entity_type: EntityType | None, value: str) -> bool:
    return entity_type is None or (
        entity_type.is_plausible(value) and entity_type.passes_checksum(value)
    )


def _sample_excerpts(labelled_df: DataFrame, per_stratum: int, seed: int) -> list[Row]:
    """Sample rows of excerpt ``text``, its ``offset`` in the source, and overlapping ``spans``."""
    text = col("text")
    spans = col("spans")
    offset = col("offset")
    random_start = pmod(xxhash64(lit(seed), text), length(text) + 1).cast("int")
    hard_negative_start = when(
        size(spans) == 0, regexp_instr(text, lit(DIGIT_OR_AT)) - 1
    )
    sampled_spans = F.filter(
        spans, lambda _, i: i % ceil(size(spans) / SPANS_PER_TEXT) == 0
    )
    anchors = concat(
        transform(sampled_spans, lambda span: struct(span["kind"], span["start"])),
        array(
            struct(lit("running text").alias("kind"), random_start.alias("start")),
            struct(lit("lookalike").alias("kind"), hard_negative_start.alias("start")),
        ),
    )
    width = BEFORE_CHARS + AFTER_CHARS
    overlapping_spans = F.filter(
        spans, lambda s: (s["end"] > offset) & (s["start"] < offset + width)
    )
    excerpts = (
        labelled_df.select(
            text_or_empty("text").alias("text"), coalesce(spans, array()).alias("spans")
        )
        .select(text, spans, inline(anchors))
        .filter(col("start") >= 0)
        .withColumn("offset", greatest(col("start") - BEFORE_CHARS, lit(0)))
        .select("kind", offset, substring(text, offset + 1, width), overlapping_spans)
        .toDF("stratum", "offset", "text", "spans")
    )
    return _sample_by_hash(excerpts, per_stratum, seed)


@working_files()
def _sample_by_hash(excerpts: DataFrame, per_stratum: int, seed: int) -> list[Row]:
    """Count each stratum and downsample it by hash, to avoid shuffling a stratum into one task."""
    excerpts = materialize(excerpts)
    counts_df = excerpts.groupBy("stratum").count()
    row_hash = xxhash64(lit(seed), *excerpts.columns)
    sampled_df = excerpts.join(broadcast_if_small(counts_df), "stratum")
    sampled_df = sampled_df.filter(
        pmod(row_hash, col("count")) < per_stratum
    ).distinct()
    return sampled_df.orderBy(row_hash).take(per_stratum * counts_df.count())


def _build_example(excerpt: Row) -> Example:
    """Return the excerpt with spans shifted and clipped to it. If spans overlap, keep the first."""
    spans, prev_end = [], 0
    for span in sorted(excerpt.spans, key=lambda span: (span.start, -span.end)):
        start = max(span.start - excerpt.offset, 0)
        end = min(span.end - excerpt.offset, len(excerpt.text))
        if span.kind is not None and prev_end <= start < end:
            spans.append(Span(span.kind, start, end))
            prev_end = end
    return excerpt.text, spans


def _augment_example(text: str, spans: list[Span], rng: Random) -> Example:
    new_text, new_spans, prev_end = "", [], 0
    for kind, start, end in spans:
        value = (
            ENTITY_TYPES[kind].respell(text[start:end], rng)
            if kind in ENTITY_TYPES
            else text[start:end]
        )
        new_text += text[prev_end:start]
        if value:
            new_spans.append(Span(kind, len(new_text), len(new_text) + len(value)))
        new_text, prev_end = new_text + value, end
    return new_text + text[prev_end:], new_spans
