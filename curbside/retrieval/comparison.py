"""Compare two answers by scoring them against the documents when no ground truth is available.

Each answer gets three scores from 0 to 1, and the answer with the higher total wins:

- ``grounding``: the fraction of its word trigrams that appear in at least one passage.
- ``specificity``: the mean normalized inverse document frequency (IDF) of its words. A word scores
  1 if it appears in exactly one passage, close to 0 if it appears in all, and 0 if in none.
- ``accuracy``: the IDF-weighted fraction of the question's words that it contains, multiplied by
  its grounding. An ungrounded answer that only repeats the question scores 0.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    array_repeat,
    array_union,
    avg,
    bool_or,
    coalesce,
    concat,
    explode,
    isnull,
    lit,
    ln,
    lower,
    regexp_extract_all,
    size,
    split,
    transform,
    try_divide,
    when,
    zip_with,
)

from curbside.operators.joins import broadcast_if_small, key_weight, skew_aware_join
from curbside.operators.projection import with_column_once
from curbside.retrieval.index import get_latest_documents
from curbside.retrieval.models import TOKEN_PATTERN
from curbside.workspace import materialize

WITH_CONTEXT = "with_context"
WITHOUT_CONTEXT = "without_context"
CRITERIA = ("accuracy", "specificity", "grounding")
PHRASE_WORDS = 3


def compare_answers(
    prompts: DataFrame,
    with_context: DataFrame,
    without_context: DataFrame,
    index: DataFrame,
) -> DataFrame:
    """Return both answers, their scores and a ``better_answer`` label for each prompt.

    The label is ``with_context``, ``without_context``, ``tie``, or ``skipped`` for a blank prompt.
    """
    variants = {WITH_CONTEXT: with_context, WITHOUT_CONTEXT: without_context}
    texts = prompts.select("prompt_id", "prompt")
    for variant, answers in variants.items():
        texts = texts.join(
            answers.select("prompt_id", F.col("answer").alias(variant)), "prompt_id"
        )

    terms = _with_idf(_terms_by_text(texts, ["prompt", *variants]), index)
    scores = terms.groupBy("prompt_id").agg(
        *[col for v in variants for col in _score_columns(v)]
    )

    score_diff = F.round(_total_score(WITH_CONTEXT) - _total_score(WITHOUT_CONTEXT), 9)
    better_answer = (
        when(isnull(WITH_CONTEXT), "skipped")
        .when(score_diff > 0, WITH_CONTEXT)
        .when(score_diff < 0, WITHOUT_CONTEXT)
        .otherwise("tie")
    )
    return (
        texts.join(scores, "prompt_id", "left")
        .fillna(0.0, scores.columns[1:])
        .withColumn("better_answer", better_answer)
        .withColumnsRenamed({variant: f"answer_{variant}" for variant in variants})
    )


def feature_recall(
    prompts: DataFrame,
    documents: DataFrame,
    with_context: DataFrame,
    without_context: DataFrame,
) -> DataFrame:
    """Evaluate answers against ground truth for prompts about the features of release ``uri``.

    A release's features are the ``## `` headings in its latest version. For each prompt, count the
    features and how many appear verbatim in the retrieved context and in each answer.
    """
    headings = regexp_extract_all("body", lit(r"(?md)^## (.*)"), 1)
    features = array_distinct(array_remove(transform(headings, _spaced_tokens), "  "))
    referenced_docs = documents.join(
        broadcast_if_small(prompts.select("uri")), "uri", "left_semi"
    )
    releases = get_latest_documents(referenced_docs).select(
        "uri", features.alias("features")
    )
    expected = coalesce("features", array())

    def count_matches(text: str) -> Column:
        repeated = array_repeat(_spaced_tokens(F.col(text)), size(expected))
        matches = zip_with(
            repeated, expected, lambda content, feature: content.contains(feature)
        )
        return size(F.filter(matches, lambda is_match: is_match))

    return (
        prompts.select("prompt_id", "uri")
        .join(releases, "uri", "left")
        .join(with_context.select("prompt_id", "context", "answer"), "prompt_id")
        .join(
            without_context.select("prompt_id", F.col("answer").alias("plain")),
            "prompt_id",
        )
        .select(
            "prompt_id",
            "uri",
            size(expected).alias("feature_count"),
            count_matches("context").alias("retrieved"),
            count_matches("answer").alias(f"named_{WITH_CONTEXT}"),
            count_matches("plain").alias(f"named_{WITHOUT_CONTEXT}"),
        )
    )


def _spaced_tokens(text: Column) -> Column:
    """Normalize text to lowercase, space-separated tokens with a leading and trailing space."""
    tokens = array_join(regexp_extract_all(text, lit(TOKEN_PATTERN), 0), " ")
    return concat(lit(" "), lower(tokens), lit(" "))


def _explode_terms(df: DataFrame, text: str) -> DataFrame:
    """Explode the ``text`` column into one row per distinct ``term`` (unigram or trigram)."""
    tokens = regexp_extract_all(text, lit(TOKEN_PATTERN), 0)
    df = with_column_once(df, "_words", transform(tokens, lambda token: lower(token)))
    windows = transform("_words", lambda _, i: F.slice("_words", i + 1, PHRASE_WORDS))
    ngrams = F.filter(windows, lambda window: size(window) == PHRASE_WORDS)
    phrases = transform(ngrams, lambda ngram: array_join(ngram, " "))
    return df.withColumn("term", explode(array_union("_words", phrases))).drop(
        text, "_words"
    )


def _terms_by_text(texts: DataFrame, text_cols: list[str]) -> DataFrame:
    """Return one row per prompt and term, flagging which of ``text_cols`` contain the term."""
    lines = texts.unpivot("prompt_id", text_cols, "text_name", "line").withColumn(
        "line", explode(split("line", "\n"))
    )
    flags = [bool_or(F.col("text_name") == name).alias(name) for name in text_cols]
    return materialize(
        _explode_terms(lines, "line").groupBy("prompt_id", "term").agg(*flags)
    )


def _with_idf(terms: DataFrame, index: DataFrame) -> DataFrame:
    """Add normalized IDF as ``rarity``: positive if any passage contains the term, otherwise 0."""
    vocab = materialize(terms.groupBy("term").agg(key_weight()))
    doc_freqs = (
        _explode_terms(index.select("passage"), "passage")
        .join(broadcast_if_small(vocab.select("term")), "term", "left_semi")
        .groupBy("term")
        .count()
    )
    smoothed_n = lit(index.count() + 1)
    idf = coalesce(
        try_divide(ln(smoothed_n / F.col("count")), ln(smoothed_n)), lit(0.0)
    )
    idf_by_term = (
        vocab.join(doc_freqs, "term", "left").withColumn("rarity", idf).drop("count")
    )
    return skew_aware_join(terms, materialize(idf_by_term), ["term"])


def _score_columns(variant: str) -> list[Column]:
    idf, in_answer = F.col("rarity"), F.col(variant)
    is_phrase = F.col("term").contains(" ")
    in_query = F.col("prompt") & ~is_phrase

    grounding = avg(when(in_answer & is_phrase, (idf > 0).cast("double")))
    specificity = avg(when(in_answer & ~is_phrase, idf))
    coverage = try_divide(
        F.sum(when(in_query & in_answer, idf)), F.sum(when(in_query, idf))
    )
    scores = (coverage * grounding, specificity, grounding)
    return [
        F.round(score, 6).alias(f"{name}_{variant}")
        for name, score in zip(CRITERIA, scores, strict=True)
    ]


def _total_score(variant: str) -> Column:
    return sum(F.col(f"{name}_{variant}") for name in CRITERIA)
