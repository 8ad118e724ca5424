"""Toxicity scoring with a factorization machine over hashed terms.

The model learns pairwise term interactions as well as per-term weights, so an insult combined with
the name of a group can score high even when neither does on its own.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    desc,
    explode,
    try_divide,
    xxhash64,
    zeroifnull,
)

from curbside.functions.names import column_named
from curbside.llm.batches import (
    list_array,
    map_chunks,
    sizes_to_offsets,
    parent_indices,
    struct_array,
)
from curbside.llm.columns import text_or_empty
from curbside.llm.filters.factorization import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from curbside.llm.words import (
    hash_strings,
    dictionary_encode_tokens,
    splitmix64,
    split_words,
)
from curbside.workspace import materialize, working_files

HASH_BITS = 26
# Prefix lengths used as additional stem features, so the model generalizes across word forms.
STEM_LETTERS = (5, 7)
# Term frequency saturates at one occurrence per WORDS_PER_USE words. EXTRA_WORDS is added to the
# word count as smoothing for short texts.
WORDS_PER_USE, EXTRA_WORDS = 100, 20
ROW_TYPE = "columns array<int>, values array<float>"


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine and its vocabulary, ``terms``, as feature hashes sorted ascending."""

    terms: np.ndarray
    machine: FactorizationMachine

    def scores(self, texts: pa.Array) -> pa.Array:
        features = _project_terms(self.terms, hash_terms(texts)).dense(
            np.arange(len(texts)), len(self.terms)
        )
        return pa.array(self.machine.probabilities(features.astype(np.float64)))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 2048,
    rank: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a model on the documents labeled 0 or 1 in ``labels``; other labels are ignored.

    Samples up to ``max_examples`` documents by id hash, at most half of that per class. Term
    extraction and feature selection run in Spark; only the ``max_terms`` most predictive or
    frequent terms are collected to the driver for training. An id with both labels is treated as
    toxic, and an id with multiple texts is deduplicated to one. If either class has no examples,
    the model gives every text the same score.
    """
    with working_files():
        sampled_labels = _sample_labels(
            labels, id_column, label_column, max_examples // 2
        )
        texts = docs.select(
            column_named(id_column).alias("id"),
            text_or_empty(text_column).alias("text"),
        )
        texts = texts.join(broadcast(sampled_labels), "id")
        texts = texts.groupBy("id", "label").agg(F.min("text").alias("text"))
        terms = map_chunks(
            col("text"), lambda chunk: _to_arrow(hash_terms(chunk)), ROW_TYPE
        )
        examples = materialize(texts.select("id", "label", terms.alias("row")))

        vocabulary, chi_squared = _select_features(examples, max_terms)
        project_udf = arrow_udf(
            lambda rows: _to_arrow(_project_terms(vocabulary, _from_arrow(rows))),
            ROW_TYPE,
        )
        table = examples.withColumn("row", project_udf("row")).toArrow().sort_by("id")

    # Regularize terms with a low chi-squared more strongly; rare terms would otherwise overfit.
    penalties = 0.03 + 30 / (1 + np.square(chi_squared / 5))
    features = _from_arrow(table["row"].combine_chunks())
    return ToxicityModel(
        vocabulary,
        fit_factorization_machine(features, table["label"].to_numpy(), penalties, rank),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``score`` (0 to 1, higher is more likely toxic), without a shuffle.

    Null and empty texts are scored as having no terms. Texts are not truncated, and term counts are
    normalized by length, so length alone does not raise a score. Each row is scored independently
    from its text. Other columns are preserved, including nulls. Empty input returns an empty
    DataFrame.
    """
    return docs.withColumn(
        "score", map_chunks(text_or_empty(text_column), model.scores, "double")
    )


def hash_terms(texts: pa.Array) -> SparseRows:
    """Hash each text's lowercased words and stems into a sparse row of scaled term frequencies."""
    tokens = split_words(texts)
    token_parts = pc.split_pattern_regex(
        pc.utf8_lower(tokens.distinct), r"[^\pL\pN\pM]+"
    )
    words = dictionary_encode_tokens(token_parts)
    word_ids = (
        list_array(sizes_to_offsets(words.counts), words.ids)
        .take(tokens.ids)
        .flatten()
        .to_numpy()
    )
    doc_indices = np.repeat(parent_indices(tokens.counts), words.counts[tokens.ids])

    word_lengths = pc.utf8_length(words.distinct).to_numpy()[word_ids]
    keys = []
    for stem_length in (0, *STEM_LETTERS):
        forms = (
            pc.utf8_slice_codeunits(words.distinct, 0, stem_length)
            if stem_length
            else words.distinct
        )
        hashes = (
            splitmix64(hash_strings(forms) + stem_length) >> (64 - HASH_BITS)
        ).view(np.int64)
        keys.append(
            (doc_indices << HASH_BITS | hashes[word_ids])[word_lengths > stem_length]
        )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)

    row_indices = keys >> HASH_BITS
    n_words = np.bincount(doc_indices, minlength=len(texts))
    values = np.sqrt(
        np.minimum(counts * WORDS_PER_USE / (n_words[row_indices] + EXTRA_WORDS), 1)
    )
    offsets = sizes_to_offsets(np.bincount(row_indices, minlength=len(texts)))
    terms = (keys - (row_indices << HASH_BITS)).astype(np.int32)
    return SparseRows(offsets, terms, values.astype(np.float32))


def _sample_labels(
    labels: DataFrame, id_column: str, label_column: str, max_per_class: int
) -> DataFrame:
    label = column_named(label_column).cast("int")
    labels_by_id = labels.filter(label.isin(0, 1)).groupBy(
        column_named(id_column).alias("id")
    )
    labels_by_id = labels_by_id.agg(F.max(label).alias("label"))
    non_toxic, toxic = (
        labels_by_id.filter(col("label") == value)
        .orderBy(xxhash64("id"))
        .limit(max_per_class)
        for value in (0, 1)
    )
    return non_toxic.unionByName(toxic)


def _select_features(
    examples: DataFrame, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected term hashes, sorted ascending, and their chi-squared against the label.

    A quarter are selected by document frequency, because a term may matter only in an interaction.
    """
    n_examples, n_toxic = examples.agg(count("*"), F.sum("label")).first()
    if n_toxic in (None, 0, n_examples):
        return np.empty(0, np.int32), np.empty(0)

    doc_freq = count("*")
    toxic_rate = n_toxic / n_examples
    variance = doc_freq * toxic_rate * (1 - toxic_rate) * (1 - doc_freq / n_examples)
    chi_squared = zeroifnull(
        try_divide(F.pow(F.sum("label") - doc_freq * toxic_rate, 2), variance)
    )
    term_stats = materialize(
        examples.select("label", explode("row.columns").alias("term"))
        .groupBy("term")
        .agg(doc_freq.alias("uses"), chi_squared.alias("evidence"))
        .filter(col("uses") > 1)
    )
    most_frequent = term_stats.orderBy(desc("uses"), "term").take(max_terms // 4)
    most_predictive = term_stats.orderBy(desc("evidence"), "term").take(
        max_terms - len(most_frequent)
    )
    selected = dict(
        sorted((row.term, row.evidence) for row in most_frequent + most_predictive)
    )
    return np.array([*selected], np.int32), np.array([*selected.values()])


def _project_terms(vocabulary: np.ndarray, rows: SparseRows) -> SparseRows:
    """Drop out-of-vocabulary terms and map the remaining hashes to their ``vocabulary`` indices."""
    indices = pc.index_in(pa.array(rows.columns), value_set=pa.array(vocabulary))
    in_vocabulary = np.asarray(indices.is_valid())
    columns = indices.drop_null().to_numpy()
    return SparseRows(
        sizes_to_offsets(in_vocabulary)[rows.offsets],
        columns,
        rows.values[in_vocabulary],
    )


def _to_arrow(rows: SparseRows) -> pa.StructArray:
    columns, values = (
        list_array(rows.offsets, part) for part in (rows.columns, rows.values)
    )
    return struct_array(columns=columns, values=values)


def _from_arrow(rows: pa.StructArray) -> SparseRows:
    columns, values = rows.flatten()
    offsets = sizes_to_offsets(columns.value_lengths().to_numpy())
    return SparseRows(
        offsets, columns.flatten().to_numpy(), values.flatten().to_numpy()
    )
