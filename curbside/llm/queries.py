"""Queries that run each corpus operator on a table in a data directory and summarize the output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from curbside.llm.dedup.exact import find_exact_duplicates
from curbside.llm.dedup.minhash import MinHash
from curbside.llm.dedup.near import find_near_copies
from curbside.llm.filters.repetition import measure_repetition
from curbside.llm.filters.toxicity import score_toxicity, train_toxicity_model
from curbside.llm.filters.urls import ALLOW, BLOCK, classify_urls, create_rules_df
from curbside.llm.mixing.mixture import mix_sources
from curbside.llm.mixing.targets import assign_cyclic_weights
from curbside.llm.sensitive.personal_data import (
    find_personal_data,
    label_by_patterns,
    train_tagger,
)
from curbside.llm.sensitive.personal_patterns import ENTITY_TYPES
from curbside.llm.sensitive.secret_rules import BASE_RULES
from curbside.llm.sensitive.secrets import scan_for_secrets
from curbside.llm.sensitive.spans import count_spans_of_kind, spans_as_text
from curbside.llm.tokens.byte_pairs import encode_texts
from curbside.llm.tokens.pretrained import tokenize_texts
from curbside.llm.tokens.shards import read_token_shards, write_token_shards
from curbside.llm.tokens.vocabularies import vocabulary_path
from curbside.sources.datasets import read_dataset
from curbside.sources.scans import ensure_scan_parallelism
from curbside.workspace import create_step_dir

URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
BYTE_PAIR_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER, END_ID = "word_bpe_49k.json", 2
FOLDS = 5


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "documents", own_schema=True)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, at 80% similarity on four-word shingles."""
    return find_near_copies(read_documents(spark, data_dir), MinHash(shingle_words=4))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group after whitespace normalization."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return measure_repetition(_read_repartitioned_texts(spark, data_dir)).drop("text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-matching rule and the verdict for each page's URL."""
    pages = read_dataset(spark, data_dir, "pages", own_schema=True).select(
        "page_id", "url"
    )
    return classify_urls(pages, create_rules_df(spark, URL_RULES)).drop("url")


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded bytes."""
    ranks_path = vocabulary_path(BYTE_PAIR_RANKS)
    ids_as_text = array_join(col("token_ids").cast("array<string>"), ",")
    return encode_texts(
        _read_repartitioned_texts(spark, data_dir), ranks_path, round_trip=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids_as_text, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with one of five folds held out."""
    held_out = crc32(col("doc_id").cast("string")) % FOLDS == 0
    labels = read_dataset(spark, data_dir, "labels", own_schema=True).filter(~held_out)
    docs = _read_texts(spark, data_dir)
    return score_toxicity(docs, train_toxicity_model(docs, labels)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def token_shard_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Huffman-coded token shards; read back each document's offset, length and checksum."""
    tokenizer_path = vocabulary_path(WORD_TOKENIZER)
    output_dir = f"{create_step_dir(spark)}/tokens"
    tokens = tokenize_texts(
        _read_repartitioned_texts(spark, data_dir), tokenizer_path, END_ID, by_word=True
    )
    write_token_shards(tokens, output_dir)
    stored = read_token_shards(spark, output_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("packed_ids").alias("ids_crc32")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document using patterns and a tagger trained on their matches."""
    docs = _read_repartitioned_texts(spark, data_dir)
    detections = find_personal_data(docs, train_tagger(label_by_patterns(docs)))
    return detections.select(
        "doc_id", *_span_summary(col("pattern_spans"), col("spans"), [*ENTITY_TYPES])
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the word count sampled from each document for a mixture the size of the corpus."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "source")
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).report()


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect secrets in each document with a full scan, starting from an empty ledger."""
    detections = scan_for_secrets(
        _read_texts(spark, data_dir), ledger=create_step_dir(spark)
    )
    kinds = [rule.kind for rule in BASE_RULES]
    base_spans = F.filter("secrets", lambda span: span["kind"].isin(kinds))
    return detections.select(
        "doc_id", *_span_summary(base_spans, col("secrets"), kinds)
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def _read_repartitioned_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read texts with enough parallelism for operators that do most work in the scan stage."""
    return ensure_scan_parallelism(_read_texts(spark, data_dir))


def _span_summary(base_spans: Column, spans: Column, kinds: list[str]) -> list[Column]:
    return [
        *(count_spans_of_kind(base_spans, kind).alias(f"n_{kind}") for kind in kinds),
        sha2(spans_as_text(base_spans), 256).alias("base_sha256"),
        spans_as_text(spans).alias("spans"),
    ]
