"""Corpus preprocessing pipeline: quality filtering, deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve their input columns. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from curbside.llm.dedup.exact import drop_exact_duplicates
from curbside.llm.dedup.minhash import MinHash
from curbside.llm.dedup.near import drop_near_duplicates
from curbside.llm.filters.repetition import drop_repetitive
from curbside.llm.mixing.mixture import mix_sources
from curbside.llm.mixing.targets import assign_cyclic_weights
from curbside.llm.queries import BYTE_PAIR_RANKS, SOURCE_WEIGHTS, read_documents
from curbside.llm.tokens.byte_pairs import encode_texts
from curbside.llm.tokens.vocabularies import vocabulary_path
from curbside.session import build_session
from curbside.workspace import stored_result


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too repetitive or too short, including null and empty ones."""
    return drop_repetitive(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates using MinHash with five-word shingles and an 80% similarity threshold.

    Keeps the smallest id in each cluster, as well as all rows with a null id.
    """
    return drop_near_duplicates(docs, MinHash(shingle_words=5, percent=80))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to each source's weight, including the null source."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).documents()


def encode_byte_pairs(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its BPE ``token_ids``, token count and SHA-256 of the decoded text."""
    encoded = encode_texts(docs, vocabulary_path(BYTE_PAIR_RANKS), round_trip=True)
    n_tokens = size("token_ids").cast("long")
    digest = sha2("decoded", 256)
    summary_cols = {"n_tokens": n_tokens, "decoded_sha256": digest}
    return encoded.withColumns(summary_cols).drop("text", "decoded")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("byte_pair_encoding", encode_byte_pairs),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared directory."""
    return _materialize_stage(len(STAGES) - 1, spark, sf_dir)


@stored_result
def _materialize_stage(stage_no: int, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize a stage's output. Its intermediate input is deleted once the write completes."""
    docs = (
        _materialize_stage(stage_no - 1, spark, sf_dir)
        if stage_no
        else read_documents(spark, sf_dir)
    )
    _, stage = STAGES[stage_no]
    return stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="a new folder for the encoded documents, as Parquet"
    )
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
