"""Retrieval jobs that run against a data directory using stub models."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbside.operators.similarity import CELL, EMBEDDING
from curbside.retrieval.answering import (
    answer_from_documents,
    answer_without_context,
    build_chat_requests,
)
from curbside.retrieval.cells import MAX_CELLS, CellIndex
from curbside.retrieval.comparison import compare_answers, feature_recall
from curbside.retrieval.index import rebuild_index
from curbside.retrieval.search import search_passages
from curbside.sinks.tables import read_table
from curbside.sources.datasets import read_dataset
from curbside.sources.downloads import fetch_documents, read_recorded_responses
from curbside.workspace import new_dir_path, create_namespace

# Dimension of the precomputed embeddings for the manual passages and prompts.
STORE_DIMENSIONS = 32


def rebuild_embedding_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the embedding index for the latest release notes."""
    return rebuild_index(
        read_dataset(spark, data_dir, "release_notes"), _index_table(spark)
    )


def index_downloaded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the Markdown files from the download host and return the index table."""
    responses_df = read_recorded_responses(spark, data_dir, ending=".md")
    return rebuild_index(
        fetch_documents(responses_df, new_dir_path(spark, "landing")),
        _index_table(spark),
    )


def answer_with_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex the release notes and answer each prompt using the retrieved passages."""
    notes_df = read_dataset(spark, data_dir, "release_notes")
    return answer_from_documents(
        notes_df, _read_prompts(spark, data_dir), _index_table(spark)
    )


def answer_without_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each prompt without retrieved context, as a baseline."""
    return answer_without_context(_read_prompts(spark, data_dir))


def compare_answers_with_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each prompt with and without retrieval, and score both against the release notes."""
    prompts_df = _read_prompts(spark, data_dir)
    table = _index_table(spark)
    rag_answers_df = answer_from_documents(
        read_dataset(spark, data_dir, "release_notes"), prompts_df, table
    )
    return compare_answers(
        prompts_df,
        rag_answers_df,
        answer_without_context(prompts_df),
        read_table(spark, table),
    )


def release_feature_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature recall of the retrieved passages and answers for each release question."""
    notes_df = read_dataset(spark, data_dir, "release_notes")
    questions_df = read_dataset(spark, data_dir, "release_questions")
    prompts_df = questions_df.withColumnRenamed("question_id", "prompt_id")
    rag_answers_df = answer_from_documents(notes_df, prompts_df, _index_table(spark))
    recall_df = feature_recall(
        prompts_df, notes_df, rag_answers_df, answer_without_context(prompts_df)
    )
    return recall_df.withColumnRenamed("prompt_id", "question_id")


def retrieve_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most similar manual passages for each prompt."""
    hits_df = search_passages(
        _read_prompts(spark, data_dir),
        _read_passage_vectors(spark, data_dir),
        STORE_DIMENSIONS,
    )
    return hits_df.select("prompt_id", "hit_rank", "passage_id", "score")


def assemble_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a chat request for each non-blank prompt, with manual passages as context."""
    prompts_df = _read_prompts(spark, data_dir)
    passages_df = read_dataset(spark, data_dir, "manual_passages").filter(
        col("passage") != ""
    )
    requests_df = build_chat_requests(
        prompts_df, search_passages(prompts_df, passages_df, STORE_DIMENSIONS)
    )
    return requests_df.dropna(subset="user_message").select(
        "prompt_id",
        "system_message",
        "user_message",
        col("hits.passage_id").alias("passage_ids"),
    )


def cluster_passage_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the manual passage embeddings into 16 index cells and return the assignments."""
    indexed_df = _cell_index(spark).build(
        read_dataset(spark, data_dir, "manual_passages"), cells=16
    )
    return indexed_df.select("passage_id", CELL, "squared_distance")


def approx_retrieve_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top three passages per prompt, probing only candidate index cells."""
    index = _cell_index(spark)
    vectors_df = _read_passage_vectors(spark, data_dir)
    num_cells = min(max(2, math.isqrt(vectors_df.count()) // 2), MAX_CELLS)
    index.build(vectors_df, num_cells)
    hits_df = index.search(_read_prompts(spark, data_dir))
    return hits_df.select("prompt_id", "passage_id", "hit_rank", "score")


def _read_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "chat_prompts")


def _read_passage_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "manual_passages").select(
        "passage_id", EMBEDDING
    )


def _index_table(spark: SparkSession) -> str:
    return f"{create_namespace(spark)}.release_note_index"


def _cell_index(spark: SparkSession) -> CellIndex:
    return CellIndex(f"{create_namespace(spark)}.manual", STORE_DIMENSIONS)
