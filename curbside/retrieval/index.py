"""Build the embedding index by chunking and embedding the latest version of each document.

``documents`` has the columns ``doc_id``, ``uri``, ``fetched_at`` and ``body``, one row per fetch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, posexplode, regexp_extract_all, regexp_replace

from curbside.operators.ranking import latest_per_key
from curbside.operators.similarity import EMBEDDING
from curbside.retrieval.models import HASHED_TOKENS, EmbeddingModel
from curbside.sinks.tables import append_rows, create_table, read_table, store

PASSAGE_WORDS = 100
VERSION = ["fetched_at", "doc_id"]
INDEX_COLUMNS = ["uri", "doc_id", "passage_no", "passage", EMBEDDING]


def get_latest_documents(documents: DataFrame) -> DataFrame:
    """Return the latest record for each URI, even if it has no body."""
    return latest_per_key(documents.select("uri", *VERSION, "body"), ["uri"], VERSION)


def split_into_passages(body: Column | str, max_words: int = PASSAGE_WORDS) -> Column:
    """Collapse whitespace and split the text into passages of up to ``max_words`` words."""
    normalized = regexp_replace(body, r"\s+", " ")
    return regexp_extract_all(
        normalized, lit(rf"[^ ]++(?: [^ ]++){{0,{max_words - 1}}}+"), 0
    )


def embed_passages(documents: DataFrame, model: EmbeddingModel) -> DataFrame:
    """Return one row per passage with its embedding and all document columns except ``body``."""
    passages = posexplode(split_into_passages("body")).alias("passage_no", "passage")
    return (
        documents.select("*", passages)
        .drop("body")
        .withColumn(EMBEDDING, model.embed("passage"))
    )


def rebuild_index(
    documents: DataFrame,
    table: str,
    model: EmbeddingModel = HASHED_TOKENS,
    drop: bool = True,
) -> DataFrame:
    """Write the index to ``table`` and return it. Overwrite if ``drop`` is true, else append."""
    passages = embed_passages(get_latest_documents(documents), model).select(
        *INDEX_COLUMNS
    )
    if drop:
        return store(passages, table)
    create_table(documents.sparkSession, table, passages.schema)
    append_rows(passages, table)
    return read_table(documents.sparkSession, table)
