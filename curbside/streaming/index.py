"""Incrementally update an embedding index as documents arrive or change."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from curbside.operators.joins import broadcast_if_small
from curbside.operators.ranking import latest_per_key
from curbside.retrieval.index import (
    INDEX_COLUMNS,
    VERSION,
    get_latest_documents,
    embed_passages,
)
from curbside.retrieval.models import HASHED_TOKENS, EmbeddingModel
from curbside.sinks.leases import confirm_leases, sole_writer
from curbside.sinks.tables import append_rows, create_table, read_table, replace_table
from curbside.streaming.runs import catch_up
from curbside.workspace import materialize, working_files

LOAD_ID_COLUMN = "load_id"


@dataclass(frozen=True)
class IncrementalIndex:
    """Passage index for the latest version of each URI, backed by two append-only tables.

    ``table`` stores the passages from every load, and ``<table>_versions`` maps each document
    version to its load. A version is committed only after all its passages are written, so an
    interrupted load is never partially visible. An emptied document acts as a tombstone: it is a
    version with no passages, and late-arriving older versions are ignored. :meth:`compact`
    removes obsolete rows.
    """

    table: str
    model: EmbeddingModel = HASHED_TOKENS

    def start(self, documents: DataFrame, checkpoint: str) -> StreamingQuery:
        for table, df in self._rows_by_table(documents).items():
            create_table(documents.sparkSession, table, df.schema)
        return catch_up(documents, checkpoint, lambda batch_df, _: self.apply(batch_df))

    def passages(self, spark: SparkSession) -> DataFrame:
        return self._live_passages(spark).select(*INDEX_COLUMNS)

    @working_files()
    def apply(self, documents: DataFrame) -> None:
        """Embed and append documents that are new or newer than their indexed version."""
        spark = documents.sparkSession
        incoming_docs = materialize(get_latest_documents(documents))
        with sole_writer(spark, self.table):
            for table, df in self._rows_by_table(incoming_docs).items():
                create_table(spark, table, df.schema)
            newer_docs = materialize(
                _filter_newer_documents(
                    read_table(spark, self._versions), incoming_docs
                )
            )
            if newer_docs.isEmpty():
                return
            for table, df in self._rows_by_table(newer_docs).items():
                confirm_leases()
                append_rows(df, table)

    def compact(self, spark: SparkSession) -> None:
        """Rewrite both tables, dropping superseded versions and rows from interrupted loads."""
        with sole_writer(spark, self.table):
            replace_table(
                self._live_passages(spark).select(*INDEX_COLUMNS, LOAD_ID_COLUMN),
                self.table,
            )
            replace_table(self._latest_versions(spark), self._versions)

    @property
    def _versions(self) -> str:
        return f"{self.table}_versions"

    def _latest_versions(self, spark: SparkSession) -> DataFrame:
        return latest_per_key(read_table(spark, self._versions), ["uri"], VERSION)

    def _live_passages(self, spark: SparkSession) -> DataFrame:
        latest_versions = self._latest_versions(spark)
        return read_table(spark, self.table).join(
            latest_versions, ["uri", LOAD_ID_COLUMN], "left_semi"
        )

    def _rows_by_table(self, documents: DataFrame) -> dict[str, DataFrame]:
        """Return the rows a new load appends to each table, in the required write order."""
        load_df = documents.withColumn(LOAD_ID_COLUMN, lit(uuid.uuid4().hex))
        return {
            self.table: embed_passages(load_df, self.model).select(
                *INDEX_COLUMNS, LOAD_ID_COLUMN
            ),
            self._versions: load_df.select("uri", *VERSION, LOAD_ID_COLUMN),
        }


def _filter_newer_documents(versions: DataFrame, documents: DataFrame) -> DataFrame:
    version = struct(*VERSION)
    matched_versions = versions.join(
        broadcast_if_small(documents.select("uri")), "uri", "left_semi"
    )
    latest_versions = matched_versions.groupBy("uri").agg(F.max(version).alias("held"))
    is_newer = isnull("held") | (version > col("held"))
    return documents.join(latest_versions, "uri", "left").filter(is_newer).drop("held")
