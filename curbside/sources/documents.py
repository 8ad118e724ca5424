"""Whole-file readers for JSON responses and text documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import StructType


def read_documents(
    spark: SparkSession, path: str, id_column: str = "doc_id"
) -> DataFrame:
    """Read each file under ``path`` as one row with an id, ``uri``, ``fetched_at`` and ``body``.

    The id is a hash of the path, and ``fetched_at`` is the file's modification time.
    """
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return files.select(
        xxhash64("_metadata.file_path").alias(id_column),
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("fetched_at"),
        col("value").alias("body"),
    )


def read_json_records(
    spark: SparkSession,
    path: str,
    arrays: bool = False,
    fallback_schema: StructType | None = None,
) -> DataFrame:
    """Read JSON records, inferring the schema from all of them. Fail on a malformed record.

    Files hold one record per line or, with ``arrays``, one top-level array of records each. Types
    cannot be inferred for keys that are always null or missing; ``fallback_schema`` supplies them.
    """
    options = {
        "multiLine": arrays,
        "mode": "FAILFAST",
        "dropFieldIfAllNull": fallback_schema is not None,
    }
    records = spark.read.json(path, **options)
    missing_fields = [
        field for field in fallback_schema or () if field.name not in records.columns
    ]
    return records.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    )
