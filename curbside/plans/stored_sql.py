"""Run user-supplied SQL over named input files and save the result to a table."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbside.sinks.tables import store
from curbside.sources.csv_tables import read_text_csv, with_inferred_types
from curbside.sources.documents import read_json_records

FORMATS = ("parquet", "csv", "json", "jsonl")


def read_by_extension(
    spark: SparkSession, path: str, unset: StructType | None = None
) -> DataFrame:
    """Read a file or directory, inferring types. A ``.json`` file must be one array of records."""
    extension = re.search(r"\.(\w+?)(?:\.gz)?/?$", path)
    if not extension or extension[1] not in FORMATS:
        raise ValueError(f"{path} does not end in one of {', '.join(FORMATS)}")
    if extension[1] == "parquet":
        return spark.read.parquet(path)
    if extension[1] == "csv":
        return with_inferred_types(read_text_csv(spark, path))
    return read_json_records(spark, path, extension[1] == "json", unset)


def store_sql(
    spark: SparkSession,
    statement: str,
    inputs: Mapping[str, str | DataFrame],
    table: str,
    parameters: Mapping[str, object] | None = None,
    unset: StructType | None = None,
) -> DataFrame:
    """Replace ``table`` with the result of ``statement`` and return the stored rows.

    In the statement, ``{name}`` refers to the path or DataFrame ``inputs[name]``, and ``:name``
    binds ``parameters[name]``. Catalog tables are referenced by name. ``unset`` provides fallback
    types for JSON fields that have no values, so the statement still runs on such input.
    """
    input_dfs = {
        name: (
            read_by_extension(spark, source, unset)
            if isinstance(source, str)
            else source
        )
        for name, source in inputs.items()
    }
    return store(spark.sql(statement, dict(parameters or {}), **input_dfs), table)
