"""Applying a user-defined Python function to every document in a table."""

import json
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

_OUTCOME_TYPE = pa.struct(
    {
        "failed": pa.bool_(),
        "record_count": pa.int32(),
        "result_json": pa.string(),
        "error": pa.string(),
    }
)


def map_documents(
    documents: DataFrame, func: Callable[..., Any], /, **kwargs: Any
) -> DataFrame:
    """Replace ``body`` with the outcome of ``func(body, **kwargs)``.

    The function may return any JSON-serializable value, which is stored in ``result_json``. For a
    list, ``record_count`` holds its length. If the function raises, only that row is marked
    ``failed``, with the exception in ``error``.
    """

    def process_document(body: str | None) -> dict:
        try:
            result = func(body, **kwargs)
            result_json = json.dumps(result, allow_nan=False)
        except Exception as error:
            return {"failed": True, "error": ascii(error)}
        record_count = len(result) if isinstance(result, list) else None
        return {
            "failed": False,
            "record_count": record_count,
            "result_json": result_json,
        }

    @arrow_udf(from_arrow_type(_OUTCOME_TYPE))
    def process_batch(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [process_document(body.as_py()) for body in bodies], _OUTCOME_TYPE
        )

    other_cols = [name for name in documents.columns if name != "body"]
    # Mark the UDF nondeterministic so that Spark never calls it again to evaluate a filter.
    outcome = process_batch.asNondeterministic()("body")
    return documents.select(*other_cols, outcome.alias("_outcome")).select(
        *other_cols, "_outcome.*"
    )
