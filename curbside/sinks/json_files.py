"""Write records to JSON files in parallel, with each task writing its own partition."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json


def write_json_records(df: DataFrame, output_dir: str) -> DataFrame:
    """Write ``df`` to a new directory as JSON Lines, keeping null fields, and read it back."""
    df.write.json(output_dir, ignoreNullFields=False)
    return df.sparkSession.read.json(output_dir, df.schema, mode="FAILFAST")


def write_json_arrays(df: DataFrame, output_dir: str) -> None:
    """Write ``df`` to a new directory as one file per partition, each a top-level JSON array."""
    json_df = df.select(to_json(struct("*"), {"ignoreNullFields": "false"}))
    json_df.mapInArrow(_array_lines, "line string").write.option(
        "maxRecordsPerFile", 0
    ).text(output_dir)


def _array_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    array_started = False
    for batch in filter(len, batches):
        json_records = batch.column(0).cast(pa.string())
        prefixes = pa.array(
            ["," if array_started else "[", *"," * (len(json_records) - 1)]
        )
        yield pa.record_batch(
            {"line": pc.binary_join_element_wise(prefixes, json_records, "")}
        )
        array_started = True
    yield pa.record_batch({"line": ["]" if array_started else "[]"]})
