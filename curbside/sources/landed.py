"""Read downloaded files from a manifest of download results, without listing the landing directory.

Spark's readers collect every file's status on the driver before reading. Here the paths stay in a
DataFrame, and each task opens its own files through the filesystem that wrote them.
``manifest`` has ``uri``, ``byte_count`` and ``landed_path``, a path under ``landing_dir``.
"""

import gzip
import re
from codecs import BOM_UTF8
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    least,
    lit,
    replace,
    sequence,
    substr,
    timestamp_millis,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from curbside.sources.inbox import is_corrupt
from curbside.workspace import qualify_path, get_task_filesystem

# Lines are read in splits of this size, so several tasks can read one file in parallel.
SPLIT_BYTES = 4 << 20
TASK_BYTES = 128 << 20
_SEARCH_BYTES = 1 << 16

_LINES_SCHEMA = pa.schema(
    {"path": pa.string(), "split_start": pa.int64(), "lines": pa.list_(pa.binary())}
)
_BODIES_SCHEMA = pa.schema(
    {"uri": pa.string(), "written_ms": pa.int64(), "body": pa.binary()}
)

# Takes a filesystem, a path and the split to read; yields (row, size in bytes) pairs.
_Reader = Callable[[FileSystem, str, dict], Iterator[tuple[dict, int]]]


def read_landed_lines(manifest: DataFrame, landing_dir: str, pattern: str) -> DataFrame:
    """Read ``path``, ``split_start`` and ``line_text`` from the files whose path URI matches.

    Line splitting matches Spark's text reader, and each split's lines are contiguous and in order.
    A corrupt gzip file produces a single null line.
    """
    # Spark's readers omit an empty URI authority from the paths they report.
    base_uri = (
        qualify_path(manifest.sparkSession, landing_dir)
        .replace(":///", ":/", 1)
        .rstrip("/")
    )
    path = concat(lit(base_uri), replace("name", lit("%"), lit("%25")))
    files = _get_non_empty_files(manifest, landing_dir).select(
        "name", "byte_count", path.alias("path")
    )
    file_size = col("byte_count")
    split_size = when(col("name").endswith(".gz"), file_size).otherwise(SPLIT_BYTES)
    splits = (
        files.where(col("path").rlike(pattern))
        .withColumn("split_start", explode(sequence(lit(0), file_size - 1, split_size)))
        .withColumn("byte_count", least(split_size, file_size - col("split_start")))
    )
    lines = _read_in_tasks(splits, landing_dir, _read_split, _LINES_SCHEMA).select(
        "path", "split_start", explode("lines").alias("line_text")
    )
    return lines.withColumn("line_text", col("line_text").cast("string"))


def read_landed_bodies(manifest: DataFrame, landing_dir: str) -> DataFrame:
    """Read each non-empty file as one row with ``uri``, ``fetched_at`` and the full ``body``."""
    return _read_in_tasks(
        _get_non_empty_files(manifest, landing_dir),
        landing_dir,
        _read_body,
        _BODIES_SCHEMA,
    ).select(
        "uri",
        timestamp_millis("written_ms").cast("timestamp_ntz").alias("fetched_at"),
        col("body").cast("string"),
    )


def _get_non_empty_files(manifest: DataFrame, landing_dir: str) -> DataFrame:
    """Return the non-empty downloads, with ``name`` as the path relative to ``landing_dir``."""
    relative_path = substr("landed_path", lit(len(landing_dir.rstrip("/")) + 1))
    return manifest.where(col("byte_count") > 0).select(
        "uri", "byte_count", relative_path.alias("name")
    )


def _read_in_tasks(
    splits: DataFrame, landing_dir: str, read_fn: _Reader, schema: pa.Schema
) -> DataFrame:
    spark = splits.sparkSession
    filesystem, root = get_task_filesystem(spark, landing_dir)

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, buffered_bytes = [], 0
            for split in batch.to_pylist():
                for row, size in read_fn(filesystem, root + split["name"], split):
                    rows.append(split | row)
                    buffered_bytes += size
                    if buffered_bytes >= SPLIT_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    total_bytes = splits.agg(F.sum("byte_count")).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // TASK_BYTES
    )
    return splits.repartition(num_partitions).mapInArrow(
        read_batches, from_arrow_schema(schema)
    )


def _read_body(
    filesystem: FileSystem, path: str, _: dict
) -> Iterator[tuple[dict, int]]:
    with filesystem.open_input_stream(path) as file:
        body = file.read()
    yield {
        "written_ms": filesystem.get_file_info(path).mtime_ns // 10**6,
        "body": body,
    }, len(body)


def _read_split(
    filesystem: FileSystem, path: str, split: dict
) -> Iterator[tuple[dict, int]]:
    is_gzip = path.endswith(".gz")
    start = split["split_start"]
    if is_gzip and is_corrupt(split["path"]):
        yield {"lines": [None]}, 0
        return
    with filesystem.open_input_file(path) as file:
        chunks = (
            _iter_gzip_chunks(file)
            if is_gzip
            else [_read_lines_in_range(file, start, split["byte_count"])]
        )
        for index, chunk in enumerate(chunks):
            text = chunk.removeprefix(BOM_UTF8) if start == index == 0 else chunk
            yield {"lines": text.splitlines()}, len(text)


def _iter_gzip_chunks(file: pa.NativeFile) -> Iterator[bytes]:
    """Yield a gzip file's decompressed content in chunks that end on line boundaries."""
    decompressed = gzip.GzipFile(fileobj=file, mode="rb")
    while chunk := decompressed.read(SPLIT_BYTES):
        yield chunk + decompressed.readline()


def _read_lines_in_range(file: pa.NativeFile, start: int, length: int) -> bytes:
    """Read the complete lines that begin in the byte range ``[start, start + length)``."""
    start_offset = _find_next_line_start(file, start)
    end_offset = _find_next_line_start(file, start + length)
    return (
        file.read_at(end_offset - start_offset, start_offset)
        if end_offset > start_offset
        else b""
    )


def _find_next_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the start of the first line at or after ``offset``, or the file size if none."""
    if offset in (0, file.size()):
        return offset
    for start in range(offset - 1, file.size(), _SEARCH_BYTES):
        if match := re.search(rb"[\r\n]", file.read_at(_SEARCH_BYTES, start)):
            end = start + match.start()
            return end + (2 if file.read_at(2, end) == b"\r\n" else 1)
    return file.size()
