"""Helpers for applying vectorized functions to a column in chunks of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Bounds worker memory, since vectorized code needs tens of bytes per byte of input text.
CHUNK_BYTES = 2 << 20
# Overhead added to each row's size, so that chunks of very small rows are also bounded.
ROW_BYTES = 512

Tool = TypeVar("Tool")


def map_chunks(
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply an Arrow array function to a non-null string or binary column in chunks.

    Values are never split, even if they exceed the chunk size.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in chunk_slices(
                pc.binary_length(batch).to_numpy(), chunk_bytes
            ):
                yield func(batch[row_slice])
            # Otherwise Arrow's memory pool retains its peak allocation for the worker's lifetime.
            pa.default_memory_pool().release_unused()

    return arrow_udf(apply, return_type)(column)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Tool]
) -> Callable[[], Tool]:
    """Return a getter for tasks that calls ``factory`` once per Python worker.

    Workers retain broadcast values across tasks, so the object and its caches are reused.
    """
    cache = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_or_create() -> Tool:
        if "tool" not in cache.value:
            cache.value["tool"] = cloudpickle.loads(cache.value["build"])()
        return cache.value["tool"]

    return get_or_create


def chunk_slices(sizes: np.ndarray, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Split rows into contiguous slices that exceed ``chunk_bytes`` by at most one row."""
    chunk_ids = sizes_to_offsets(sizes.astype(np.int64) + ROW_BYTES)[:-1] // chunk_bytes
    starts = np.flatnonzero(starts_run(chunk_ids)).tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(sizes)])]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets in a flattened array, plus the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of each flattened element's parent list, given the list sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def local_indices(sizes: np.ndarray) -> np.ndarray:
    """Return each flattened element's position within its parent list, given the list sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def starts_run(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
