"""Text spans as half-open ranges of code point offsets, with regex matching helpers."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, concat_ws, size, transform

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def spans_to_arrow(spans: Sequence[Sequence[Span]]) -> pa.ListArray:
    fields = {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
    return pa.array(
        [[*map(tuple, row_spans)] for row_spans in spans], pa.list_(pa.struct(fields))
    )


def rows_matching(texts: pa.Array, pattern: str) -> list[int]:
    """Return indices of matching texts. RE2 runs in linear time and is much faster than Python."""
    return np.flatnonzero(pc.match_substring_regex(texts, pattern)).tolist()


def spans_as_text(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    entries = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(entries, ",")


def count_spans_of_kind(spans: Column, kind: str) -> Column:
    return size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")
