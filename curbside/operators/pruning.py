"""Pruning filters that limit a large table scan to the data a batch can affect."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import date_from_unix_date, lit, unix_date
from pyspark.sql.types import DateType

MAX_FILTER_RANGES = 128


def build_range_filter(rows: DataFrame, expr: Column) -> Callable[[Column], Column]:
    """Return a predicate builder that matches at least every value of ``expr`` in ``rows``.

    The predicate is a few simple ranges, so it supports partition pruning and pushdown to Parquet
    statistics. Dates also match the wall-clock timestamps on those days. If there are too many
    ranges, the closest ones are merged. ``expr`` must be a date or integer with low enough
    cardinality to partition a table by.
    """
    values = rows.select(expr.alias("value")).distinct()
    is_date = isinstance(values.schema["value"].dataType, DateType)
    # Collect dates as epoch days: converting them back from Python would change calendars.
    int_values = (
        values.select(unix_date("value") if is_date else "value").toArrow().column(0)
    )
    ranges = _ranges(np.sort(int_values.drop_null().to_numpy().astype(np.int64)))

    def to_literal(value: int) -> Column:
        return date_from_unix_date(lit(value)) if is_date else lit(value)

    def build_predicate(column: Column) -> Column:
        predicates = [
            (column >= to_literal(start)) & (column < to_literal(end))
            for start, end in ranges
        ]
        return _any_of(
            [*predicates, column.isNull() if int_values.null_count else lit(False)]
        )

    return build_predicate


def build_value_filter(rows: DataFrame, expr: Column) -> Column:
    """Build a filter on ``expr`` matching at least all its values in ``rows``, including null."""
    return build_range_filter(rows, expr)(expr)


def _ranges(sorted_values: np.ndarray) -> list[tuple[int, int]]:
    gaps = np.diff(sorted_values)
    top_gap_indices = np.argsort(-gaps, kind="stable")[: MAX_FILTER_RANGES - 1]
    runs = np.split(
        sorted_values, np.sort(top_gap_indices[gaps[top_gap_indices] > 1]) + 1
    )
    return [(int(run[0]), int(run[-1]) + 1) for run in runs if len(run)]


def _any_of(predicates: list[Column]) -> Column:
    """Combine predicates in a balanced OR tree, since Spark traverses a long chain recursively."""
    mid = len(predicates) // 2
    return (
        _any_of(predicates[:mid]) | _any_of(predicates[mid:]) if mid else predicates[0]
    )
