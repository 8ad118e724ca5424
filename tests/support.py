"""Test helpers for comparing results and inspecting query plans."""

import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime
from functools import cache
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from curbside.sources.datasets import SCHEMAS, dataset_path


@cache
def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each dataset in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(dataset_path(data_dir, name))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timezone-aware timestamps in UTC."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        [_to_utc(value) for value in column.to_pylist()]
        for column in arrow_table.columns
    ]
    return _sort_rows(zip(*columns, strict=True))


def assert_rows_equal(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, with a small float tolerance."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_equal(*pair) for pair in pairs
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    expected = duck(data_dir).sql(query).to_arrow_table()
    assert (
        actual.columns == expected.column_names
    ), f"{actual.columns} {expected.column_names}"
    assert_rows_equal(actual, collect_sorted_rows(expected))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def _to_utc(value: object) -> object:
    return (
        value.astimezone(UTC) if isinstance(value, datetime) and value.tzinfo else value
    )


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        if isinstance(value, list | tuple):
            return (True, [sort_key(item) for item in value])
        return (
            value is not None,
            round(value, 7) if isinstance(value, float) else value,
        )

    return sorted(rows, key=sort_key)


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-13, abs_tol=1e-13)
    return actual == expected
