"""Profiling and validation of source CSV files before they are loaded.

``lines`` is a DataFrame of lines from :mod:`curbside.sources.csv_lines`, for one or both services.
"""

import string
from collections.abc import Callable
from datetime import datetime, time
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    isnotnull,
    lit,
    lower,
    posexplode,
    size,
    translate,
    when,
)

from curbside.functions.csv_fields import split_fields
from curbside.functions.text import null_if_missing
from curbside.operators.ranking import top_per_group
from curbside.periods import Month
from curbside.schemas import EXACT_TYPES, SERVICES, STRICT_TYPES, Service
from curbside.sources.csv_lines import filter_by_service
from curbside.sources.csv_records import (
    bad_lines,
    non_empty_data_lines,
    first_invalid_column,
    find_suspect_lines,
    with_fields,
)
from curbside.sources.csv_tables import DOUBLE, INFERRED_TYPES, STRING, infer_type_index


def build_file_coverage(
    lines: DataFrame, start_month: Month, end_month: Month
) -> DataFrame:
    """Report the filename, table name, due time and delivery status per service and month."""
    schedule = [
        {
            "service": service.name,
            "file_month": str(month),
            "filename": service.filename(month),
            "month_table": service.month_table(month),
            "due_at": datetime.combine(
                month.first_day, time(service.due_hour)
            ).isoformat(),
        }
        for service in SERVICES.values()
        for month in start_month.through(end_month)
    ]
    expected_files = lines.sparkSession.createDataFrame(pa.Table.from_pylist(schedule))
    file_count = count_distinct("file_id")
    received_files = lines.groupBy("filename").agg(
        file_count.alias("file_count"), (count("*") - file_count).alias("data_lines")
    )
    return (
        expected_files.join(received_files, "filename", "left")
        .select(*expected_files.columns, "file_count", "data_lines")
        .fillna(0)
        .withColumn("due_at", col("due_at").cast("timestamp_ntz"))
        .withColumn("is_missing", col("file_count") == 0)
    )


def preview(lines: DataFrame, records: int = 100) -> DataFrame:
    """Return the first ``records`` non-empty data lines of each file, split into string fields."""
    first_lines = top_per_group(
        non_empty_data_lines(lines), ["file_id"], ["line_id"], records, "place"
    )
    return first_lines.select(
        "file_id",
        "filename",
        (col("place") - 1).alias("row_index"),
        split_fields(col("line_text")).alias("fields"),
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer each header column's type from all its values and count missing values, per file."""
    fields = posexplode(split_fields(col("line_text")))
    columns = lines.filter("is_header").select(
        "file_id", fields.alias("position", "column_name")
    )
    column_stats = (
        _count_line_patterns(non_empty_data_lines(lines))
        .select("file_id", "count", fields.alias("position", "value"))
        .withColumn("value", null_if_missing(col("value")))
        .groupBy("file_id", "position")
        .agg(
            F.sum("count").alias("reached"),
            F.sum(when(isnotnull("value"), col("count"))).alias("present"),
            F.max(infer_type_index(col("value"))).alias("needed"),
        )
    )
    # Every line has a first field, so the maximum count across positions is the record count.
    record_count = F.max("reached").over(Window.partitionBy("file_id"))
    missing_count = record_count - col("present")
    type_index = (
        when(record_count == 0, STRING)
        .when(missing_count > 0, greatest("needed", lit(DOUBLE)))
        .otherwise(col("needed"))
    )
    return (
        columns.join(column_stats, ["file_id", "position"], "left")
        .fillna(0, ["reached", "present"])
        .select(
            "file_id",
            (col("position") + 1).alias("column_no"),
            "column_name",
            get(lit(list(INFERRED_TYPES)), type_index).alias("inferred_type"),
            missing_count.alias("missing_count"),
        )
    )


def validate(lines: DataFrame) -> DataFrame:
    """Count each file's invalid lines by error type and check if strict and tolerant loads pass."""

    def count_errors(service_lines: DataFrame, service: Service) -> DataFrame:
        strict_schema = service.schema(STRICT_TYPES)
        tolerant_schema = service.schema(EXACT_TYPES)
        fields = col("fields")
        field_count_diff = size("fields") - len(strict_schema)
        has_type_error = (field_count_diff >= 0) & first_invalid_column(
            fields, tolerant_schema
        ).isNotNull()
        return (
            find_suspect_lines(service_lines, strict_schema)
            .groupBy("file_id")
            .agg(
                count_if(fields.isNull() | (field_count_diff < 0)).alias("short_lines"),
                count_if(field_count_diff > 0).alias("surplus_lines"),
                count_if(has_type_error).alias("mistyped_lines"),
                count(first_invalid_column(fields, strict_schema)).alias(
                    "strictly_mistyped"
                ),
            )
        )

    line_counts = lines.groupBy("file_id", "filename").agg(
        (count("*") - 1).alias("data_lines")
    )
    tolerant_ok = col("short_lines") + col("mistyped_lines") == 0
    strict_ok = (
        col("short_lines") + col("surplus_lines") + col("strictly_mistyped") == 0
    )
    return (
        line_counts.join(_run_check_per_service(lines, count_errors), "file_id", "left")
        .fillna(0)
        .withColumns({"strict_ok": strict_ok, "tolerant_ok": tolerant_ok})
        .drop("strictly_mistyped")
    )


def lines_to_repair(lines: DataFrame) -> DataFrame:
    """Return the raw lines that cause a file to fail the strict load, with the failure reason."""
    invalid_lines = _run_check_per_service(
        lines, lambda df, service: bad_lines(df, service.schema(STRICT_TYPES))
    )
    return invalid_lines.select(
        "line_id", "file_id", "reason", "bad_column", "field_count", "line_text"
    )


def header_drift(lines: DataFrame) -> DataFrame:
    """Find positions where a header differs from the declared column order, ignoring case.

    ``drift`` classifies each mismatch as ``missing``, ``moved``, ``added`` or ``renamed``.
    """

    def detect_drift(headers: DataFrame, service: Service) -> DataFrame:
        with_declared = headers.withColumn("declared", lit(list(service.columns)))
        name_pairs = posexplode(arrays_zip("declared", "fields")).alias(
            "position", "pair"
        )
        expected = col("pair.declared")
        actual = col("pair.fields")
        drift = (
            when(actual.isNull(), "missing")
            .when(lower(actual).isin(*service.columns), "moved")
            .when(expected.isNull(), "added")
            .otherwise("renamed")
        )
        return (
            with_declared.select("file_id", "filename", name_pairs)
            .filter(~expected.eqNullSafe(lower(actual)))
            .select(
                "file_id",
                "filename",
                (col("position") + 1).alias("column_no"),
                expected.alias("expected_name"),
                actual.alias("found_name"),
                drift.alias("drift"),
            )
        )

    return _run_check_per_service(with_fields(lines.filter("is_header")), detect_drift)


def _count_line_patterns(lines: DataFrame) -> DataFrame:
    """Normalize every digit to 1 and count the resulting line patterns per file.

    A file has few distinct patterns, and they infer to the same types as the original lines. Lines
    with numbers long enough to overflow or markers such as ``1.#IND`` are left unchanged, because
    their digits affect type inference.
    """
    with_pattern = lines.withColumn(
        "shape", translate("line_text", string.digits, "1" * 10)
    )
    pattern = col("shape")
    preserve_digits = pattern.contains("1" * 19) | pattern.contains("#")
    normalized_text = when(preserve_digits, col("line_text")).otherwise(pattern)
    return with_pattern.groupBy("file_id", normalized_text.alias("line_text")).count()


def _run_check_per_service(
    lines: DataFrame, check: Callable[[DataFrame, Service], DataFrame]
) -> DataFrame:
    results = [
        check(filter_by_service(lines, service), service)
        for service in SERVICES.values()
    ]
    return reduce(DataFrame.unionByName, results)
