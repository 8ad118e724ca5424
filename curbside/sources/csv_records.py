"""Parse CSV lines into typed records. A single invalid line rejects the entire file."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    from_csv,
    get,
    isnull,
    lit,
    lower,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StructType

from curbside.functions.csv_fields import (
    CSV_OPTIONS,
    passes_fast_validation,
    is_valid_field,
    split_fields,
    whole_number,
)
from curbside.functions.text import null_if_missing
from curbside.operators.joins import (
    WEIGHT,
    broadcast_if_small,
    key_weight,
    skew_aware_join,
)
from curbside.operators.projection import with_column_once
from curbside.workspace import materialize

TOO_FEW_FIELDS = "too_few_fields"
TOO_MANY_FIELDS = "too_many_fields"
BAD_VALUE = "bad_value"
UNREADABLE = "unreadable"
ROW_INDEX = "row_index"


def data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(~col("is_header"))


def non_empty_data_lines(lines: DataFrame) -> DataFrame:
    """Return the non-empty data lines."""
    return data_lines(lines).filter(col("line_text") != "")


def with_fields(lines: DataFrame) -> DataFrame:
    return with_column_once(lines, "fields", split_fields(col("line_text")))


def find_suspect_lines(
    lines: DataFrame, schema: StructType, allow_extra_fields: bool = False
) -> DataFrame:
    """Return the data lines that do not pass fast validation, with a ``fields`` column."""
    passes_fast_check = passes_fast_validation(
        col("line_text"), schema, allow_extra_fields
    )
    return with_fields(
        data_lines(lines).filter(isnull("line_text") | ~passes_fast_check)
    )


def first_invalid_column(fields: Column, schema: StructType) -> Column:
    """Return the name of the first invalid column, matching fields by position, or null if none."""
    return coalesce(
        *[
            when(~is_valid_field(get(fields, position), column.dataType), column.name)
            for position, column in enumerate(schema)
        ]
    )


def bad_lines(
    lines: DataFrame, schema: StructType, allow_extra_fields: bool = False
) -> DataFrame:
    """Return the data lines that fail positional validation against ``schema``.

    Adds ``field_count``, ``reason`` and, for an invalid value, ``bad_column``.
    """
    field_count = size("fields")
    count_error = when(field_count < len(schema), TOO_FEW_FIELDS)
    if not allow_extra_fields:
        count_error = count_error.when(field_count > len(schema), TOO_MANY_FIELDS)
    suspect_lines = find_suspect_lines(lines, schema, allow_extra_fields).withColumn(
        "field_count", field_count
    )
    invalid_column = first_invalid_column(col("fields"), schema)
    checked_lines = _with_error_reason(suspect_lines, count_error, invalid_column)
    return checked_lines.filter(col("reason").isNotNull()).drop("fields")


def summarize_refused_files(invalid_lines: DataFrame) -> DataFrame:
    """Materialize one row per rejected file, with its invalid line count and first error."""
    first_error = F.min(
        struct(col("line_id").alias("first_bad_line"), "reason", "bad_column")
    )
    files = invalid_lines.groupBy("file_id", "location", "filename").agg(
        count("*").alias("bad_lines"), first_error.alias("first")
    )
    return materialize(
        files.select("file_id", "location", "filename", "bad_lines", "first.*")
    )


def without_files(df: DataFrame, rejected_files: DataFrame) -> DataFrame:
    return df.join(
        broadcast_if_small(rejected_files.select("file_id")), "file_id", "left_anti"
    )


def parse_by_position(
    lines: DataFrame, schema: StructType, allow_extra_fields: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Parse lines by column position and return ``(records, rejected_files)``.

    Records come from the accepted files and include ``file_id`` and ``filename``. The header is
    ignored. A file is rejected if any line is empty, has too few fields or has an invalid value.
    Extra fields also reject it, unless ``allow_extra_fields`` is set to ignore them.
    """
    rejected_files = summarize_refused_files(
        bad_lines(lines, schema, allow_extra_fields)
    )
    record = from_csv("line_text", schema.simpleString(), CSV_OPTIONS)
    records = without_files(data_lines(lines), rejected_files).withColumn(
        "record", record
    )
    return records.select("file_id", "filename", "record.*"), rejected_files


def parse_by_name(lines: DataFrame, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Parse inbox lines by column name and return ``(records, rejected_files)``.

    Records come from the accepted files and are numbered by ``row_index``. Columns are matched to
    each file's header case-insensitively and in any order. Unknown columns are dropped; missing
    columns and null markers become null. Empty lines are skipped, short lines are padded, and
    ``1.0`` is accepted as an integer. An extra field or an invalid value rejects the file. Only
    file-level rows are shuffled or materialized.
    """
    files = _resolve_header_positions(lines, schema)
    in_schema_order = col("positions") == lit(list(range(len(schema))))
    passes_fast_check = in_schema_order & passes_fast_validation(
        col("line_text"), schema
    )
    needs_full_check = isnull("line_text") | (
        (col("line_text") != "") & ~passes_fast_check
    )
    suspect_lines = skew_aware_join(data_lines(lines), files, ["file_id"]).filter(
        needs_full_check
    )

    count_error = when(size("fields") > col("header_width"), TOO_MANY_FIELDS)
    cast_failures = [
        when(col("texts")[position].isNotNull() & isnull(name), name)
        for position, name in enumerate(schema.names)
    ]
    checked_lines = _with_error_reason(
        _with_parsed_values(suspect_lines, schema),
        count_error,
        coalesce(*cast_failures),
    )
    rejected_files = summarize_refused_files(
        checked_lines.filter(col("reason").isNotNull())
    )

    cumulative_count = F.sum(WEIGHT).over(Window.orderBy("file_id"))
    accepted_files = without_files(files, rejected_files).withColumn(
        "shift", cumulative_count - col("last") - 1
    )
    accepted_lines = skew_aware_join(
        non_empty_data_lines(lines), materialize(accepted_files), ["file_id"]
    )
    row_index = (col("filled_id") + col("shift")).alias(ROW_INDEX)
    return (
        _with_parsed_values(accepted_lines, schema).select(row_index, *schema.names),
        rejected_files,
    )


def _resolve_header_positions(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return each file's record count, header width and column positions (-1 if missing)."""
    files = lines.groupBy("file_id").agg(
        get(collect_list(when(col("is_header"), col("line_text"))), 0).alias("header"),
        F.max("filled_id").alias("last"),
        key_weight(when(~col("is_header"), col("filled_id"))),
    )
    names = transform(split_fields(col("header")), lambda name: lower(name))
    positions = array(
        *[array_position("names", name).cast("int") - 1 for name in schema.names]
    )
    header_columns = {"header_width": size("names"), "positions": positions}
    return materialize(
        files.withColumn("names", names)
        .withColumns(header_columns)
        .drop("header", "names")
    )


def _with_parsed_values(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add ``texts``, the raw values at ``positions``, and their typed columns (null if invalid)."""
    raw_values = transform(
        "positions", lambda position: null_if_missing(get("fields", position))
    )
    typed_columns = {
        column.name: _cast_or_null(col("texts")[position], column.dataType)
        for position, column in enumerate(schema)
    }
    return with_column_once(with_fields(lines), "texts", raw_values).withColumns(
        typed_columns
    )


def _cast_or_null(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return whole_number(text).try_cast(data_type)
    return when(is_valid_field(text, data_type), text.try_cast(data_type))


def _with_error_reason(
    lines: DataFrame, count_error: Column, invalid_column: Column
) -> DataFrame:
    """Add ``reason`` and ``bad_column``. Field count errors take precedence over invalid values."""
    checked_lines = with_column_once(
        lines, "bad_column", when(count_error.isNull(), invalid_column)
    )
    value_error = when(col("bad_column").isNotNull(), BAD_VALUE)
    read_error = when(isnull("line_text"), UNREADABLE)
    return checked_lines.withColumn(
        "reason", coalesce(read_error, count_error, value_error)
    )
