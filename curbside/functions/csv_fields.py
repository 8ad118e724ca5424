"""Column expressions for validating raw CSV lines.

Spark's CSV reader parses valid lines into typed rows but cannot diagnose malformed ones: it skips
empty lines, does not expose the field count and accepts values such as ``1e3`` or ``NaN``.
Files are therefore validated with these expressions first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
)

# Options that make Spark's CSV reader match split_fields. Fields never contain a newline, so
# using it as nullValue distinguishes a quoted empty field from an unquoted one.
CSV_OPTIONS = {
    "escape": '"',
    "nullValue": "\n",
    "lineSep": "\n",
    "mode": "PERMISSIVE",
    "maxColumns": "1000000",
}

_FIELD = r',((?:"[^"]*+"?|[^,"]++)*+)'
_INTEGER = r"-?\d+"
_WHOLE_NUMBER = r"-?(?:\d+(?:\.0*)?|\.0+)"
_NUMBER = r"-?(?:\d++(?:\.\d*+)?|\.\d++)"
_TIME = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"

# Stricter patterns whose matches always fit their type. 29 February falls back to full validation.
_SAFE_INTEGER = r"-?\d{1,9}+"
_SAFE_NUMBER = r"-?(?:\d{1,18}+(?:\.\d{0,18}+)?+|\.\d{1,18}+)"
_SAFE_DAY = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_SAFE_TIME = rf"[12]\d\d\d-(?:{_SAFE_DAY}) (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields and unquote them.

    An empty field is null if unquoted and an empty string if quoted. An empty line has one field.
    """
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD), 1)
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        transform(split(line, ","), lambda field: when(field != "", field))
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.like('"%"'), replace(inner, lit('""'), lit('"'))).when(
        field != "", field
    )


def is_valid_field(field: Column, data_type: DataType) -> Column:
    """Check whether ``field`` is null, or has a valid format and fits ``data_type``.

    Numbers must be digits with an optional minus sign and, for fractional types, at most one
    decimal point. Timestamps must use ``yyyy-MM-dd HH:mm:ss``.
    """
    if isinstance(data_type, StringType):
        return lit(True)
    value = field.try_cast(data_type)
    fits_type = value.isNotNull()
    if isinstance(data_type, DoubleType):
        fits_type = F.abs(value) < float("inf")
    pattern = _select_by_type(data_type, integer=_INTEGER, number=_NUMBER, time=_TIME)
    return field.isNull() | (_full_match(field, pattern) & fits_type)


def whole_number(field: Column) -> Column:
    """Parse a whole number such as ``7`` or ``7.0`` as a long; null for ``7.5`` or other text."""
    return when(
        _full_match(field, _WHOLE_NUMBER),
        field.try_cast("decimal(19,0)").try_cast("long"),
    )


def passes_fast_validation(
    line: Column, schema: StructType, allow_extra: bool = False
) -> Column:
    """Check a line's field count and values with a single conservative regex.

    This fast path accepts nearly every line of a valid file without splitting it. A line that
    fails may still be valid and must be checked with :func:`is_valid_field` on each field.
    """
    line_pattern = ",".join(_safe_field_pattern(field.dataType) for field in schema)
    return _full_match(line, line_pattern + ("(?:,.*+)?" if allow_extra else ""))


def checked_records_sql(table: str, schema: StructType) -> str:
    """Build SQL for a view that parses ``line_text`` in ``table`` by position, ignoring extra fields.

    Reading a line with missing fields or an invalid value fails, whichever columns are selected.
    """
    options = ", ".join(f"{name!r}, {value!r}" for name, value in CSV_OPTIONS.items())
    field_patterns, cast_checks = [], []
    for column in schema:
        if isinstance(column.dataType, StringType):
            field_patterns.append(_safe_field_pattern(column.dataType))
            continue
        pattern = _select_by_type(
            column.dataType, integer=_INTEGER, number=_NUMBER, time=_TIME
        )
        field_patterns.append(f'(?>{pattern}|"{pattern}"|)')
        cast_checks.append(f"isnull(typed.{column.name}) = isnull(texts.{column.name})")
    string_schema = ", ".join(f"{name} string" for name in schema.names)
    return rf"""
        SELECT typed.*
        FROM (
            SELECT line_text,
                   from_csv(line_text, '{schema.simpleString()}', map({options})) AS typed,
                   from_csv(line_text, '{string_schema}', map({options})) AS texts
            FROM {table}
        )
        WHERE if(
            line_text RLIKE r'\A{",".join(field_patterns)}(?:,.*+)?\z' AND {" AND ".join(cast_checks)},
            true,
            raise_error('Not a sound line: ' || line_text)
        )
    """


def _safe_field_pattern(data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return r'(?>(?:"[^"]*+")++|[^,"]*+)'
    pattern = _select_by_type(
        data_type, integer=_SAFE_INTEGER, number=_SAFE_NUMBER, time=_SAFE_TIME
    )
    return f'(?>{pattern}|"{pattern}"|)'


def _select_by_type(data_type: DataType, integer: str, number: str, time: str) -> str:
    if isinstance(data_type, IntegralType):
        return integer
    if isinstance(data_type, FractionalType):
        return number
    if isinstance(data_type, TimestampNTZType):
        return time
    raise TypeError(f"CSV fields cannot be checked as {data_type.simpleString()}")


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
