"""Column expressions for JSON stored as Spark variants.

A struct schema would read a missing key, a JSON null and a type mismatch all as null.
Variants distinguish them: only a missing key is a SQL null.

Variants round numbers over 38 digits, and the parser rejects those over 1,000 digits. Such numbers
are therefore encoded as strings with a marker prefix, which the accessors here treat as numbers.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    create_map,
    format_string,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    substr,
    substring,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from curbside.functions.text import plain_decimal

# U+FDD0 is a Unicode noncharacter reserved for internal use, so it should not appear in input.
_LONG_NUMBER_MARKER = "\ufdd0number:"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_LONG_NUMBER_PREFIX = r"-?[\d.]{39}"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+(?!\s*:)"
_UP_TO_LONG_NUMBER = rf'\G((?:{_STRING}|[^"\d-]++|(?!{_LONG_NUMBER_PREFIX})[-\d][-+.\deE]*+)*+)({_NUMBER})'


def parse_document(text: Column) -> Column:
    """Parse ``text`` into a variant; null unless the entire string is one valid JSON value."""
    # try_parse_json ignores content after the first value. Parse [text, sentinel] to detect this:
    # the sentinel is the second element only if the first value spans the entire input.
    sentinel = xxhash64(text)
    encoded = regexp_replace(text, _UP_TO_LONG_NUMBER, f'$1"{_LONG_NUMBER_MARKER}$2"')
    parsable = when(text.rlike(r"[\d.]{39}"), encoded).otherwise(text)
    wrapped = try_parse_json(
        concat(lit("["), parsable, format_string(",%d]", sentinel))
    )
    validated = F.filter(
        array(wrapped), lambda pair: try_variant_get(pair, "$[1]", "long") == sentinel
    )
    return try_variant_get(get(validated, 0), "$[0]", "variant")


def as_map(value: Column) -> Column:
    """Convert a JSON object to a map of variants; null for other types."""
    return try_variant_get(value, "$", "map<string,variant>")


def as_array(value: Column) -> Column:
    """Convert a JSON array to an array of variants; null for other types."""
    return try_variant_get(value, "$", "array<variant>")


def kind_of(value: Column) -> Column:
    """Return the JSON type name, or SQL null if the value is missing.

    The name is ``null``, ``string``, ``boolean``, ``array``, ``object`` or ``number``.
    """
    json_types = {
        "VOID": "null",
        "STRI": "string",
        "BOOL": "boolean",
        "ARRA": "array",
        "OBJE": "object",
        "BIGI": "number",
        "DECI": "number",
        "DOUB": "number",
    }
    type_by_prefix = create_map(
        *[lit(text) for pair in json_types.items() for text in pair]
    )
    json_type = type_by_prefix[_type_prefix(value)]
    return when(long_number_text(value).isNotNull(), "number").otherwise(json_type)


def is_container(value: Column) -> Column:
    return _type_prefix(value).isin("ARRA", "OBJE")


def string_value(value: Column) -> Column:
    """Return the unescaped text of a JSON string; null for other types."""
    return when(
        ~_as_raw_string(value).startswith(_LONG_NUMBER_MARKER), value.cast("string")
    )


def long_number_text(value: Column) -> Column:
    """Return the original text of a number too long for a variant; null for any other value."""
    digits = substr(value.cast("string"), lit(len(_LONG_NUMBER_MARKER) + 1))
    return when(_as_raw_string(value).startswith(_LONG_NUMBER_MARKER), digits)


def number_value(value: Column, data_type: str = "double") -> Column:
    """Cast a JSON number to ``data_type``; null for other types, including numeric strings."""
    is_native_number = _type_prefix(value).isin("BIGI", "DECI", "DOUB")
    native = try_variant_get(value, "$", data_type)
    decoded = long_number_text(value).try_cast(data_type)
    return when(is_native_number, native).otherwise(decoded)


def integer_value(value: Column) -> Column:
    """Return a JSON integer literal as a long if it fits in 64 bits; null for any other value."""
    return when(schema_of_variant(value) == "BIGINT", value.cast("long"))


def text_value(value: Column) -> Column:
    """Format a JSON value as text.

    Strings are unquoted, numbers use their shortest plain decimal form and nulls stay null.
    All other values are serialized as compact JSON.
    """
    text = value.cast("string")
    digits = regexp_replace(
        text, rf"^{_LONG_NUMBER_MARKER}|\.0+$|(\.\d*[1-9])0+$", "$1"
    )
    decoded = when(text.startswith(_LONG_NUMBER_MARKER), digits).otherwise(text)
    return (
        when(schema_of_variant(value).isin("STRING", "VOID"), decoded)
        .when(
            schema_of_variant(value) == "DOUBLE",
            plain_decimal(value.try_cast("double")),
        )
        .otherwise(
            regexp_replace(to_json(value), f'"{_LONG_NUMBER_MARKER}([^"]*)"', "$1")
        )
    )


def _type_prefix(value: Column) -> Column:
    return substring(schema_of_variant(value), 1, 4)


def _as_raw_string(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.cast("string"))
