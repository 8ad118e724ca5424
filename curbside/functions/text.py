"""Column expressions for strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, rint, when

# Strings that pandas parses as missing values in a CSV file.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Number format with enough decimal places for any double.
_PLAIN_DECIMAL_FORMAT = "0." + "#" * 340


def null_if_missing(text: Column) -> Column:
    """Return null if ``text`` exactly matches a null marker, otherwise ``text`` unchanged."""
    return when(~text.isin(*NULL_MARKERS), text)


def has_words(text: Column) -> Column:
    """Check that ``text`` is not null, empty or only ASCII whitespace."""
    return text.isNotNull() & text.rlike(r"\S")


def plain_decimal(number: Column) -> Column:
    """Format a double as its shortest string without an exponent: ``8``, ``0.5``, ``12000000``."""
    magnitude = F.abs(number)
    return (
        when(
            (magnitude < 1e15) & (number == rint(number)),
            number.cast("long").cast("string"),
        )
        # Casting is much faster than formatting, but uses scientific notation outside this range.
        .when((magnitude >= 1e-3) & (magnitude < 1e7), number.cast("string")).otherwise(
            call_function("format_number", number, lit(_PLAIN_DECIMAL_FORMAT))
        )
    )
