import hashlib
import itertools
import random
from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    from_csv,
    lit,
    size,
    struct,
    to_json,
)
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import from_arrow_schema

from curbside.functions import json_values as J
from curbside.functions.csv_fields import (
    CSV_OPTIONS,
    passes_fast_validation,
    is_valid_field,
    split_fields,
    whole_number,
)
from curbside.functions.filenames import file_month_number, filename_for_month
from curbside.functions.keys import (
    key_hex,
    long_key,
    long_key_parts,
    row_hash,
    short_key,
    short_key_parts,
)
from curbside.functions.money import exact_sum
from curbside.functions.text import has_words, null_if_missing, plain_decimal
from curbside.functions.times import (
    as_utc_instant,
    month_label,
    seconds_between,
    within,
)
from curbside.functions.vectors import is_valid_vector, unit_length
from curbside.periods import Month, Period
from curbside.schemas import GREEN, YELLOW
from tests.awkward_rows import ALL_NULL_TRIP
from tests.builders import at, trips

X = "x"


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function to a list of values."""

    def run(column_fn, values, arrow_type=None):
        table = pa.table({X: pa.array(values, arrow_type)})
        df = spark.createDataFrame(
            table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
        )
        return df.select(column_fn(col(X))).toArrow().column(0).to_pylist()

    return run


def test_month_range_spans_year_boundary():
    assert [
        str(month) for month in Month(2019, 11).through(Month.parse("2020-01"))
    ] == [
        "2019-11",
        "2019-12",
        "2020-01",
    ]
    assert Period.of_month(Month(2020, 2)).days == 29
    assert GREEN.month_table(Month(2020, 2)) == "green_tripdata_2020_02"
    with pytest.raises(ValueError):
        Month(2020, 13)
    with pytest.raises(ValueError):
        Month(2020, 2).through(Month(2020, 1))


def test_plain_decimal_omits_exponent_and_trailing_zeros(evaluate):
    rng = random.Random(1)
    numbers = [8.0, 0.5, 1e7, 12345678.9, 5e-4, -1.25e-9, 1e15, 1e22, 1e-300]
    numbers += [
        rng.randint(-(10**digits), 10**digits) / 100
        for digits in range(15)
        for _ in range(50)
    ]
    expected = [format(Decimal(repr(number)).normalize(), "f") for number in numbers]
    assert evaluate(plain_decimal, [*numbers, -0.0, None]) == [*expected, "0", None]


def test_null_if_missing_matches_null_markers_exactly(evaluate):
    texts = ["", "NA", "#N/A N/A", None, "na", " NA", "none"]
    assert evaluate(null_if_missing, texts) == [
        None,
        None,
        None,
        None,
        "na",
        " NA",
        "none",
    ]


def test_has_words_treats_only_ascii_whitespace_as_blank(evaluate):
    assert evaluate(has_words, [None, "", " \t\r\n\x0b\x0c", "\xa0"]) == [
        False,
        False,
        False,
        True,
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_exact_sum_avoids_floating_point_error(spark, partitions):
    amounts_df = spark.range(0, 1000, 1, partitions).select(lit(0.1).alias(X))
    assert amounts_df.agg(exact_sum(X)).first()[0] == 100.0


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([1e17, 0.1], 1e17),
        ([1e17, 0.1, -1e17, 0.2], 0.3),
        ([1e300, None], 1e300),
        ([None], None),
    ],
)
def test_exact_sum_handles_extreme_values_without_overflow_or_precision_loss(
    spark, amounts, total
):
    amounts_df = spark.createDataFrame([(amount,) for amount in amounts], f"{X} double")
    assert amounts_df.agg(exact_sum(X)).first()[0] == total


def test_ntz_timestamps_ignore_daylight_saving(evaluate):
    dst_gap_times = [at("2020-03-08 02:30:00.25")]
    assert evaluate(as_utc_instant, dst_gap_times) == [
        datetime(2020, 3, 8, 2, 30, 0, 250_000, UTC)
    ]
    one_hour = expr("INTERVAL 1 HOUR")
    assert evaluate(lambda x: seconds_between(x - one_hour, x), dst_gap_times) == [3600]
    assert evaluate(month_label, [at("2020-01-31 23:59:59"), None]) == ["2020-01", None]


def test_period_is_start_inclusive_and_end_exclusive(evaluate):
    day = Period.of_day(date(2025, 11, 18))
    times = [
        "2025-11-17 23:59:59",
        "2025-11-18",
        "2025-11-18 23:59:59",
        "2025-11-19",
        None,
    ]
    assert evaluate(lambda x: within(x, day), list(map(at, times))) == [
        False,
        True,
        True,
        False,
        None,
    ]


def test_filename_round_trips_through_month_number(evaluate):
    filenames = ["green_tripdata_2019-12.csv", "green_tripdata_2020-01.csv", None]
    assert (
        evaluate(lambda x: filename_for_month(GREEN, file_month_number(x)), filenames)
        == filenames
    )


def test_keys_hash_fields_concatenated_without_separator(spark):
    def md5(text):
        return hashlib.md5(text.encode()).hexdigest()

    trips_df = trips(spark, {"pickup": "2020-03-08 02:30:00"}, ALL_NULL_TRIP)
    assert trips_df.select(long_key(YELLOW), key_hex(short_key(YELLOW))).collect() == [
        (
            md5("12020-03-08 02:30:002020-01-15 08:10:001282.5"),
            md5("12020-03-08 02:30:00+002020-01-15 08:10:00+0012"),
        ),
        (md5(""), md5("")),
    ]


@pytest.mark.parametrize("key", [long_key, short_key])
def test_separator_prevents_key_collisions_between_zone_ids(spark, key):
    trips_df = trips(
        spark, {"dolocationid": 23}, {"pulocationid": 12, "dolocationid": 3}
    )
    counts_df = trips_df.agg(
        count_distinct(key(YELLOW)), count_distinct(key(YELLOW, "|"))
    )
    assert counts_df.first() == (1, 2)


@pytest.mark.parametrize(
    ("key_of", "parts_of"), [(short_key, short_key_parts), (long_key, long_key_parts)]
)
def test_grouping_by_key_parts_matches_grouping_by_key(spark, key_of, parts_of):
    codes = [None, 0, 1, 2, 12, -1, 2020]
    times = [None, "2020-01-15 08:00:00", "0202-01-15 08:00:00"]
    columns = (
        "vendorid",
        "pickup",
        "dropoff",
        "pulocationid",
        "dolocationid",
        "fare_amount",
    )
    combinations = itertools.product(
        codes, times, times, codes, codes, [None, 2.0, 0.5]
    )
    trips_df = trips(
        spark, *[dict(zip(columns, values, strict=True)) for values in combinations]
    )
    key = key_of(YELLOW)
    parts = struct(*parts_of(YELLOW).values())
    counts = trips_df.agg(
        *[count_distinct(*exprs) for exprs in ([key], [parts], [key, parts])]
    ).first()
    assert counts[0] == counts[1] == counts[2] < trips_df.count()


def test_row_hash_distinguishes_null_positions(spark):
    trips_df = trips(spark, {"vendorid": None}, {"pulocationid": None})
    assert trips_df.select(row_hash("vendorid", "pulocationid")).distinct().count() == 2


def test_split_fields_matches_spark_csv_quote_handling(evaluate):
    rng = random.Random(2)

    def serialize_field(field):
        if field is None:
            return ""
        must_quote = field == "" or set(field) & set(',"')
        return (
            '"' + field.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.3
            else field
        )

    def make_random_field():
        return (
            None
            if rng.random() < 0.2
            else "".join(rng.choices('a ,"\\#é', k=rng.randrange(5)))
        )

    records = [[make_random_field() for _ in range(3)] for _ in range(2000)]
    lines = [",".join(map(serialize_field, record)) for record in records]
    assert evaluate(split_fields, [*lines, ""]) == [*records, [None]]
    parsed = evaluate(
        lambda x: from_csv(x, "a string, b string, c string", CSV_OPTIONS), lines
    )
    assert [list(record.values()) for record in parsed] == records


def test_split_fields_handles_long_and_truncated_lines(evaluate):
    lines = ['"' + 'x""' * 50_000 + '",1', '1,"cut, off']
    assert evaluate(lambda x: size(split_fields(x)), lines) == [2, 2]


@pytest.mark.parametrize(
    ("data_type", "sound", "unsound"),
    [
        (
            IntegerType(),
            ["0", "-7", "007", "2147483647"],
            ["2147483648", "1.0", "+1", " 1", "٣", "-"],
        ),
        (LongType(), ["9223372036854775807"], ["9223372036854775808"]),
        (
            DoubleType(),
            ["8", "8.", "-.5", "8.50"],
            [".", "1e3", "NaN", "1.2.3", "1d", "9" * 400],
        ),
        (DecimalType(38, 9), ["9" * 29, "0.0000000001"], ["9" * 30]),
        (
            TimestampNTZType(),
            ["2020-02-29 23:59:59", "2020-03-08 02:30:00", "0001-01-01 00:00:00"],
            [
                "2019-02-29 00:00:00",
                "2020-04-31 00:00:00",
                "2020-01-01 24:00:00",
                "2020-01-01",
            ],
        ),
    ],
)
def test_fast_validation_is_consistent_with_field_validation(
    evaluate, data_type, sound, unsound
):
    results = evaluate(
        lambda x: is_valid_field(x, data_type), [None, *sound, "", *unsound]
    )
    assert results == [True] * (len(sound) + 1) + [False] * (len(unsound) + 1)
    schema = StructType().add(X, data_type)
    assert not any(
        evaluate(lambda x: passes_fast_validation(x, schema), ['""', *unsound])
    )


def test_whole_number_accepts_zero_fractional_part(evaluate):
    texts = [
        "1.0",
        "-3.",
        ".0",
        "9223372036854775807.00",
        "1.5",
        "9223372036854775808",
        "1e0",
    ]
    assert evaluate(whole_number, texts) == [1, -3, 0, 2**63 - 1, None, None, None]


def test_parse_document_requires_single_valid_json_value(evaluate):
    # Intentionally malformed synthetic JSON.
    malformed = [
        "",
        "{} x",
        "{}]",
        "{},1",
        "{},1]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        "[",
        None,
    ]
    parsed = evaluate(
        lambda x: to_json(J.parse_document(x)), [' {"a" : 1}\n', "null", *malformed]
    )
    assert parsed == ['{"a":1}', "null", *[None] * len(malformed)]


def test_json_accessors_respect_value_types(evaluate):
    def apply_accessors(text):
        value = J.parse_document(text)
        accessors = (
            J.kind_of,
            J.text_value,
            J.string_value,
            J.number_value,
            J.integer_value,
        )
        return struct(*[accessor(value) for accessor in accessors])

    expected = {
        "8": ("number", "8", None, 8.0, 8),
        "8.0": ("number", "8", None, 8.0, None),
        "1.5e9": ("number", "1500000000", None, 1.5e9, None),
        '"\\u00e9 8"': ("string", "é 8", "é 8", None, None),
        "null": ("null", None, None, None, None),
        "true": ("boolean", "true", None, None, None),
        "[1, 2]": ("array", "[1,2]", None, None, None),
    }
    actual = [tuple(row.values()) for row in evaluate(apply_accessors, list(expected))]
    assert actual == list(expected.values())


def test_valid_vectors_are_complete_finite_and_nonzero(evaluate):
    invalid_vectors = [
        None,
        [1.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [-float("inf"), 1.0],
    ]
    results = evaluate(
        lambda x: is_valid_vector(x, 2),
        [[0.0, -1e-40], *invalid_vectors],
        pa.list_(pa.float32()),
    )
    assert results == [True, *[False] * len(invalid_vectors)]
    assert evaluate(unit_length, [[3.0, -4.0]]) == [[0.6, -0.8]]
