import pytest
from pyspark.sql.functions import col, when

from curbside.audits import csv_files, row_keys
from curbside.audits.profiles import profile_table
from curbside.audits.stored_tables import inventory_by_file
from curbside.operators import merging
from curbside.plans.trip_table import STAGED, TripTable
from curbside.schemas import YELLOW
from curbside.sources.csv_lines import read_lines
from tests.builders import (
    DEFAULT_TRIP,
    make_csv_header,
    make_csv_line,
    write_inbox_file,
    trips,
)
from tests.support import assert_rows_equal

JANUARY = "yellow_tripdata_2020-01.csv"
FEBRUARY = "yellow_tripdata_2020-02.csv"


def make_lines_df(spark, inbox_dir, *lines):
    write_inbox_file(inbox_dir, JANUARY, *lines)
    return read_lines(spark, str(inbox_dir), YELLOW)


def test_quarantine_reports_line_id_and_first_invalid_column(spark, tmp_path):
    # Synthetic lines, deliberately corrupted for this test.
    two_bad_values = make_csv_line(passenger_count="1.0", extra="NA")
    lines = make_lines_df(
        spark,
        tmp_path,
        make_csv_header(),
        make_csv_line(),
        two_bad_values,
        "",
        make_csv_line() + ",",
    )
    assert_rows_equal(
        csv_files.lines_to_repair(lines).select(
            "line_id", "reason", "bad_column", "field_count"
        ),
        [
            (3, "bad_value", "passenger_count", 18),
            (4, "too_few_fields", None, 1),
            (5, "too_many_fields", None, 19),
        ],
    )


def test_schema_inference_handles_integer_overflow_and_nan_markers(spark, tmp_path):
    lines = make_lines_df(
        spark, tmp_path, "a,b,c,d,e", f"1,{'9' * 19},1.#IND,2.#IND,5", "22,2,3,4"
    )
    assert_rows_equal(
        csv_files.infer_schemas(lines).select(
            "column_name", "inferred_type", "missing_count"
        ),
        [
            ("a", "bigint", 0),
            ("b", "double", 0),
            ("c", "double", 1),
            ("d", "string", 0),
            ("e", "double", 1),
        ],
    )


def test_header_drift_is_classified(spark, tmp_path):
    column_names = ["VendorID", YELLOW.dropoff, "start", "", *YELLOW.columns[4:], "new"]
    drift = csv_files.header_drift(
        make_lines_df(spark, tmp_path, ",".join(column_names))
    )
    expected = [(2, "moved"), (3, "renamed"), (4, "missing"), (19, "added")]
    assert_rows_equal(drift.select("column_no", "drift"), expected)


def test_merge_outcomes_compare_only_keys_with_timestamps_in_multiple_files(
    spark, monkeypatch
):
    captured_totals = []

    def spy_arrival_totals(*args):
        captured_totals.append(merging.arrival_totals(*args))
        return captured_totals[-1]

    monkeypatch.setattr(row_keys, "arrival_totals", spy_arrival_totals)
    unique_trips = [
        {"pickup": f"2020-01-15 07:{minute:02d}:00"} for minute in range(60)
    ]
    outcomes = row_keys.merge_outcomes(
        trips(spark, *unique_trips, {}, {"file": "2020-02"}), YELLOW
    )
    assert_rows_equal(
        outcomes.drop("service"),
        [(JANUARY, 61, 61, 0, 61, 0), (FEBRUARY, 1, 0, 1, 0, 1)],
    )
    # For each merge key: one row per file for the duplicate trip, plus one for all other trips.
    assert [totals.count() for totals in captured_totals] == [2 * 3]


@pytest.mark.parametrize("crowd", [0, 3, 1000])
def test_edge_case_merge_outcomes_do_not_depend_on_skew_threshold(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr(merging, "MIN_CROWD_ROWS", crowd)
    null_trip = dict.fromkeys(DEFAULT_TRIP)
    noon = "2020-01-15 12:00:00"
    january = [
        *[{"record_id": 1, "dolocationid": 2, "fare_amount": 15.0}] * 2,
        {"pickup": noon, "dropoff": None},
        {**null_trip, "vendorid": 1, "pulocationid": 23},
        null_trip,
    ]
    february = [
        {
            "record_id": 1,
            "dolocationid": 21,
            "fare_amount": 5.0,
        },  # Matches on the long key only
        *[{"fare_amount": 16.0}] * 2,  # Both match on the short key only
        {"pickup": None, "dropoff": noon},
        {**null_trip, "vendorid": 12, "pulocationid": 3},
        {**null_trip, "record_id": None},
        {"pickup": noon, "dropoff": noon},
    ]
    null_filename_trips = [{"file": "none"}, {"file": "none", "dropoff": None}]
    records = trips(
        spark,
        *january,
        *[{**trip, "file": "2020-02"} for trip in february],
        *null_filename_trips,
    )
    filename = col("filename")
    records = records.withColumn(
        "filename", when(filename.isin(JANUARY, FEBRUARY), filename)
    )
    assert_rows_equal(
        row_keys.merge_outcomes(records, YELLOW).drop("service"),
        [(JANUARY, 5, 5, 0, 5, 0), (FEBRUARY, 7, 3, 4, 2, 5), (None, 2, 0, 0, 0, 0)],
    )
    assert row_keys.merge_outcomes(trips(spark), YELLOW).isEmpty()


def test_key_collisions_count_records_dropped_by_merge(spark):
    colliding_trip = {"file": "2020-02", "pulocationid": 12, "dolocationid": 3}
    records = trips(spark, {"dolocationid": 23}, colliding_trip, colliding_trip, {}, {})
    assert_rows_equal(
        row_keys.find_key_collisions(records, YELLOW).drop("unique_row_id"),
        [(2, 3, JANUARY, 2)],
    )


def test_trip_and_refund_are_duplicate_key_variants_that_net_to_zero(spark):
    records = trips(spark, {}, {"total_amount": -10.3}, {"file": "2020-02"})
    assert_rows_equal(
        row_keys.find_duplicate_keys(records, YELLOW).drop("unique_row_id"),
        [(JANUARY, 2, 2, 0.0)],
    )


def test_resent_record_matching_any_stored_record_is_not_a_correction(spark):
    resent_trips = [{"file": "2020-02", "tip_amount": tip} for tip in (2.0, 1.1)]
    records = trips(spark, {}, {"tip_amount": 2.0}, *resent_trips)
    expected = [(4, FEBRUARY, 1, JANUARY, 0.0, 0.1, 0.0)]
    assert_rows_equal(row_keys.find_unapplied_corrections(records, YELLOW), expected)


def test_file_inventory_counts_rows_and_keys(spark):
    keyed_df = TripTable("unused", YELLOW, STAGED).keyed(
        trips(spark, {}, {}, {"vendorid": 2})
    )
    assert_rows_equal(inventory_by_file(keyed_df), [(JANUARY, 3, 2, 30.9)])


def test_profile_includes_valid_create_table_statement(spark, namespace):
    df = spark.createDataFrame(
        [(1, ""), (None, None), (-4, "x")], "`a.b` long, text string"
    )
    profile = profile_table(df, f"{namespace}.copy")
    expected = [
        (1, "a.b", "bigint", 3, 1, -4.0, 1.0),
        (2, "text", "string", 3, 1, None, None),
    ]
    assert_rows_equal(profile.columns.drop("table_name"), expected)
    spark.sql(profile.create_statement)
    assert spark.table(f"{namespace}.copy").dtypes == df.dtypes
