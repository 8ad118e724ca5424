import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from curbside.plans import ingest
from curbside.plans.sql import csv_month_by_name
from curbside.schemas import PUBLISHED_TYPES, YELLOW
from curbside.sinks.database import Database
from curbside.sinks.tables import read_table, replace_table
from curbside.sources.csv_lines import read_lines
from curbside.sources.csv_records import parse_by_name
from tests.awkward_rows import CSV_FILES
from tests.builders import make_csv_header, make_csv_line, write_inbox_file, trips
from tests.support import assert_matches_sql, assert_rows_equal, get_query_plan

MONTH_FILE = "yellow_tripdata_2021-01.csv"


@pytest.fixture
def zone_csv(tmp_path):
    lines = [
        '"LocationID","Borough","Zone","service_zone"',
        '1,"North","Quay, ""Old"" ","007"',
        '2,"N/A","NA",""',
    ]
    write_inbox_file(tmp_path, "zones.csv", *lines, line_end="\r\n")
    return str(tmp_path / "zones.csv")


def test_csv_ingest_maps_columns_by_name_and_rejects_entire_invalid_files(
    spark, namespace, tmp_path, awkward_data, caplog
):
    for file_index, (filename, lines) in enumerate(CSV_FILES):
        write_inbox_file(tmp_path, f"{file_index:02d}/{filename}.gz", *lines)
    table = f"{namespace}.yellow"
    replace_table(spark.range(5), table)

    report = ingest.ingest_csv_month(spark, str(tmp_path), table, batch_size=2)

    assert report.inserted == {table: 5}
    assert_rows_equal(
        report.refused.select("first_bad_line", "reason", "bad_column"),
        [(3, "bad_value", "vendorid"), (3, "too_many_fields", None)],
    )
    assert f"10/{MONTH_FILE}.gz" in caplog.text
    stored_df = read_table(spark, table)
    assert_rows_equal(
        stored_df.select("row_index", "vendorid", "fare_amount"),
        [(0, 2, 1.5), (1, 0, None), (2, None, 7.0), (3, None, 7.0), (4, 1, 8.0)],
    )
    assert_matches_sql(stored_df, csv_month_by_name(YELLOW, MONTH_FILE), awkward_data)


def test_row_index_is_contiguous_across_splits_blank_lines_and_corrupt_files(
    spark, namespace, tmp_path, set_option
):
    set_option("spark.sql.files.maxPartitionBytes", "700")
    set_option("spark.sql.files.openCostInBytes", "0")
    lines = [str(i) + "\n" * (i % 3) for i in range(3000)]
    write_inbox_file(tmp_path, f"1/{MONTH_FILE}", "vendorid", *lines[:1000])
    write_inbox_file(tmp_path, f"2/{MONTH_FILE}.gz", "vendorid", *lines)
    write_inbox_file(tmp_path, f"3/{MONTH_FILE}", "vendorid")
    write_inbox_file(tmp_path, f"4/{MONTH_FILE}.gz", "vendorid", *lines[1000:])
    truncated_file = tmp_path / f"2/{MONTH_FILE}.gz"
    truncated_file.write_bytes(truncated_file.read_bytes()[:-200])

    report = ingest.ingest_csv_month(spark, str(tmp_path), f"{namespace}.yellow")

    assert_rows_equal(report.refused.select("file_id", "reason"), [(1, "unreadable")])
    stored_df = read_table(spark, f"{namespace}.yellow").select("row_index", "vendorid")
    assert_rows_equal(stored_df, [(i, i) for i in range(3000)])


def test_parse_by_name_does_not_shuffle_records(spark, tmp_path):
    write_inbox_file(tmp_path, MONTH_FILE, make_csv_header(), make_csv_line())
    lines_df = read_lines(spark, str(tmp_path), YELLOW)
    records_df, _ = parse_by_name(lines_df, YELLOW.schema(PUBLISHED_TYPES))
    assert ") Exchange" not in get_query_plan(records_df)
    assert set(lines_df.inputFiles()) <= set(records_df.inputFiles())


def test_missing_month_leaves_table_unchanged(spark, namespace, tmp_path):
    table = f"{namespace}.yellow"
    replace_table(spark.range(5), table)
    with pytest.raises(FileNotFoundError):
        ingest.ingest_csv_month(spark, str(tmp_path), table)
    assert read_table(spark, table).count() == 5


def test_csv_ingest_writes_to_database_sink(spark, tmp_path):
    write_inbox_file(
        tmp_path,
        MONTH_FILE,
        make_csv_header(),
        make_csv_line(vendorid=2),
        make_csv_line(),
    )
    database = Database.embedded(spark)
    report = ingest.ingest_csv_month(spark, str(tmp_path), database=database)
    assert report.inserted == {"yellow_taxi_data": 2}
    stored_df = database.read_table(spark, "yellow_taxi_data")
    assert_rows_equal(stored_df.select("row_index", "vendorid"), [(0, 2), (1, 1)])


def test_zone_lookup_preserves_strings_and_converts_null_markers(
    spark, namespace, zone_csv
):
    table = f"{namespace}.zones"
    for _ in range(2):
        assert ingest.load_zone_lookup(spark, zone_csv, table).inserted == {table: 2}
    assert_rows_equal(
        read_table(spark, table),
        [(1, "North", 'Quay, "Old" ', "007"), (2, None, None, None)],
    )


@pytest.mark.parametrize("in_parts", [False, True])
def test_parquet_ingest_preserves_source_schema_and_row_order(
    spark, namespace, tmp_path, zone_csv, in_parts
):
    records = pa.table({"VendorID": pa.array([7, None, 3, 3, 1], pa.int32())})
    path = tmp_path / "green_tripdata_2025-11.parquet"
    if in_parts:
        path.mkdir()
        pq.write_table(records[:2], path / "part-0.parquet")
        pq.write_table(records[2:], path / "part-1.parquet")
    else:
        pq.write_table(records, path, row_group_size=2)
    table = f"{namespace}.green"
    zone_table = f"{namespace}.zones"

    report = ingest.ingest_parquet_month(
        spark, str(tmp_path), zone_csv, table, zone_table=zone_table
    )

    assert report.inserted == {zone_table: 2, table: 5}
    stored_df = read_table(spark, table)
    assert stored_df.dtypes == [("row_index", "bigint"), ("VendorID", "int")]
    assert_rows_equal(stored_df, enumerate([7, None, 3, 3, 1]))
    assert ingest.first_rows(stored_df, 2).collect() == [(0, 7), (1, None)]
    assert "LessThan(row_index,2)" in get_query_plan(ingest.first_rows(stored_df, 2))


def test_append_files_reports_each_batch(spark, namespace):
    record_ids_by_file = {"2020-02": [1, 5], "2020-01": [40, 30, 9, 20, 50]}
    overrides = [
        {"file": file, "record_id": i}
        for file, ids in record_ids_by_file.items()
        for i in ids
    ]
    table = f"{namespace}.yellow"
    replace_table(spark.range(5), table)

    batches_df = ingest.append_files(trips(spark, *overrides), table, batch_size=2)

    assert_rows_equal(
        batches_df.drop("filename"),
        [
            (0, 0, 2, 2, 9, 20, 2),
            (1, 2, 4, 2, 30, 40, 4),
            (2, 4, 5, 1, 50, 50, 5),
            (0, 0, 2, 2, 1, 5, 7),
        ],
    )
    positions_df = read_table(spark, table).select("record_id", "row_index")
    assert_rows_equal(
        positions_df, [(9, 0), (20, 1), (30, 2), (40, 3), (50, 4), (1, 0), (5, 1)]
    )
