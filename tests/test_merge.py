import gzip
import re
import shutil
import zlib
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, when, xxhash64

from curbside.audits.row_keys import preview_merge
from curbside.functions.keys import row_hash
from curbside.periods import Month, Period
from curbside.plans import queries, sql
from curbside.plans.backfill import backfill_csv, backfill_records
from curbside.plans.corrections import corrected_amounts, upsert_corrections
from curbside.plans.merge import (
    BadDelivery,
    load_month_from_host,
    merge_month_partitioned,
    merge_month_staged,
    stage_and_merge,
)
from curbside.plans.retraction import retract_month
from curbside.plans.trip_table import CHECKSUM, PARTITIONED, STAGED, TripTable
from curbside.reports.history import count_stored_trips
from curbside.schemas import GREEN, STRICT_TYPES, YELLOW
from curbside.sinks import leases
from curbside.sinks.partitions import RewritableTable
from curbside.sinks.tables import read_table
from curbside.sources.csv_lines import read_lines
from curbside.sources.datasets import read_trips
from curbside.sql import union_services, long_key
from curbside.workspace import create_namespace, get_shared_dir
from tests.awkward_rows import CSV_FILES
from tests.builders import (
    DEFAULT_TRIP,
    make_archive_rows,
    make_csv_header,
    make_csv_line,
    write_inbox_file,
    trips,
    write_datasets,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    duck,
    get_query_plan,
    collect_sorted_rows,
)

JANUARY = "yellow_tripdata_2020-01.csv"
FEBRUARY = "yellow_tripdata_2020-02.csv"

OUT_OF_RANGE_PICKUPS = [
    {"pickup": f"{day} 10:00:00"}
    for day in ("0001-01-01", "0201-01-15", "1582-10-10", "9999-12-31")
]

parametrize_layouts = pytest.mark.parametrize(
    "layout", [STAGED, PARTITIONED], ids=lambda layout: layout.name
)


def collect_tip_amounts(spark, table):
    return sorted(float(row.tip_amount) for row in table.trips(spark).collect())


@pytest.mark.parametrize("service", [YELLOW, GREEN], ids=lambda service: service.name)
def test_staged_merge_of_source_files_matches_sql(
    spark, namespace, tmp_path, awkward_data, service
):
    for file_index, (filename, lines) in enumerate(CSV_FILES):
        write_inbox_file(tmp_path, f"{file_index:02d}/{filename}", *lines)
    table = TripTable(namespace, service, STAGED)
    stage_and_merge(read_lines(spark, str(tmp_path), service), table)
    expected_sql = sql.merged_csv_files(
        service, STRICT_TYPES, long_key, allow_surplus=False
    )
    assert_matches_sql(table.trips(spark), expected_sql, awkward_data)


def test_staged_merge_keeps_duplicates_within_file_and_skips_existing_keys(
    spark, namespace, tmp_path
):
    write_inbox_file(
        tmp_path,
        JANUARY,
        make_csv_header(),
        make_csv_line(tip_amount=1),
        make_csv_line(tip_amount=1),
    )
    existing_key_line = make_csv_line(tip_amount=2)
    new_key_line = make_csv_line(tip_amount=3, fare_amount=9)
    write_inbox_file(
        tmp_path, FEBRUARY, make_csv_header(), existing_key_line, new_key_line
    )
    write_inbox_file(
        tmp_path,
        f"z/{FEBRUARY}",
        make_csv_header(),
        make_csv_line(vendorid=2),
        make_csv_line() + ",",
    )
    table = TripTable(namespace, YELLOW, STAGED)

    reports = [
        merge_month_staged(spark, str(tmp_path), namespace, YELLOW, 2020, month)
        for month in (1, 1, 2)
    ]

    assert [report.inserted[table.name] for report in reports] == [2, 0, 1]
    assert_rows_equal(
        reports[2].refused.select("filename", "reason"), [(FEBRUARY, "too_many_fields")]
    )
    assert collect_tip_amounts(spark, table) == [1, 1, 3]
    assert_rows_equal(
        read_table(spark, f"{table.name}_staging").select("tip_amount"),
        [(2.0,), (3.0,)],
    )


def test_partitioned_merge_creates_monthly_tables_and_partitions_by_pickup_date(
    spark, namespace, tmp_path
):
    inbox = tmp_path / "inbox"
    landing_dir = tmp_path / "landing"
    late_line = make_csv_line(pickup="2019-12-31 23:00:00")
    null_pickup_line = make_csv_line(pickup=None)
    write_inbox_file(
        inbox,
        JANUARY,
        make_csv_header(),
        make_csv_line() + ",surplus",
        late_line,
        null_pickup_line,
    )
    write_inbox_file(
        inbox,
        FEBRUARY,
        make_csv_header(),
        make_csv_line(fare_amount=9),
        make_csv_line(vendorid=2),
    )
    table = TripTable(namespace, YELLOW, PARTITIONED)

    inserted_counts = [
        merge_month_partitioned(
            spark, str(inbox), namespace, YELLOW, 2020, month, str(landing_dir)
        ).inserted
        for month in (1, 2, 2)
    ]

    assert inserted_counts == [{table.name: 3}, {table.name: 1}, {table.name: 0}]
    stored_df = read_table(spark, table.name)
    expected_daily_counts = [(None, 1), (date(2019, 12, 31), 1), (date(2020, 1, 15), 2)]
    assert_rows_equal(stored_df.groupBy("pickup_date").count(), expected_daily_counts)
    assert all(column.description for column in spark.catalog.listColumns(table.name))

    month_table = f"{namespace}.yellow_tripdata_2020_02"
    assert_rows_equal(
        spark.table(month_table).select(length("unique_row_id")), [(16,), (16,)]
    )
    assert spark.catalog.getTable(f"{month_table}_lines").tableType == "EXTERNAL"
    assert all(
        str(landing_dir) in file
        for file in spark.table(f"{month_table}_ext").inputFiles()
    )

    count_2020_df = count_stored_trips(stored_df, Period.of_years(2020))
    assert "PartitionFilters: [isnotnull(pickup_date" in get_query_plan(count_2020_df)
    assert count_2020_df.first()[0] == 2


@parametrize_layouts
@pytest.mark.parametrize("written", [1, 3])
def test_merge_resumes_partially_written_key(spark, namespace, layout, written):
    table = TripTable(namespace, YELLOW, layout)
    table.merge(
        table.keyed(trips(spark, {"file": "2019-12", "vendorid": 2, "tip_amount": 0.0}))
    )
    committed_files = set(spark.table(table.name).inputFiles())
    batch_df = table.keyed(
        trips(
            spark,
            {"tip_amount": 1.0},
            {"tip_amount": 1.0},
            {"tip_amount": 2.0},
            {"tip_amount": 3.0, "pickup": None},
            {"tip_amount": 8.0, "vendorid": 2},
            {"tip_amount": 9.0, "file": "2020-02"},
        )
    )
    partial_df = table.new_rows(batch_df).orderBy("tip_amount").limit(written)
    table.storage.append(partial_df)

    assert table.merge(batch_df) == 4 - written
    assert collect_tip_amounts(spark, table) == [0, 1, 1, 2, 3]
    assert committed_files < set(spark.table(table.name).inputFiles())


@parametrize_layouts
@pytest.mark.parametrize("files_differ", [False, True])
def test_one_and_two_scan_merges_resume_edge_case_rows_consistently(
    spark, namespace, layout, files_differ
):
    null_trip = dict.fromkeys(DEFAULT_TRIP)
    trips_df = trips(
        spark,
        *[{"record_id": 1, "tip_amount": 1.0}] * 2,
        {"file": "2020-02", "tip_amount": 7.0},
        {**null_trip, "tip_amount": 2.0},
        {**null_trip, "file": "2020-02", "tip_amount": 8.0},
        {"tip_amount": 9.0},
    )
    with_null_filename_df = trips_df.withColumn(
        "filename", when(col("tip_amount") < 9, col("filename"))
    )
    table = TripTable(namespace, YELLOW, layout)
    batch_df = table.keyed(with_null_filename_df)
    assert table.merge(batch_df.limit(0), files_differ) == 0

    partial_df = (
        table.new_rows(batch_df, files_differ=not files_differ)
        .orderBy("tip_amount")
        .limit(1)
    )
    table.storage.append(partial_df)
    assert [table.merge(batch_df, files_differ) for _ in range(2)] == [2, 0]
    assert collect_tip_amounts(spark, table) == [1, 1, 2]


@pytest.mark.parametrize("files_differ", [False, True])
def test_file_checksum_hashes_exact_sum_of_row_hashes(spark, namespace, files_differ):
    table = TripTable(namespace, YELLOW, STAGED)
    table.create(spark)
    trips_df = trips(
        spark, *[{"file": f"2020-0{i % 9 + 1}", "vendorid": i} for i in range(90)]
    )
    hash_sum = F.sum(row_hash("filename", *YELLOW.columns).cast("decimal(20,0)"))
    expected = collect_sorted_rows(trips_df.groupBy("filename").agg(xxhash64(hash_sum)))
    new_rows_df = table.new_rows(table.keyed(trips_df), files_differ=files_differ)
    assert_rows_equal(new_rows_df.select("filename", CHECKSUM).distinct(), expected)


@parametrize_layouts
@pytest.mark.parametrize(
    "left_in", ["_temporary/0/task_202001010000_0001_m_000000", "."]
)
def test_orphan_files_from_killed_merge_do_not_create_duplicates(
    spark, namespace, layout, left_in
):
    def get_table_dir(table):
        database = spark.catalog.getDatabase(table.namespace)
        return Path(database.locationUri.removeprefix("file:"), YELLOW.table)

    completed_table, interrupted_table = (
        TripTable(ns, YELLOW, layout) for ns in (create_namespace(spark), namespace)
    )
    batch_df = completed_table.keyed(trips(spark, {}, {}))
    completed_table.merge(batch_df)
    interrupted_table.create(spark)
    shutil.copytree(
        get_table_dir(completed_table),
        get_table_dir(interrupted_table) / left_in,
        dirs_exist_ok=True,
    )

    interrupted_table.merge(batch_df)
    assert collect_tip_amounts(spark, interrupted_table) == [1, 1]


@parametrize_layouts
@pytest.mark.parametrize("first_lacks", ["pickup", "dropoff"])
def test_partition_pruning_does_not_miss_existing_keys(
    spark, namespace, layout, first_lacks
):
    timestamp = "2020-06-01 02:00:00"
    table = TripTable(namespace, YELLOW, layout)
    timestamps = {"pickup": timestamp, "dropoff": timestamp}
    (other_column,) = timestamps.keys() - {first_lacks}
    assert (
        table.merge(table.keyed(trips(spark, {**timestamps, first_lacks: None}))) == 1
    )
    assert (
        table.merge(table.keyed(trips(spark, {**timestamps, other_column: None}))) == 0
    )


def test_concurrent_merges_into_same_table_are_serialized(spark, namespace):
    table = TripTable(namespace, YELLOW, STAGED)
    batches = [
        table.keyed(trips(spark, {"file": month})) for month in ("2020-01", "2020-02")
    ]
    with ThreadPoolExecutor(2) as pool:
        assert sorted(pool.map(table.merge, batches)) == [0, 1]


def test_backfill_is_idempotent_across_overlapping_ranges(
    spark, namespace, awkward_data
):
    table = TripTable(namespace, GREEN, PARTITIONED)
    first_report = backfill_records(
        spark, awkward_data, table, Month(2019, 1), Month(2019, 5)
    )
    backfill_records(spark, awkward_data, table, Month(2019, 6), Month(2020, 1))
    backfill_records(spark, awkward_data, table, Month(2019, 12), Month(2020, 12))

    assert first_report.missing_months == Month(2019, 2).through(Month(2019, 4))
    assert_matches_sql(table.trips(spark), sql.BACKFILL_PARTITIONED, awkward_data)


def test_csv_backfill_orders_files_by_month_not_arrival(spark, namespace, tmp_path):
    write_inbox_file(
        tmp_path, f"1/{FEBRUARY}", make_csv_header(), make_csv_line(tip_amount=2)
    )
    write_inbox_file(
        tmp_path, f"2/{JANUARY}", make_csv_header(), make_csv_line(tip_amount=1)
    )
    write_inbox_file(
        tmp_path,
        "yellow_tripdata_2019-12.csv",
        make_csv_header(),
        make_csv_line(tip_amount=0),
    )
    table = TripTable(namespace, YELLOW, STAGED)
    report = backfill_csv(spark, str(tmp_path), table, Month(2020, 1), Month(2020, 3))
    assert report.missing_months == [Month(2020, 3)]
    assert collect_tip_amounts(spark, table) == [1]


def test_upsert_corrections_is_order_independent_and_idempotent(
    spark, namespace, awkward_data
):
    trips_df = read_trips(spark, awkward_data, GREEN)
    table = f"{namespace}.corrected"
    is_february = col("filename") == GREEN.filename(Month(2020, 2))
    upsert_corrections(trips_df.filter(~is_february), GREEN, table)
    unaffected_files = {
        f for f in spark.table(table).inputFiles() if "trip_day=2020-01" not in f
    }
    for _ in range(2):
        upsert_corrections(trips_df.filter(is_february), GREEN, table)
    assert unaffected_files < set(read_table(spark, table).inputFiles())

    upsert_corrections(trips_df, GREEN, table)
    corrected_df = corrected_amounts(read_table(spark, table))
    assert_matches_sql(corrected_df, sql.UPSERT_TRIP_CORRECTIONS, awkward_data)


def test_merge_downloaded_files_matches_sequential_merge(spark, medium_data, tmp_path):
    latest_payloads_sql = """
        SELECT uri, payload FROM remote_files WHERE uri LIKE '%.csv.gz'
        QUALIFY object_id = max(object_id) OVER (PARTITION BY uri)
        ORDER BY split_part(uri, '/', -1), object_id
    """
    files = []
    for uri, payload in duck(medium_data).sql(latest_payloads_sql).fetchall():
        with suppress(OSError, EOFError, zlib.error):
            lines = gzip.decompress(payload or b"").decode().splitlines()
            files.append((uri.rpartition("/")[2].removesuffix(".gz"), lines))
    decompressed_dir = write_datasets(
        tmp_path, trip_csv_lines=make_archive_rows(*files)
    )

    merged_df = queries.merge_downloaded_files(spark, medium_data)

    columns = ["unique_row_id", "filename", "tip_amount", "total_amount"]
    union_sql = union_services(
        lambda service: sql.merged_csv_files(service, STRICT_TYPES, long_key, False)
    )
    assert merged_df.count() > 500
    assert_matches_sql(
        merged_df.select(columns),
        f"SELECT {','.join(columns)} FROM ({union_sql})",
        decompressed_dir,
    )


def test_partitioned_merge_ignores_any_number_of_extra_fields(
    spark, namespace, tmp_path
):
    write_inbox_file(
        tmp_path, JANUARY, make_csv_header(), make_csv_line() + "," * 30_000
    )
    write_inbox_file(
        tmp_path,
        FEBRUARY,
        make_csv_header(),
        make_csv_line(vendorid=2, tip_amount=2) + ",x" * 30_000,
    )
    table = TripTable(namespace, YELLOW, PARTITIONED)
    merge_month_partitioned(spark, str(tmp_path), namespace, YELLOW, 2020, 1)
    backfill_csv(spark, str(tmp_path), table, Month(2020, 2), Month(2020, 2))
    assert collect_tip_amounts(spark, table) == [1, 2]


@parametrize_layouts
def test_out_of_range_pickups_are_inserted_only_once(spark, namespace, layout):
    table = TripTable(namespace, YELLOW, layout)
    assert [
        table.merge(table.keyed(trips(spark, *OUT_OF_RANGE_PICKUPS))) for _ in range(2)
    ] == [4, 0]


def test_preview_and_upsert_handle_out_of_range_pickups(spark, namespace):
    corrections = [
        {**trip, "file": "2020-02", "tip_amount": 2.0} for trip in OUT_OF_RANGE_PICKUPS
    ]
    preview_df = preview_merge(
        trips(spark, *OUT_OF_RANGE_PICKUPS, *corrections), YELLOW
    )
    assert_rows_equal(preview_df.select("merge_action"), [("ignore",)] * 4)

    for batch in (OUT_OF_RANGE_PICKUPS, corrections):
        upsert_corrections(trips(spark, *batch), YELLOW, f"{namespace}.corrected")
    assert_rows_equal(
        read_table(spark, f"{namespace}.corrected").select("tip_amount"), [(2.0,)] * 4
    )


@parametrize_layouts
def test_merge_prunes_partitions_unrelated_to_batch_keys(spark, namespace, layout):
    table = TripTable(namespace, YELLOW, layout)
    table.merge(table.keyed(trips(spark, {"pickup": "2019-06-01 00:00:00"})))
    (june_file,) = spark.table(table.name).inputFiles()
    Path(june_file.removeprefix("file:")).write_text(
        "deliberately damaged, so that reading it fails"
    )

    batch_df = table.keyed(trips(spark, {}))
    assert re.search(
        r"PartitionFilters: \[.*>= 2020-01-",
        get_query_plan(table.history_for(batch_df)),
    )
    assert [table.merge(batch_df) for _ in range(2)] == [1, 0]


def test_writer_with_expired_lease_writes_nothing(spark, namespace, monkeypatch):
    table = TripTable(namespace, YELLOW, STAGED)
    with pytest.raises(leases.LeaseExpired), table.writing(spark):
        monkeypatch.setattr(leases, "LEASE_SECONDS", 0)
        table.merge(table.keyed(trips(spark, {})))
    assert collect_tip_amounts(spark, table) == []


@pytest.mark.parametrize("hosts", ["ab", "ba"])
def test_earlier_request_takes_precedence_for_duplicate_filenames(
    spark, tmp_path, hosts
):
    def make_remote_file(object_id, host, tip):
        content = f"{make_csv_header()}\n{make_csv_line(tip_amount=tip)}\n".encode()
        return object_id, f"https://{host}.invalid/{JANUARY}.gz", gzip.compress(content)

    requests = [
        make_remote_file(-3, hosts[0], tip=1),
        make_remote_file(1000, hosts[1], tip=2),
    ]
    merged_df = queries.merge_downloaded_files(
        spark, write_datasets(tmp_path, remote_files=requests)
    )
    assert_rows_equal(merged_df.select("tip_amount"), [(1.0,)])


def test_merge_downloaded_files_avoids_file_listing(spark, tmp_path):
    def make_remote_file(object_id):
        content = f"{make_csv_header()}\n{make_csv_line(vendorid=object_id)}\n".encode()
        return (
            object_id,
            f"https://files.invalid/{object_id}/{JANUARY}.gz",
            gzip.compress(content),
        )

    data_dir = write_datasets(
        tmp_path, remote_files=[make_remote_file(i) for i in range(500)]
    )
    files_discovered = (
        spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics.METRIC_FILES_DISCOVERED()
    )
    count_before = files_discovered.getCount()
    merged_df = queries.merge_downloaded_files(spark, data_dir)
    assert_rows_equal(
        merged_df.select(col("vendorid").cast("int")), [(i,) for i in range(500)]
    )
    assert files_discovered.getCount() - count_before < 500


def test_loads_month_from_host_and_cleans_up_temp_files(spark, namespace, tmp_path):
    def load(month):
        return load_month_from_host(
            spark, tmp_path.as_uri(), namespace, YELLOW, 2020, month
        )

    write_inbox_file(
        tmp_path,
        f"yellow/{JANUARY}.gz",
        make_csv_header(),
        make_csv_line(),
        make_csv_line(),
    )
    # Two intentionally malformed synthetic files.
    write_inbox_file(
        tmp_path,
        f"yellow/{FEBRUARY}.gz",
        make_csv_header(),
        make_csv_line(vendorid=2),
        "2,cut",
    )
    (tmp_path / "yellow/yellow_tripdata_2020-03.csv.gz").write_text("an error page")
    table = TripTable(namespace, YELLOW, STAGED)
    shared_dir = Path(get_shared_dir(spark))
    dirs_before = set(shared_dir.iterdir())

    assert [load(1).inserted[table.name] for _ in range(2)] == [2, 0]
    for month, expected_error in {
        2: "too_few_fields",
        3: "corrupt",
        4: "missing",
    }.items():
        with pytest.raises((BadDelivery, FileNotFoundError), match=expected_error):
            load(month)
    assert collect_tip_amounts(spark, table) == [1, 1]
    assert set(shared_dir.iterdir()) == dirs_before


def test_partitioned_merge_creates_tables_for_empty_month(spark, namespace, tmp_path):
    month_table = f"{namespace}.yellow_tripdata_2020_01"
    landing_dir = tmp_path / "landing zone"
    for lines in ([], [make_csv_line()], []):
        write_inbox_file(tmp_path, f"in/{JANUARY}", make_csv_header(), *lines)
        merge_month_partitioned(
            spark, f"{tmp_path}/in", namespace, YELLOW, 2020, 1, str(landing_dir)
        )
        for table in (month_table, f"{month_table}_lines", f"{month_table}_ext"):
            assert read_table(spark, table).count() == len(lines)
    assert len(list(landing_dir.iterdir())) == 2


@pytest.mark.parametrize(
    "line",
    [
        "2,cut",
        make_csv_line(fare_amount="abc"),
        make_csv_line(pickup="2020-02-30 00:00:00"),
    ],
)
def test_monthly_view_raises_on_malformed_line(spark, namespace, tmp_path, line):
    write_inbox_file(tmp_path, JANUARY, make_csv_header(), make_csv_line(), line)
    assert merge_month_partitioned(
        spark, str(tmp_path), namespace, YELLOW, 2020, 1
    ).has_refusals()
    with pytest.raises(PySparkException, match="Not a sound line"):
        spark.table(f"{namespace}.yellow_tripdata_2020_01_ext").select(
            "vendorid"
        ).count()


def test_upsert_appends_late_trips_and_rewrites_only_corrected_partition(
    spark, namespace
):
    def upsert_and_list_files(*overrides):
        upsert_corrections(trips(spark, *overrides), YELLOW, f"{namespace}.corrected")
        return set(read_table(spark, f"{namespace}.corrected").inputFiles())

    initial_files = upsert_and_list_files({}, {"pickup": "2020-01-16 08:00:00"})
    files_after_insert = upsert_and_list_files({"file": "2020-02", "vendorid": 2})
    files_after_update = upsert_and_list_files({"file": "2020-03", "tip_amount": 5.0})

    assert initial_files < files_after_insert
    assert {
        Path(file).parent.name for file in files_after_insert - files_after_update
    } == {"trip_day=2020-01-15"}
    assert_rows_equal(
        spark.table(f"{namespace}.corrected").select("tip_amount"), [(1,), (1,), (5,)]
    )


@parametrize_layouts
def test_retract_month_removes_its_rows_and_restores_skipped_duplicates(
    spark, namespace, layout, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    def retract_and_collect(month):
        changes_df = retract_month(trips_df, table, 2020, month)
        return collect_sorted_rows(changes_df.select("row_action", "tip_amount"))

    duplicate_trips = [
        {"file": f"2020-0{month}", "tip_amount": float(month)}
        for month in (1, 2, 3, 3, 4)
    ]
    unique_trips = [
        {"pickup": time, "dropoff": time, "tip_amount": 7.0}
        for time in (None, "2001-01-01")
    ]
    trips_df = trips(spark, *duplicate_trips, *unique_trips)
    table = TripTable(namespace, YELLOW, layout)
    table.merge(table.keyed(trips_df))

    assert retract_and_collect(2) == []
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(RewritableTable, "_swap", raise_interrupt)
        retract_and_collect(1)
    assert retract_and_collect(1) == [("removed", 7), ("removed", 7)]
    assert collect_tip_amounts(spark, table) == [3, 3]
    assert retract_and_collect(3) == [("removed", 3), ("removed", 3), ("restored", 4)]
    assert retract_and_collect(3) == []
    assert collect_tip_amounts(spark, table) == [4]
