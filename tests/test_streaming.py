import os
import re

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import udf

from curbside.feeds.products import brand_prices
from curbside.plans.trip_table import PARTITIONED, STAGED, TripTable
from curbside.retrieval.models import EmbeddingModel
from curbside.retrieval.sql import CURRENT_PASSAGES
from curbside.schemas import GREEN, YELLOW
from curbside.sinks.tables import append_rows, read_table
from curbside.sources.csv_lines import stream_files
from curbside.sources.datasets import union_services, stream_dataset, stream_trips
from curbside.sources.zones import read_zones
from curbside.streaming import index, merges, queries, runs, sql, totals
from curbside.streaming.runs import await_queries
from tests.awkward_rows import DATASETS
from tests.builders import (
    at,
    make_csv_header,
    make_csv_line,
    write_inbox_file,
    make_dataframe,
    make_trip_records,
    write_datasets,
)
from tests.support import assert_matches_sql, assert_rows_equal, get_query_plan


@pytest.fixture
def checkpoint(tmp_path_factory):
    return str(tmp_path_factory.mktemp("checkpoint"))


@pytest.fixture
def run_with_a_crash(monkeypatch):
    """Fail a query between processing and committing a batch, then restart to replay the batch."""

    def failing_catch_up(stream, checkpoint, handle_batch, *options):
        def handle_and_fail(batch_df, batch_id):
            handle_batch(batch_df, batch_id)
            raise RuntimeError("stopped before the commit")

        return runs.catch_up(stream, checkpoint, handle_and_fail, *options)

    def run(start_query):
        with monkeypatch.context() as patch:
            for module in (index, merges, totals):
                patch.setattr(module, "catch_up", failing_catch_up)
            with pytest.raises(
                StreamingQueryException, match="stopped before the commit"
            ):
                await_queries(start_query())
        await_queries(start_query())

    return run


@pytest.fixture
def in_two_deliveries(tmp_path, run_with_a_crash):
    """Feed datasets to a query in two interleaved halves, failing and replaying the second."""

    def run(names, start_query):
        await_queries(
            start_query(
                write_datasets(
                    tmp_path, **{name: DATASETS[name][::2] for name in names}
                )
            )
        )
        data_dir = write_datasets(
            tmp_path, **{name: DATASETS[name][1::2] for name in names}
        )
        run_with_a_crash(lambda: start_query(data_dir))

    return run


def test_streamed_records_are_merged_exactly_once(
    spark, namespace, tmp_path, checkpoint, run_with_a_crash
):
    table = TripTable(namespace, YELLOW, STAGED)

    def start_query():
        return merges.merge_record_stream(
            stream_trips(spark, str(tmp_path), YELLOW), table, checkpoint
        )

    write_datasets(
        tmp_path,
        yellow_trips=make_trip_records({}, {}, {"file": "2020-02", "tip_amount": 2.0}),
    )
    await_queries(start_query())
    late_record = {
        "file": "2020-03",
        "pickup": "1990-01-01 00:00:00",
        "tip_amount": 4.0,
    }
    write_datasets(
        tmp_path, yellow_trips=make_trip_records({"file": "2020-03"}, late_record)
    )
    run_with_a_crash(start_query)

    assert_rows_equal(table.trips(spark).select("tip_amount"), [(1.0,), (1.0,), (4.0,)])


def test_streaming_merge_scans_batch_once_to_plan_and_once_to_write(
    spark, namespace, tmp_path, checkpoint, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    materialize = merges.materialize

    @udf("boolean")
    def count_row():
        rows_read.add(1)
        return True

    monkeypatch.setattr(
        merges,
        "materialize",
        lambda df: materialize(df).filter(count_row.asNondeterministic()()),
    )
    table = TripTable(namespace, YELLOW, STAGED)
    records = make_trip_records({}, {}, {"file": "2020-02"})
    stream_df = stream_trips(
        spark, write_datasets(tmp_path, yellow_trips=records), YELLOW
    )
    await_queries(merges.merge_record_stream(stream_df, table, checkpoint))

    assert table.trips(spark).count() == 2
    assert rows_read.value == 2 * len(records)


def test_rejected_csv_file_does_not_stop_stream(
    spark, namespace, tmp_path, checkpoint, run_with_a_crash
):
    table = TripTable(namespace, GREEN, PARTITIONED)
    reports = []

    def start_query():
        return merges.merge_csv_stream(
            spark, str(tmp_path), table, checkpoint, reports.append
        )

    header = make_csv_header(GREEN)
    # All files are synthetic; the first is deliberately truncated.
    write_inbox_file(
        tmp_path,
        "1/green_tripdata_2020-01.csv",
        header,
        make_csv_line(GREEN, tip_amount=7),
        "2,cut",
    )
    write_inbox_file(
        tmp_path, "2/green_tripdata_2020-01.csv.gz", header, make_csv_line(GREEN)
    )
    write_inbox_file(
        tmp_path, "2/yellow_tripdata_2020-01.csv", make_csv_header(), make_csv_line()
    )
    compressed = (tmp_path / "2/green_tripdata_2020-01.csv.gz").read_bytes()
    (tmp_path / "0 [cut off] green_tripdata_2020-01.csv.gz").write_bytes(
        compressed[:-12]
    )
    await_queries(start_query())
    duplicate_line = make_csv_line(GREEN, tip_amount=8)
    new_line = make_csv_line(GREEN, vendorid=2, tip_amount=2)
    write_inbox_file(
        tmp_path, "3/green_tripdata_2020-02.csv", header, duplicate_line, new_line
    )
    run_with_a_crash(start_query)

    assert [report.inserted[table.name] for report in reports] == [1, 1, 0]
    assert [report.refused.count() for report in reports] == [2, 0, 0]
    assert_rows_equal(table.trips(spark).select("tip_amount"), [(1,), (2,)])


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path, checkpoint):
    batch_sizes = []

    def run():
        files_df = stream_files(spark, str(tmp_path), YELLOW)
        await_queries(
            runs.catch_up(
                files_df,
                checkpoint,
                lambda batch_df, _: batch_sizes.append(batch_df.count()),
            )
        )

    write_inbox_file(tmp_path, "yellow_tripdata_2020-02.csv", "head")
    run()
    write_inbox_file(tmp_path, "yellow_tripdata_2020-01.csv", "head", "late")
    os.utime(tmp_path / "yellow_tripdata_2020-01.csv", (0, 0))
    run()
    assert batch_sizes == [1, 1]


def test_daily_zone_totals_are_idempotent_on_replay(
    spark, namespace, checkpoint, awkward_data, in_two_deliveries
):
    table = f"{namespace}.totals"
    zones_df = read_zones(spark, awkward_data)

    def start_query(data_dir):
        totals_df = totals.daily_zone_totals(
            stream_trips(spark, data_dir, YELLOW), zones_df, YELLOW
        )
        return totals.write_totals_stream(totals_df, table, checkpoint)

    in_two_deliveries(["yellow_trips"], start_query)
    assert_matches_sql(
        read_table(spark, table), sql.STREAM_DAILY_ZONE_TOTALS, awkward_data
    )


def test_brand_prices_are_idempotent_on_replay(
    spark, namespace, checkpoint, awkward_data, in_two_deliveries
):
    table = f"{namespace}.prices"

    def start_query(data_dir):
        prices_df = brand_prices(stream_dataset(spark, data_dir, "product_pages"))
        return totals.write_totals_stream(prices_df, table, checkpoint)

    in_two_deliveries(["product_pages"], start_query)
    assert_matches_sql(read_table(spark, table), sql.STREAM_BRAND_PRICES, awkward_data)


def test_yearly_counts_detect_duplicates_across_restarts(
    spark, namespace, checkpoint, awkward_data, in_two_deliveries
):
    counts = totals.YearlyTripCounts(f"{namespace}.years")

    def start_query(data_dir):
        yellow_df, green_df = (
            stream_trips(spark, data_dir, service) for service in (YELLOW, GREEN)
        )
        return counts.start(union_services(yellow_df, green_df), checkpoint)

    in_two_deliveries(["yellow_trips", "green_trips"], start_query)
    assert_matches_sql(
        read_table(spark, counts.table), sql.STREAM_YEARLY_TRIP_COUNTS, awkward_data
    )


def test_yearly_counts_look_up_outlier_dates_by_pickup_month_partition(
    spark, namespace, tmp_path, checkpoint
):
    counts = totals.YearlyTripCounts(f"{namespace}.years")
    months = ("0001-01", "0201-01", "1582-10")
    records = make_trip_records(
        *[{"pickup": f"{month}-10 10:00:00"} for month in (*months, "9999-12")]
    )
    for _ in range(2):
        data_dir = write_datasets(tmp_path, yellow_trips=records, green_trips=[])
        yellow_df, green_df = (
            stream_trips(spark, data_dir, service) for service in (YELLOW, GREEN)
        )
        await_queries(counts.start(union_services(yellow_df, green_df), checkpoint))

    expected = [("yellow", year, 2, 1) for year in (1, 201, 1582, 9999)]
    assert_rows_equal(read_table(spark, counts.table), expected)
    batch_df = spark.sql("SELECT TIMESTAMP_NTZ '2020-01-15' AS pickup_datetime")
    assert re.search(
        r"PartitionFilters: \[.*pickup_month",
        get_query_plan(counts.seen_before(batch_df, 2)),
    )


def test_incremental_index_returns_latest_document_versions(
    spark, namespace, checkpoint, awkward_data, in_two_deliveries
):
    passage_index = index.IncrementalIndex(f"{namespace}.index")
    in_two_deliveries(
        ["release_notes"],
        lambda data_dir: passage_index.start(
            stream_dataset(spark, data_dir, "release_notes"), checkpoint
        ),
    )
    assert_matches_sql(
        passage_index.passages(spark).drop("embedding"), CURRENT_PASSAGES, awkward_data
    )


def test_incremental_index_updates_only_changed_documents(spark, namespace):
    def index_notes(embedding_value, *notes):
        model = EmbeddingModel(lambda texts: [[embedding_value]] * len(texts))
        passage_index = index.IncrementalIndex(f"{namespace}.index", model)
        passage_index.apply(make_dataframe(spark, "release_notes", notes))
        return passage_index.passages(spark)

    index_notes(1.0, *[(i, f"doc:{i}", at("2025-01-02"), "text") for i in range(12)])
    files_before = set(read_table(spark, f"{namespace}.index").inputFiles())
    index_notes(2.0, (20, "doc:0", at("2025-01-03"), "revised"))
    assert files_before < set(read_table(spark, f"{namespace}.index").inputFiles())

    index_notes(3.0, (21, "doc:1", at("2025-01-05"), None))
    passages_df = index_notes(
        4.0, (22, "doc:1", at("2025-01-04"), "older, but arrives later")
    )
    unchanged_rows = [(i, [1.0]) for i in range(2, 12)]
    assert_rows_equal(
        passages_df.select("doc_id", "embedding"), [(20, [2.0]), *unchanged_rows]
    )


def test_uncommitted_passages_are_not_visible_and_are_removed_by_compaction(
    spark, namespace, monkeypatch
):
    def append_and_interrupt(df, table):
        append_rows(df, table)
        raise KeyboardInterrupt

    passage_index = index.IncrementalIndex(f"{namespace}.index")
    old_df, new_df = (
        make_dataframe(
            spark, "release_notes", [(i, "doc:0", at(f"2025-01-0{i}"), f"version {i}")]
        )
        for i in (1, 2)
    )
    passage_index.apply(old_df)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(index, "append_rows", append_and_interrupt)
        passage_index.apply(new_df)
    assert_rows_equal(passage_index.passages(spark).select("passage"), [("version 1",)])

    passage_index.apply(new_df)
    passage_index.compact(spark)
    assert_rows_equal(passage_index.passages(spark).select("passage"), [("version 2",)])
    assert read_table(spark, passage_index.table).count() == 1


def test_stream_index_refresh_returns_current_passages(spark, medium_data):
    passages_df = queries.stream_index_refresh(spark, medium_data)
    assert_matches_sql(passages_df.drop("embedding"), CURRENT_PASSAGES, medium_data)
    assert_rows_equal(passages_df.selectExpr("size(embedding)").distinct(), [(128,)])
