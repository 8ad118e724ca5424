import threading
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, lit, nullif

from curbside.functions.keys import key_time_predicate
from curbside.operators import pruning
from curbside.operators.pruning import build_value_filter
from curbside.schemas import GREEN
from curbside.sinks import leases, tables
from curbside.sinks.database import Database
from curbside.sinks.json_files import write_json_records
from curbside.sinks.partitions import RewritableTable
from curbside.sources.datasets import read_trips
from curbside.workspace import materialize, get_shared_dir, stored_result, working_files
from tests.awkward_rows import GREEN_MONTH
from tests.builders import write_inbox_file, trips
from tests.support import assert_rows_equal, get_query_plan, collect_sorted_rows


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(0, 1, 1, 1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_stored_result_cleans_up_intermediates_and_lasts_until_scope_exit(spark):
    def exists(file):
        return Path(file.removeprefix("file:")).exists()

    @stored_result
    def job():
        intermediate_df = materialize(spark.range(3))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df

    intermediate_files = []
    with working_files():
        result_files = job().inputFiles()
        assert all(map(exists, result_files))
        assert not any(map(exists, intermediate_files))
    assert not any(map(exists, result_files))


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_replace_table_overwrites_schema_and_limits_rows_per_file(spark, namespace):
    table = f"{namespace}.numbers"
    tables.replace_table(spark.range(3).toDF("old"), table)
    assert tables.replace_table(spark.range(0, 10, 1, 1), table, batch_size=4) == 10
    assert spark.table(table).columns == ["id"]
    assert len(spark.table(table).inputFiles()) == 3


def test_table_is_not_dropped_while_replacement_reads_from_it(spark, namespace):
    table = f"{namespace}.numbers"
    stored_df = tables.store(spark.range(3), table)
    with pytest.raises(ValueError, match="read from it"):
        tables.replace_with_empty(stored_df, table)
    assert_rows_equal(tables.store(stored_df.filter("id > 0"), table), [(1,), (2,)])


def test_failed_overwrite_preserves_existing_table(spark, namespace):
    table = f"{namespace}.numbers"
    tables.store(spark.range(3), table)
    with pytest.raises(Exception, match="deliberate"):
        tables.store(
            spark.range(9).filter("if(id < 8, true, raise_error('deliberate'))"), table
        )
    assert tables.read_table(spark, table).count() == 3
    assert [entry.name for entry in spark.catalog.listTables(namespace)] == ["numbers"]


def test_interrupted_table_swap_is_recovered(spark, namespace):
    table = f"{namespace}.numbers"
    tables.store(spark.range(3), f"{table}__replacement")
    tables.create_table(spark, table, spark.range(0).schema)
    assert tables.read_table(spark, table).count() == 3


def test_append_resolves_columns_by_name_and_keeps_duplicates(spark, namespace):
    table = f"{namespace}.pairs"
    df = spark.sql("SELECT 1 AS a, 2 AS b")
    assert tables.replace_table(df.limit(0), table) == 0
    assert (
        tables.append_rows(df, table)
        == tables.append_rows(df.select("b", "a"), table)
        == 1
    )
    assert_rows_equal(spark.table(table), [(1, 2), (1, 2)])


def test_write_returns_row_count_when_observation_times_out(
    spark, namespace, monkeypatch
):
    monkeypatch.setattr(tables, "OBSERVATION_WAIT_SECONDS", 0.1)
    monkeypatch.setattr(
        Observation, "get", property(lambda _: threading.Event().wait())
    )
    assert tables.replace_table(spark.range(3), f"{namespace}.numbers") == 3


def test_create_table_preserves_existing_table_and_validates_schema(spark, namespace):
    table, df = f"{namespace}.numbers", spark.range(2)
    tables.create_table(
        spark, table, df.schema, descriptions={"id": "It's a \\ number"}
    )
    tables.append_rows(df, table)
    tables.create_table(spark, table, df.schema)
    assert spark.table(table).count() == 2
    assert spark.catalog.listColumns(table)[0].description == "It's a \\ number"
    with pytest.raises(ValueError, match="numbers"):
        tables.create_table(spark, table, df.toDF("other").schema)


def test_external_table_cannot_replace_managed_table(spark, namespace, tmp_path):
    table, df = f"{namespace}.numbers", spark.range(2)
    tables.replace_table(df, table)
    with pytest.raises(ValueError, match="not an external table"):
        tables.replace_external_table(spark, table, df.schema, str(tmp_path), "csv", {})
    assert spark.table(table).count() == 2


def test_write_json_records_preserves_nulls(spark, tmp_path):
    output_dir = tmp_path / "records"
    written_df = write_json_records(
        spark.sql("SELECT 'é' AS a, CAST(NULL AS string) AS b"), str(output_dir)
    )
    assert_rows_equal(written_df, [("é", None)])
    assert (
        "".join(map(Path.read_text, output_dir.glob("*.json")))
        == '{"a":"é","b":null}\n'
    )


def test_value_filter_merges_closest_ranges_when_over_limit(spark, monkeypatch):
    def get_matching_ids():
        predicate = build_value_filter(
            spark.range(20).filter("id IN (0, 2, 4, 10)"), value
        )
        return [row.id for row in spark.range(20).filter(predicate).collect()]

    value = nullif(col("id"), lit(0))
    assert get_matching_ids() == [0, 2, 4, 10]
    monkeypatch.setattr(pruning, "MAX_FILTER_RANGES", 2)
    assert get_matching_ids() == [0, 2, 3, 4, 10]


def test_key_time_predicate_is_pushed_down_to_parquet_scan(spark, small_data):
    date_filter = pruning.build_range_filter(
        spark.range(1), lit("2020-01-15").cast("date")
    )
    plan = get_query_plan(
        read_trips(spark, small_data, GREEN).filter(
            key_time_predicate(GREEN, date_filter)
        )
    )
    assert "GreaterThanOrEqual(lpep_pickup_datetime,2020-01-15T00:00)" in plan


def test_interrupted_partition_swap_is_recovered_by_next_writer(
    spark, namespace, monkeypatch
):
    def make_df(*rows):
        return spark.createDataFrame(rows, "value string, part int")

    def drop_partition_and_interrupt(self, spark):
        spark.sql(f"ALTER TABLE {self.name} DROP PARTITION (part = 1)")
        raise KeyboardInterrupt

    table = RewritableTable(f"{namespace}.values", "part")
    table.create(spark, make_df().schema)
    table.replace_partitions(make_df(("old", 1), ("untouched", 2)))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(RewritableTable, "_swap", drop_partition_and_interrupt)
        table.replace_partitions(make_df(("old", 1), ("new", 1)))

    with table.writing(spark, make_df().schema) as stored_df:
        assert_rows_equal(stored_df, [("old", 1), ("new", 1), ("untouched", 2)])
    assert not spark.catalog.tableExists(table.pending)


@pytest.fixture
def short_leases(monkeypatch):
    monkeypatch.setattr(leases, "LEASE_SECONDS", 2)
    monkeypatch.setattr(leases, "RENEW_SECONDS", 0.1)
    monkeypatch.setattr(leases, "RETRY_SECONDS", 0.2)


def test_lease_is_renewed_while_writer_is_active(spark, namespace, short_leases):
    events = []

    def write(_):
        with leases.sole_writer(spark, f"{namespace}.trips"):
            events.append("begin")
            time.sleep(3 if len(events) == 1 else 0)
            events.append("end")

    with ThreadPoolExecutor(3) as pool:
        list(pool.map(write, range(3)))
    assert events == ["begin", "end"] * 3


def test_lease_expires_after_writer_is_killed(spark, namespace, short_leases):
    location = spark.catalog.getDatabase(namespace).locationUri.removeprefix("file:")
    write_inbox_file(Path(location), "_leases/trips/killed")
    start = time.monotonic()
    with leases.sole_writer(spark, f"{namespace}.trips"):
        assert time.monotonic() - start > 1.5


@pytest.fixture
def jvm_in_new_york(spark):
    time_zone = spark._jvm.java.util.TimeZone
    previous = time_zone.getDefault()
    time_zone.setDefault(time_zone.getTimeZone("America/New_York"))
    yield
    time_zone.setDefault(previous)


def test_database_round_trip_preserves_rows(spark, jvm_in_new_york):
    database = Database.embedded(spark)
    trips_df = trips(spark, *GREEN_MONTH, service=GREEN)
    database.replace_table(spark.range(3), "trips")
    assert database.replace_table(trips_df, "trips", batch_size=3) == len(GREEN_MONTH)
    assert_rows_equal(
        database.read_table(spark, "trips", split_by="record_id"),
        collect_sorted_rows(trips_df),
    )
    database.append_rows(trips_df, "trips")
    assert_rows_equal(
        database.read_table(spark, "trips"), collect_sorted_rows(trips_df) * 2
    )


def test_database_overwrite_leaves_no_duplicates_after_task_retry(spark, monkeypatch):
    original_write, attempts = Database._write, []

    def duplicate_first_write(self, df, *options):
        original_write(self, df if attempts else df.union(df), *options)
        attempts.append(df)

    monkeypatch.setattr(Database, "_write", duplicate_first_write)
    database = Database.embedded(spark)
    database.replace_table(spark.range(2), "numbers")
    assert_rows_equal(database.read_table(spark, "numbers"), [(0,), (1,)])


def test_database_reads_session_config_and_omits_password_from_repr():
    # Dummy credentials.
    settings = {
        "spark.curbside.jdbc.url": "jdbc:test:trips",
        "spark.curbside.jdbc.password": "abc",
    }
    database = Database.from_settings(
        SimpleNamespace(conf=SimpleNamespace(getAll=settings))
    )
    assert database == Database("jdbc:test:trips", {"password": "abc"})
    assert "abc" not in repr(database)
