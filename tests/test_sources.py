import gzip
import hashlib
import io
from pathlib import Path
from urllib.error import HTTPError

import pytest
from pyarrow.fs import LocalFileSystem
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from curbside.periods import Month
from curbside.schemas import GREEN, YELLOW
from curbside.sources import downloads, landed, scans
from curbside.sources.csv_lines import get_file_months, read_lines, read_month_lines
from curbside.sources.csv_tables import read_text_csv, with_inferred_types
from curbside.sources.documents import read_documents, read_json_records
from curbside.sources.downloads import (
    download_files,
    fetch_documents,
    get_latest_responses,
)
from curbside.sources.inbox import find_latest_parquet_file
from tests.awkward_rows import DOWNLOAD_RESPONSES
from tests.builders import write_inbox_file, make_dataframe
from tests.support import assert_rows_equal, collect_sorted_rows

LINE_COLUMNS = ["file_id", "filename", "line_id", "line_text", "is_header"]
JANUARY = "yellow_tripdata_2020-01.csv"
FEBRUARY = "yellow_tripdata_2020-02.csv"


def read_all_files(directory):
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def test_lines_are_numbered_per_file_and_files_by_arrival(spark, tmp_path):
    inbox = tmp_path / "in box"
    write_inbox_file(inbox, f"1/{FEBRUARY}.gz", "head", "", "a", line_end="\r\n")
    write_inbox_file(inbox, f"2/{JANUARY}/part-0", "head", "b")
    write_inbox_file(inbox, f"2/{JANUARY}/part-1.gz", "c")
    write_inbox_file(inbox, "2/green_tripdata_2020-03.csv", "other service")
    write_inbox_file(inbox, f"2/{JANUARY}.tmp", "unfinished")

    lines_df = read_lines(spark, str(inbox), YELLOW)
    assert get_file_months(lines_df, YELLOW) == {Month(2020, 1), Month(2020, 2)}
    assert_rows_equal(
        lines_df.select(LINE_COLUMNS),
        [
            (0, FEBRUARY, 1, "head", True),
            (0, FEBRUARY, 2, "", False),
            (0, FEBRUARY, 3, "a", False),
            (1, JANUARY, 1, "head", True),
            (1, JANUARY, 2, "b", False),
            (1, JANUARY, 3, "c", False),
        ],
    )
    by_month_df = read_lines(spark, str(inbox), YELLOW, oldest_first=True)
    assert_rows_equal(
        by_month_df.select("file_id", "filename").distinct(),
        [(0, JANUARY), (1, FEBRUARY)],
    )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, set_option):
    set_option("spark.sql.files.maxPartitionBytes", "700")
    set_option("spark.sql.files.openCostInBytes", "0")
    write_inbox_file(tmp_path, JANUARY, *map(str, range(1, 2001)))
    lines_df = read_lines(spark, str(tmp_path), YELLOW).select("line_id", "line_text")
    assert_rows_equal(lines_df, [(i, str(i)) for i in range(1, 2001)])


def test_read_month_lines_raises_when_file_is_missing(spark, tmp_path):
    write_inbox_file(tmp_path, JANUARY, "head")
    with pytest.raises(FileNotFoundError, match="green_tripdata_2020-01.csv"):
        read_month_lines(spark, str(tmp_path), GREEN, Month(2020, 1))
    assert read_lines(spark, str(tmp_path), GREEN).isEmpty()


def test_finds_latest_parquet_file_for_month(spark, tmp_path):
    name = "green_tripdata_2025-11.parquet"
    for path in (
        f"1/{name}",
        f"2 late/ab12-{name}/part-0.parquet",
        "3/green_tripdata_2025-11.csv",
    ):
        write_inbox_file(tmp_path, path, "only the name matters")
    latest_path = find_latest_parquet_file(spark, str(tmp_path), GREEN, Month(2025, 11))
    assert latest_path.endswith(f"{tmp_path}/2 late/ab12-{name}")
    with pytest.raises(FileNotFoundError, match="2025-12.parquet"):
        find_latest_parquet_file(spark, str(tmp_path), GREEN, Month(2025, 12))


def test_types_are_inferred_from_every_value(spark, tmp_path):
    write_inbox_file(
        tmp_path,
        "table.csv",
        "a.b,gappy,late,none,time",
        "1,1,1,,2020-01-01",
        '"2",NA,x,,',
    )
    typed_df = with_inferred_types(read_text_csv(spark, str(tmp_path)))
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "double",
        "string",
        "double",
        "string",
    ]
    assert_rows_equal(
        typed_df, [(1, 1.0, "1", None, "2020-01-01"), (2, None, "x", None, None)]
    )


def test_read_documents_returns_one_row_per_file(spark, tmp_path):
    write_inbox_file(tmp_path, "notes/a.md", "# One", "", "two")
    write_inbox_file(tmp_path, "b.json", "{", "}")
    documents_df = read_documents(spark, str(tmp_path))
    assert documents_df.select("doc_id").distinct().count() == 2
    assert_rows_equal(documents_df.select("body"), [("# One\n\ntwo\n",), ("{\n}\n",)])


def test_json_arrays_are_parsed_into_typed_rows(spark, tmp_path):
    write_inbox_file(
        tmp_path, "products.json", '[{"brand": "A", "price": 1},', ' {"price": 2.5}]'
    )
    assert_rows_equal(
        read_json_records(spark, str(tmp_path), arrays=True), [("A", 1.0), (None, 2.5)]
    )


def test_recorded_responses_are_decompressed_into_landing_zone(spark, tmp_path):
    responses_df = get_latest_responses(
        make_dataframe(spark, "remote_files", DOWNLOAD_RESPONSES)
    )
    results_df = download_files(responses_df, str(tmp_path))

    by_name = {
        row.uri.removeprefix("https://files.invalid/"): row
        for row in results_df.collect()
    }
    contents = {
        "a/trips.csv.gz": b"a,b\n1,2\n",
        "b/trips.csv.gz": b"a,b\n1,2\n3,4\n",
        "empty.md": b"",
        "..": b"dots",
    }
    assert {name: row.status for name, row in by_name.items()} == {
        **dict.fromkeys(contents, "landed"),
        **dict.fromkeys(
            ["cut.gz", "checksum.gz", "empty.gz", "page.gz", "tail.gz"], "corrupt"
        ),
        "gone.json": "missing",
    }
    for name, content in contents.items():
        assert by_name[name][3:5] == (len(content), hashlib.md5(content).hexdigest())
    assert by_name["cut.gz"][1:] == ("cut", "corrupt", None, None, None)

    expected_files = {
        Path(by_name[name].landed_path): content for name, content in contents.items()
    }
    assert read_all_files(tmp_path) == expected_files
    assert collect_sorted_rows(
        download_files(responses_df, str(tmp_path))
    ) == collect_sorted_rows(results_df)
    assert read_all_files(tmp_path) == expected_files


def test_downloaded_files_can_be_read_as_an_inbox(spark, tmp_path):
    write_inbox_file(tmp_path, f"host/{JANUARY}.gz", "head", "a")
    existing_uri, missing_uri = (
        (tmp_path / "host" / f"{name}.gz").as_uri() for name in (JANUARY, FEBRUARY)
    )
    uris_df = spark.createDataFrame(
        [(existing_uri,), (existing_uri,), (missing_uri,), ("not a uri",)], "uri string"
    )
    landing_dir = str(tmp_path / "landing zone")

    statuses_df = download_files(uris_df, landing_dir).select("uri", "status")
    assert_rows_equal(
        statuses_df,
        [(existing_uri, "landed"), (missing_uri, "missing"), ("not a uri", "failed")],
    )
    assert_rows_equal(
        read_lines(spark, landing_dir, YELLOW).select("line_text"), [("head",), ("a",)]
    )


@pytest.mark.parametrize("split_bytes", [1, 7, landed.SPLIT_BYTES])
def test_read_lines_from_download_results_matches_directory_listing(
    spark, tmp_path, monkeypatch, split_bytes
):
    # Synthetic files, some deliberately corrupted.
    bom = b"\xef\xbb\xbf"
    contents = {
        f"a/{FEBRUARY}": b"head\r\n\r\none\rtwo\n\r\r\n\nno end",
        f"b/{JANUARY}.gz": gzip.compress(bom + b"head\n" + bom + b"not utf-8: \xff\r"),
        f"c/{JANUARY}": b"",
        f"d/{JANUARY}": bom,
        f"e/50% of-{JANUARY}": b"\n\x0b\x0c\xc2\x85\n",
        f"f/{JANUARY}.gz.gz": gzip.compress(gzip.compress(b"head\r\npacked twice\n")),
        f"g/{JANUARY}.gz.gz": gzip.compress(b"packed only once"),
        f"h/{JANUARY}.gz": b"not packed",
        f"i/{JANUARY}": None,
        "j/green_tripdata_2020-01.csv": b"other service\n",
    }
    responses = [
        (i, f"https://x.invalid/{name}", contents[name])
        for i, name in enumerate(contents)
    ]
    landing_dir = str(tmp_path / "landing zone")
    results_df = download_files(
        make_dataframe(spark, "remote_files", responses), landing_dir
    )
    monkeypatch.setattr(landed, "SPLIT_BYTES", split_bytes)

    def read_hex_lines(**kwargs):
        lines_df = read_lines(spark, landing_dir, YELLOW, oldest_first=True, **kwargs)
        return lines_df.withColumn("line_text", F.hex("line_text"))

    expected = collect_sorted_rows(read_hex_lines())
    assert len(expected) == 15
    assert_rows_equal(read_hex_lines(landed=results_df), expected)


def test_fetch_documents_reads_whole_files_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    bodies = {
        "a.md": "# Größe\r\n\ntwo\n".encode(),
        "b.json": b"{}",
        "c.md": b"",
        "d.md": None,
    }
    responses = [(i, name, bodies[name]) for i, name in enumerate(bodies)]
    with monkeypatch.context() as patch:
        patch.delattr(type(spark.read), "text")
        documents_df = fetch_documents(
            make_dataframe(spark, "remote_files", responses), str(tmp_path)
        )
    assert_rows_equal(
        documents_df.select("uri", "body"),
        [("a.md", "# Größe\r\n\ntwo\n"), ("b.json", "{}")],
    )
    expected_df = read_documents(spark, str(tmp_path))
    assert documents_df.dtypes == expected_df.dtypes
    assert_rows_equal(
        documents_df.drop("doc_id", "uri"),
        collect_sorted_rows(expected_df.drop("doc_id", "uri")),
    )


class TruncatedResponse(io.BufferedReader):
    """Fake HTTP response whose body is truncated by five bytes."""

    length = 5


@pytest.mark.parametrize(
    ("reply", "status"),
    [
        (HTTPError("", 404, "", {}, None), "missing"),
        (HTTPError("", 503, "", {}, None), "failed"),
        (TimeoutError(), "failed"),
        (TruncatedResponse(io.BytesIO(gzip.compress(b"first member"))), "failed"),
    ],
)
def test_failed_download_leaves_landing_zone_empty(
    tmp_path, monkeypatch, reply, status
):
    def fake_urlopen(uri, timeout):
        if isinstance(reply, Exception):
            raise reply
        return reply

    monkeypatch.setattr(downloads, "urlopen", fake_urlopen)
    landing_zone = downloads._LandingZone(
        "", LocalFileSystem(), str(tmp_path / "landing"), str(tmp_path)
    )
    assert landing_zone.land({"uri": "https://files.invalid/a.gz"})["status"] == status
    assert read_all_files(tmp_path / "landing") == {}


@pytest.fixture
def one_file(spark, tmp_path):
    data_dir = str(tmp_path / "50% of a month")
    spark.range(1000, numPartitions=1).withColumn("day", col("id") % 30).write.parquet(
        data_dir
    )
    return spark.read.parquet(data_dir)


def test_single_file_is_repartitioned_across_cores_with_rows_unchanged(
    one_file, monkeypatch
):
    monkeypatch.setattr(scans, "MIN_TASK_BYTES", 100)
    repartitioned_df = scans.ensure_scan_parallelism(one_file, "day")
    partition_day_pairs = collect_sorted_rows(
        repartitioned_df.select(spark_partition_id(), "day").distinct()
    )

    assert collect_sorted_rows(repartitioned_df) == collect_sorted_rows(one_file)
    assert {partition_id for partition_id, _ in partition_day_pairs} == {0, 1, 2, 3}
    assert len(partition_day_pairs) == 30


def test_tiny_and_large_inputs_are_not_repartitioned(spark, one_file, monkeypatch):
    in_memory_df = spark.range(3)
    assert scans.ensure_scan_parallelism(in_memory_df) is in_memory_df
    assert scans.ensure_scan_parallelism(one_file) is one_file

    monkeypatch.setattr(scans, "MIN_TASK_BYTES", 100)
    monkeypatch.setattr(scans, "ROW_GROUP_BYTES", 200)
    assert scans.ensure_scan_parallelism(one_file) is one_file
