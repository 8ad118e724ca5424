import pytest

from curbside.cli import FILES_LEFT_OUT, main
from curbside.plans.stored_sql import store_sql
from curbside.sinks.tables import read_table
from tests.builders import make_csv_header, make_csv_line, write_inbox_file
from tests.support import assert_rows_equal


def run_cli(*arguments):
    return main([str(argument) for argument in arguments])


def test_merges_fetched_files_and_reports_rejection_in_exit_code(
    spark, namespace, tmp_path
):
    host = tmp_path / "host"
    inbox = tmp_path / "inbox"
    write_inbox_file(
        host, "yellow_tripdata_2020-01.csv.gz", make_csv_header(), make_csv_line()
    )
    # Intentionally malformed synthetic file.
    write_inbox_file(
        host, "yellow_tripdata_2020-02.csv.gz", make_csv_header(), "1,cut off"
    )
    write_inbox_file(tmp_path, "uris.txt", *[file.as_uri() for file in host.iterdir()])
    common_args = (inbox, "yellow", "--namespace", namespace)

    assert run_cli("fetch", tmp_path / "uris.txt", inbox) == 0
    assert run_cli("merge", *common_args, "2020-01") == 0
    assert run_cli("catch-up", *common_args, tmp_path / "checkpoint") == FILES_LEFT_OUT
    assert run_cli("catch-up", *common_args, tmp_path / "checkpoint") == 0
    assert read_table(spark, f"{namespace}.yellow_tripdata").count() == 1


def test_merge_records_every_rejected_file_in_table(spark, namespace, tmp_path):
    for file_index in range(25):
        write_inbox_file(
            tmp_path,
            f"{file_index}/yellow_tripdata_2020-01.csv",
            make_csv_header(),
            "made up,short",
        )
    assert (
        run_cli("merge", tmp_path, "yellow", "2020-01", "--namespace", namespace)
        == FILES_LEFT_OUT
    )
    assert read_table(spark, f"{namespace}.yellow_tripdata_refusals").count() == 25


def test_load_reads_month_from_base_uri(spark, namespace, tmp_path):
    write_inbox_file(
        tmp_path,
        "yellow/yellow_tripdata_2019-01.csv.gz",
        make_csv_header(),
        make_csv_line(),
    )
    assert run_cli("load", tmp_path.as_uri(), "--namespace", namespace) == 0
    assert (
        run_cli(
            "load", tmp_path.as_uri(), "--namespace", namespace, "--service", "green"
        )
        == 1
    )
    assert read_table(spark, f"{namespace}.yellow_tripdata").count() == 1


def test_30_digit_fare_fails_only_tolerant_validation(spark, namespace, tmp_path):
    write_inbox_file(
        tmp_path,
        "yellow_tripdata_2020-01.csv",
        make_csv_header(),
        make_csv_line(fare_amount="9" * 30),
    )
    assert (
        run_cli(
            "check-csv", tmp_path, "yellow", "validation", "--table", f"{namespace}.ok"
        )
        == 0
    )
    validation_df = read_table(spark, f"{namespace}.ok")
    assert_rows_equal(validation_df.select("strict_ok", "tolerant_ok"), [(True, False)])


def test_check_csv_validates_selected_months_without_loading(
    spark, namespace, tmp_path
):
    for month in ("2020-01", "2020-02"):
        write_inbox_file(
            tmp_path,
            f"yellow_tripdata_{month}.csv",
            make_csv_header(),
            make_csv_line() + ",",
        )
    options = ("--months", "2020-02", "--table", f"{namespace}.checked")
    assert run_cli("check-csv", tmp_path, "yellow", "validation", *options) == 0
    validation_df = read_table(spark, f"{namespace}.checked")
    assert_rows_equal(validation_df.select("strict_ok", "tolerant_ok"), [(False, True)])


def test_answer_uses_specified_chat_model(spark, namespace, tmp_path):
    # Synthetic prompt and document.
    write_inbox_file(
        tmp_path, "prompts.jsonl", '{"prompt_id": 1, "prompt": "Did tolls change?"}'
    )
    write_inbox_file(tmp_path, "notes/may.md", "Fares rose. Tolls fell.")
    arguments = ("answer", tmp_path / "prompts.jsonl", f"{namespace}.answers")

    assert run_cli(*arguments, "--documents", tmp_path / "notes") == 0
    assert read_table(spark, f"{namespace}.answers").first().answer == "Tolls fell."
    assert run_cli(*arguments, "--chat-model", "json:dumps") == 0
    assert '"role": "user"' in read_table(spark, f"{namespace}.answers").first().answer


def test_named_query_prints_and_saves_result(spark, namespace, awkward_data, capsys):
    assert (
        run_cli(
            "query", "short_trip_count", awkward_data, "--table", f"{namespace}.result"
        )
        == 0
    )
    assert "trip_count" in capsys.readouterr().out
    assert_rows_equal(read_table(spark, f"{namespace}.result"), [(4,)])


def test_brand_prices_reads_json_directory(spark, namespace, tmp_path):
    pages_dir = tmp_path / "pages"
    records_dir = tmp_path / "records"
    table = f"{namespace}.prices"
    write_inbox_file(
        pages_dir,
        "page.json",
        '{"products": [',
        '{"price": 1, "stock": 4}, {"price": 2}]}',
    )
    options = ("--records", records_dir, "--keys", "brand", "price", "stock")
    assert run_cli("brand-prices", pages_dir, table, *options) == 0
    assert_rows_equal(read_table(spark, table), [("N/A", 1.5, 1)])
    assert_rows_equal(
        spark.read.json(str(records_dir)).select("stock"), [("4",), ("N/A",)]
    )


def test_store_sql_infers_input_format_from_extension(spark, namespace, tmp_path):
    write_inbox_file(
        tmp_path,
        "products.json",
        '[{"brand": "A", "price": 1}, {"brand": "A", "price": 2.5}]',
    )
    write_inbox_file(tmp_path, "brands.csv.gz", "brand,since", "A,1990")
    inputs = {
        "products": f"{tmp_path}/products.json",
        "brands": f"{tmp_path}/brands.csv.gz",
    }
    statement = "SELECT since + :years, avg(price) FROM {products} NATURAL JOIN {brands} GROUP BY 1"
    stored_df = store_sql(spark, statement, inputs, f"{namespace}.result", {"years": 1})
    assert_rows_equal(stored_df, [(1991, 1.75)])
    with pytest.raises(ValueError, match="notes.txt"):
        store_sql(spark, "SELECT 1", {"notes": "notes.txt"}, f"{namespace}.result")


def test_invalid_month_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        run_cli("merge", "inbox", "yellow", "2020-13")
    assert "yyyy-MM" in capsys.readouterr().err
