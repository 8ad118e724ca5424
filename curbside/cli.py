"""Command-line interface. Run with ``python -m curbside <job> ...`` or via ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from importlib import import_module
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from curbside.audits import csv_files
from curbside.feeds.products import PRICE_KEYS, store_brand_prices
from curbside.periods import Month
from curbside.plans import ingest
from curbside.plans.backfill import backfill_csv
from curbside.plans.load_report import LoadReport
from curbside.plans.merge import (
    BadDelivery,
    load_month_from_host,
    merge_month_partitioned,
    merge_month_staged,
)
from curbside.plans.retraction import retract_month
from curbside.plans.stored_sql import store_sql
from curbside.plans.trip_table import LAYOUTS, STAGED, TripTable
from curbside.retrieval.answering import answer_from_documents, answer_without_context
from curbside.schemas import SERVICES
from curbside.session import build_session
from curbside.sinks.database import BATCH_SIZE, Database
from curbside.sinks.tables import read_table, replace_table, store
from curbside.sources.csv_lines import read_lines
from curbside.sources.datasets import SCHEMAS, read_trips
from curbside.sources.documents import read_documents
from curbside.sources.downloads import LANDED, download_files
from curbside.streaming.merges import merge_csv_stream
from curbside.streaming.runs import await_queries

log = logging.getLogger(__name__)

QUERY_PACKAGES = (
    "plans",
    "streaming",
    "reports",
    "audits",
    "feeds",
    "retrieval",
    "models",
)
CSV_CHECKS = {
    "validation": csv_files.validate,
    "bad-lines": csv_files.lines_to_repair,
    "header-drift": csv_files.header_drift,
    "types": csv_files.infer_schemas,
    "preview": csv_files.preview,
}
# Exit codes. FILES_LEFT_OUT means the job finished, but a file was rejected or failed to download.
DONE, FAILED, FILES_LEFT_OUT = 0, 1, 3

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"curbside.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("curbside").setLevel(logging.INFO)
    # Use the Hive metastore so that table metadata persists across runs.
    spark = SparkSession.getActiveSession() or build_session(
        {"spark.sql.catalogImplementation": "hive"}
    )
    try:
        return args.job(spark, args)
    except (FileNotFoundError, BadDelivery) as error:
        log.error("%s", error)
        return FAILED


def _fetch(spark: SparkSession, args: argparse.Namespace) -> int:
    """Download the uris listed in a text file into a landing folder, in the order of the list."""
    uris = spark.read.text(args.uri_list).toDF("uri").filter("uri != ''")
    sequence_id = monotonically_increasing_id()
    results = download_files(uris.withColumn("object_id", sequence_id), args.landing)
    if args.table:
        replace_table(results, args.table)
    results.groupBy("status").count().show()
    failed_downloads = results.filter(results.status != LANDED).select("uri", "status")
    if failed_downloads.isEmpty():
        return DONE
    failed_downloads.show(truncate=False)
    return FILES_LEFT_OUT


def _check_csv(spark: SparkSession, args: argparse.Namespace) -> int:
    """Look into a service's CSV files without loading them."""
    lines = read_lines(spark, args.inbox, SERVICES[args.service], args.months)
    return _save_and_show(CSV_CHECKS[args.check](lines), args.table)


def _load_zones(spark: SparkSession, args: argparse.Namespace) -> int:
    """Replace the zone table from its CSV file."""
    database = Database.from_settings(spark)
    return _get_exit_code(
        ingest.load_zone_lookup(spark, args.zone_csv, args.table, database)
    )


def _ingest_csv(spark: SparkSession, args: argparse.Namespace) -> int:
    """Replace a table with one month of CSV files."""
    return _get_exit_code(
        ingest.ingest_csv_month(spark, args.inbox, **_ingest_options(spark, args))
    )


def _ingest_parquet(spark: SparkSession, args: argparse.Namespace) -> int:
    """Replace the zone table, then a table with one month's Parquet file."""
    options = _ingest_options(spark, args) | {"zone_table": args.zone_table}
    return _get_exit_code(
        ingest.ingest_parquet_month(spark, args.inbox, args.zone_csv, **options)
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> int:
    """Merge one month of CSV files into a service's trip table."""
    merge_month = (
        merge_month_staged if args.layout == STAGED.name else merge_month_partitioned
    )
    service = SERVICES[args.service]
    month = args.month
    return _get_exit_code(
        merge_month(spark, args.inbox, args.namespace, service, month.year, month.month)
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Download one month from a host and merge it into a service's trip table."""
    target = (args.namespace, SERVICES[args.service], args.month.year, args.month.month)
    return _get_exit_code(load_month_from_host(spark, args.base_uri, *target))


def _retract(spark: SparkSession, args: argparse.Namespace) -> int:
    """Take a month out of a trip table, and restore resent trips from the published records."""
    table = _get_trip_table(args)
    records = read_trips(spark, args.data_dir, table.service)
    changes = retract_month(records, table, args.month.year, args.month.month)
    return _save_and_show(changes.groupBy("row_action", "filename").count())


def _backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    """Merge a range of months of CSV files, oldest first."""
    return _get_exit_code(
        backfill_csv(spark, args.inbox, _get_trip_table(args), args.first, args.last)
    )


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> int:
    """Merge the CSV files that have arrived since the last run, oldest month first."""
    reports = []
    stream = merge_csv_stream(
        spark,
        args.inbox,
        _get_trip_table(args),
        args.checkpoint,
        reports.append,
        oldest_first=True,
    )
    await_queries(stream)
    return _get_exit_code(*reports)


def _brand_prices(spark: SparkSession, args: argparse.Namespace) -> int:
    """Store the mean price per brand from a folder of catalog JSON files."""
    pages = read_documents(spark, args.pages, "fetch_id")
    store_brand_prices(pages, args.table, args.keys, args.records)
    return _save_and_show(read_table(spark, args.table).orderBy("price_rank"))


def _answer(spark: SparkSession, args: argparse.Namespace) -> int:
    """Answer a JSON Lines file of prompts, from a folder of documents if one is given."""
    prompts = spark.read.json(args.prompts, SCHEMAS["chat_prompts"], mode="FAILFAST")
    if not args.documents:
        return _save_and_show(
            answer_without_context(prompts, args.chat_model), args.table
        )
    documents = read_documents(spark, args.documents)
    index_table = f"{args.table}_index"
    models = (args.embedding_model, args.chat_model)
    return _save_and_show(
        answer_from_documents(documents, prompts, index_table, *models), args.table
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> int:
    """Store the result of SQL over catalog tables and {named} input files."""
    inputs = dict(input_spec.split("=", 1) for input_spec in args.input)
    return _save_and_show(store_sql(spark, args.statement, inputs, args.table))


def _query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a named report, audit or job on a folder of Parquet datasets."""
    return _save_and_show(
        discover_queries()[args.name](spark, args.data_dir), args.table
    )


def _get_exit_code(*reports: LoadReport) -> int:
    return FILES_LEFT_OUT if any(report.has_refusals() for report in reports) else DONE


def _save_and_show(df: DataFrame, table: str | None = None) -> int:
    """Save the DataFrame to ``table`` if one is given, then print the first rows."""
    (store(df, table) if table else df).show(truncate=60)
    return DONE


def _ingest_options(spark: SparkSession, args: argparse.Namespace) -> dict:
    return {
        "table": args.table or f"{args.service}_taxi_data",
        "year": args.month.year,
        "month": args.month.month,
        "batch_size": args.batch_size,
        "service": SERVICES[args.service],
        "database": Database.from_settings(spark),
    }


def _get_trip_table(args: argparse.Namespace) -> TripTable:
    return TripTable(args.namespace, SERVICES[args.service], LAYOUTS[args.layout])


def _month(text: str) -> Month:
    try:
        return Month.parse(text)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a month in the form yyyy-MM"
        ) from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="curbside")
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(name: str, job: Callable, *positionals: str) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        for positional in positionals:
            command.add_argument(positional)
        return command

    def add_ingest_args(
        command: argparse.ArgumentParser, service: str, month: str
    ) -> None:
        command.add_argument("--service", choices=SERVICES, default=service)
        command.add_argument(
            "--month", type=_month, default=month, help=f"default {month}"
        )
        command.add_argument("--table", help="default <service>_taxi_data")
        command.add_argument("--batch-size", type=int, default=BATCH_SIZE)

    def add_merge_job(
        name: str, job: Callable, source: str, *months: str
    ) -> argparse.ArgumentParser:
        command = add_job(name, job, source)
        command.add_argument("service", choices=SERVICES)
        for month in months:
            command.add_argument(month, type=_month, help="yyyy-MM")
        command.add_argument("--namespace", default="taxi")
        command.add_argument("--layout", choices=LAYOUTS, default=STAGED.name)
        return command

    fetch = add_job("fetch", _fetch, "uri_list", "landing")
    fetch.add_argument("--table", help="keeps the outcomes")
    check = add_job("check-csv", _check_csv, "inbox")
    check.add_argument("service", choices=SERVICES)
    check.add_argument("check", choices=CSV_CHECKS)
    check.add_argument("--months", nargs="+", type=_month, help="default all")
    check.add_argument("--table", help="keeps the result")
    zones = add_job("load-zones", _load_zones, "zone_csv")
    zones.add_argument("--table", default=ingest.ZONE_TABLE)
    add_ingest_args(add_job("ingest-csv", _ingest_csv, "inbox"), "yellow", "2021-01")
    parquet = add_job("ingest-parquet", _ingest_parquet, "inbox", "zone_csv")
    add_ingest_args(parquet, "green", "2025-11")
    parquet.add_argument("--zone-table", default=ingest.ZONE_TABLE)

    load = add_job("load", _load, "base_uri")
    load.add_argument("--service", choices=SERVICES, default="yellow")
    load.add_argument("--month", type=_month, default="2019-01", help="default 2019-01")
    load.add_argument("--namespace", default="taxi")
    add_merge_job("merge", _merge, "inbox", "month")
    add_merge_job("backfill", _backfill, "inbox", "first", "last")
    add_merge_job("retract", _retract, "data_dir", "month")
    catch_up = add_merge_job("catch-up", _catch_up, "inbox")
    catch_up.add_argument("checkpoint", help="the same folder for every run")

    prices = add_job("brand-prices", _brand_prices, "pages", "table")
    prices.add_argument("--keys", nargs="+", default=PRICE_KEYS)
    prices.add_argument(
        "--records", help="a new folder for the products' kept keys, as JSON"
    )
    answer = add_job("answer", _answer, "prompts", "table")
    answer.add_argument("--documents")
    for model, default_model in {
        "chat": "quote_context",
        "embedding": "TOKEN_COUNTS",
    }.items():
        default = f"curbside.retrieval.models:{default_model}"
        answer.add_argument(
            f"--{model}-model", type=resolve_name, default=default, help=default
        )
    sql = add_job("sql", _sql, "statement", "table")
    sql.add_argument("--input", action="append", default=[], metavar="NAME=PATH")
    query = add_job("query", _query)
    queries = discover_queries()
    query.add_argument("name", choices=queries, metavar="name", help=", ".join(queries))
    query.add_argument("data_dir")
    query.add_argument("--table", help="keeps the result")
    return parser
