"""Full-refresh loads that overwrite a table with raw records, indexed in file order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, struct

from curbside.operators.joins import key_weight, skew_aware_join
from curbside.operators.ranking import add_row_index
from curbside.periods import Month
from curbside.plans.load_report import LoadReport, record_refusals
from curbside.schemas import GREEN, PUBLISHED_TYPES, YELLOW, Service
from curbside.sinks import tables
from curbside.sinks.database import BATCH_SIZE, Database
from curbside.sources.csv_lines import read_month_lines
from curbside.sources.csv_records import ROW_INDEX, parse_by_name
from curbside.sources.inbox import find_latest_parquet_file
from curbside.sources.zones import read_zone_csv
from curbside.workspace import materialize, working_files

ZONE_TABLE = "taxi_zone_lookup"


@working_files()
def ingest_csv_month(
    spark: SparkSession,
    inbox: str,
    table: str = "yellow_taxi_data",
    year: int = 2021,
    month: int = 1,
    batch_size: int = BATCH_SIZE,
    service: Service = YELLOW,
    database: Database | None = None,
) -> LoadReport:
    """Overwrite ``table`` with one month of plain or gzip CSV files, casting columns by name.

    The table is written to ``database`` if one is given, otherwise to the Spark catalog.
    """
    lines = read_month_lines(spark, inbox, service, Month(year, month))
    records, rejected = parse_by_name(lines, service.schema(PUBLISHED_TYPES))
    rejected = record_refusals(rejected, table)
    return LoadReport(
        {table: _replace(records, table, batch_size, database)}, rejected
    ).logged()


def ingest_parquet_month(
    spark: SparkSession,
    inbox: str,
    zone_csv: str,
    table: str = "green_taxi_data",
    year: int = 2025,
    month: int = 11,
    batch_size: int = BATCH_SIZE,
    service: Service = GREEN,
    database: Database | None = None,
    zone_table: str = ZONE_TABLE,
) -> LoadReport:
    """Reload the zone table, then overwrite ``table`` with the month's ``inbox`` Parquet file."""
    path = find_latest_parquet_file(spark, inbox, service, Month(year, month))
    zones = read_zone_csv(spark, zone_csv)
    return ingest_parquet_file(path, zones, table, zone_table, batch_size, database)


@working_files()
def ingest_parquet_file(
    path: str,
    zones: DataFrame,
    table: str,
    zone_table: str = ZONE_TABLE,
    batch_size: int = BATCH_SIZE,
    database: Database | None = None,
) -> LoadReport:
    """Reload the zone table, then overwrite ``table`` with a Parquet file, using the file's schema.

    If present, the ``record_id`` column defines the file order and is replaced by the row index.
    """
    trips = zones.sparkSession.read.parquet(path)
    inserted = {zone_table: _replace(zones, zone_table, batch_size, database)}
    inserted[table] = _replace(
        _add_file_order_index(trips), table, batch_size, database
    )
    return LoadReport(inserted).logged()


def load_zone_lookup(
    spark: SparkSession,
    zone_csv: str,
    table: str = ZONE_TABLE,
    database: Database | None = None,
) -> LoadReport:
    """Overwrite the zone table from its CSV file, without an index column."""
    zones = read_zone_csv(spark, zone_csv)
    return LoadReport({table: _replace(zones, table, BATCH_SIZE, database)}).logged()


def append_files(
    records: DataFrame, table: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Truncate ``table``, append the records with a per-file row index, and summarize each batch.

    A batch is ``batch_size`` consecutive records from one file. ``table_rows`` is the table's
    cumulative row count after that batch when files are loaded in filename order.
    """
    numbered = add_row_index(records, ["filename", "record_id"], "_place")
    offsets = numbered.groupBy("filename").agg(
        F.min("_place").alias("_file_start"), key_weight()
    )
    row_index = col("_place") - col("_file_start")
    indexed = skew_aware_join(numbered, materialize(offsets), ["filename"]).withColumn(
        ROW_INDEX, row_index
    )

    output = indexed.select(ROW_INDEX, *records.columns)
    tables.replace_with_empty(output, table)
    LoadReport({table: tables.append_rows(output, table, batch_size)}).logged()

    batch_no = floor(col(ROW_INDEX) / batch_size).alias("batch_no")
    return indexed.groupBy("filename", batch_no).agg(
        F.min(ROW_INDEX).alias("start_row"),
        (F.max(ROW_INDEX) + 1).alias("end_row"),
        count("*").alias("row_count"),
        F.min("record_id").alias("first_record_id"),
        F.max("record_id").alias("last_record_id"),
        (F.max("_place") + 1).alias("table_rows"),
    )


def first_rows(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first rows of a loaded table in file order. Parquet statistics prune the rest."""
    return df.filter(col(ROW_INDEX) < num_rows).orderBy(ROW_INDEX)


def _add_file_order_index(trips: DataFrame) -> DataFrame:
    if "record_id" in trips.columns:
        return add_row_index(trips, ["record_id"], ROW_INDEX).drop("record_id")
    if len(trips.inputFiles()) == 1:
        return trips.select(col("_metadata.row_index").alias(ROW_INDEX), "*")
    with_sort_key = trips.withColumn(
        "_place", struct("_metadata.file_path", "_metadata.row_index")
    )
    return add_row_index(with_sort_key, ["_place"], ROW_INDEX).drop("_place")


def _replace(
    df: DataFrame, table: str, batch_size: int, database: Database | None
) -> int:
    replace_table = database.replace_table if database else tables.replace_table
    return replace_table(df, table, batch_size)
