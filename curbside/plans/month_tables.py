"""Per-month tables for inspecting a load, prefixed with ``<service>_tripdata_<yyyy>_<MM>``.

- ``..._lines`` is an external table over the raw data lines of all files for the month.
- ``..._ext`` is a view that applies the declared schema. Reading a malformed line raises an error.
- The table with no suffix holds keyed records from valid files. It is one partition of
  ``<service>_tripdata_months``, so any number of months can be written in a single pass.
"""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring, xxhash64
from pyspark.sql.types import StringType, StructType

from curbside.functions.csv_fields import checked_records_sql
from curbside.periods import Month
from curbside.plans.trip_table import TripTable
from curbside.sinks import tables
from curbside.sinks.partitions import DYNAMIC_OVERWRITE, drop_partitions
from curbside.sources.csv_records import data_lines
from curbside.workspace import resolve_hadoop_path, new_dir_path, get_shared_dir

MONTH = "file_month"
CONCURRENT_MONTHS = 6


def replace_month_tables(
    table: TripTable, lines: DataFrame, keyed_df: DataFrame, landing_root: str | None
) -> DataFrame:
    """Replace the tables for each month in ``lines`` and return ``keyed_df`` read from storage.

    Raw lines are written as splittable part files under ``landing_root`` (default: the shared
    directory). The path is content-addressed, so reloading the same files creates no duplicate.
    """
    spark = lines.sparkSession
    checksum_expr = F.sum(
        xxhash64("file_id", "line_id", "line_text").cast("decimal(20,0)")
    )
    # Safe to collect: there is one filename per month, regardless of file or line count.
    checksums = dict(lines.groupBy("filename").agg(checksum_expr).collect())
    checksum = sum(map(int, checksums.values())) % 2**64
    raw_dir = f"{landing_root or get_shared_dir(spark)}/{table.name}-{checksum:016x}"
    _land(lines, raw_dir)

    months = [table.service.month_of(filename) for filename in checksums]
    stored_df = _replace_keyed_months(keyed_df, f"{table.name}_months", months)
    with ThreadPoolExecutor(CONCURRENT_MONTHS) as pool:
        list(
            pool.map(
                lambda month: _register_month_tables(spark, table, month, raw_dir),
                months,
            )
        )
    return stored_df


def _land(lines: DataFrame, raw_dir: str) -> None:
    spark = lines.sparkSession
    filesystem, path = resolve_hadoop_path(spark, raw_dir)
    if filesystem.exists(path):
        return
    temp_dir = new_dir_path(spark, "_landing", under=raw_dir.rpartition("/")[0])
    raw_df = data_lines(lines).select("filename", "file_id", "line_text")
    raw_df.write.partitionBy("filename", "file_id").text(temp_dir)
    if not filesystem.rename(resolve_hadoop_path(spark, temp_dir)[1], path):
        raise OSError(f"Could not move {temp_dir} to {raw_dir}")


def _replace_keyed_months(
    keyed_df: DataFrame, name: str, months: list[Month]
) -> DataFrame:
    spark = keyed_df.sparkSession
    partitions = [str(month) for month in months]
    df = keyed_df.withColumn(MONTH, substring("filename", -11, 7))
    tables.create_table(
        spark, name, df.schema, partition_by=[MONTH], options=DYNAMIC_OVERWRITE
    )
    had_rows = (
        not tables.read_table(spark, name).filter(col(MONTH).isin(partitions)).isEmpty()
    )
    tables.overwrite_rows(df, name)
    if had_rows:
        written_partitions = {
            row[MONTH] for row in df.select(MONTH).distinct().collect()
        }
        drop_partitions(spark, name, MONTH, set(partitions) - written_partitions)
    return (
        tables.read_table(spark, name).filter(col(MONTH).isin(partitions)).drop(MONTH)
    )


def _register_month_tables(
    spark: SparkSession, table: TripTable, month: Month, raw_dir: str
) -> None:
    name = f"{table.namespace}.{table.service.month_table(month)}"
    months_table = f"{table.name}_months"
    tables.replace_external_table(
        spark,
        f"{name}_lines",
        StructType().add("line_text", StringType()),
        f"{raw_dir}/filename={table.service.filename(month)}",
        source="text",
        options={"recursiveFileLookup": "true"},
    )
    view_sql = checked_records_sql(
        tables.table_name(f"{name}_lines"), table.file_schema
    )
    tables.replace_view(spark, f"{name}_ext", view_sql)
    partition_path = f"{tables.table_location(spark, months_table)}/{MONTH}={month}"
    schema = spark.table(months_table).drop(MONTH).schema
    tables.replace_external_table(
        spark, name, schema, partition_path, source="parquet", options={}
    )
