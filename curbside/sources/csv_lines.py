"""Read trip CSV files from an inbox or an archive as a DataFrame with one row per line.

All sources produce the columns ``file_id`` (ascending by arrival), ``location``, ``filename``,
``line_id`` (ascending within a file), ``line_text`` and ``is_header``. Inbox sources also produce
``filled_id``, which numbers only the non-empty lines, and represent a corrupt gzip file as a single
data line with null text.
"""

import re
from collections.abc import Sequence
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    dense_rank,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    when,
)

from curbside.operators.joins import WEIGHT, key_weight, skew_aware_join
from curbside.periods import Month
from curbside.schemas import Service
from curbside.sources.datasets import file_stream
from curbside.sources.inbox import (
    ANY_MONTH,
    find_corrupt_files,
    list_files,
    build_path_pattern,
)
from curbside.sources.landed import read_landed_lines
from curbside.workspace import materialize

_SPLIT_KEY = ["path", "split_start"]
_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def read_lines(
    spark: SparkSession,
    inbox: str,
    service: Service,
    months: Sequence[Month] | None = None,
    oldest_first: bool = False,
    landed: DataFrame | None = None,
) -> DataFrame:
    """Read the lines of a service's files, for all months by default. ``line_id`` starts at 1.

    With ``oldest_first``, ``file_id`` is ordered by month, then by arrival.
    ``landed`` is the result of a download into ``inbox``. If given, only those files are read and
    the directory is not listed, so the driver does not have to hold all the paths.
    """
    month_pattern = ANY_MONTH if months is None else "|".join(map(str, months))
    pattern = build_path_pattern(service.name, month_pattern)
    if landed is None:
        return _assign_file_and_line_ids(
            _materialize_lines(spark, inbox, pattern), oldest_first
        )
    raw_lines = materialize(
        read_landed_lines(landed, inbox, pattern).withColumns(_line_counters())
    )
    return _assign_file_and_line_ids(raw_lines, oldest_first)


def read_month_lines(
    spark: SparkSession, inbox: str, service: Service, month: Month
) -> DataFrame:
    """Read the lines of one month's files. Raise ``FileNotFoundError`` if there are no lines."""
    raw_lines = _materialize_lines(
        spark, inbox, build_path_pattern(service.name, str(month))
    )
    if raw_lines.isEmpty():
        raise FileNotFoundError(f"There is no {service.filename(month)} under {inbox}")
    return _assign_file_and_line_ids(raw_lines, oldest_first=False)


def stream_files(spark: SparkSession, inbox: str, service: Service) -> DataFrame:
    """Stream the paths of a service's new files. Read each batch with :func:`read_listed_lines`."""
    return list_files(
        file_stream(spark).schema(_FILE_SCHEMA), inbox, build_path_pattern(service.name)
    )


def read_listed_lines(files: DataFrame, oldest_first: bool = False) -> DataFrame:
    """Read the lines of the files in one micro-batch.

    Collecting the paths is safe because the driver already holds them to plan the batch.
    """
    paths = [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(row.path)) for row in files.collect()
    ]
    return _assign_file_and_line_ids(
        _materialize_lines(files.sparkSession, paths, build_path_pattern()),
        oldest_first,
    )


def archived_lines(archive: DataFrame) -> DataFrame:
    """Return the lines of an archive table, marking each file's lowest ``line_id`` as its header."""
    headers = archive.groupBy("file_id").agg(
        F.min("line_id").alias("header_id"), key_weight()
    )
    return skew_aware_join(archive, materialize(headers), ["file_id"]).select(
        "file_id",
        concat_ws("/", "file_id", "filename").alias("location"),
        "filename",
        "line_id",
        "line_text",
        (col("line_id") == col("header_id")).alias("is_header"),
    )


def filter_by_service(lines: DataFrame, service: Service) -> DataFrame:
    return lines.filter(col("filename").startswith(service.table))


def get_file_months(df: DataFrame, service: Service) -> set[Month]:
    """Return the distinct months in the ``filename`` column of a service's lines or records."""
    return {
        service.month_of(row.filename)
        for row in df.select("filename").distinct().collect()
    }


def _materialize_lines(
    spark: SparkSession, paths: str | list[str], pattern: str
) -> DataFrame:
    """Materialize the lines of the matching files with per-task line counters.

    The counters must be materialized because Spark may split the files differently on the next
    scan. This is the only intermediate copy a load makes before writing its tables.
    """
    path = col("_metadata.file_path")
    text = col("value")
    counters = _line_counters()
    # Spark pushes the path filter down to the file listing, so other files are never opened.
    scan = spark.read.text(paths, recursiveFileLookup=True).filter(path.rlike(pattern))
    raw_lines = scan.select(
        path.alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
        text.alias("line_text"),
    )
    try:
        return materialize(raw_lines.withColumns(counters))
    except (Py4JJavaError, PySparkException):
        # Check for corruption only after a failed scan, to avoid decompressing every file twice.
        corrupt_files = materialize(
            find_corrupt_files(list_files(spark.read, paths, pattern))
        )
        if not (corrupt_paths := [row.path for row in corrupt_files.collect()]):
            raise
    readable_lines = raw_lines.filter(~col("path").isin(corrupt_paths)).withColumns(
        counters
    )
    placeholders = corrupt_files.withColumns({"split_start": lit(0), "slot": lit(0)})
    return materialize(
        readable_lines.unionByName(placeholders, allowMissingColumns=True)
    )


def _line_counters() -> dict[str, Column]:
    """Return per-task running counters for all lines and for non-empty lines."""
    counter = monotonically_increasing_id
    return {"slot": counter(), "filled_slot": when(col("line_text") != "", counter())}


def _assign_file_and_line_ids(raw_lines: DataFrame, oldest_first: bool) -> DataFrame:
    """Add file and line ids to :func:`_materialize_lines` output without shuffling the text."""
    line_id = col("slot") + col("shift")
    return skew_aware_join(
        raw_lines, _split_offsets(raw_lines, oldest_first), _SPLIT_KEY
    ).select(
        "file_id",
        "location",
        "filename",
        line_id.alias("line_id"),
        "line_text",
        ((line_id == 1) & col("line_text").isNotNull()).alias("is_header"),
        (col("filled_slot") + col("filled_shift")).alias("filled_id"),
    )


def _split_offsets(raw_lines: DataFrame, oldest_first: bool) -> DataFrame:
    """Compute each split's ``file_id`` and the offsets that convert its counters to line numbers.

    The window functions process one row per split and none of the line text.
    """
    splits = raw_lines.groupBy(*_SPLIT_KEY).agg(
        regexp_extract("path", build_path_pattern(), 1).alias("location"),
        regexp_extract("path", build_path_pattern(), 2).alias("filename"),
        key_weight(),
        count("filled_slot").alias("filled"),
        F.max("slot").alias("last"),
        F.max("filled_slot").alias("last_filled"),
    )
    file_order_window = Window.orderBy(
        *(["filename"] if oldest_first else []), "location"
    )
    cumulative_window = Window.partitionBy("location").orderBy(*_SPLIT_KEY)
    offsets = splits.select(
        *_SPLIT_KEY,
        "location",
        "filename",
        WEIGHT,
        (dense_rank().over(file_order_window) - 1).cast("long").alias("file_id"),
        (F.sum(WEIGHT).over(cumulative_window) - col("last")).alias("shift"),
        (F.sum("filled").over(cumulative_window) - col("last_filled")).alias(
            "filled_shift"
        ),
    )
    return materialize(offsets)
