"""Discover monthly files in an inbox.

An inbox holds files named ``<service>_tripdata_<yyyy>-<MM>`` with the extension ``.csv``,
``.csv.gz`` or ``.parquet``, at any depth. Paths sort in arrival order, so a redelivered month gets
a later subdirectory or a prefix such as ``2-``. A very large file may be a directory of that name
containing part files in name order, which also lets several tasks decompress it in parallel.
"""

import gzip
import zlib
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, regexp_extract
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from curbside.periods import Month
from curbside.schemas import Service
from curbside.workspace import resolve_filesystem

ANY_SERVICE = "[a-z]+"
ANY_MONTH = r"\d{4}-\d\d"


def build_path_pattern(
    service: str = ANY_SERVICE, months: str = ANY_MONTH, extension: str = "csv"
) -> str:
    """Build a regex that matches a file or part file path, capturing its location and filename."""
    return rf"^(.*(?:\b|%20)({service}_tripdata_(?:{months})\.{extension})(?:\.gz)?)(?:/[^/]+)?$"


def list_files(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str], pattern: str
) -> DataFrame:
    """List the ``path`` URI of each matching file under ``paths`` without opening any files."""
    files = reader.load(paths, "binaryFile", recursiveFileLookup=True)
    file_paths = files.select(col("_metadata.file_path").alias("path"))
    return file_paths.filter(col("path").rlike(pattern))


def find_latest_parquet_file(
    spark: SparkSession, inbox: str, service: Service, month: Month
) -> str:
    """Return the path of the month's latest Parquet file, or raise ``FileNotFoundError``."""
    pattern = build_path_pattern(service.name, str(month), "parquet")
    location = regexp_extract("path", pattern, 1)
    latest = list_files(spark.read, inbox, pattern).agg(F.max(location)).first()[0]
    if latest is None:
        raise FileNotFoundError(
            f"There is no {service.filename(month, 'parquet')} under {inbox}"
        )
    return unquote(latest)


def find_corrupt_files(files: DataFrame) -> DataFrame:
    """Return the listed gzip files that cannot be fully decompressed. Storage errors propagate."""

    @arrow_udf("boolean")
    def is_corrupt_udf(paths: pa.Array) -> pa.Array:
        return pa.array([is_corrupt(path) for path in paths.to_pylist()], pa.bool_())

    return files.filter(col("path").endswith(".gz")).filter(is_corrupt_udf("path"))


def is_corrupt(uri: str) -> bool:
    filesystem, path = resolve_filesystem(uri)
    with filesystem.open_input_stream(path, compression=None) as compressed:
        try:
            decompressed = gzip.GzipFile(fileobj=compressed, mode="rb")
            while decompressed.read(1 << 20):
                pass
        except (gzip.BadGzipFile, EOFError, zlib.error):
            return True
    return False
