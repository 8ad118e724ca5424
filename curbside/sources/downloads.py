"""Download files to a landing zone in shared storage, where Spark can read them."""

import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from http.client import HTTPException, IncompleteRead
from typing import BinaryIO
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from curbside.operators.joins import broadcast_if_small
from curbside.sources.datasets import read_dataset
from curbside.sources.landed import read_landed_bodies
from curbside.workspace import materialize, get_task_filesystem

LANDED = "landed"
MISSING = "missing"
CORRUPT = "corrupt"
FAILED = "failed"

CHUNK_BYTES = 1 << 20
TIMEOUT_SECONDS = 60
MAX_NAME_LENGTH = 150

_DOWNLOAD_RESULT_SCHEMA = pa.schema(
    {
        "uri": pa.string(),
        "filename": pa.string(),
        "status": pa.string(),
        "byte_count": pa.int64(),
        "content_md5": pa.string(),
        "landed_path": pa.string(),
    }
)


class _DownloadError(Exception):
    """A source-side download failure. The argument is the status to report."""


def download_files(files: DataFrame, landing_dir: str) -> DataFrame:
    """Download each ``uri`` in ``files`` to ``landing_dir``, decompressing ``.gz`` files.

    If ``files`` has a ``payload`` column, it must hold one row per URI, and those bytes are used
    instead of a download. Returns one row per URI with its ``status``: ``landed``, ``missing``,
    ``corrupt`` for invalid gzip, or ``failed`` for a retryable transfer error.

    Each URI has a unique path, and a file is moved there only once complete, so reruns and task
    retries are idempotent. If an integer ``object_id`` increases with each request, the paths sort
    in that order, so ``landing_dir`` can be used as an inbox ordered by arrival.
    """
    spark = files.sparkSession
    if "object_id" not in files.columns:
        files = files.withColumn("object_id", lit(0))
    if "payload" in files.columns:
        requests = files.select("uri", "object_id", "payload")
    else:
        # The URI list is tiny, so repartition it explicitly to download in parallel.
        unique_requests = files.groupBy("uri").agg(
            F.max("object_id").alias("object_id")
        )
        requests = unique_requests.repartition(spark.sparkContext.defaultParallelism)
    filesystem, root = get_task_filesystem(spark, landing_dir)
    zone = _LandingZone(
        landing_dir.rstrip("/"), filesystem, root, f"{root}/_{uuid.uuid4().hex}"
    )
    filesystem.create_dir(zone.unfinished)
    try:
        return materialize(
            requests.mapInArrow(
                zone.land_batches, from_arrow_schema(_DOWNLOAD_RESULT_SCHEMA)
            )
        )
    finally:
        # Delete this run's staging directory and any partial files from failed downloads or lost executors.
        filesystem.delete_dir(zone.unfinished)


def fetch_documents(files: DataFrame, landing_dir: str) -> DataFrame:
    """Download ``files`` and return the non-empty ones as documents keyed by ``uri``."""
    documents = read_landed_bodies(download_files(files, landing_dir), landing_dir)
    return documents.select(
        xxhash64("uri").alias("doc_id"), "uri", "fetched_at", "body"
    )


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the response with the highest ``object_id`` per URI, without aggregating payloads."""
    latest_ids = (
        responses.groupBy("uri").agg(F.max("object_id").alias("object_id")).drop("uri")
    )
    return responses.join(
        broadcast_if_small(materialize(latest_ids)), "object_id", "left_semi"
    )


def read_recorded_responses(
    spark: SparkSession, data_dir: str, ending: str = ""
) -> DataFrame:
    """Read the latest recorded response for each URI that ends with ``ending``."""
    responses = read_dataset(spark, data_dir, "remote_files")
    return get_latest_responses(responses.where(col("uri").endswith(ending)))


@dataclass(frozen=True)
class _LandingZone:
    """The destination for downloaded files.

    ``name`` is the directory as given by the caller, ``root`` is its path in ``filesystem``, and
    ``unfinished`` is the staging directory for downloads in progress.
    """

    name: str
    filesystem: FileSystem
    root: str
    unfinished: str

    def land_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                self.land(request.as_py()) for request in batch.to_struct_array()
            ]
            yield pa.RecordBatch.from_pylist(results, _DOWNLOAD_RESULT_SCHEMA)

    def land(self, request: dict) -> dict:
        uri = request["uri"]
        filename = uri.rpartition("/")[2].removesuffix(".gz")
        result = {"uri": uri, "filename": filename}

        staging_path = f"{self.unfinished}/{uuid.uuid4().hex}"
        digest = hashlib.md5(usedforsecurity=False)
        size = 0
        try:
            with self.filesystem.open_output_stream(staging_path) as output:
                for chunk in _iter_content(request):
                    output.write(chunk)
                    digest.update(chunk)
                    size += len(chunk)
        except _DownloadError as error:
            return {**result, "status": str(error)}

        # Offset and zero-pad signed ids to sort lexicographically. The hash prevents name collisions.
        sort_key = f"{(request.get('object_id') or 0) + 2**63:020d}"
        subdir = sort_key[:-3]
        uri_hash = hashlib.sha256(uri.encode()).hexdigest()
        path = f"{subdir}/{sort_key[-3:]}-{uri_hash}-{quote(filename, safe='')[-MAX_NAME_LENGTH:]}"
        self.filesystem.create_dir(f"{self.root}/{subdir}")
        self.filesystem.move(staging_path, f"{self.root}/{path}")
        return {
            **result,
            "status": LANDED,
            "byte_count": size,
            "content_md5": digest.hexdigest(),
            "landed_path": f"{self.name}/{path}",
        }


def _iter_content(request: dict) -> Iterator[bytes]:
    """Yield the file's decompressed content in chunks to keep memory use bounded."""
    try:
        with _open_source(request) as source:
            stream = source
            if request["uri"].endswith(".gz"):
                if not source.peek(1):
                    raise _DownloadError(CORRUPT)
                stream = gzip.GzipFile(fileobj=source, mode="rb")
            yield from iter(partial(stream.read, CHUNK_BYTES), b"")
            # A truncated HTTP response raises no error, so check the remaining Content-Length.
            if getattr(source, "length", None):
                raise IncompleteRead(b"")
    except (gzip.BadGzipFile, EOFError, zlib.error) as error:
        raise _DownloadError(CORRUPT) from error
    except HTTPError as error:
        raise _DownloadError(MISSING if error.code in (404, 410) else FAILED) from error
    except (OSError, HTTPException, ValueError) as error:
        not_found = isinstance(getattr(error, "reason", None), FileNotFoundError)
        raise _DownloadError(MISSING if not_found else FAILED) from error


def _open_source(request: dict) -> BinaryIO:
    if "payload" not in request:
        return urlopen(request["uri"], timeout=TIMEOUT_SECONDS)
    if request["payload"] is None:
        raise _DownloadError(MISSING)
    return io.BufferedReader(io.BytesIO(request["payload"]))
