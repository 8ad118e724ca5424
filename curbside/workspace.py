"""Scratch space on shared cluster storage for results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_Arguments = ParamSpec("_Arguments")
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="curbside-"))
    return sc.getCheckpointDir()


def new_dir_path(spark: SparkSession, prefix: str, under: str | None = None) -> str:
    """Return a unique path inside ``under``, which defaults to the shared directory."""
    return f"{under or get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_namespace(spark: SparkSession) -> str:
    """Create an empty namespace located in the shared directory and return its name."""
    name = f"curbside_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION :folder",
        {"folder": new_dir_path(spark, "tables")},
    )
    return name


@contextmanager
def working_files() -> Iterator[None]:
    """Delete step directories created inside the block on exit, even if it raises."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def create_step_dir(spark: SparkSession) -> str:
    """Create a temporary directory scoped to the enclosing :func:`working_files` block.

    Outside such a block, the directory is deleted when the application exits.
    """
    step_dir = new_dir_path(spark, "step")
    filesystem, path = resolve_hadoop_path(spark, step_dir)
    filesystem.mkdirs(path)
    if (stack := _cleanup_stack.get()) is None:
        filesystem.deleteOnExit(path)
    else:
        stack.callback(filesystem.delete, path, True)
    return step_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` as Parquet to a directory from :func:`create_step_dir` and read it back.

    This truncates the lineage, survives executor loss and enables column pruning in
    downstream steps.
    """
    spark = rows.sparkSession
    output_dir = f"{create_step_dir(spark)}/rows"
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(output_dir)
    return spark.read.schema(rows.schema).parquet(output_dir)


def stored_result(
    job: Callable[_Arguments, DataFrame],
) -> Callable[_Arguments, DataFrame]:
    """Decorate a job to :func:`materialize` its result and clean up its intermediate files."""

    @wraps(job)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> DataFrame:
        outer_stack = _cleanup_stack.get()
        with working_files():
            result_df = job(*args, **kwargs)
            _cleanup_stack.set(outer_stack)
            return materialize(result_df)

    return wrapper


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI with the scheme and authority Spark uses."""
    filesystem, path = resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toUri().toString()


def get_task_filesystem(spark: SparkSession, location: str) -> tuple[FileSystem, str]:
    """Return the PyArrow filesystem and path for accessing ``location`` from Python tasks."""
    return resolve_filesystem(qualify_path(spark, location))


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``; PySpark has no file API."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
