"""Increase scan parallelism for inputs stored in only a few files."""

from urllib.parse import unquote

from pyspark.sql import DataFrame

from curbside.workspace import resolve_hadoop_path

# Typical size of a Parquet row group, which cannot be split across tasks.
ROW_GROUP_BYTES = 128 << 20
# Minimum input size that justifies the overhead of a separate task.
MIN_TASK_BYTES = 1 << 20


def ensure_scan_parallelism(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Repartition ``df`` if its input files may have fewer row groups than there are cores.

    Intended for scans followed by expensive per-row work. At most one row group's worth of data per
    core is shuffled: Spark already splits larger inputs, so they are returned unchanged. When
    repartitioning, rows with equal ``partition_columns`` go to the same partition.
    """
    spark, files = df.sparkSession, df.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if len(files) >= num_cores:
        return df
    paths = (resolve_hadoop_path(spark, unquote(file)) for file in files)
    total_bytes = sum(
        filesystem.getFileStatus(path).getLen() for filesystem, path in paths
    )
    num_partitions = min(num_cores, total_bytes // MIN_TASK_BYTES)
    if max(len(files), total_bytes // ROW_GROUP_BYTES) >= num_partitions:
        return df
    return df.repartition(num_partitions, *partition_columns)
