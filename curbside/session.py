"""SparkSession builders with defaults tuned for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # JDBC converts timezone-naive timestamps using the executor JVM's time zone.
    "spark.executorEnv.TZ": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Even 1 MB of shuffled trips can span hundreds of date partitions, each needing its own file.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # The default INT96 encoding has no statistics, so timestamp filters cannot skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A load reruns a few dozen small plans, which overflow the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression dominates the cost of wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resources come from ``spark-submit``."""
    conf = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("curbside").config(map=conf).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def local_session(
    cores: int, settings: Mapping[str, str] | None = None, driver_memory: str = "4g"
) -> SparkSession:
    """Get or create a local-mode session with parallelism set to ``cores``."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": driver_memory,
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
            **(settings or {}),
        }
    )
