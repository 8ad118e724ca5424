"""Read and write relational database tables over JDBC."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Self
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession

from curbside.workspace import materialize, new_dir_path, qualify_path

SETTING_PREFIX = "spark.curbside.jdbc."
BATCH_SIZE = 100_000
WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """Connection settings. ``properties`` holds ``user``, ``password`` and other JDBC options.

    Tasks read and write in parallel, using at most ``max_connections`` connections.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 16

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Self | None:
        """The database named by ``spark.curbside.jdbc.url``, if that is set.

        Other settings with the same prefix, such as ``user``, become its properties.
        """
        settings = {
            name.removeprefix(SETTING_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTING_PREFIX)
        }
        return cls(settings.pop("url"), settings) if "url" in settings else None

    @classmethod
    def embedded(cls, spark: SparkSession) -> Self:
        """Return a new embedded Derby database for running jobs in local mode."""
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Executors cannot reach an embedded database; set {SETTING_PREFIX}url"
            )
        database_dir = unquote(
            urlparse(qualify_path(spark, new_dir_path(spark, "database"))).path
        )
        spark._jvm.System.setProperty("derby.stream.error.file", f"{database_dir}.log")
        return cls(f"jdbc:derby:{database_dir};create=true")

    def replace_table(
        self, df: DataFrame, table: str, batch_size: int = BATCH_SIZE
    ) -> int:
        """Drop and recreate ``table`` with the schema and data of ``df``, and return the row count.

        Each task runs in one transaction, so a failed task rolls back. However, if an executor is
        lost just after the commit, the retried task inserts duplicates. A row count check detects
        this and triggers a full rewrite.
        """
        expected_count = df.count()
        for _ in range(WRITE_ATTEMPTS):
            self._write(df, table, batch_size, "overwrite")
            (actual_count,) = self._first_row(
                df.sparkSession, f"SELECT COUNT(*) AS n FROM {table}"
            )
            if actual_count == expected_count:
                return expected_count
        raise RuntimeError(
            f"Table {table} holds {actual_count} rows instead of {expected_count}"
        )

    def append_rows(
        self, df: DataFrame, table: str, batch_size: int = BATCH_SIZE
    ) -> None:
        """Append ``df`` without deduplicating, creating ``table`` if it does not exist."""
        self._write(df, table, batch_size, "append")

    def read_table(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Snapshot ``table``, range-partitioning on the integer column ``split_by`` if given."""
        reader = self._reader(spark).options(
            dbtable=table, fetchsize=10_000, preferTimestampNTZ=True
        )
        if split_by:
            bounds_query = (
                f'SELECT MIN("{split_by}") AS lo, MAX("{split_by}") AS hi FROM {table}'
            )
            lower_bound, upper_bound = self._first_row(spark, bounds_query)
            reader.options(
                partitionColumn=split_by,
                lowerBound=lower_bound or 0,
                upperBound=upper_bound or 0,
                numPartitions=min(
                    self.max_connections, spark.sparkContext.defaultParallelism
                ),
            )
        with _jvm_in_utc(spark):
            return materialize(reader.load())

    def _write(self, df: DataFrame, table: str, batch_size: int, mode: str) -> None:
        writer = df.write.options(
            batchsize=batch_size, numPartitions=self.max_connections
        )
        with _jvm_in_utc(df.sparkSession):
            writer.jdbc(self.url, table, mode, dict(self.properties))

    def _reader(self, spark: SparkSession):
        return spark.read.format("jdbc").options(url=self.url, **self.properties)

    def _first_row(self, spark: SparkSession, query: str) -> tuple:
        return self._reader(spark).option("query", query).load().first()


@contextmanager
def _jvm_in_utc(spark: SparkSession) -> Iterator[None]:
    """Temporarily set the JVM's default time zone to UTC.

    JDBC converts timezone-naive timestamps using that zone, and only UTC preserves every value.
    This covers tasks that run in this JVM. ``build_session`` starts other executors in UTC.
    """
    time_zone = spark._jvm.java.util.TimeZone
    previous_zone = time_zone.getDefault()
    time_zone.setDefault(time_zone.getTimeZone("UTC"))
    try:
        yield
    finally:
        time_zone.setDefault(previous_zone)
