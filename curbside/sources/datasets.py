"""Read the named datasets in a data directory, each a ``<name>.parquet`` file or directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader

from curbside.schemas import GREEN, PUBLISHED_TYPES, YELLOW, Service


def _trip_columns(service: Service) -> str:
    fields = service.schema(PUBLISHED_TYPES)
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in fields
    )


SCHEMAS = {
    "yellow_trips": f"record_id bigint, filename string, {_trip_columns(YELLOW)}",
    "green_trips": f"record_id bigint, filename string, {_trip_columns(GREEN)}",
    "green_month_trips": f"record_id bigint, {_trip_columns(GREEN)}, district_fee double",
    "trip_csv_lines": "line_id bigint, file_id bigint, filename string, line_text string",
    "taxi_zones": "locationid bigint, borough string, zone_name string, service_zone string",
    "remote_files": "object_id bigint, uri string, payload binary",
    "product_pages": "fetch_id bigint, fetched_at timestamp_ntz, body string",
    "registry_responses": (
        "response_id bigint, image_name string, fetched_at timestamp_ntz, body string"
    ),
    "release_notes": "doc_id bigint, uri string, fetched_at timestamp_ntz, body string",
    "manual_passages": "passage_id bigint, passage string, embedding array<float>",
    "chat_prompts": (
        "prompt_id bigint, system_message string, prompt string, embedding array<float>"
    ),
    "release_questions": "question_id bigint, system_message string, prompt string, uri string",
}

# The columns in the output of union_services that identify a trip within a service.
TRIP_IDENTITY = (
    "vendorid",
    "pickup_datetime",
    "dropoff_datetime",
    "pulocationid",
    "dolocationid",
)


def dataset_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_dataset(
    spark: SparkSession, data_dir: str, name: str, own_schema: bool = False
) -> DataFrame:
    """Read a dataset with its declared schema, or infer it from the files if ``own_schema``."""
    reader = spark.read if own_schema else spark.read.schema(SCHEMAS[name])
    return reader.parquet(dataset_path(data_dir, name))


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that accepts new files of any age, overriding the 7-day default."""
    return spark.readStream.option("maxFileAge", "36500d")


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset as a stream that picks up every Parquet file added to it."""
    # A file stream rejects a path to a single file but accepts a glob that matches it.
    return (
        file_stream(spark)
        .schema(SCHEMAS[name])
        .parquet(dataset_path(data_dir, f"{{{name}}}"))
    )


def read_trips(spark: SparkSession, data_dir: str, service: Service) -> DataFrame:
    """Read all published records of one service, including ``record_id`` and ``filename``."""
    return read_dataset(spark, data_dir, f"{service.name}_trips")


def stream_trips(spark: SparkSession, data_dir: str, service: Service) -> DataFrame:
    return stream_dataset(spark, data_dir, f"{service.name}_trips")


def union_services(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Union both services, with common ``service``, ``pickup_datetime`` and ``dropoff_datetime``.

    Columns that only one service has are null for the other.
    """

    def normalize_columns(trips: DataFrame, service: Service) -> DataFrame:
        renames = {
            service.pickup: "pickup_datetime",
            service.dropoff: "dropoff_datetime",
        }
        return trips.select(lit(service.name).alias("service"), "*").withColumnsRenamed(
            renames
        )

    return normalize_columns(yellow, YELLOW).unionByName(
        normalize_columns(green, GREEN), allowMissingColumns=True
    )


def read_all_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published records of both services, combined by :func:`union_services`."""
    return union_services(
        read_trips(spark, data_dir, YELLOW), read_trips(spark, data_dir, GREEN)
    )


def for_each_service(
    spark: SparkSession, data_dir: str, report_fn: Callable[..., DataFrame], **kwargs
) -> DataFrame:
    """Call ``report_fn(trips, service=service, **kwargs)`` per service and union the results."""
    yellow, green = (
        report_fn(read_trips(spark, data_dir, service), service=service, **kwargs)
        for service in (YELLOW, GREEN)
    )
    return yellow.unionByName(green)
