"""Process container registry responses, where ``pull_count`` is an image's cumulative downloads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, from_json, isnull, lag, when

from curbside.functions import json_values as J
from curbside.functions.times import day_of
from curbside.operators.projection import with_column_once
from curbside.operators.ranking import latest_per_key

COUNT_KEY = "pull_count"
# Placeholder for a response with no COUNT_KEY. An explicit JSON null stays null.
NOT_AVAILABLE = "Not available"


def extract_download_counts(responses: DataFrame) -> DataFrame:
    """Extract download counts as strings. Responses that are not JSON objects are marked ``failed``."""
    count = col("reply")[COUNT_KEY]
    is_failed = isnull("reply")
    # Read the value as a string to preserve object key order, which a variant loses.
    raw_count = from_json("body", f"{COUNT_KEY} string")[COUNT_KEY]
    downloads = (
        when(count.isNull(), NOT_AVAILABLE)
        .when(J.integer_value(count).isNotNull(), count.cast("string"))
        .otherwise(coalesce(J.long_number_text(count), raw_count, J.text_value(count)))
    )
    return _with_parsed_response(responses).select(
        "response_id",
        "image_name",
        when(~is_failed, downloads).alias("downloads"),
        is_failed.alias("failed"),
    )


def compute_daily_downloads(responses: DataFrame) -> DataFrame:
    """Return each image's latest reading per day and the change since the previous day with data.

    A reading is a non-negative integer count; all other responses are ignored.
    """
    readings = _with_parsed_response(responses).select(
        "image_name",
        day_of("fetched_at").alias("fetch_date"),
        "fetched_at",
        "response_id",
        J.integer_value(col("reply")[COUNT_KEY]).alias("downloads"),
    )
    daily_readings = latest_per_key(
        readings.filter(col("downloads") >= 0),
        ["image_name", "fetch_date"],
        ["fetched_at", "response_id"],
    )
    image_window = Window.partitionBy("image_name").orderBy("fetch_date")
    return daily_readings.select(
        "image_name",
        "fetch_date",
        "downloads",
        lag("fetch_date").over(image_window).alias("previous_date"),
        (col("downloads") - lag("downloads").over(image_window)).alias(
            "download_change"
        ),
    )


def _with_parsed_response(responses: DataFrame) -> DataFrame:
    return with_column_once(responses, "reply", J.as_map(J.parse_document(col("body"))))
