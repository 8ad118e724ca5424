"""Run streaming queries until all available data is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def catch_up(
    stream_df: DataFrame,
    checkpoint: str,
    handle_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes new data since ``checkpoint`` to ``handle_batch``, then stops.

    After a failure the last batch is replayed with the same ID, so the handler must be idempotent.
    """
    return (
        stream_df.writeStream.foreachBatch(handle_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all ``queries`` to terminate. If one fails, stop the others and raise."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
