"""Start and await streaming queries that write to tables through ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from newsdesk.session import STATE_SETTINGS, unless_set


def start(
    stream: DataFrame,
    handle: Callable[[DataFrame, str], object],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Call ``handle(batch_df, label)`` with the new or changed rows of each micro-batch.

    Labels are unique across batches and queries, and a replayed batch keeps its original label.
    ``every``, such as ``"10 seconds"``, sets the trigger interval. Without it, the query processes
    all available data and stops. State uses RocksDB unless the session configures a provider.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handle(batch_df, f"stream-{query_id}-{batch_id}")

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with unless_set(stream.sparkSession, STATE_SETTINGS):
        return writer.option("checkpointLocation", checkpoint).start()


def await_all_streams(
    queries: Sequence[StreamingQuery], give_up: Callable[[], bool] = lambda: False
) -> None:
    """Wait for all queries to terminate, or stop them once ``give_up()`` returns True.

    If one fails, stop the others and raise its error.
    """
    active = queries
    try:
        while active and not give_up():
            active = [
                query for query in active if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
