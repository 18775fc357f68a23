"""Replay historical data through a streaming job for backfills or testing."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit
from pyspark.sql.streaming import StreamingQuery

from newsdesk.session import new_work_folder_path
from newsdesk.sources.files import FileSystem


class ReplaySource:
    """A file source that stages rows by ``delivery`` number and releases them to ``stream``."""

    def __init__(self, rows: DataFrame, delivery: Column) -> None:
        spark = rows.sparkSession
        self.folder = new_work_folder_path(spark, "replay")
        self.landed = f"{self.folder}/inbox"
        self._files = FileSystem(spark, self.folder)
        deliveries_df = rows.withColumn("delivery", delivery)
        deliveries_df.write.partitionBy("delivery").parquet(f"{self.folder}/waiting")
        self._files.make_folder(self.landed)
        reader = spark.readStream.schema(rows.schema).option(
            "recursiveFileLookup", True
        )
        self.stream = reader.parquet(self.landed)

    def deliver(self) -> Iterator[int]:
        """Release the pending deliveries in order, yielding each delivery number."""
        pending_partitions = self._files.names(f"{self.folder}/waiting", "delivery=")
        for delivery_no in sorted(
            int(name.removeprefix("delivery=")) for name in pending_partitions
        ):
            self.land(delivery_no)
            yield delivery_no

    def land(self, delivery_no: int) -> None:
        """Atomically move a delivery's partition, if it exists, into the stream's input folder."""
        pending_path = f"{self.folder}/waiting/delivery={delivery_no}"
        if self._files.exists(pending_path):
            self._files.move(pending_path, f"{self.landed}/delivery={delivery_no}")


def replay_in_batches(
    rows: DataFrame,
    order_by: Sequence[Column],
    start_query: Callable[[DataFrame, str], StreamingQuery],
    n_deliveries: int = 2,
) -> None:
    """Replay ``rows`` as files, in ascending ranges of the first non-constant ``order_by`` column.

    The ``order_by`` columns must be integers. After each delivery,
    ``start_query(stream, checkpoint)`` must start a query that processes the new files and stops.
    Every delivery after the first is therefore read by a restarted query.
    """
    bounds = rows.agg(
        *[array(F.min(column), F.max(column)) for column in order_by]
    ).first()
    candidates = (
        (column, *min_max)
        for column, min_max in zip(order_by, bounds)
        if min_max[0] != min_max[1]
    )
    split_column, low, high = next(candidates, (lit(0), 0, 0))
    boundaries = (
        low + (high - low) * i // n_deliveries for i in range(1, n_deliveries)
    )
    source = ReplaySource(
        rows,
        sum(((split_column > boundary).cast("int") for boundary in boundaries), lit(0)),
    )
    for _ in source.deliver():
        start_query(source.stream, f"{source.folder}/checkpoint").awaitTermination()
