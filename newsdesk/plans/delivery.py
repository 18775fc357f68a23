"""Decode landed lines once for reuse across the steps of a load."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    datediff,
    floor,
    log2,
    when,
    zeroifnull,
)

from newsdesk.functions.times import calendar_day
from newsdesk.operators.decode import decode_lines
from newsdesk.operators.staging import materialize
from newsdesk.schemas import LANDING_ORDER
from newsdesk.session import new_work_folder_path


@dataclass(frozen=True)
class Delivery:
    """The decoded input lines of one load, materialized in the shared folder."""

    decoded: DataFrame
    n_lines: int
    n_rejected: int
    fetched_on: date | None
    """The UTC day of the latest fetch."""
    id_ranges: Sequence[Sequence[int]]
    """The min and max id per post age bucket. There are at most a few dozen buckets."""

    @property
    def landing_order(self) -> list[str]:
        """The sort columns that determine which line is kept when deduplicating."""
        return [
            "cycle_no",
            LANDING_ORDER if LANDING_ORDER in self.decoded.columns else "line_id",
        ]

    @classmethod
    def of(cls, lines: DataFrame) -> Delivery:
        """Create a single delivery from all of ``lines``."""
        decoded = materialize(decode_lines(lines))
        return cls._described(decoded, _summarize_lines(decoded).first())

    @classmethod
    def of_files(cls, lines: DataFrame) -> Delivery:
        """Create a delivery from landed files, repartitioning the lines evenly before decoding.

        Decoding a line costs far more than shuffling it. The input can be skewed regardless of file
        count, since one Parquet row group or compressed file can hold nearly all the lines.
        """
        n_partitions = lines.sparkSession.sparkContext.defaultParallelism
        return cls.of(lines.repartition(n_partitions))

    @classmethod
    def per_cycle(cls, lines: DataFrame) -> Iterator[tuple[int, Delivery]]:
        """Yield ``(cycle_no, delivery)`` for each poll cycle, in ascending order.

        The lines are written in one pass, partitioned by cycle, so each cycle scans only its own
        partition. Only one summary row per cycle is collected to the driver.
        """
        work_path = new_work_folder_path(lines.sparkSession, "cycles")
        decoded = decode_lines(lines)
        decoded.write.partitionBy("cycle_no").parquet(work_path)
        decoded = lines.sparkSession.read.schema(decoded.schema).parquet(work_path)
        for stats in sorted(_summarize_lines(decoded, "cycle_no").collect()):
            cycle_lines = decoded.filter(col("cycle_no") == stats.cycle_no)
            yield stats.cycle_no, cls._described(cycle_lines, stats)

    @classmethod
    def _described(cls, decoded: DataFrame, stats: Row) -> Delivery:
        return cls(
            decoded, stats.n_lines, stats.n_rejected, stats.fetched_on, stats.id_ranges
        )


def _summarize_lines(decoded: DataFrame, *group_by: str) -> DataFrame:
    valid_id = when(col("reason").isNull(), col("id"))
    age_days = datediff(calendar_day("fetched_at"), calendar_day("date"))
    age_buckets = decoded.groupBy(*group_by, floor(2 * log2(age_days))).agg(
        count("*").alias("n_lines"),
        count("reason").alias("n_rejected"),
        F.max("fetched_at").alias("fetched_at"),
        when(count(valid_id) > 0, array(F.min(valid_id), F.max(valid_id))).alias("ids"),
    )
    return age_buckets.groupBy(*group_by).agg(
        zeroifnull(F.sum("n_lines")).alias("n_lines"),
        zeroifnull(F.sum("n_rejected")).alias("n_rejected"),
        calendar_day(F.max("fetched_at")).alias("fetched_on"),
        collect_list("ids").alias("id_ranges"),
    )
