"""Detect bursts in which an account posts in quick succession, a sign of live coverage.

A session window would send all of an account's rows through one task, and without a watermark it
only supports complete output mode. Instead, each batch is pre-aggregated into time slots and merged
with the stored runs (sessions) it may affect, and only the changed runs are upserted.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from newsdesk.functions.times import to_micros
from newsdesk.operators.spans import (
    sessionize_spans,
    aggregate_spans_by_slot,
    span_merge_aggregates,
)
from newsdesk.operators.staging import materialize, materialize_and_measure
from newsdesk.schemas import TableSpec
from newsdesk.sources.table import UpsertTable
from newsdesk.streaming import runner

# Includes single-post runs. A run merged into another remains as a tombstone with n_headlines = 0.
POSTING_RUNS = TableSpec(
    "posting_runs",
    {
        "account": "string",
        "first_date": "timestamp",
        "last_date": "timestamp",
        "n_headlines": "bigint",
    },
    key=("account", "first_date"),
)


class BurstDetector:
    """Sessionizes posts at most ``max_gap`` apart into runs, stored in a table under ``root``.

    Rows may arrive out of order: a late row can extend a run backwards or merge two runs.
    """

    def __init__(
        self, spark: SparkSession, root: str, max_gap: timedelta = timedelta(minutes=10)
    ) -> None:
        self.runs = UpsertTable(spark, root, POSTING_RUNS)
        self.max_gap = max_gap

    def start(
        self, headlines: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        return runner.start(
            headlines.select("account", "date"), self.handle, checkpoint, every
        )

    def bursts(self, min_headlines: int = 2) -> DataFrame:
        """Return the bursts detected so far, including those that may still grow."""
        return self.runs.read().filter(col("n_headlines") >= min_headlines)

    def handle(self, batch_df: DataFrame, label: str) -> None:
        slots, metrics = materialize_and_measure(
            aggregate_spans_by_slot(batch_df, ["account"], self.max_gap),
            start=F.min(unix_micros("first_date")),
        )
        if not metrics["n_rows"]:
            return
        existing_runs = materialize(
            self._runs_ending_from(metrics["start"] - to_micros(self.max_gap))
        )
        merged_runs = (
            sessionize_spans(
                slots.unionByName(existing_runs), ["account"], self.max_gap
            )
            .groupBy("account", "run_no")
            .agg(*span_merge_aggregates())
        )
        join_keys = list(POSTING_RUNS.key)
        previous_runs = existing_runs.withColumnsRenamed(
            {"last_date": "old_last_date", "n_headlines": "n_old"}
        )
        changed_runs = (
            merged_runs.join(previous_runs, join_keys, "full")
            .fillna(0)
            .filter(col("n_headlines") != col("n_old"))
            .withColumn("last_date", coalesce("last_date", "old_last_date"))
        )
        self.runs.append_once(changed_runs, label)

    def _runs_ending_from(self, cutoff_micros: int) -> DataFrame:
        """Return the current runs that end at or after the cutoff.

        A run's end time never decreases, so it is safe to filter before deduplicating.
        """
        is_recent = col("last_date") >= timestamp_micros(lit(cutoff_micros))
        latest_runs = self.runs.newest(
            self.runs.read_with_partitions().filter(is_recent)
        )
        return latest_runs.filter(col("n_headlines") > 0)
