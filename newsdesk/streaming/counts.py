"""Streaming aggregates maintained in Spark's state store and upserted into a table.

Each micro-batch writes only the rows it changed. No watermark is set by default, so late rows are
always included.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, window, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from newsdesk.functions.times import calendar_day
from newsdesk.operators.enrich import STORED_COLUMN_NAMES
from newsdesk.operators.mentions import explode_mentions
from newsdesk.operators.outlets import join_outlets
from newsdesk.schemas import COUNT_COLUMNS, TableSpec
from newsdesk.sources.table import UpsertTable
from newsdesk.streaming import runner

DAILY_COUNTS = TableSpec(
    "daily_counts",
    {"day": "date", "country": "string", "n_headlines": "bigint"},
    key=("day", "country"),
)
ENTITY_WINDOWS = TableSpec(
    "entity_windows",
    {
        "window_start": "timestamp",
        "kind": "string",
        "lemma": "string",
        "n_headlines": "bigint",
        "total_likes": "bigint",
    },
    key=("window_start", "kind", "lemma"),
)
LATEST_ENGAGEMENT = TableSpec(
    "latest_engagement",
    {
        "id": "bigint",
        "first_fetched_at": "timestamp",
        "last_fetched_at": "timestamp",
        **dict.fromkeys(COUNT_COLUMNS, "int"),
        "likes_gained": "bigint",
    },
    key=("id",),
)


def start_daily_counts(
    table: UpsertTable,
    outlets: DataFrame,
    headlines: DataFrame,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain headline counts per UTC day and country, assuming a static outlet table."""
    counts = (
        join_outlets(headlines, outlets, "country")
        .groupBy(calendar_day("date").alias("day"), "country")
        .agg(count("*").alias("n_headlines"))
    )
    return _start_upserts(counts, table, checkpoint, every)


def start_entity_windows(
    table: UpsertTable,
    headlines: DataFrame,
    checkpoint: str,
    every: str | None = None,
    min_headlines: int = 3,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Maintain headline and like totals per entity over six-hour windows sliding by three hours.

    ``max_lateness``, such as ``"30 days"``, sets a watermark: older windows are evicted from the
    state store and no longer updated.
    """
    if max_lateness:
        headlines = headlines.withWatermark("date", max_lateness)
    windows = (
        explode_mentions(headlines, "date", "likes")
        .groupBy(window("date", "6 hours", "3 hours"), "kind", "lemma")
        .agg(
            count("*").alias("n_headlines"),
            zeroifnull(F.sum("likes")).alias("total_likes"),
        )
        .filter(col("n_headlines") >= min_headlines)
        .withColumn("window_start", col("window.start"))
    )
    return _start_upserts(windows, table, checkpoint, every)


def start_latest_engagement(
    table: UpsertTable, fetched: DataFrame, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each post's latest engagement counts; the store only keeps the first-seen values.

    The state holds each post's earliest and latest record by fetch time, so out-of-order and
    duplicate rows do not affect the result.
    """
    order_by = ["fetched_at", "fetch_id", "feed_pos"]
    first_last_df = (
        fetched.dropna(subset="id")
        .withColumnsRenamed(STORED_COLUMN_NAMES)
        .groupBy("id")
        .agg(
            F.min(struct(*order_by, "likes")).alias("first"),
            F.max(struct(*order_by, *COUNT_COLUMNS)).alias("last"),
        )
    )
    latest_df = first_last_df.select(
        "id",
        col("first.fetched_at").alias("first_fetched_at"),
        col("last.fetched_at").alias("last_fetched_at"),
        *[f"last.{column}" for column in COUNT_COLUMNS],
        (col("last.likes").cast("bigint") - col("first.likes")).alias("likes_gained"),
    )
    return _start_upserts(latest_df, table, checkpoint, every)


def upsert_batch(table: UpsertTable, changed: DataFrame, label: str) -> None:
    if not table.append_once(changed, label):
        # This replayed batch is already committed, but Spark must evaluate it to update its state.
        changed.write.format("noop").mode("append").save()


def _start_upserts(
    aggregated_df: DataFrame, table: UpsertTable, checkpoint: str, every: str | None
) -> StreamingQuery:
    return runner.start(aggregated_df, partial(upsert_batch, table), checkpoint, every)
