"""Sessionization and gap detection for headlines, without sorting a whole timeline.

Rows are pre-aggregated to one span per key and time bucket. Window functions then process one row
per bucket, so partition size depends on the time range rather than the key's row count.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lag, when

from newsdesk.functions.times import (
    calendar_day,
    to_micros,
    micros_between,
    time_bucket,
    micros_to_seconds,
)


def aggregate_spans_by_slot(
    df: DataFrame, key: Sequence[str], width: timedelta, *extra_aggs: Column
) -> DataFrame:
    """Compute ``first_date, last_date, n_headlines`` and ``extra_aggs`` per key and time bucket."""
    spans = df.groupBy(*key, time_bucket("date", width).alias("slot")).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count("*").alias("n_headlines"),
        *extra_aggs,
    )
    return spans.drop("slot")


def sessionize_spans(
    spans: DataFrame, key: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Add ``run_no``, a per-key session number that increments after each gap over ``max_gap``.

    Spans may overlap but must not contain a longer gap. Buckets of width ``max_gap`` ensure this.
    """
    window = Window.partitionBy(*key).orderBy("first_date")
    prev_end = F.max("last_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "is_break", micros_between(prev_end, "first_date") > to_micros(max_gap)
    )
    return flagged.withColumn("run_no", count_if("is_break").over(window)).drop(
        "is_break"
    )


def span_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge spans into one."""
    return [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("n_headlines").alias("n_headlines"),
    ]


def compute_longest_gaps(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each key's ``last_date`` and ``longest_gap_seconds`` (null for a single-row key).

    Sub-second gaps round down to 0. Longer gaps are computed in two stages: between one-second
    spans within each day, then between daily spans.
    """
    initial_gap = when(count("*") > 1, 0).alias("gap")
    per_second = aggregate_spans_by_slot(df, key, timedelta(seconds=1), initial_gap)
    per_day = _merge_spans(
        per_second.withColumn("day", calendar_day("first_date")), [*key, "day"]
    )
    longest_gap = micros_to_seconds(col("gap")).alias("longest_gap_seconds")
    return _merge_spans(per_day, key).select(*key, "last_date", longest_gap)


def _merge_spans(spans: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Merge each group's spans into one, with the longest ``gap`` within or between them."""
    prev_end = lag("last_date").over(
        Window.partitionBy(*group_by).orderBy("first_date")
    )
    gaps = spans.withColumn(
        "gap", greatest("gap", micros_between(prev_end, "first_date"))
    )
    return gaps.groupBy(*group_by).agg(
        *span_merge_aggregates(), F.max("gap").alias("gap")
    )
