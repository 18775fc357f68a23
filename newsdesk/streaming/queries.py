"""Run the streaming jobs on a dataset folder. Each function takes ``(spark, data_dir)``.

A dataset table is replayed in several batches, with a restart between them, and the final state of
the job's output table is returned.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_micros, when

from newsdesk.operators.marks import get_account_watermarks
from newsdesk.plans.load import read_load_inputs
from newsdesk.plans.outlet_lists import merge_outlet_lists
from newsdesk.plans.store import Store
from newsdesk.schemas import FETCHED_POSTS, HEADLINES, OUTLET_FILES, OUTLETS
from newsdesk.session import new_work_folder_path
from newsdesk.sources.csv_tree import read_packed_outlet_lists
from newsdesk.sources.dataset import read_table
from newsdesk.sources.table import UpsertTable
from newsdesk.streaming import counts
from newsdesk.streaming.bursts import BurstDetector
from newsdesk.streaming.country_report import CountryReport
from newsdesk.streaming.ingest import start_ingest
from newsdesk.streaming.replay import ReplaySource, replay_in_batches
from newsdesk.streaming.since_mark import WatermarkFilter

LISTS_MERGED_AT = datetime(2024, 4, 1, tzinfo=timezone.utc)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed lines into a copy of the store and return the rows that were added."""
    store = Store.scratch(spark, read_table(spark, data_dir, HEADLINES))
    lines, outlets, gazetteer = read_load_inputs(spark, data_dir)
    order_by = [col("cycle_no"), col("line_id")]
    replay_in_batches(lines, order_by, partial(start_ingest, store, outlets, gazetteer))
    _seed_label, *stream_labels = store.headlines.labels()
    return store.headlines.read_batches(*stream_labels)


def stream_since_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed posts at or after their account's watermark from earlier cycles."""
    watermarks = get_account_watermarks(read_table(spark, data_dir, HEADLINES))
    job = WatermarkFilter(spark, new_work_folder_path(spark, "since-mark"), watermarks)
    order_by = [col("cycle_no"), col("fetch_id"), col("feed_pos")]
    replay_in_batches(
        read_table(spark, data_dir, FETCHED_POSTS), order_by, job.start, n_deliveries=3
    )
    return job.passed.read()


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the headline counts per day and country up to date as rows arrive."""
    table = UpsertTable(
        spark, new_work_folder_path(spark, "counts"), counts.DAILY_COUNTS
    )
    start_query = partial(
        counts.start_daily_counts, table, read_table(spark, data_dir, OUTLETS)
    )
    headlines = read_table(spark, data_dir, HEADLINES).select("account", "date")
    replay_in_batches(headlines, [unix_micros("date")], start_query)
    return table.read()


def stream_report_current_outlets(
    spark: SparkSession, data_dir: str, merged_at: datetime = LISTS_MERGED_AT
) -> DataFrame:
    """Keep the country report consistent while incoming outlet lists are merged.

    A single query runs throughout. Stage 1 reports on the headlines before ``merged_at``. Stage 2
    is the report after merging the outlet lists and processing the remaining headlines.
    """
    store = Store.scratch(spark)
    store.outlets.append(read_table(spark, data_dir, OUTLETS), "copy")
    outlet_lists = read_packed_outlet_lists(read_table(spark, data_dir, OUTLET_FILES))
    headlines = read_table(spark, data_dir, HEADLINES).select("account", "date")
    source = ReplaySource(headlines, when(col("date") < merged_at, 1).otherwise(2))
    report = CountryReport(store.outlets, f"{store.root}/report")
    query = report.start(
        source.stream, f"{source.folder}/checkpoint", every="200 milliseconds"
    )

    def run_stage(stage_no: int) -> DataFrame:
        source.land(stage_no)
        query.processAllAvailable()
        return report.read().select(lit(stage_no).alias("stage_no"), "*")

    try:
        pre_merge_df = run_stage(1)
        merge_outlet_lists(store, outlet_lists)
        return pre_merge_df.union(run_stage(2))
    finally:
        query.stop()


def stream_entity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate entity mentions over sliding six-hour windows."""
    table = UpsertTable(
        spark, new_work_folder_path(spark, "windows"), counts.ENTITY_WINDOWS
    )
    headlines = read_table(spark, data_dir, HEADLINES).drop(
        "url", "headline", "links", "media"
    )
    replay_in_batches(
        headlines, [unix_micros("date")], partial(counts.start_entity_windows, table)
    )
    return table.read()


def stream_latest_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each post's latest engagement counts in a separate table."""
    table = UpsertTable(
        spark, new_work_folder_path(spark, "engagement"), counts.LATEST_ENGAGEMENT
    )
    fetched = read_table(spark, data_dir, FETCHED_POSTS)
    engagement_df = fetched.drop("url", "rendered_content", "tcooutlinks", "media")
    order_by = [unix_micros("fetched_at"), col("fetch_id"), col("feed_pos")]
    replay_in_batches(
        engagement_df, order_by, partial(counts.start_latest_engagement, table)
    )
    return table.read()


def stream_posting_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts in which an account's consecutive posts are at most ten minutes apart."""
    job = BurstDetector(spark, new_work_folder_path(spark, "bursts"))
    headlines = read_table(spark, data_dir, HEADLINES).select("account", "date")
    replay_in_batches(headlines, [unix_micros("date")], job.start)
    return job.bursts()
