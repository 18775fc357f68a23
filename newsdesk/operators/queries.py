"""Standalone ingestion steps over a dataset directory. Each function takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from newsdesk.functions.text import clean_headline
from newsdesk.operators import enrich, marks
from newsdesk.operators.decode import (
    get_accepted_posts,
    decode_lines,
    get_rejected_lines,
)
from newsdesk.operators.lookup import Lookup
from newsdesk.operators.tagging import Gazetteer
from newsdesk.schemas import (
    FETCHED_POSTS,
    GAZETTEER,
    HEADLINES,
    LANDED_POSTS,
    OUTLETS,
    QUARANTINE,
)
from newsdesk.session import new_work_folder_path
from newsdesk.sources.dataset import (
    ROW_ORIGIN_COLUMNS,
    read_table,
    repartition_small_input,
    with_row_origin,
)
from newsdesk.sources.table import Table


def parse_landed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the valid landed lines into typed posts."""
    return get_accepted_posts(
        decode_lines(repartition_small_input(read_table(spark, data_dir, LANDED_POSTS)))
    )


def reject_malformed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid lines and their rejection reasons to a quarantine table, and return it."""
    lines = repartition_small_input(read_table(spark, data_dir, LANDED_POSTS))
    quarantine = Table(spark, new_work_folder_path(spark, "rejects"), QUARANTINE)
    quarantine.append(get_rejected_lines(decode_lines(lines)).hint("rebalance"))
    return quarantine.read()


def clean_headline_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned headline for each fetched post."""
    fetched = repartition_small_input(read_table(spark, data_dir, FETCHED_POSTS))
    headline = clean_headline(col("rendered_content"))
    return fetched.select("fetch_id", "feed_pos", "id", headline.alias("headline"))


def extract_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract gazetteer entities from the stored headlines."""
    gazetteer = Gazetteer.index(read_table(spark, data_dir, GAZETTEER))
    return gazetteer.find(
        repartition_small_input(read_table(spark, data_dir, HEADLINES))
    )


def enrich_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every fetched post, including duplicates, into a cleaned and tagged headline row."""
    gazetteer = Gazetteer.index(read_table(spark, data_dir, GAZETTEER))
    fetched = repartition_small_input(
        with_row_origin(read_table(spark, data_dir, FETCHED_POSTS))
    )
    return enrich.enrich_posts(fetched, gazetteer, key=ROW_ORIGIN_COLUMNS)


def latest_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored account's watermark, the date of its latest headline."""
    return marks.get_account_watermarks(read_table(spark, data_dir, HEADLINES))


def posts_since_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep fetched posts dated at or after their account's watermark, regardless of feed order."""
    watermarks = Lookup.of(latest_per_account(spark, data_dir))
    return marks.posts_since_mark(
        read_table(spark, data_dir, FETCHED_POSTS), watermarks
    )


def plan_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the accounts to poll and the watermark to read each one from."""
    headlines = read_table(spark, data_dir, HEADLINES)
    return marks.plan_accounts(headlines, read_table(spark, data_dir, OUTLETS))


def take_until_stale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each fetched timeline before its first post that predates the watermark."""
    watermarks = Lookup.of(latest_per_account(spark, data_dir))
    return marks.take_until_stale(
        read_table(spark, data_dir, FETCHED_POSTS), watermarks
    )
