"""Select new posts incrementally. An account's *watermark* is the date of its latest stored post."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from newsdesk.operators.lookup import Lookup

# The watermark for accounts with no stored posts, and the outlet importance excluded from polling.
INITIAL_WATERMARK = datetime(1900, 1, 1, tzinfo=timezone.utc)
UNPOLLED_IMPORTANCE = "international"


def get_account_watermarks(headlines: DataFrame) -> DataFrame:
    """Return each stored account's watermark as ``account, since``."""
    return headlines.groupBy("account").agg(F.max("date").alias("since"))


def get_eligible_accounts(outlets: DataFrame) -> DataFrame:
    return outlets.filter(~col("importance").eqNullSafe(UNPOLLED_IMPORTANCE)).select(
        "account"
    )


def seed_watermarks(outlets: DataFrame) -> DataFrame:
    """Return initial watermarks that cover the full history of every eligible outlet."""
    return get_eligible_accounts(outlets).withColumn("since", lit(INITIAL_WATERMARK))


def plan_accounts(headlines: DataFrame, outlets: DataFrame) -> DataFrame:
    """Return ``account, since, origin, polled`` for every stored or eligible account.

    An account with stored posts is always polled. One that appears only in ``outlets`` is polled
    only while the headline table is empty; after that it needs a backfill.
    """
    stored = get_account_watermarks(headlines)
    listed = seed_watermarks(outlets).withColumnRenamed("since", "seed")
    is_stored = col("since").isNotNull()
    return stored.join(listed, "account", "full").select(
        "account",
        coalesce("since", "seed").alias("since"),
        when(is_stored, "stored").otherwise("listed").alias("origin"),
        (is_stored | ~headlines.select("account").exists()).alias("polled"),
    )


def posts_since_mark(posts: DataFrame, marks: Lookup) -> DataFrame:
    """Keep posts dated at or after their account's watermark, dropping accounts without one.

    The bound is inclusive so that another post from the same second is not lost.
    """
    joined = marks.join_to(posts, ["account"])
    return joined.filter(col("date") >= col("since")).select(*posts.columns)


def flag_reachable_posts(fetched: DataFrame, marks: Lookup) -> DataFrame:
    """Add ``since`` and ``reached``, which flags posts before the first stale post of their fetch.

    A post is stale if it predates the account's watermark, so an old pinned post excludes all posts
    after it in the feed. Posts without a date are skipped. ``since`` is null for accounts without a
    watermark. Cutoffs are computed by aggregation to avoid sorting a timeline in a single task.
    """
    timeline_key = ["account", "fetch_id"]
    with_watermark = marks.join_to(fetched, ["account"], "left")
    stale = with_watermark.filter(
        col("date") < coalesce("since", lit(INITIAL_WATERMARK))
    )
    cutoffs = stale.groupBy(*timeline_key).agg(F.min("feed_pos").alias("stop_pos"))
    before_cutoff = col("stop_pos").isNull() | (col("feed_pos") < col("stop_pos"))
    joined = Lookup.of(cutoffs).join_to(with_watermark, timeline_key, "left")
    return joined.withColumn("reached", col("date").isNotNull() & before_cutoff).drop(
        "stop_pos"
    )


def take_until_stale(fetched: DataFrame, marks: Lookup) -> DataFrame:
    """Return the deduplicated rows that :func:`flag_reachable_posts` flags as ``reached``."""
    reached = flag_reachable_posts(fetched, marks).filter("reached")
    return reached.select("fetch_id", "feed_pos", "account", "id", "date").distinct()
