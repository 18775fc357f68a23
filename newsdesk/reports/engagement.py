"""Engagement reports based on replies, retweets, likes and quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    bool_or,
    col,
    count,
    desc,
    expr,
    is_variant_null,
    rank,
    try_variant_get,
    when,
    zeroifnull,
)

from newsdesk.functions.times import calendar_day, month_start
from newsdesk.operators.lookup import Lookup
from newsdesk.operators.mentions import explode_mentions
from newsdesk.operators.outlets import join_outlets
from newsdesk.operators.quantiles import exact_quantiles
from newsdesk.operators.ranking import last_per_group, top_per_group
from newsdesk.operators.staging import materialize
from newsdesk.operators.strict_json import json_type, with_parsed_json
from newsdesk.schemas import COUNT_COLUMNS


def engagement_by_outlet(headlines: DataFrame, outlets: DataFrame) -> DataFrame:
    """Rank outlets by total engagement per UTC month and country; ties share a rank."""
    monthly = headlines.groupBy(month_start("date").alias("month"), "account").agg(
        count("*").alias("n_headlines"),
        *[zeroifnull(F.sum(column)).alias(column) for column in COUNT_COLUMNS],
        avg("likes").alias("mean_likes"),
    )
    rank_window = Window.partitionBy("month", "country").orderBy(
        sum(map(col, COUNT_COLUMNS)).desc()
    )
    return join_outlets(monthly, outlets, "outlet", "country").select(
        "month",
        "account",
        "outlet",
        "country",
        "n_headlines",
        *COUNT_COLUMNS,
        "mean_likes",
        rank().over(rank_window).alias("rank_no"),
    )


def top_headlines_by_day(
    headlines: DataFrame, outlets: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top ``k`` headlines per country and UTC day by summed engagement counts."""
    engagement = sum(zeroifnull(column).cast("bigint") for column in COUNT_COLUMNS)
    scored = join_outlets(headlines, outlets, "country").withColumns(
        {"day": calendar_day("date"), "engagement": engagement}
    )
    top = top_per_group(scored, ["day", "country"], [desc("engagement"), "id"], k)
    return top.select(
        "day", "country", "rank_no", "id", "account", "headline", "engagement"
    )


def engagement_by_media_type(headlines: DataFrame, outlets: DataFrame) -> DataFrame:
    """Return mean and exact median likes by outlet category and type of a post's first media item.

    The type is ``none`` for posts without media and ``other`` if the JSON does not specify a type.
    """
    group_keys = ["category", "media_type"]
    parsed = with_parsed_json(
        join_outlets(headlines, outlets, "category"), "media", "json"
    )
    n_items = array_size(try_variant_get("json", "$", "array<variant>"))
    has_no_media = col("media").isNull() | is_variant_null("json") | (n_items == 0)
    has_type = json_type("json", "$[0].type") == "STRING"
    type_name = try_variant_get("json", "$[0].type", "string")
    media_type = when(has_no_media, "none").when(has_type, type_name).otherwise("other")
    classified = materialize(
        parsed.select(
            "category",
            media_type.alias("media_type"),
            n_items.alias("n_items"),
            "likes",
        )
    )
    totals = classified.groupBy(*group_keys).agg(
        count("*").alias("n_headlines"),
        zeroifnull(F.sum("n_items")).alias("n_items"),
        avg("likes").alias("mean_likes"),
    )
    medians = exact_quantiles(
        classified, group_keys, "likes", {"median_likes": 0.5}
    ).drop("n_values")
    return totals.join(medians, group_keys, "left")


def entity_engagement(headlines: DataFrame, min_headlines: int = 5) -> DataFrame:
    """Return mean likes per entity, normalizing each headline's likes by its account's mean."""
    with_likes = headlines.filter(col("likes").isNotNull())
    baselines = (
        with_likes.groupBy("account")
        .agg(avg("likes").alias("usual"))
        .filter(col("usual") > 0)
    )
    with_baseline = Lookup.of(baselines).join_to(with_likes, ["account"])
    return (
        explode_mentions(
            with_baseline, "likes", expr("likes / usual").alias("relative")
        )
        .groupBy("kind", "lemma")
        .agg(
            count("*").alias("n_headlines"),
            F.sum("likes").alias("total_likes"),
            avg("relative").alias("relative_likes"),
        )
        .filter(col("n_headlines") >= min_headlines)
    )


def thread_summary(fetched_posts: DataFrame) -> DataFrame:
    """Summarize conversations of two or more posts, using each post's latest fetched version."""
    fetch_order = ["fetched_at", "fetch_id", "feed_pos"]
    post_versions = fetched_posts.dropna(subset="id").select(
        "id", "conversation_id", "date", "like_count", *fetch_order
    )
    return (
        last_per_group(post_versions, ["id"], fetch_order)
        .dropna(subset="conversation_id")
        .groupBy("conversation_id")
        .agg(
            count("*").alias("n_posts"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            zeroifnull(F.sum("like_count")).alias("total_likes"),
            bool_or(col("id") == col("conversation_id")).alias("has_root"),
        )
        .filter(col("n_posts") > 1)
    )
