"""Mentions and reposts between accounts, based on the handles that text cleaning removes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_if,
    explode,
    lit,
    stack,
    when,
)

from newsdesk.functions.text import (
    extract_mentioned_handles,
    extract_reposted_handle,
    strip_urls,
)
from newsdesk.operators.outlets import join_outlets
from newsdesk.operators.ranking import first_per_group


def outlet_citations(fetched_posts: DataFrame, outlets: DataFrame) -> DataFrame:
    """Count citing posts, reposts and reverse citations per account and cited handle.

    Each post counts once per handle, using its first fetched version; self-citations are excluded.
    Countries are null for unlisted accounts. Handles are extracted first to avoid shuffling text.
    """
    fetch_order = ["fetched_at", "fetch_id", "feed_pos"]
    text = col("text")
    content = col("rendered_content")
    post_versions = (
        fetched_posts.dropna(subset=["id", "rendered_content"])
        .withColumn("text", when(content.contains("@"), strip_urls(content)))
        .withColumns(
            {
                "cited": extract_mentioned_handles(text),
                "reposted": extract_reposted_handle(text),
            }
        )
        .select("id", *fetch_order, "account", "cited", "reposted")
    )
    # Emit each citation in both directions so that a single aggregation replaces a self-join.
    both_directions = stack(
        lit(2), "account", "handle", lit(False), "handle", "account", lit(True)
    ).alias("account", "cited_account", "is_back")
    pairs = (
        first_per_group(post_versions, ["id"], fetch_order)
        .select("account", "reposted", explode(array_distinct("cited")).alias("handle"))
        .filter("handle != account")
        .select(both_directions, (col("handle") == col("reposted")).alias("is_repost"))
        .groupBy("account", "cited_account")
        .agg(
            count_if(~col("is_back")).alias("n_posts"),
            count_if(~col("is_back") & col("is_repost")).alias("n_reposts"),
            count_if("is_back").alias("n_posts_back"),
        )
        .filter("n_posts > 0")
    )
    cited_outlets = outlets.select("account", "country").toDF(
        "cited_account", "cited_country"
    )
    return (
        join_outlets(pairs, outlets, "country", how="left")
        .join(cited_outlets, "cited_account", "left")
        .select(
            "account", "cited_account", "country", "cited_country", *pairs.columns[2:]
        )
    )
