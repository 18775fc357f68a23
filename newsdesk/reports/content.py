"""Headline content reports: hashtags, keywords, vocabulary, syndication and reposted links."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    lit,
    ln,
    lower,
    size,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from newsdesk.functions.text import hashtags, lowercase_words, words
from newsdesk.functions.times import week_start
from newsdesk.operators.lookup import Lookup
from newsdesk.operators.outlets import join_outlets
from newsdesk.operators.ranking import top_per_group
from newsdesk.operators.staging import evaluate_once

# Critical value of the log-likelihood score at p = 0.001.
MIN_KEYNESS_SCORE = 10.83


def top_hashtags_by_week(headlines: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` hashtags by headline count for each UTC week, ignoring case."""
    tags = array_distinct(transform(hashtags(col("headline")), lambda tag: lower(tag)))
    counts = (
        headlines.filter(col("headline").contains("#"))
        .select(
            week_start("date").alias("week"), "account", explode(tags).alias("hashtag")
        )
        .groupBy("week", "hashtag")
        .agg(
            count("*").alias("n_headlines"),
            count_distinct("account").alias("n_accounts"),
        )
    )
    top = top_per_group(counts, ["week"], [desc("n_headlines"), "hashtag"], k)
    return top.select("week", "rank_no", "hashtag", "n_headlines", "n_accounts")


def keyword_share_by_week(
    headlines: DataFrame, outlets: DataFrame, terms: Sequence[str]
) -> DataFrame:
    """Return each term's share of headlines per country and week, ignoring ASCII case."""
    term_stats = [
        struct(
            lit(term).alias("term"),
            count("*").alias("n_headlines"),
            count_if(col("headline").rlike(f"(?i){re.escape(term)}")).alias(
                "n_matching"
            ),
        )
        for term in dict.fromkeys(terms)
    ]
    return (
        join_outlets(headlines, outlets, "country")
        .groupBy(week_start("date").alias("week"), "country")
        .agg(array(*term_stats).alias("tallies"))
        .select("week", "country", inline("tallies"))
        .withColumn("share", col("n_matching") / col("n_headlines"))
    )


def distinctive_words(
    headlines: DataFrame, min_headlines: int = 3, min_score: float = MIN_KEYNESS_SCORE
) -> DataFrame:
    """Return each account's overrepresented words, scored by log-likelihood (Dunning, 1993).

    A word counts once per headline, ignoring case. ``expected`` is the account's count if the word
    were distributed uniformly over all headlines. A window partition has one row per account.
    """
    account_sizes = Lookup.of(
        headlines.groupBy("account").agg(count("*").alias("size"))
    )
    word = explode(array_distinct(lowercase_words(col("headline")))).alias("word")
    counts = headlines.select("account", word).groupBy("account", "word").count()
    counts = counts.withColumn("total", F.sum("count").over(Window.partitionBy("word")))
    observed, total = col("count"), col("total")
    expected = total * (col("size") / account_sizes.rows.agg(F.sum("size")).scalar())
    others_term = when(
        observed < total,
        (total - observed) * ln((total - observed) / (total - expected)),
    )
    return (
        account_sizes.join_to(
            counts.filter(observed >= min_headlines),
            ["account"],
            sizes=account_sizes.rows,
        )
        .select(
            "account",
            "word",
            observed.alias("n_headlines"),
            (total - observed).alias("n_elsewhere"),
            expected.alias("expected"),
            (2 * (observed * ln(observed / expected) + zeroifnull(others_term))).alias(
                "score"
            ),
        )
        .filter((col("n_headlines") > col("expected")) & (col("score") >= min_score))
    )


def syndicated_headlines(headlines: DataFrame, min_words: int = 4) -> DataFrame:
    """Return headline texts posted by multiple accounts, with the earliest post of each.

    Matching ignores case and punctuation.
    """
    tokenized = evaluate_once(headlines, "words", words(col("headline")))
    return (
        tokenized.filter(size("words") >= min_words)
        .groupBy(lower(array_join("words", " ")).alias("wording"))
        .agg(
            count("*").alias("n_headlines"),
            count_distinct("account").alias("n_accounts"),
            F.min(struct("date", "id", "account")).alias("first"),
            F.max("date").alias("last_date"),
        )
        .filter(col("n_accounts") > 1)
        .select(
            "wording",
            "n_headlines",
            "n_accounts",
            *[
                col("first")[name].alias(f"first_{name}")
                for name in ("id", "account", "date")
            ],
            "last_date",
        )
    )


def reposted_links(headlines: DataFrame) -> DataFrame:
    """Return links in multiple posts, with the first post's likes and later posts' mean likes."""
    link_stats = (
        headlines.withColumn("link", explode(array_distinct("links")))
        .dropna(subset="link")
        .groupBy("link")
        .agg(
            count("*").alias("n_posts"),
            count_distinct("account").alias("n_accounts"),
            count_distinct("headline").alias("n_wordings"),
            F.min(struct("date", "id", "likes")).alias("first"),
            F.sum("likes").alias("likes"),
            count("likes").alias("n_liked"),
        )
    )
    first_likes = col("first.likes")
    later_likes = col("likes") - zeroifnull(first_likes)
    n_later = col("n_liked") - first_likes.isNotNull().cast("int")
    return link_stats.filter(col("n_posts") > 1).select(
        "link",
        "n_posts",
        "n_accounts",
        "n_wordings",
        col("first.id").alias("first_id"),
        first_likes.alias("first_likes"),
        try_divide(later_likes, n_later).alias("later_mean_likes"),
    )
