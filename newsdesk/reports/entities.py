"""Reports on named entity coverage by country and over time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    min_by,
    row_number,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from newsdesk.functions.times import (
    calendar_day,
    micros_between,
    week_start,
    micros_to_seconds,
)
from newsdesk.operators.mentions import explode_mentions
from newsdesk.operators.outlets import join_outlets
from newsdesk.operators.ranking import top_per_group
from newsdesk.operators.spans import (
    sessionize_spans,
    aggregate_spans_by_slot,
    span_merge_aggregates,
)

_ENTITY_KEY = ["kind", "lemma"]


def top_entities_by_country_week(
    headlines: DataFrame, outlets: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` entities by headline count per UTC week, outlet country and kind."""
    group_keys = ["week", "country", "kind"]
    with_country = join_outlets(headlines, outlets, "country")
    counts = (
        explode_mentions(
            with_country, week_start("date").alias("week"), "country", "account"
        )
        .groupBy(*group_keys, "lemma")
        .agg(
            count("*").alias("n_headlines"),
            count_distinct("account").alias("n_accounts"),
        )
    )
    top = top_per_group(counts, group_keys, [desc("n_headlines"), "lemma"], k)
    return top.select(*group_keys, "rank_no", "lemma", "n_headlines", "n_accounts")


def trending_entities(
    headlines: DataFrame, k: int = 10, lookback_days: int = 7, min_headlines: int = 2
) -> DataFrame:
    """Return the top ``k`` entities per UTC day by count relative to their trailing daily mean.

    Add-one smoothing of the mean keeps the score finite for previously unseen entities.
    """
    daily = (
        explode_mentions(headlines, calendar_day("date").alias("day"))
        .groupBy("day", *_ENTITY_KEY)
        .agg(count("*").alias("n_headlines"))
    )
    lookback_window = (
        Window.partitionBy(*_ENTITY_KEY)
        .orderBy(unix_date("day"))
        .rangeBetween(-lookback_days, -1)
    )
    scored = (
        daily.withColumn(
            "n_before", zeroifnull(F.sum("n_headlines").over(lookback_window))
        )
        .filter(col("n_headlines") >= min_headlines)
        .withColumn(
            "score",
            lookback_days * col("n_headlines") / (col("n_before") + lookback_days),
        )
    )
    top = top_per_group(scored, ["day"], [desc("score"), *_ENTITY_KEY], k)
    return top.select(
        "day", "rank_no", *_ENTITY_KEY, "n_headlines", "n_before", "score"
    )


def entity_coverage_spells(
    headlines: DataFrame, max_gap: timedelta = timedelta(hours=48)
) -> DataFrame:
    """Sessionize each entity's mentions at gaps over ``max_gap``; return multi-account sessions.

    ``first_account`` started the session, ``lead_seconds`` before the next account. Pre-aggregation
    limits window input to one row per account and time slot, however often an entity is mentioned.
    """
    session_keys = [*_ENTITY_KEY, "run_no"]
    mentions = explode_mentions(headlines, "id", "account", "date")
    first_mention = F.min(struct("date", "id")).alias("opening")
    spans = aggregate_spans_by_slot(
        mentions, [*_ENTITY_KEY, "account"], max_gap, first_mention
    )
    per_account = (
        sessionize_spans(spans, _ENTITY_KEY, max_gap)
        .groupBy(*session_keys, "account")
        .agg(*span_merge_aggregates(), F.min("opening").alias("opening"))
        .withColumn(
            "place",
            row_number().over(Window.partitionBy(*session_keys).orderBy("opening")),
        )
    )
    second_date = F.min(when(col("place") > 1, col("first_date")))
    sessions = per_account.groupBy(*session_keys).agg(
        *span_merge_aggregates(),
        count("*").alias("n_accounts"),
        min_by("account", "place").alias("first_account"),
        micros_to_seconds(micros_between(F.min("first_date"), second_date)).alias(
            "lead_seconds"
        ),
    )
    return sessions.filter(col("n_accounts") > 1).drop("run_no")
