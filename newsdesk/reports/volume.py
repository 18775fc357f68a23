"""Publishing volume and freshness reports by account, outlet, country and time."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    greatest,
    grouping_id,
    lit,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from newsdesk.functions.text import ascii_lower
from newsdesk.functions.times import (
    calendar_day,
    day_bounds,
    hour_of_day,
    micros_between,
    micros_to_seconds,
)
from newsdesk.operators.constraints import flag_known_keys
from newsdesk.operators.outlets import join_outlets
from newsdesk.operators.ranking import last_per_group
from newsdesk.operators.spans import compute_longest_gaps

LOCAL_ZONE = "Europe/Brussels"


def filter_by_publication_day(
    headlines: DataFrame, day: date, zone: str = "UTC"
) -> DataFrame:
    """Filter headlines to one calendar day, using a timestamp range for predicate pushdown."""
    start, end = day_bounds(day, zone)
    return headlines.filter((col("date") >= start) & (col("date") < end))


def count_by_country(headlines: DataFrame, outlets: DataFrame) -> DataFrame:
    """Count headlines per outlet country, excluding unlisted accounts."""
    enriched = join_outlets(headlines, outlets, "country")
    return enriched.groupBy("country").agg(count("*").alias("n_headlines"))


def daily_country_report(
    headlines: DataFrame, outlets: DataFrame, day: date, zone: str = "UTC"
) -> DataFrame:
    """Count the headlines published on one calendar day per outlet country."""
    return count_by_country(filter_by_publication_day(headlines, day, zone), outlets)


def daily_country_history(
    headlines: DataFrame, outlets: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Count headlines per country and local day, with a rolling seven-day total."""
    per_account = headlines.groupBy(
        "account", calendar_day("date", zone).alias("day")
    ).count()
    daily = (
        join_outlets(per_account, outlets, "country")
        .groupBy("day", "country")
        .agg(F.sum("count").alias("n_headlines"), count("*").alias("n_accounts"))
    )
    rolling_window = (
        Window.partitionBy("country").orderBy(unix_date("day")).rangeBetween(-6, 0)
    )
    return daily.withColumn("n_last_7_days", F.sum("n_headlines").over(rolling_window))


def outlet_volume_rollup(headlines: DataFrame, outlets: DataFrame) -> DataFrame:
    """Roll up totals by country, category and importance; ``depth`` counts the grouped columns."""
    levels = ["country", "category", "importance"]
    outlet_counts = outlets.join(
        headlines.groupBy("account").count(), "account", "left"
    )
    agg_exprs = [
        count("*").alias("n_outlets"),
        count("count").alias("n_active"),
        zeroifnull(F.sum("count")).alias("n_headlines"),
    ]
    subtotals = outlet_counts.groupingSets(
        [levels[:1], levels[:2], levels], *levels
    ).agg((len(levels) - bit_count(grouping_id())).alias("depth"), *agg_exprs)
    # Unlike a rollup, a global aggregate returns the grand total row even if there are no outlets.
    grand_total = outlet_counts.agg(lit(0).alias("depth"), *agg_exprs)
    rollup = subtotals.unionByName(grand_total, allowMissingColumns=True)
    return rollup.select("depth", *levels, "n_outlets", "n_active", "n_headlines")


def publishing_rhythm(
    headlines: DataFrame, outlets: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute each category's headline count and share by local weekday (1 is Monday) and hour."""
    weekday_no = (weekday(calendar_day("date", zone)) + 1).alias("weekday_no")
    hourly = (
        join_outlets(headlines, outlets, "category")
        .groupBy("category", weekday_no, hour_of_day("date", zone).alias("hour_no"))
        .agg(count("*").alias("n_headlines"))
    )
    category_total = F.sum("n_headlines").over(Window.partitionBy("category"))
    return hourly.withColumn("share", col("n_headlines") / category_total)


def newest_headline_per_account(headlines: DataFrame) -> DataFrame:
    """Return the latest headline per account, sorted by account. The highest id breaks ties."""
    projected = headlines.select("account", "id", "date", "url", "headline")
    return last_per_group(projected, ["account"], ["date", "id"]).orderBy("account")


def account_growth(headlines: DataFrame, previous_snapshot: DataFrame) -> DataFrame:
    """Return each account's row count, rows added since ``previous_snapshot`` and latest date."""
    flagged = flag_known_keys(headlines, previous_snapshot, ["id"])
    return flagged.groupBy("account").agg(
        count("*").alias("n_headlines"),
        count_if(~col("is_known")).alias("n_added"),
        F.max("date").alias("latest"),
    )


def unlisted_accounts(headlines: DataFrame, outlets: DataFrame) -> DataFrame:
    """Find stored accounts with no outlet; ``listed_as`` is a case-insensitive match, if any."""
    account_stats = headlines.groupBy("account").agg(
        count("*").alias("n_headlines"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    lowercase_account = ascii_lower(col("account")).alias("folded")
    listed_accounts = outlets.groupBy(lowercase_account).agg(
        F.min("account").alias("listed_as")
    )
    unlisted = account_stats.join(outlets, "account", "left_anti").select(
        "*", lowercase_account
    )
    return unlisted.join(listed_accounts, "folded", "left").drop("folded")


def account_freshness(
    headlines: DataFrame,
    outlets: DataFrame,
    grace_period: timedelta = timedelta(days=1),
) -> DataFrame:
    """Classify each outlet as ``never``, ``stalled`` or ``active``.

    An outlet is stalled if, as of the latest stored headline, the time since its last post exceeds
    both ``grace_period`` and its longest previous gap between posts.
    """
    latest_date = headlines.agg(F.max("date")).scalar()
    activity = outlets.join(
        compute_longest_gaps(headlines, ["account"]), "account", "left"
    ).select(
        "account",
        "last_date",
        micros_to_seconds(micros_between("last_date", latest_date)).alias(
            "silent_seconds"
        ),
        "longest_gap_seconds",
    )
    threshold_seconds = greatest(
        "longest_gap_seconds", lit(int(grace_period.total_seconds()))
    )
    status = (
        when(col("last_date").isNull(), "never")
        .when(col("silent_seconds") > threshold_seconds, "stalled")
        .otherwise("active")
    )
    return activity.withColumn("status", status)
