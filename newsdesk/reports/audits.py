"""Audits of data the store discards: skipped lines, later edits and conflicting legacy values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from newsdesk.functions.text import clean_headline
from newsdesk.operators.constraints import flag_known_keys
from newsdesk.operators.decode import decode_lines
from newsdesk.operators.flat_form import restore_list_columns
from newsdesk.operators.lookup import Lookup, hint_shuffle_join
from newsdesk.operators.marks import plan_accounts
from newsdesk.operators.staging import materialize
from newsdesk.schemas import HEADLINES


def reconcile_landed_lines(
    lines: DataFrame, headlines: DataFrame, outlets: DataFrame
) -> DataFrame:
    """Reconcile the line counts of an incremental load without running it.

    Each account's ``n_lines`` is broken down by the first rule that excludes a line:
    ``n_rejected``, ``n_unpolled``, ``n_before_mark`` and ``n_known`` (the id is already stored or
    landed earlier). The remainder, ``n_added``, is the number of rows the load would insert.
    """
    high_water_marks = (
        plan_accounts(headlines, outlets).filter("polled").select("account", "since")
    )
    skip_reason = (
        when(col("reason").isNotNull(), "rejected")
        .when(col("since").isNull(), "unpolled")
        .when(col("date") < col("since"), "before_mark")
    )
    classified = materialize(
        decode_lines(lines)
        .join(Lookup.of(high_water_marks).hinted(), "account", "left")
        .select("cycle_no", "line_id", "account", "id", skip_reason.alias("stop"))
    )
    skip_reasons = ("rejected", "unpolled", "before_mark")
    totals = classified.groupBy("account").agg(
        count("*").alias("n_lines"),
        *[
            count_if(col("stop") == reason).alias(f"n_{reason}")
            for reason in skip_reasons
        ],
    )
    first_seen = (
        classified.filter(col("stop").isNull())
        .groupBy("id")
        .agg(min_by("account", struct("cycle_no", "line_id")).alias("account"))
    )
    insert_counts = (
        flag_known_keys(first_seen, headlines, ["id"])
        .groupBy("account")
        .agg(count_if(~col("is_known")).alias("n_added"))
    )
    n_known = expr("n_lines - n_rejected - n_unpolled - n_before_mark - n_added")
    counts = totals.join(insert_counts, "account", "left").fillna(0)
    return counts.select(*totals.columns, n_known.alias("n_known"), "n_added")


def edited_headlines(fetched_posts: DataFrame) -> DataFrame:
    """Return posts whose headline changed between fetches. The store keeps only the first version.

    Headlines are compared after cleaning, so a changed link or mention does not count as an edit.
    """
    fetch_order = struct("fetched_at", "fetch_id", "feed_pos")
    versions = (
        fetched_posts.dropna(subset=["id", "rendered_content"])
        .groupBy("id", clean_headline(col("rendered_content")).alias("headline"))
        .agg(F.min(fetch_order).alias("first"), F.max(fetch_order).alias("last"))
    )
    posts = versions.groupBy("id").agg(
        count("*").alias("n_versions"),
        min_by("headline", "first").alias("first_headline"),
        max_by("headline", "last").alias("last_headline"),
        F.min("first.fetched_at").alias("first_fetched_at"),
        F.max("last.fetched_at").alias("last_fetched_at"),
    )
    return posts.filter(col("n_versions") > 1)


def legacy_conflicts(legacy: DataFrame, headlines: DataFrame) -> DataFrame:
    """Count mismatches per column for rows present in both the legacy and current stores.

    An import keeps the stored row on conflict. ``n_only_legacy`` counts the legacy values that are
    discarded even though the stored value is null.
    """
    value_columns = [name for name in HEADLINES.columns if name not in HEADLINES.key]
    legacy_rows = restore_list_columns(legacy).select(
        "id", struct(*value_columns).alias("old")
    )
    old = col("old")
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("n_shared"),
            count_if(~old[name].eqNullSafe(col(name))).alias("n_differing"),
            count_if(old[name].isNotNull() & col(name).isNull()).alias("n_only_legacy"),
        )
        for name in value_columns
    ]
    summary = legacy_rows.join(hint_shuffle_join(headlines), "id").agg(
        array(*column_stats).alias("tallies")
    )
    return summary.select(inline("tallies")).filter(col("n_shared") > 0)
