"""Polling quality reports: new, duplicate and missed posts, fetch lag and text cleaning impact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    when,
    zeroifnull,
)

from newsdesk.functions.text import (
    MARKER_WORDS,
    SITE_NOISE_STEPS,
    strip_editorial_markers,
    strip_site_noise,
)
from newsdesk.functions.times import MICROS_PER_SECOND, micros_between
from newsdesk.operators.constraints import (
    find_null_violations,
    find_duplicate_keys,
    flag_known_keys,
)
from newsdesk.operators.decode import decode_lines
from newsdesk.operators.lookup import Lookup, hint_shuffle_join
from newsdesk.operators.marks import (
    get_account_watermarks,
    posts_since_mark,
    flag_reachable_posts,
)
from newsdesk.operators.quantiles import exact_quantiles
from newsdesk.operators.ranking import first_per_group
from newsdesk.operators.staging import evaluate_once, materialize
from newsdesk.schemas import REQUIRED_POST_COLUMNS


def check_required_fields(fetched: DataFrame) -> DataFrame:
    """Return fetched posts with null required columns, listing those columns in ``missing``."""
    violations = find_null_violations(fetched, REQUIRED_POST_COLUMNS)
    return violations.select(
        "fetch_id", "feed_pos", "account", "id", "missing"
    ).distinct()


def duplicate_post_ids(fetched: DataFrame) -> DataFrame:
    """Return ids duplicated within a cycle, with distinct fetch, account and text counts."""
    return find_duplicate_keys(
        fetched,
        ["cycle_no", "id"],
        count_distinct("fetch_id").alias("n_fetches"),
        count_distinct("account").alias("n_accounts"),
        count_distinct("rendered_content").alias("n_texts"),
    )


def split_known_ids(fetched: DataFrame, headlines: DataFrame) -> DataFrame:
    """Classify fetched posts as ``no_id``, ``known`` or ``new``, adding any stored account."""
    stored = headlines.select("id", col("account").alias("stored_account"))
    # Look up distinct ids first to keep the stored table out of the join that hot ids can skew.
    known = Lookup.of(
        fetched.select("id").distinct().join(hint_shuffle_join(stored), "id")
    )
    status = (
        when(col("id").isNull(), "no_id")
        .when(col("stored_account").isNotNull(), "known")
        .otherwise("new")
    )
    posts = fetched.select("fetch_id", "feed_pos", "id").distinct()
    return known.join_to(posts, ["id"], "left").select(
        "fetch_id", "feed_pos", "id", status.alias("status"), "stored_account"
    )


def new_posts_per_account(fetched: DataFrame, headlines: DataFrame) -> DataFrame:
    """Preview a load by counting fetched rows and new ids since each stored account's watermark.

    ``n_new_total`` counts each id once, even if it was fetched under multiple accounts.
    """
    watermarks = Lookup.of(get_account_watermarks(headlines))
    fetch_counts = (
        posts_since_mark(fetched, watermarks).groupBy("account", "id").count()
    )
    is_new = col("id").isNotNull() & ~col("is_known")
    posts = materialize(
        flag_known_keys(fetch_counts, headlines, ["id"]).withColumn("is_new", is_new)
    )
    counts = posts.groupBy("account").agg(
        F.sum("count").alias("n_fetched"), count_if("is_new").alias("n_new")
    )
    total = posts.filter("is_new").agg(count_distinct("id")).scalar()
    return (
        watermarks.rows.join(counts, "account", "left")
        .fillna(0)
        .withColumn("n_new_total", total)
    )


def posts_missed_by_polling(fetched: DataFrame, headlines: DataFrame) -> DataFrame:
    """Return unstored posts of stored accounts missed by stopping at the first stale post."""
    flagged = flag_reachable_posts(
        fetched, Lookup.of(get_account_watermarks(headlines))
    )
    posts = (
        flagged.dropna(subset=["id", "date", "since"])
        .groupBy("account", "id", "since")
        .agg(
            F.max("date").alias("date"),
            count_distinct("fetch_id").alias("n_fetches"),
            bool_or("reached").alias("reached"),
        )
    )
    missed = flag_known_keys(posts, headlines, ["id"]).filter(
        "NOT reached AND NOT is_known"
    )
    is_before_watermark = col("date") < col("since")
    reason = when(is_before_watermark, "older_than_mark").otherwise("behind_stale_post")
    return missed.select("account", "id", "date", "n_fetches", reason.alias("reason"))


def fetch_lag_by_account(fetched: DataFrame) -> DataFrame:
    """Compute exact median, p95 and max seconds from publication to first fetch per account."""
    lags = (
        fetched.dropna(subset=["id", "date"])
        .groupBy("account", "id")
        .agg(
            (F.min(micros_between("date", "fetched_at")) / MICROS_PER_SECOND).alias(
                "lag"
            )
        )
    )
    probabilities = {"median_lag": 0.5, "p95_lag": 0.95, "max_lag": 1.0}
    quantiles = exact_quantiles(lags, ["account"], "lag", probabilities)
    return quantiles.withColumnRenamed("n_values", "n_posts")


def landing_quality_by_cycle(lines: DataFrame) -> DataFrame:
    """Count rejected, first-seen and duplicate lines per cycle and account."""
    group_cols = ["cycle_no", "account"]
    decoded = materialize(
        decode_lines(lines).select(*group_cols, "line_id", "reason", "id")
    )
    totals = decoded.groupBy(*group_cols).agg(
        count("*").alias("n_lines"), count("reason").alias("n_rejected")
    )
    accepted = decoded.filter(col("reason").isNull())
    first_seen = first_per_group(accepted, ["id"], ["cycle_no", "line_id"])
    first_seen_counts = first_seen.groupBy(*group_cols).agg(count("*").alias("n_first"))
    counts = totals.join(first_seen_counts, group_cols, "left").fillna(0)
    return counts.withColumn("n_repeats", expr("n_lines - n_rejected - n_first"))


def cleaning_step_effects(fetched: DataFrame) -> DataFrame:
    """Count the posts changed and characters removed by each cleaning step, applied in order."""
    steps = [*SITE_NOISE_STEPS, strip_editorial_markers]
    texts = fetched.select(col("rendered_content").alias("text_0"))
    effects = []
    for step_no, step in enumerate(steps, start=1):
        before = col(f"text_{step_no - 1}")
        after = col(f"text_{step_no}")
        texts = texts.withColumn(f"text_{step_no}", step(before))
        effect = struct(
            lit(step_no).alias("step_no"),
            lit(step.__name__).alias("step"),
            count_if(before != after).alias("n_changed"),
            zeroifnull(F.sum(length(before) - length(after))).alias("n_chars_removed"),
        )
        effects.append(effect)
    return texts.agg(array(*effects).alias("effects")).select(inline("effects"))


def marker_damage_audit(fetched: DataFrame) -> DataFrame:
    """Find words that are partially removed when editorial markers are stripped."""
    marker_pattern = f"(?i){MARKER_WORDS}"
    posts = fetched.dropna(subset=["id", "rendered_content"])
    texts = evaluate_once(posts, "text", strip_site_noise(col("rendered_content")))
    words = regexp_extract_all("text", lit(r"\p{L}+"), 0)
    return (
        texts.filter(col("text").rlike(marker_pattern))
        .withColumn("word", explode(words))
        .withColumn("remainder", regexp_replace("word", marker_pattern, ""))
        .filter(~col("remainder").isin("", col("word")))
        .groupBy("word", "remainder")
        .agg(
            count_distinct("id").alias("n_posts"),
            count_distinct("account").alias("n_accounts"),
        )
    )
