"""Single-pass approximations that use mergeable sketches to avoid expensive shuffles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    xxhash64,
)

from newsdesk.functions.entities import entity_key, split_entity_key
from newsdesk.functions.times import week_start
from newsdesk.operators.mentions import explode_mentions
from newsdesk.operators.outlets import join_outlets
from newsdesk.schemas import COUNT_COLUMNS

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Pre-merge per-task frequency sketches into this many groups so no single task merges them all.
MERGE_GROUPS = 256


def approx_distinct_entities(headlines: DataFrame, outlets: DataFrame) -> DataFrame:
    """Count mentions exactly and estimate distinct entities per UTC week, country and kind."""
    with_country = join_outlets(headlines, outlets, "country")
    # Hash the lemma first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("lemma"), DISTINCT_SKETCH_BITS)
    return (
        explode_mentions(with_country, week_start("date").alias("week"), "country")
        .groupBy("week", "country", "kind")
        .agg(
            count("*").alias("n_mentions"),
            hll_sketch_estimate(sketch).alias("n_entities"),
        )
    )


def approx_engagement_quantiles(headlines: DataFrame, outlets: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles per country and engagement metric."""
    estimates = percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        join_outlets(headlines, outlets, "country")
        .unpivot("country", list(COUNT_COLUMNS), "metric", "value")
        .dropna(subset="value")
        .groupBy("country", "metric")
        .agg(
            count("*").alias("n_values"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def approx_frequent_entities(
    headlines: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Return entities that make up at least ``min_share`` of all mentions, with estimated counts.

    The frequent-items sketch is sized for an error below a quarter of ``min_share``, and results
    are filtered at three quarters of it. This returns every qualifying entity, and none whose share
    is below half of ``min_share``.
    """
    max_tracked = lit(math.ceil(8 / min_share))
    merge_group = pmod(spark_partition_id(), MERGE_GROUPS).alias("part")
    partial_sketches = (
        explode_mentions(headlines)
        .select(merge_group, entity_key("kind", "lemma").alias("name"))
        .groupBy("part")
        .agg(
            call_function("approx_top_k_accumulate", col("name"), max_tracked).alias(
                "sketch"
            ),
            count("*").alias("n_mentions"),
        )
    )
    # Combining zero sketches fails, so group by a constant to return no rows for empty input.
    merged = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("n_mentions").alias("n_mentions"),
    )
    max_candidates = lit(math.ceil(2 / min_share))
    heavy_hitters = call_function(
        "approx_top_k_estimate", col("sketch"), max_candidates
    )
    return (
        merged.select("n_mentions", inline(heavy_hitters))
        .filter(col("count") >= 0.75 * min_share * col("n_mentions"))
        .select(*split_entity_key("item"), col("count").alias("n_headlines"))
    )
