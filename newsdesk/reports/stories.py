"""Cluster headlines into stories without pairwise comparisons.

Two headlines are *linked* if they share at least two entities and are at most ``max_gap`` apart. A
*story* is a connected component of those links. Time buckets are ``max_gap`` wide, so all headlines
with the same entity pair and bucket are linked and can be connected through a single hub node.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lag,
    lit,
    size,
    when,
)

from newsdesk.functions.times import to_micros, micros_between, time_bucket
from newsdesk.graph.components import connected_components
from newsdesk.operators.lookup import Lookup, hint_shuffle_join
from newsdesk.operators.pairs import build_entity_sets, build_pair_tiles, explode_tiles
from newsdesk.operators.staging import materialize


def story_clusters(
    headlines: DataFrame, max_gap: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Return each headline's story id (the story's smallest id), story size and account count."""
    bucketed = headlines.withColumn("slot", time_bucket("date", max_gap))
    entity_sets = materialize(
        build_entity_sets(bucketed, "id", "account", "date", "slot")
    )
    has_entity_pair = size("names") > 1
    members = materialize(
        _with_components(entity_sets.filter(has_entity_pair), max_gap)
    )
    stories = members.groupBy("component").agg(
        F.min("id").alias("story_id"),
        count("*").alias("n_headlines"),
        count_distinct("account").alias("n_accounts"),
    )
    clustered = (
        Lookup.of(stories).join_to(members, ["component"]).drop("component", "account")
    )
    return clustered.union(
        entity_sets.filter(~has_entity_pair).select("id", "id", lit(1), lit(1))
    )


def _with_components(entity_sets: DataFrame, max_gap: timedelta) -> DataFrame:
    """Return ``id, account, component`` for headlines with at least two entities.

    Headlines with the same entities and bucket share a node, so duplicates do not grow the graph.
    """
    nodes = materialize(
        entity_sets.groupBy("names", "slot").agg(
            F.min("id").alias("node"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    components = connected_components(_links(nodes, max_gap))
    labels = nodes.join(hint_shuffle_join(components), "node", "left").select(
        "names", "slot", coalesce("component", "node").alias("component")
    )
    return (
        Lookup.of(labels)
        .join_to(entity_sets, ["names", "slot"])
        .select("id", "account", "component")
    )


def _links(nodes: DataFrame, max_gap: timedelta) -> DataFrame:
    """Build a sparse edge list with the same connected components as the full link graph.

    For each of its entity pairs, a node gets one edge to the smallest node with that pair in the
    same time bucket. Consecutive buckets for a pair get one additional edge if and only if the last
    timestamp in one is within ``max_gap`` of the first timestamp in the next.
    """
    group_cols = ["a", "b", "slot"]
    entity_pairs = explode_tiles(build_pair_tiles(nodes).hint("rebalance"))
    window = Window.partitionBy("a", "b").orderBy("slot")
    within_gap = micros_between(
        lag("last_date").over(window), "first_date"
    ) <= to_micros(max_gap)
    hubs = Lookup.of(
        entity_pairs.groupBy(*group_cols)
        .agg(
            F.min("node").alias("hub"),
            count("*").alias("n_nodes"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        .withColumn("previous_hub", when(within_gap, lag("hub").over(window)))
        .filter((col("n_nodes") > 1) | col("previous_hub").isNotNull())
        .select(*group_cols, "hub", "previous_hub")
    )
    intra_bucket_edges = hubs.join_to(entity_pairs, group_cols).select("hub", "node")
    edges = intra_bucket_edges.union(hubs.rows.select("hub", "previous_hub")).toDF(
        "a", "b"
    )
    return edges.filter(col("a") != col("b")).distinct()
