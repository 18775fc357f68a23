"""Network reports on entity co-occurrence and outlet similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, max_by, struct

from newsdesk.functions.entities import entity_key, split_entity_key
from newsdesk.graph.communities import louvain
from newsdesk.graph.pagerank import pagerank
from newsdesk.operators.lookup import Lookup
from newsdesk.operators.mentions import explode_mentions
from newsdesk.operators.pairs import count_co_mentions
from newsdesk.operators.similarity import cosine_similarities
from newsdesk.operators.staging import materialize


def entity_co_mentions(headlines: DataFrame, min_co_mentions: int = 2) -> DataFrame:
    """Return co-mentioned entity pairs; ``lift`` is the ratio of observed to expected count."""
    pairs = count_co_mentions(headlines).filter(col("weight") >= min_co_mentions)
    totals = (
        explode_mentions(headlines)
        .groupBy(entity_key("kind", "lemma").alias("name"))
        .count()
    )
    totals = Lookup.of(totals.filter(col("count") >= min_co_mentions))
    for side in ("a", "b"):
        pairs = totals.named(side, f"n_{side}").join_to(
            pairs, [side], sizes=totals.rows
        )
    n_headlines = headlines.agg(count("*")).scalar()
    count_product = col("n_a").cast("double") * col("n_b")
    return pairs.select(
        *split_entity_key("a", "_a"),
        *split_entity_key("b", "_b"),
        col("weight").alias("n_together"),
        "n_a",
        "n_b",
        (col("weight").cast("double") * n_headlines / count_product).alias("lift"),
    )


def entity_centrality(headlines: DataFrame) -> DataFrame:
    """Compute each entity's PageRank, using co-mention counts as edge weights."""
    ranked = pagerank(count_co_mentions(headlines))
    return ranked.select(*split_entity_key("name"), "n_neighbours", "score")


def entity_communities(headlines: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Assign each co-mentioned entity to a community using the Louvain method.

    Each ``community`` is named after its member with the highest ``strength`` (weighted degree),
    which is the sum of an entity's co-mention counts over its neighbours.
    """
    members = materialize(louvain(count_co_mentions(headlines), resolution))
    communities = members.groupBy("community").agg(
        max_by("name", struct("strength", "name")).alias("leader"),
        count("*").alias("n_members"),
    )
    with_leader = Lookup.of(communities).join_to(members, ["community"])
    return with_leader.select(
        *split_entity_key("name"),
        "strength",
        col("leader").alias("community"),
        "n_members",
    )


def outlet_agenda_similarity(headlines: DataFrame) -> DataFrame:
    """Compute cosine similarity of per-entity headline counts for accounts sharing an entity."""
    profiles = (
        explode_mentions(headlines, col("account").alias("owner"))
        .groupBy("owner", entity_key("kind", "lemma").alias("feature"))
        .agg(count("*").alias("weight"))
    )
    return cosine_similarities(profiles).withColumnsRenamed(
        {"a": "account_a", "b": "account_b"}
    )
