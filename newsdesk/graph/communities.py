"""Louvain community detection (Blondel et al., 2008), with all nodes moving in parallel."""

from __future__ import annotations

import logging
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, struct, when

from newsdesk.graph.arcs import (
    WeightedGraph,
    compose_mappings,
    contract_graph,
    checkpoint_iteration,
)

log = logging.getLogger(__name__)


def louvain(
    edges: DataFrame, resolution: float = 1.0, min_gain: float = 0.01
) -> DataFrame:
    """Return each node's ``name``, ``strength`` and ``community``, greedily optimizing modularity.

    Nodes move to their best neighbouring community, then each community is contracted into one
    node. This repeats until a level improves modularity by less than ``min_gain``. A higher
    ``resolution`` gives smaller communities. With integer weights the grouping is deterministic.
    """
    if min_gain <= 0:
        raise ValueError("min_gain must be positive")
    graph = WeightedGraph.of(edges)
    if not graph.n_nodes:
        return graph.nodes.select("name", "strength", col("node").alias("community"))

    search = _LocalSearch(graph, resolution, min_gain)
    arcs = graph.arcs
    nodes = graph.nodes.select("node", "strength")
    levels = []
    while True:
        assignments, gain = search.run(arcs, nodes)
        levels.append(graph.lookup(assignments.select("node", "community")))
        log.info("level %d adds %.4f to the modularity", len(levels), gain)
        if gain < min_gain:
            assigned_nodes = compose_mappings(levels).join_to(graph.nodes, ["node"])
            return assigned_nodes.select(
                "name", "strength", col("group").alias("community")
            )
        grouped_arcs = contract_graph(arcs, levels[-1]).groupBy("src", "dst")
        arcs, _ = checkpoint_iteration(
            grouped_arcs.agg(F.sum("weight").alias("weight"))
        )
        grouped_nodes = assignments.groupBy(col("community").alias("node"))
        nodes, _ = checkpoint_iteration(
            grouped_nodes.agg(F.sum("strength").alias("strength"))
        )


class _LocalSearch:
    """Local moving phase of one Louvain level. No level has more nodes than the original graph."""

    def __init__(
        self, graph: WeightedGraph, resolution: float, min_gain: float
    ) -> None:
        self.graph = graph
        self.total = graph.total_strength
        self.resolution = resolution
        self.min_gain = min_gain

    def run(self, arcs: DataFrame, nodes: DataFrame) -> tuple[DataFrame, float]:
        """Return the best assignment found and its modularity gain over singleton communities.

        Sweeps alternate between moves to higher- and lower-volume communities, so two nodes cannot
        swap. Simultaneous moves can still reduce modularity, so the last result may not be best.
        """
        assignments = nodes.withColumn("community", col("node"))
        history: list[tuple[float, DataFrame]] = []
        for to_higher_volume in cycle([True, False]):
            updated, stats = checkpoint_iteration(
                self._sweep(arcs, assignments, to_higher_volume),
                fit=F.sum("fit") / self.total,
            )
            history.append((round(stats["fit"], 9), assignments))
            log.debug("sweep %d starts from a fit of %.4f", len(history), stats["fit"])
            assignments = updated.drop("fit")
            if len(history) > 2 and history[-1][0] - history[-3][0] < self.min_gain:
                break
        best_score, best_assignments = max(history, key=lambda entry: entry[0])
        return best_assignments, best_score - history[0][0]

    def _sweep(
        self, arcs: DataFrame, assignments: DataFrame, to_higher_volume: bool
    ) -> DataFrame:
        """Reassign every node once. ``fit`` is its modularity contribution before the move."""
        volumes = assignments.groupBy("community").agg(
            F.sum("strength").alias("volume")
        )
        strengths = assignments.select("node", "strength")

        def join_lookup(
            df: DataFrame, lookup_df: DataFrame, sizes: DataFrame
        ) -> DataFrame:
            """Join on the lookup's first column, salting skewed node and community keys."""
            return self.graph.lookup(lookup_df).join_to(
                df, lookup_df.columns[:1], sizes=sizes
            )

        neighbours = assignments.select(col("node").alias("dst"), "community")
        links = join_lookup(arcs, neighbours, strengths).select(
            "src", "community", "weight"
        )
        self_links = assignments.select("node", "community", lit(0).alias("weight"))
        link_weight = F.sum("weight").alias("link")
        candidates = (
            self_links.union(links).groupBy("node", "community").agg(link_weight)
        )
        current = assignments.select("node", "strength", col("community").alias("home"))
        candidates = join_lookup(
            join_lookup(candidates, current, strengths), volumes, volumes
        )
        candidates = join_lookup(
            candidates, volumes.toDF("home", "home_volume"), volumes
        )
        is_current = col("community") == col("home")
        has_higher_volume = expr("(volume, community) > (home_volume, home)")
        other_volume = col("volume") - when(is_current, col("strength")).otherwise(0)
        score = (
            col("link") - self.resolution / self.total * col("strength") * other_volume
        )
        return (
            candidates.filter(is_current | (has_higher_volume == to_higher_volume))
            .groupBy("node", "strength")
            .agg(
                max_by("community", struct(score, is_current, "community")).alias(
                    "community"
                ),
                F.max(when(is_current, score)).alias("fit"),
            )
        )
