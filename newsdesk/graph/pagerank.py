"""Weighted PageRank with a proven bound on every node's relative error."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from newsdesk.graph.arcs import WeightedGraph, checkpoint_iteration


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.005
) -> DataFrame:
    """Return ``name, n_neighbours, score`` per node, with relative error at most ``tolerance``.

    The non-negative operator that maps the restart probability to the solution also maps the
    residual to the error. So once no node's residual exceeds ``tolerance`` times that probability,
    no score is off by more than ``tolerance`` times its exact value.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("damping must lie in [0, 1) and tolerance must be positive")
    graph = WeightedGraph.of(edges)
    if not graph.n_nodes:
        return graph.nodes.select("name", "n_neighbours", lit(0.0).alias("score"))

    restart_prob = (1 - damping) / graph.n_nodes
    initial = restart_prob + damping * col("strength") / graph.total_strength
    state = graph.nodes.select(
        "node", "strength", initial.alias("score"), initial.alias("previous")
    )
    state_aggs = [
        F.max(column).alias(column) for column in ("strength", "score", "previous")
    ]
    degrees = graph.nodes.select("node", "n_neighbours")
    for step_size in _chebyshev_weights(damping):
        rates = state.select(
            col("node").alias("dst"), expr("score / strength").alias("rate")
        )
        joined = graph.lookup(rates).join_to(graph.arcs, ["dst"], sizes=degrees)
        contribs = joined.select(
            col("src").alias("node"), expr("rate * weight").alias("flow")
        )
        updated = (
            contribs.unionByName(state, allowMissingColumns=True)
            .groupBy("node")
            .agg(*state_aggs, (restart_prob + damping * F.sum("flow")).alias("step"))
        )
        accelerated_score = col("previous") + step_size * (
            col("step") - col("previous")
        )
        state, stats = checkpoint_iteration(
            updated.withColumns({"score": accelerated_score, "previous": col("score")}),
            residual=F.max(F.abs(col("step") - col("previous"))),
        )
        if stats["residual"] <= tolerance * restart_prob:
            break
    scores = state.select("node", col("step").alias("score"))
    scored_nodes = graph.lookup(scores).join_to(graph.nodes, ["node"])
    return scored_nodes.select("name", "n_neighbours", "score")


def _chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield step sizes for the Chebyshev semi-iterative method (Golub and Varga, 1961).

    The method applies because a random walk on an undirected graph has real eigenvalues. It needs
    fewer than a third as many iterations as plain power iteration.
    """
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight
