"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, min_by, when, xxhash64

from newsdesk.graph.arcs import (
    symmetrize_edges,
    compose_mappings,
    contract_graph,
    checkpoint_iteration,
)
from newsdesk.operators.lookup import Lookup
from newsdesk.operators.staging import materialize

HOPS_PER_ITERATION = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node that has an edge with its ``component``, identified by one member's id.

    In each iteration, a node points to the lowest-ranked of itself and its neighbours. The pointers
    are followed for a few hops and the graph is contracted. Ranks are rehashed each time, so the
    graph shrinks by a constant factor per iteration, even on a long chain.
    """
    arcs = materialize(symmetrize_edges(edges))
    levels: list[DataFrame] = []
    while True:
        dst_is_lower = _rank("dst", len(levels)) < _rank("src", len(levels))
        candidates = arcs.select(
            "src", when(dst_is_lower, col("dst")).otherwise(col("src")).alias("to")
        )
        leader = min_by("to", _rank("to", len(levels))).alias("leader")
        leaders = Lookup.of(candidates.groupBy("src").agg(leader))
        levels.append(Lookup.of(compose_mappings([leaders] * HOPS_PER_ITERATION).rows))
        arcs, stats = checkpoint_iteration(contract_graph(arcs, levels[-1]).distinct())
        if not stats["n_rows"]:
            return compose_mappings(levels).rows.toDF("node", "component")


def _rank(node_col: str, iteration: int) -> Column:
    """Rank by hash, or by id in the first iteration to collapse a star around its smallest node."""
    return xxhash64(node_col, lit(iteration)) if iteration else col(node_col)
