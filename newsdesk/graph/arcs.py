"""Edges represented as directed arcs ``src, dst``, for aggregating over each node's neighbours."""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
)

from newsdesk.operators.lookup import BYTES_PER_FIELD, Lookup, estimate_total_bytes
from newsdesk.operators.staging import materialize, materialize_and_measure

# Matches a size estimate of 1E+100 or more in Spark's plan statistics.
_OVERSIZED_ESTIMATE_PATTERN = re.compile(r"E\+\d{3}")


@dataclass(frozen=True)
class WeightedGraph:
    """A graph prepared for iteration, with numeric node ids and arcs partitioned by source."""

    nodes: DataFrame
    """``node, name, n_neighbours, strength``. Ids follow name order, so both break ties alike."""
    arcs: DataFrame
    """``src, dst, weight``, with each edge in both directions."""
    n_nodes: int
    total_strength: float

    @classmethod
    def of(cls, edges: DataFrame) -> WeightedGraph:
        named_arcs = materialize(symmetrize_edges(edges))
        indexed_nodes = (
            named_arcs.groupBy(col("src").alias("name"))
            .agg(count("*").alias("n_neighbours"), F.sum("weight").alias("strength"))
            .orderBy("name")
            .withColumn("node", monotonically_increasing_id())
        )
        nodes, stats = materialize_and_measure(
            indexed_nodes,
            total=F.sum("strength"),
            n_bytes=estimate_total_bytes(indexed_nodes),
        )
        node_ids = Lookup(nodes.select("name", "node"), stats["n_bytes"])
        # Partitioning by source lets per-node sums complete map-side, before the shuffle.
        # Unlike repartition, rebalance still splits a high-degree node's arcs across tasks.
        arcs = materialize(
            contract_graph(named_arcs, node_ids).hint("rebalance", "src")
        )
        return cls(nodes, arcs, stats["n_rows"], stats["total"])

    def lookup(self, node_values: DataFrame) -> Lookup:
        """Wrap a numeric table with at most one row per node, bounding its size without a scan."""
        return Lookup(
            node_values, self.n_nodes * len(node_values.columns) * BYTES_PER_FIELD
        )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each ``a, b`` edge into one ``src, dst`` row per direction, in a single scan."""
    forward = struct(col("a").alias("src"), col("b").alias("dst"))
    backward = struct(col("b").alias("src"), col("a").alias("dst"))
    return edges.select(inline(array(forward, backward)), "*").drop("a", "b")


def contract_graph(arcs: DataFrame, groups: Lookup) -> DataFrame:
    """Relabel both endpoints using a two-column node-to-group mapping and drop self-loops."""
    joined = arcs
    for endpoint in ("src", "dst"):
        sizes = arcs.select(endpoint, lit(1))
        joined = groups.named(endpoint, f"{endpoint}_group").join_to(
            joined, [endpoint], sizes=sizes
        )
    return (
        joined.drop("src", "dst")
        .withColumnsRenamed({"src_group": "src", "dst_group": "dst"})
        .filter(col("src") != col("dst"))
    )


def compose_mappings(levels: list[Lookup]) -> Lookup:
    """Compose the node-to-group mappings of successive contractions into ``node, group``.

    The later, smaller mappings are joined first, so the largest is joined only once.
    """
    resolved = levels[-1].named("node", "group")
    for level in reversed(levels[:-1]):
        joined = resolved.join_to(level.rows.toDF("member", "node"), ["node"], "left")
        groups = joined.select("member", coalesce("group", "node"))
        resolved = Lookup(groups.toDF("node", "group"), level.n_bytes)
    return resolved


def checkpoint_iteration(
    state: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize an iteration's state, compute its metrics and reset an inflated size estimate.

    A checkpoint inherits its plan's estimate, and a join multiplies the estimates of its inputs.
    In a loop, the estimate's digit count therefore grows exponentially until planning takes hours.
    """
    result, stats = materialize_and_measure(state, **metrics)
    jdf, spark = result._jdf, result.sparkSession
    if _OVERSIZED_ESTIMATE_PATTERN.search(
        jdf.queryExecution().analyzed().stats().simpleString()
    ):
        result = DataFrame(
            spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
        )
    return result, stats
