"""Exact cosine similarity self-join of embeddings using the epsilon grid order.

1. Identical vectors are deduplicated into one *node*. The nodes' principal axes define a grid.
2. Spark sorts the nodes by grid cell and writes them in blocks of bounded size.
3. Intervals of blocks are joined recursively, pruning pairs that are provably too far apart.
4. Block pairs that are provably within epsilon are fully linked and only need counting, so a dense
   cluster needs no comparisons. The other pairs go to tasks, which recurse down to small tiles.

Tasks read blocks from shared storage, which avoids shuffling a vector once per block pair. Each
task caches a *band* of consecutive blocks and reads each candidate block once per band. Tasks emit
links as a spanning forest with counts, never as pairs. Pruning depends on the data: with uniformly
distributed high-dimensional vectors, no block pair is pruned and all sketches are compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array_compact,
    array_max,
    array_min,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    mode,
    monotonically_increasing_id,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from newsdesk.graph.arcs import symmetrize_edges
from newsdesk.graph.components import connected_components
from newsdesk.llm.arrays import list_sizes
from newsdesk.llm.epsilon_grid import (
    DISTANCE_TOLERANCE,
    Block,
    Grid,
    join_blocks,
    normalize_rows,
)
from newsdesk.llm.per_text import list_array_to_matrix
from newsdesk.llm.task_files import (
    Batches,
    create_unique_file,
    open_file,
    read_manifest,
    write_files,
)
from newsdesk.operators.lookup import Lookup, hint_shuffle_join
from newsdesk.operators.staging import materialize, materialize_and_measure
from newsdesk.session import task_count, new_work_folder_path

_BLOCKS_SCHEMA = """
    name string, task long, row_group long, n_bytes long, low array<double>, high array<double>,
    centre array<double>, radius double, n_rows long, nodes array<long>, n_copies array<long>
"""
_BLOCK_PAIRS_PER_TASK = 1024
# Stored size of a band. It uses about 3x as much memory once loaded.
_BAND_BYTES = 32 * 1024 * 1024


@dataclass(frozen=True)
class GridSettings:
    """Similarity join settings. Only ``threshold`` affects results; the rest tune performance."""

    threshold: float = 0.9
    n_axes: int = 16
    block_vectors: int = 4096
    leaf_vectors: int = 512
    fan_out: int = 64

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.fan_out < 2:
            raise ValueError(
                "the threshold must lie in (0, 1], and intervals need two parts"
            )


def find_near_duplicate_vectors(
    embeddings: DataFrame, settings: GridSettings = GridSettings()
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding``.

    Two rows are linked if their double-precision cosine similarity is at least the threshold.
    ``component_id`` is the smallest id in the row's connected component, and the row with that id
    is kept.

    A vector has no links if it is null, empty or zero, or has a null or non-finite element. Vectors
    of different dimensions are never linked. Duplicate rows link to each other and get the same
    result. A row with a null id is linked normally but never supplies ``component_id``, which is
    null if all ids in the component are null. Other columns are ignored, and empty input returns
    no rows.
    """
    rows = embeddings.select(
        col("vec_id").cast("long"), "embedding", _vector_digest().alias("digest")
    )
    nodes, metrics = materialize_and_measure(
        rows.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            any_value("embedding").alias("vector"),
            count("*").alias("n_copies"),
            F.min("vec_id").alias("first_id"),
        )
        .withColumn("node", monotonically_increasing_id()),
        width=mode(F.size("vector")),
    )
    grid = _fit_grid(nodes, metrics["width"] or 1, settings)
    links = _links(_write_sorted_blocks(nodes, grid, settings), grid, settings)
    component_id = coalesce("component_id", "vec_id")
    return (
        Lookup.of(_assign_components(nodes.drop("vector"), links))
        .join_to(rows.drop("embedding"), ["digest"], "left")
        .select(
            "vec_id",
            zeroifnull("n_links").alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
        )
    )


def _vector_digest() -> Column:
    """Return a 128-bit hash of the embedding, or null if it cannot be normalized."""
    vector = col("embedding")
    max_abs = greatest(array_max(vector), -array_min(vector))
    has_no_nulls = F.size(array_compact(vector)) == F.size(vector)
    hashes = [F.hex(xxhash64(lit(seed), vector)) for seed in (1, 2)]
    return when(
        has_no_nulls & (max_abs > 0) & (max_abs < math.inf), concat_ws(":", *hashes)
    )


def _fit_grid(nodes: DataFrame, width: int, settings: GridSettings) -> Grid:
    """Fit the grid by PCA on vectors of dimension ``width``, collecting only their moments."""

    def sum_moments(batches: Batches) -> Batches:
        moments = np.zeros((width + 1, width + 1))
        for batch in batches:
            unit_vectors = normalize_rows(list_array_to_matrix(batch["vector"], width))
            augmented = np.column_stack([np.ones(len(unit_vectors)), unit_vectors])
            moments += augmented.T @ augmented
        flat_indices = np.flatnonzero(np.tril(moments))
        yield pa.record_batch(
            {"cell": flat_indices, "moment": moments.flat[flat_indices]}
        )

    vectors = nodes.select("vector").filter(F.size("vector") == width)
    sums = (
        vectors.mapInArrow(sum_moments, "cell long, moment double")
        .groupBy("cell")
        .sum("moment")
    )
    flat_indices, totals = sums.toArrow().columns
    moments = np.zeros((width + 1, width + 1))
    moments.flat[flat_indices.to_numpy()] = totals.to_numpy()
    moments /= max(moments[0, 0], 1)
    mean = moments[1:, 0]
    covariance = moments[1:, 1:] - np.outer(mean, mean)
    return Grid.fit(mean, covariance, settings.n_axes, settings.threshold)


def _write_sorted_blocks(
    nodes: DataFrame, grid: Grid, settings: GridSettings
) -> DataFrame:
    """Write the nodes in grid order, one Parquet row group per block, and return the manifest.

    The sort key includes the node id, so a skewed cell can be split across blocks and tasks.
    """

    def write_blocks(batches: Batches, folder: str) -> Batches:
        tables = _rebatch_by_dimension(batches, settings.block_vectors)
        if (first := next(tables, None)) is None:
            return
        name, stream = create_unique_file(folder, ".parquet")
        with stream, pq.ParquetWriter(
            stream, first.schema, use_dictionary=False
        ) as writer:
            for row_group, table in enumerate(chain([first], tables)):
                writer.write_table(table, row_group_size=table.num_rows)
                location = {
                    "name": name,
                    "task": TaskContext.get().partitionId(),
                    "row_group": row_group,
                }
                yield pa.RecordBatch.from_pylist(
                    [{**location, **_compute_block_stats(table, grid)}]
                )

    def compute_sort_keys(vectors: pa.Array) -> pa.Array:
        return grid.order_keys(vectors)

    folder = new_work_folder_path(nodes.sparkSession, "grid")
    sort_cols = ["width", "cell", "node"]
    keys = {
        "width": F.size("vector"),
        "cell": arrow_udf(compute_sort_keys, "binary")("vector"),
    }
    payload = nodes.select("node", "n_copies", "vector")
    sorted_nodes = (
        payload.withColumns(keys)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    write_files(
        sorted_nodes.select(payload.columns), folder, write_blocks, _BLOCKS_SCHEMA
    )
    return read_manifest(nodes.sparkSession, folder, _BLOCKS_SCHEMA)


def _rebatch_by_dimension(batches: Batches, size: int) -> Iterator[pa.Table]:
    """Rebatch rows presorted by dimension into same-dimension tables of at most ``size`` rows."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.Table.from_batches([*pending, batch])
        dims = list_sizes(rows["vector"])
        while len(dims) and (n_rows := np.sum(dims[:size] == dims[0])) < len(dims):
            yield rows[:n_rows]
            rows, dims = rows[n_rows:], dims[n_rows:]
        pending = [remainder for remainder in rows.to_batches() if remainder.num_rows]
    if pending:
        yield pa.Table.from_batches(pending)


def _compute_block_stats(rows: pa.Table, grid: Grid) -> dict[str, object]:
    """Compute a block's manifest statistics, including its bounding box and bounding sphere.

    The vector dimension is an extra box axis, scaled so that mixed-dimension pairs are pruned. The
    centre is copied into every block pair, so it is only stored when the radius is below epsilon.
    """
    block = Block(rows, grid)
    (centre, radius), scaled_dim = block.ball(), 3.0 * block.vectors.shape[1]
    return {
        "n_bytes": rows.nbytes,
        "low": np.append(scaled_dim, block.whole.low),
        "high": np.append(scaled_dim, block.whole.high),
        "centre": centre if radius < grid.epsilon else centre[:0],
        "radius": radius,
        "n_rows": block.n_copies.sum(),
        "nodes": block.nodes,
        "n_copies": block.n_copies,
    }


def find_candidate_box_pairs(
    boxes: DataFrame, n_positions: int, epsilon: float, fan_out: int
) -> DataFrame:
    """Return position pairs ``a <= b`` of ``place, low, high`` boxes that may be within epsilon.

    Every ``fan_out`` consecutive positions are grouped into an interval with a parent bounding box.
    Parent boxes are joined recursively first, and only children of candidate pairs are compared.
    """

    def merge_bounds(bound_name: str, combine: Callable[..., Column]) -> Column:
        bounds = col(f"parts.{bound_name}")
        merged = aggregate(
            bounds,
            bounds[0],
            lambda acc, x: zip_with(acc, x, lambda u, v: combine(u, v)),
        )
        return merged.alias(bound_name)

    def squared_gap(low_col: str, high_col: str) -> Column:
        gaps = zip_with(
            low_col, high_col, lambda low, high: greatest(low - high, lit(0.0))
        )
        return _sum_of_squares(gaps)

    intervals = boxes.groupBy(expr(f"place DIV {fan_out}").alias("place")).agg(
        collect_list(struct("place", "low", "high")).alias("parts")
    )
    if n_positions <= fan_out:
        interval_pairs = intervals.select(
            col("parts").alias("ours"), col("parts").alias("theirs")
        )
    else:
        intervals = materialize(intervals)
        parent_boxes = intervals.select(
            "place", merge_bounds("low", least), merge_bounds("high", greatest)
        )
        interval_pairs = (
            materialize(
                find_candidate_box_pairs(
                    parent_boxes, math.ceil(n_positions / fan_out), epsilon, fan_out
                )
            )
            .join(hint_shuffle_join(intervals.toDF("a", "ours")), "a")
            .repartition(task_count(boxes.sparkSession), "b")
            .join(hint_shuffle_join(intervals.toDF("b", "theirs")), "b")
        )
    distance = sqrt(squared_gap("a.low", "b.high") + squared_gap("b.low", "a.high"))
    return (
        interval_pairs.select(explode("ours").alias("a"), "theirs")
        .select("a", explode("theirs").alias("b"))
        .filter(
            (col("a.place") <= col("b.place"))
            & (distance <= epsilon + DISTANCE_TOLERANCE)
        )
        .select(col("a.place").alias("a"), col("b.place").alias("b"))
    )


def _links(blocks: DataFrame, grid: Grid, settings: GridSettings) -> DataFrame:
    """Return ``node, root, n_links``: spanning forest edges with link counts to sum per node."""
    maxima = blocks.agg(*map(F.max, ["task", "row_group", "n_bytes"])).fillna(0)
    max_task, max_row_group, block_bytes = maxima.first()
    blocks = blocks.withColumn(
        "place", col("task") * (max_row_group + 1) + col("row_group")
    )
    candidates = find_candidate_box_pairs(
        blocks, (max_task + 1) * (max_row_group + 1), grid.epsilon, settings.fan_out
    )

    address = struct(
        "place", "path", "row_group", "n_rows", col("nodes")[0].alias("node")
    )
    spheres = blocks.select(
        "place", struct("centre", "radius", address.alias("address"))
    )
    centre_distance = sqrt(
        _sum_of_squares(zip_with("ours.centre", "theirs.centre", lambda u, v: u - v))
    )
    is_close = (
        centre_distance + col("ours.radius") + col("theirs.radius")
        < grid.epsilon - DISTANCE_TOLERANCE
    )
    pairs, metrics = materialize_and_measure(
        candidates.join(hint_shuffle_join(spheres.toDF("a", "ours")), "a")
        .join(hint_shuffle_join(spheres.toDF("b", "theirs")), "b")
        .select("ours.address", "theirs.address", is_close.eqNullSafe(True))
        .toDF("a", "b", "is_close"),
        n_open=count_if(~col("is_close")),
    )
    min_tasks = math.ceil(metrics["n_open"] / _BLOCK_PAIRS_PER_TASK)
    n_tasks = max(min_tasks, blocks.sparkSession.sparkContext.defaultParallelism)
    band_blocks = (
        min(_BAND_BYTES // max(block_bytes, 1), math.isqrt(_BLOCK_PAIRS_PER_TASK)) or 1
    )
    sort_cols = [expr(f"a.place DIV {band_blocks}"), "b.place", "a.place"]
    partitioned_pairs = pairs.filter("NOT is_close").repartitionByRange(
        n_tasks, *sort_cols
    )
    links = _compare(
        partitioned_pairs.sortWithinPartitions(*sort_cols), band_blocks, grid, settings
    )
    if metrics["n_open"] < metrics["n_rows"]:
        links = links.union(
            _link_fully_connected_blocks(pairs.filter("is_close"), blocks)
        )
    return materialize(
        links.groupBy("node", "root").agg(F.sum("n_links").alias("n_links"))
    )


def _compare(
    pairs: DataFrame, band_blocks: int, grid: Grid, settings: GridSettings
) -> DataFrame:
    """Join each block pair. Expects ``pairs`` sorted by the band of ``a``, then by ``b``."""

    def read_block(path: str, row_group: int) -> Block:
        with open_file(path) as source:
            rows = pq.ParquetFile(source).read_row_group(row_group, use_threads=False)
        return Block(rows, grid)

    def compare_blocks(batches: Batches) -> Batches:
        read_left = lru_cache(band_blocks)(read_block)
        read_right = lru_cache(1)(read_block)
        for pair in chain.from_iterable(batch.to_pylist() for batch in batches):
            a, b = (
                (address["path"], address["row_group"]) for address in pair.values()
            )
            left = read_left(*a)
            right = left if a == b else read_right(*b)
            links = join_blocks(left, right, grid, settings.leaf_vectors)
            yield pa.record_batch(list(links), ["node", "root", "n_links"])

    return pairs.select("a", "b").mapInArrow(
        compare_blocks, "node long, root long, n_links long"
    )


def _link_fully_connected_blocks(pairs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return links for block pairs where every vector in one matches every vector in the other."""
    edges = symmetrize_edges(pairs).select(
        "src.place", "src.node", "dst.node", "dst.n_rows"
    )
    edges = edges.toDF("place", "node", "root", "n_rows").distinct()
    block_totals = edges.groupBy("place").agg(
        F.sum("n_rows").alias("n_reached"),
        F.max((col("node") == col("root")).cast("int")).alias("reaches_itself"),
    )
    members = blocks.join(hint_shuffle_join(block_totals), "place").withColumn(
        "member", explode(arrays_zip("nodes", "n_copies"))
    )
    n_links = col("n_reached") - col("reaches_itself") * col("member.n_copies")
    member_links = members.select("member.nodes", col("nodes")[0], n_links)
    return member_links.union(edges.select("node", "root", lit(0))).toDF(
        "node", "root", "n_links"
    )


def _assign_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``digest, n_links, component_id`` for nodes with a link or an exact duplicate."""
    forest = links.filter("node != root").select("node", "root").toDF("a", "b")
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked_nodes = materialize(
        nodes.join(hint_shuffle_join(degrees), "node", "left")
        .withColumn("n_links", zeroifnull("n_links") + col("n_copies") - 1)
        .filter("n_links > 0")
        .join(hint_shuffle_join(connected_components(forest)), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    component_ids = Lookup.of(
        linked_nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    return component_ids.join_to(linked_nodes, ["component"]).select(
        "digest", "n_links", "component_id"
    )


def _sum_of_squares(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x * x)
