"""Fit a wide linear model without collecting its coefficients or gradients to the driver.

Spark ML collects the full gradient on every iteration. This module partitions the features into
blocks instead. Tasks compute partial gradients over their examples, a shuffle sums them by block,
and each block is written to shared storage. The driver receives only a few inner products per block
and iteration. The active feature slots and fitted coefficients also stay in shared storage, where
tasks read them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession

from newsdesk.models.descent import EvaluatedPoint, minimize_lbfgs
from newsdesk.session import new_work_folder_path
from newsdesk.sources.files import FileSystem, resolve_arrow_path

LossFunction = Callable[[np.ndarray, np.ndarray], tuple[float, np.ndarray]]
"""Maps scores (one column per example) and targets to the total loss and its gradient w.r.t. scores."""

_BlockPaths = tuple[str, ...]
"""A vector in shared storage, represented by one file name per block."""


def log_loss(scores: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    target_indices = targets.astype(np.intp), np.arange(len(targets))
    scores = scores - scores.max(axis=0)
    exp_scores = np.exp(scores)
    normalizers = exp_scores.sum(axis=0)
    score_gradients = exp_scores / normalizers
    score_gradients[target_indices] -= 1
    return (np.log(normalizers) - scores[target_indices]).sum(), score_gradients


def squared_loss(scores: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    errors = scores - targets
    return np.square(errors).sum() / 2, errors


class Examples(NamedTuple):
    rows: DataFrame
    """Training rows with ``slots`` (the row's distinct feature indices) and the target."""
    n_rows: int
    n_tasks: int
    used: DataFrame
    """Each active ``slot`` and the ``count`` of rows that contain it."""
    n_used: int


class StoredFit(NamedTuple):
    """The location of a fitted model's files in shared storage."""

    folder: str
    slots_file: str
    weights_file: str

    def read(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Load the active slots, their coefficients (one row per output) and the intercepts."""
        weights = _read(self.folder, self.weights_file)
        return _read(self.folder, self.slots_file), weights[:, :-1], weights[:, -1]


def fit_blockwise(
    training_data: Examples,
    loss_fn: LossFunction,
    intercepts: np.ndarray,
    l2_penalty: float,
    tolerance: float,
    max_iter: int,
) -> tuple[StoredFit, int]:
    """Fit a model to ``label``, starting from zero coefficients and ``intercepts`` (one per output).

    Returns the stored model's location and the iteration count. As in Spark ML, the optimizer works
    on standardized features, and the L2 penalty applies to the unscaled coefficients.
    """
    spark = training_data.rows.sparkSession
    sc = spark.sparkContext
    n_tasks = min(training_data.n_tasks, sc.defaultParallelism)
    model_dir = _create_work_dir(spark, "coefficients")
    scratch_dir = _create_work_dir(spark, "fit")
    fs, scratch_path = resolve_arrow_path(scratch_dir)
    with ExitStack() as cleanup:
        cleanup.callback(fs.delete_dir, scratch_path)
        write_layout = partial(
            _write_feature_layout, model_dir, scratch_dir, n_tasks, training_data.n_rows
        )
        # Feature hashing bounds this partition: one row per model column, which every task holds anyway.
        ((slots_file, scaling_files),) = (
            training_data.used.repartition(1)
            .mapInArrow(write_layout, "slots string, scaling array<string>")
            .collect()
        )
        pack = partial(_pack_examples, model_dir, slots_file)
        chunks = (
            training_data.rows.select("slots", "label")
            .mapInArrow(pack, "columns binary, sizes binary, labels binary")
            .repartition(n_tasks)
            .rdd.persist(StorageLevel.MEMORY_AND_DISK)
        )
        cleanup.callback(chunks.unpersist)
        block_ops = _BlockOps(
            scratch_dir,
            n_tasks,
            training_data.n_rows,
            tuple(scaling_files),
            loss_fn,
            l2_penalty,
        )
        objective = _Objective(chunks, block_ops)
        initial_point = objective.store(partial(block_ops.start, intercepts))
        solution, n_iter = minimize_lbfgs(
            objective.evaluate, objective.vector(initial_point), tolerance, max_iter
        )
        weights = sc.parallelize([solution.shares], 1).map(block_ops.coefficients)
        (weights_file,) = weights.map(partial(_write_array, model_dir)).collect()
        return StoredFit(model_dir, slots_file, weights_file), n_iter


def _create_work_dir(spark: SparkSession, purpose: str) -> str:
    folder = new_work_folder_path(spark, purpose)
    fs = FileSystem(spark, folder)
    fs.make_folder(folder)
    return fs.qualified(folder)


def _write_array(folder: str, values: np.ndarray) -> str:
    """Write an array under a unique name, so a failed task attempt cannot corrupt other output."""
    (fs, path), name = resolve_arrow_path(folder), uuid.uuid4().hex
    with fs.open_output_stream(f"{path}/{name}") as stream:
        pa.ipc.write_tensor(pa.Tensor.from_numpy(values), stream)
    return name


def _read(folder: str, name: str) -> np.ndarray:
    fs, path = resolve_arrow_path(folder)
    with fs.open_input_file(f"{path}/{name}") as stream:
        return pa.ipc.read_tensor(stream).to_numpy()


def _split_into_blocks(values: np.ndarray, n_blocks: int) -> list[np.ndarray]:
    return np.split(values, np.arange(1, n_blocks) * values.shape[-1] // n_blocks, -1)


def _write_feature_layout(
    kept: str, scratch: str, n_blocks: int, n_rows: int, used: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write the slots in coefficient order to ``kept``, and per-block scaling to ``scratch``."""
    # Sort by frequency so frequently accessed coefficients are adjacent, for CPU cache locality.
    slot_counts = pa.Table.from_batches(used).sort_by(
        [("count", "descending"), ("slot", "ascending")]
    )
    means, scales = _compute_scaling(slot_counts["count"].to_numpy(), n_rows)
    scaling_blocks = zip(
        _split_into_blocks(means, n_blocks), _split_into_blocks(scales, n_blocks)
    )
    scaling_files = [_write_array(scratch, np.stack(block)) for block in scaling_blocks]
    slots_file = _write_array(kept, slot_counts["slot"].to_numpy())
    yield pa.record_batch([[slots_file], [scaling_files]], ["slots", "scaling"])


def _compute_scaling(counts: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each column's mean and inverse standard deviation.

    The last column is the intercept, which is neither centered nor scaled.
    """
    means = counts / n_rows
    stddevs = np.sqrt(means * (n_rows - counts) / max(n_rows - 1, 1))
    scales = np.divide(1, stddevs, out=np.zeros(len(counts)), where=stddevs > 0)
    return np.append(means, 0), np.append(scales, 1)


def _pack_examples(
    folder: str, slots_file: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each batch of examples into one row, appending the intercept column to every example."""
    slots = _read(folder, slots_file)
    slot_to_column = np.zeros(slots.max(initial=0) + 1, np.int32)
    slot_to_column[slots] = np.arange(len(slots))
    for batch in filter(len, batches):
        sizes = batch["slots"].value_lengths().to_numpy()
        columns = np.insert(
            slot_to_column[batch["slots"].flatten().to_numpy()],
            sizes.cumsum(),
            len(slots),
        )
        packed = columns, (sizes + 1).astype(np.int32), batch["label"].to_numpy()
        yield pa.record_batch(
            [[array.tobytes()] for array in packed], ["columns", "sizes", "labels"]
        )


@dataclass(frozen=True)
class _BlockOps:
    """Executor-side operations on vectors that have one row per output and are split by column."""

    folder: str
    n_blocks: int
    n_rows: int
    scaling: _BlockPaths
    """Per-block files with a row of means and a row of inverse standard deviations."""
    loss: LossFunction
    penalty: float

    def start(self, intercepts: np.ndarray, block_id: int) -> np.ndarray:
        values = np.zeros(
            (len(intercepts), self._read(self.scaling[block_id]).shape[1])
        )
        if block_id == self.n_blocks - 1:
            values[:, -1] = intercepts
        return values

    def combine(self, terms: dict[_BlockPaths, float], block_id: int) -> np.ndarray:
        return sum(
            weight * self._read(paths[block_id]) for paths, weight in terms.items()
        )

    def coefficients(self, terms: dict[_BlockPaths, float]) -> np.ndarray:
        return self.unscaled(
            np.hstack(
                [self.combine(terms, block_id) for block_id in range(self.n_blocks)]
            )
        )

    def unscaled(self, point: np.ndarray) -> np.ndarray:
        means, scales = np.hstack([*map(self._read, self.scaling)])
        weights = point * scales
        weights[:, -1] -= np.einsum("ij,j->i", weights, means)
        return weights

    def partial_sums(
        self, point: _BlockPaths, chunks: Iterable[Row]
    ) -> Iterator[tuple[int, tuple]]:
        """Yield one partition's partial gradient, keyed by block.

        Only the first block includes the loss. Every block includes the intercept gradient.
        """
        weights = self.unscaled(np.hstack([*map(self._read, point)]))
        total_loss = 0.0
        gradient_sums = np.zeros(weights.shape)
        for chunk in chunks:
            columns = np.frombuffer(chunk.columns, np.int32).astype(np.intp)
            sizes = np.frombuffer(chunk.sizes, np.int32)
            starts = sizes.cumsum() - sizes
            scores = np.array(
                [np.add.reduceat(row.take(columns), starts) for row in weights]
            )
            loss, score_gradients = self.loss(scores, np.frombuffer(chunk.labels))
            total_loss += loss
            for row, score_gradient in zip(gradient_sums, score_gradients):
                np.add.at(row, columns, score_gradient.repeat(sizes))
        for block_id, block_sums in enumerate(
            _split_into_blocks(gradient_sums, self.n_blocks)
        ):
            yield block_id, (
                0.0 if block_id else total_loss,
                block_sums,
                gradient_sums[:, -1],
            )

    def finish(
        self,
        point: _BlockPaths,
        basis_vectors: list[_BlockPaths],
        block_totals: tuple[int, tuple],
    ) -> tuple:
        """Write one gradient block and return its contribution to the loss and inner products.

        The inner product matrix has a row for each of ``basis_vectors``, the point and the
        gradient, and a column for each of the point and the gradient.
        """
        block_id, (loss, gradient_sums, intercept_sums) = block_totals
        means, scales = self._read(self.scaling[block_id])
        point_block = self._read(point[block_id])
        weights = point_block * scales
        if block_id == self.n_blocks - 1:
            weights[:, -1] = 0
        loss += self.penalty * np.square(weights).sum() / 2
        centered_sums = gradient_sums - np.outer(intercept_sums, means)
        gradient = (centered_sums + self.penalty * weights) * (scales / self.n_rows)

        def compute_inner_products(values: np.ndarray) -> list[float]:
            return [
                np.einsum("ij,ij->", values, vector)
                for vector in (point_block, gradient)
            ]

        basis_products = [
            compute_inner_products(self._read(paths[block_id]))
            for paths in basis_vectors
        ]
        inner_products = np.array(
            [
                *basis_products,
                compute_inner_products(point_block),
                compute_inner_products(gradient),
            ]
        )
        return block_id, self.write(gradient), loss / self.n_rows, inner_products

    def write(self, values: np.ndarray) -> str:
        return _write_array(self.folder, values)

    def _read(self, name: str) -> np.ndarray:
        return _read(self.folder, name)


@dataclass(frozen=True)
class _DistributedVector:
    """A linear combination of stored vectors, whose inner products are cached in ``products``."""

    shares: dict[_BlockPaths, float]
    products: dict[tuple[str, str], float]
    """Inner products, keyed by the file names of the two vectors' first blocks."""

    def __add__(self, other: _DistributedVector) -> _DistributedVector:
        summed_terms = {
            paths: self.shares.get(paths, 0.0) + weight
            for paths, weight in other.shares.items()
        }
        return _DistributedVector(self.shares | summed_terms, self.products)

    def __sub__(self, other: _DistributedVector) -> _DistributedVector:
        return self + other * -1.0

    def __mul__(self, factor: float) -> _DistributedVector:
        return _DistributedVector(
            {paths: weight * factor for paths, weight in self.shares.items()},
            self.products,
        )

    def __matmul__(self, other: _DistributedVector) -> float:
        return sum(
            weight * other_weight * self.products[paths[0], other_paths[0]]
            for paths, weight in self.shares.items()
            for other_paths, other_weight in other.shares.items()
        )


class _Objective:
    """Runs the Spark jobs that evaluate the loss and gradient at a point."""

    def __init__(self, chunks: RDD, block_ops: _BlockOps) -> None:
        self.chunks = chunks
        self.blocks = block_ops
        self.products = {}
        self.numbers = chunks.context.parallelize(
            [*range(block_ops.n_blocks)], block_ops.n_blocks
        )

    def vector(self, paths: _BlockPaths) -> _DistributedVector:
        return _DistributedVector({paths: 1.0}, self.products)

    def store(self, make_block: Callable[[int], np.ndarray]) -> _BlockPaths:
        return tuple(self.numbers.map(make_block).map(self.blocks.write).collect())

    def evaluate(self, params: _DistributedVector) -> EvaluatedPoint:
        """Compute the loss and gradient at ``params``.

        Inner products are only computed for this point, its gradient and its basis vectors, since
        later iterations depend on no other vectors.
        """
        point = self.store(partial(self.blocks.combine, params.shares))
        basis_vectors = list(params.shares)
        block_results = (
            self.chunks.mapPartitions(partial(self.blocks.partial_sums, point))
            .reduceByKey(
                lambda *sums: tuple(map(add, *sums)), self.blocks.n_blocks, int
            )
            .map(partial(self.blocks.finish, point, basis_vectors))
        )
        _, gradient, losses, block_products = zip(*sorted(block_results.collect()))
        block_results.cleanShuffleDependencies()
        for paths, row in zip(
            [*basis_vectors, point, gradient], sum(block_products).tolist()
        ):
            for new_paths, product in zip((point, gradient), row):
                self.products[paths[0], new_paths[0]] = self.products[
                    new_paths[0], paths[0]
                ] = product
        return EvaluatedPoint(
            self.vector(point), float(sum(losses)), self.vector(gradient)
        )
