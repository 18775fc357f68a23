"""The epsilon grid order (Böhm, Braunmüller, Krebs and Kriegel, SIGMOD 2001) for unit vectors.

Vectors are sorted by grid cell on the leading principal axes. Each interval of that order has a
bounding box on those axes. Projection never increases distance, so two intervals whose boxes are
more than epsilon apart can be pruned along with all of their subintervals.

Even where boxes overlap, most vector pairs can be ruled out using a few more leading axes. A
vector's *sketch* holds its coordinates on those axes and its residual norm. The dot product of two
sketches is an upper bound on cosine similarity, so only vectors with a sketch match are compared
in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from newsdesk.llm.arrays import to_binary_array, list_sizes
from newsdesk.llm.per_text import list_array_to_matrix

# Much larger than any rounding error, so distance bounds never decide a borderline pair.
DISTANCE_TOLERANCE = 1e-6

# The minimum cell width ensures that a cell index fits in one byte.
_MIN_CELL_WIDTH = 1 / 63
_CELL_SUBDIVISION_LEVELS = 4
# Unrelated vectors should be this many standard deviations beyond epsilon on the sketch axes.
_SKETCH_DEVIATIONS = 4


@dataclass(frozen=True)
class Grid:
    """Grid of epsilon-wide cells on orthonormal ``axes``, with its origin at ``centre``."""

    centre: np.ndarray
    axes: np.ndarray
    threshold: float
    sketch_axes: np.ndarray | None = None

    @classmethod
    def fit(
        cls, centre: np.ndarray, covariance: np.ndarray, n_axes: int, threshold: float
    ) -> Grid:
        """Fit a grid on the principal axes, enabling sketches if they at least halve the work."""
        variances, axes = np.linalg.eigh(covariance, UPLO="L")
        variances, axes = variances[::-1], axes[:, ::-1]
        cutoffs = np.flatnonzero(
            _has_sufficient_separation(variances[: len(axes) // 2], 2 - 2 * threshold)
        )
        sketch_axes = axes[:, : cutoffs[0] + 1].copy() if len(cutoffs) else None
        return cls(centre, axes[:, :n_axes].copy(), threshold, sketch_axes)

    @property
    def epsilon(self) -> float:
        """Euclidean distance between unit vectors whose cosine similarity equals the threshold."""
        return math.sqrt(2 - 2 * self.threshold)

    def project(self, unit_vectors: np.ndarray) -> np.ndarray:
        return _project_onto_axes(unit_vectors, self.axes) - self.centre @ self.axes

    def rough_forms(self, unit_vectors: np.ndarray) -> list[np.ndarray]:
        """Return float32 approximations: the sketches, if enabled, then the unit vectors."""
        if self.sketch_axes is None:
            return [unit_vectors.astype(np.float32)]
        projected = _project_onto_axes(unit_vectors, self.sketch_axes)
        residual_norms = np.sqrt(np.maximum(1 - np.vecdot(projected, projected), 0))
        return [
            np.column_stack([projected, residual_norms]).astype(np.float32),
            unit_vectors.astype(np.float32),
        ]

    def order_keys(self, vectors: pa.Array) -> pa.Array:
        """Return binary keys that sort by grid cell, then by Z-order within each cell."""
        dims = list_sizes(vectors)
        coords = np.zeros((len(vectors), self.axes.shape[1]))
        for dim in np.unique(dims):
            mask = dims == dim
            coords[mask] = self.project(
                normalize_rows(list_array_to_matrix(vectors.filter(mask), dim))
            )
        subcell_width = max(self.epsilon, _MIN_CELL_WIDTH) / 2**_CELL_SUBDIVISION_LEVELS
        subcells = np.floor(coords / subcell_width).astype(np.int64)
        cells = ((subcells >> _CELL_SUBDIVISION_LEVELS) + 128).astype(np.uint8)
        bit_planes = [
            np.packbits(subcells >> bit & 1, axis=1)
            for bit in range(_CELL_SUBDIVISION_LEVELS)
        ]
        keys = np.hstack([cells, *reversed(bit_planes)])
        return to_binary_array(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1])


class Block:
    """Consecutive ``node, n_copies, vector`` rows in grid order, all of the same dimension."""

    def __init__(self, rows: pa.Table, grid: Grid) -> None:
        self.nodes = rows["node"].to_numpy()
        self.n_copies = rows["n_copies"].to_numpy()
        self.vectors = list_array_to_matrix(rows["vector"], len(rows["vector"][0]))
        unit_vectors = normalize_rows(self.vectors)
        self.rough_forms = grid.rough_forms(unit_vectors)
        self.whole = Interval(grid.project(unit_vectors), 0)

    def ball(self) -> tuple[np.ndarray, float]:
        """Return the centre and radius of a bounding sphere around the unit vectors."""
        unit_vectors = normalize_rows(self.vectors)
        centre = unit_vectors.mean(axis=0)
        return centre, np.linalg.norm(unit_vectors - centre, axis=1).max()


class Interval:
    """Row range ``[start, stop)`` of a block, with the bounding box of its projected vectors."""

    def __init__(self, places: np.ndarray, start: int) -> None:
        self._places = places
        self.start = start
        self.stop = start + len(places)
        self.low = places.min(axis=0)
        self.high = places.max(axis=0)

    def __len__(self) -> int:
        return self.stop - self.start

    @cached_property
    def halves(self) -> tuple[Interval, Interval]:
        first, second = np.array_split(self._places, 2)
        return Interval(first, self.start), Interval(second, self.start + len(first))


def find_candidate_intervals(
    left: Interval, right: Interval, epsilon: float, leaf_size: int
) -> Iterator[tuple[Interval, Interval]]:
    """Bisect two intervals down to ``leaf_size``, pruning pairs more than ``epsilon`` apart."""
    gaps = np.maximum(np.maximum(left.low - right.high, right.low - left.high), 0)
    if gaps @ gaps > (epsilon + DISTANCE_TOLERANCE) ** 2:
        return
    if max(len(left), len(right)) <= leaf_size:
        yield left, right
        return
    if left is right:
        first, second = left.halves
        child_pairs = [(first, first), (first, second), (second, second)]
    elif len(left) > len(right):
        child_pairs = [(half, right) for half in left.halves]
    else:
        child_pairs = [(left, half) for half in right.halves]
    for pair in child_pairs:
        yield from find_candidate_intervals(*pair, epsilon, leaf_size)


def join_blocks(left: Block, right: Block, grid: Grid, leaf_size: int) -> np.ndarray:
    """Find the links between two blocks, or within one, as a spanning forest with counts.

    Returns the linked nodes, each node's root, and the number of rows each node is linked to.
    """
    offset = 0 if left is right else len(left.nodes)
    nodes = np.append(left.nodes[:offset], right.nodes)
    n_links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for left_leaf, right_leaf in find_candidate_intervals(
        left.whole, right.whole, grid.epsilon, leaf_size
    ):
        left_idx, linked = _links(left, left_leaf, right, right_leaf, grid.threshold)
        if len(left_idx):
            right_idx = np.arange(right_leaf.start, right_leaf.stop)
            n_links[left_idx] += linked @ right.n_copies[right_idx]
            n_links[offset + right_idx] += left.n_copies[left_idx] @ linked
            rows, columns = np.nonzero(
                linked & (roots[left_idx, None] != roots[offset + right_idx])
            )
            _union_sets(roots, left_idx[rows], offset + right_idx[columns])
    return np.stack([nodes, nodes[roots], n_links])[:, n_links > 0]


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_vectors(vectors)
    return scaled / np.sqrt(np.vecdot(scaled, scaled))[:, None]


def _links(
    left: Block,
    left_leaf: Interval,
    right: Block,
    right_leaf: Interval,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate row indices from ``left_leaf`` and their link mask against ``right_leaf``.

    Similarities are computed in single precision first. Pairs within rounding error of the
    threshold are recomputed in double precision from the original vectors.
    """
    left_idx = np.arange(left_leaf.start, left_leaf.stop)
    for left_approx, right_approx in zip(left.rough_forms, right.rough_forms):
        cosines = (
            left_approx[left_idx] @ right_approx[right_leaf.start : right_leaf.stop].T
        )
        if left_leaf is right_leaf:
            cosines[left_idx[:, None] >= np.arange(left_leaf.start, left_leaf.stop)] = (
                -np.inf
            )
        tolerance = (left_approx.shape[1] + 8) * float(np.finfo(np.float32).eps)
        is_candidate = cosines.max(axis=1) >= threshold - tolerance
        cosines = cosines[is_candidate]
        left_idx = left_idx[is_candidate]
    linked = cosines >= threshold - tolerance
    borderline = linked & (cosines < threshold + tolerance)
    for row in np.flatnonzero(borderline.any(axis=1)):
        query = _rescale_vectors(left.vectors[left_idx[row], None])
        right_approx = _rescale_vectors(
            right.vectors[right_leaf.start : right_leaf.stop][borderline[row]]
        )
        norm_products = np.sqrt(
            np.vecdot(query, query) * np.vecdot(right_approx, right_approx)
        )
        linked[row, borderline[row]] = (
            np.vecdot(query, right_approx) / norm_products >= threshold
        )
    return left_idx, linked


def _has_sufficient_separation(
    variances: np.ndarray, squared_epsilon: float
) -> np.ndarray:
    """Check, for each number of leading axes, if nearly all unrelated pairs are beyond epsilon.

    The squared distance is approximately chi-squared, so its cube root is approximately normal
    (Wilson and Hilferty, 1931). A poor estimate affects performance but not correctness.
    """
    variances = np.maximum(variances, DISTANCE_TOLERANCE**2)
    mean = 2 * np.cumsum(variances)
    cbrt_var = 8 * np.cumsum(variances**2) / (3 * mean) ** 2
    return np.cbrt(
        squared_epsilon / mean
    ) <= 1 - cbrt_var - _SKETCH_DEVIATIONS * np.sqrt(cbrt_var)


def _project_onto_axes(unit_vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Project vectors onto ``axes``, treating whichever has fewer dimensions as zero-padded."""
    shared_dims = min(unit_vectors.shape[1], len(axes))
    return unit_vectors[:, :shared_dims] @ axes[:shared_dims]


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Rescale rows in float64 so squaring cannot overflow. Power-of-two scaling is exact."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1))
    return np.ldexp(vectors.astype(np.float64), -exponents[:, None])


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place. ``roots`` maps each element to its set's smallest member."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents
