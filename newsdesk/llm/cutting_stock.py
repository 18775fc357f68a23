"""Cutting-stock solver using column generation (Gilmore and Gomory, 1961).

The input is a histogram: ``demand[i]`` items have size ``i + 1``, and the bin capacity is
``len(demand)``. A *pattern* is a histogram of the items in one bin. Runtime depends only on the bin
capacity, not on the number of items.
"""

from __future__ import annotations

import numpy as np

Plan = list[tuple[np.ndarray, int]]

_EPSILON = 1e-9
_PIVOTS_PER_PRICING = 32


def plan_bins(demand: np.ndarray, gap: float = 1e-6) -> Plan:
    """Return ``(pattern, bin count)`` pairs that satisfy ``demand`` exactly.

    The LP solution is rounded down. Patterns then get one extra bin each, largest fractional part
    first, while enough items remain. The few remaining items are packed greedily.
    """
    patterns, lp_counts = solve_relaxation(demand, gap)
    remaining = demand.astype(np.int64)
    counts = np.zeros(len(patterns), np.int64)
    floor_counts = np.floor(lp_counts + _EPSILON).astype(np.int64)
    for requested in (floor_counts, lp_counts - floor_counts > _EPSILON):
        for index in np.argsort(floor_counts - lp_counts, kind="stable"):
            n_bins = min(
                int(requested[index]), _max_pattern_count(patterns[index], remaining)
            )
            counts[index] += n_bins
            remaining -= n_bins * patterns[index]
    rounded_plan = [
        (pattern, int(count)) for pattern, count in zip(patterns, counts) if count
    ]
    return rounded_plan + _first_fit_decreasing(remaining)


def solve_relaxation(
    demand: np.ndarray, gap: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation to a relative optimality ``gap``, returning patterns and counts.

    Runs the revised simplex method over all possible patterns. The dual values price each item
    size, and a knapsack subproblem finds patterns with negative reduced cost.
    """
    capacity = len(demand)
    size_indices = np.flatnonzero(demand)
    sizes = size_indices + 1
    item_counts = demand[size_indices].astype(float)
    # Randomly perturb the demand to break ties that could make the simplex method cycle.
    basis = _Basis(
        item_counts + np.random.default_rng(0).uniform(1e-5, 2e-5, len(sizes))
    )

    # Warm-start with greedy patterns. Each exhausts one size and replaces its single-item pattern.
    available = np.full(len(sizes), capacity)
    for _ in sizes:
        available[basis.enter(_build_greedy_pattern(sizes, available, capacity))] = 0

    lower_bound = item_counts @ sizes / capacity
    while len(sizes):
        columns = _best_patterns(sizes, basis.prices, capacity).astype(float)
        n_bins = basis.prices @ item_counts
        lower_bound = max(lower_bound, n_bins / (columns @ basis.prices).max())
        if n_bins <= lower_bound * (1 + max(gap, 10 * _EPSILON)):
            break
        for _ in range(_PIVOTS_PER_PRICING):
            values = columns @ basis.prices
            if values.max() <= 1 + _EPSILON:
                break
            basis.enter(columns[values.argmax()])
    patterns = np.zeros((len(sizes), capacity), np.int64)
    patterns[:, size_indices] = basis.patterns
    return patterns, np.maximum(basis.inverse @ item_counts, 0)


class _Basis:
    """Simplex basis with one pattern per item size and the ``amounts`` that satisfy the demand.

    The initial basis puts each item in its own bin. The inverse is only updated incrementally,
    because NumPy's multithreaded solver can hang in a process that has forked, as PySpark's has.
    """

    def __init__(self, demand: np.ndarray) -> None:
        self.patterns = np.eye(len(demand), dtype=np.int64)
        self.inverse = np.eye(len(demand))
        self.amounts = demand
        self.prices = np.ones(len(demand))

    def enter(self, pattern: np.ndarray) -> int:
        """Pivot ``pattern`` into the basis and return the index of the pattern it replaces."""
        nonzero = np.flatnonzero(pattern)
        direction = self.inverse[:, nonzero] @ pattern[nonzero]
        candidates = np.flatnonzero(direction > 1e-7)
        pivot = candidates[(self.amounts[candidates] / direction[candidates]).argmin()]
        row = self.inverse[pivot] / direction[pivot]
        amount = self.amounts[pivot] / direction[pivot]
        affected_rows = np.flatnonzero(np.abs(direction) > _EPSILON)
        self.inverse[affected_rows] -= np.outer(direction[affected_rows], row)
        self.amounts = np.maximum(self.amounts - amount * direction, 0)
        self.patterns[pivot], self.inverse[pivot], self.amounts[pivot] = (
            pattern,
            row,
            amount,
        )
        self.prices = self.prices + (1 - self.prices @ pattern) * row
        return pivot


def _best_patterns(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the highest-value pattern containing each size, by solving one unbounded knapsack."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for free_space in range(sizes[0], capacity + 1):
        n_feasible = np.searchsorted(sizes, free_space, "right")
        values = prices[:n_feasible] + best_value[free_space - sizes[:n_feasible]]
        if values.max() > _EPSILON:
            best_value[free_space], last_item[free_space] = (
                values.max(),
                values.argmax(),
            )

    patterns = np.eye(len(sizes), dtype=np.int64)
    free_space = capacity - sizes
    while len(active := np.flatnonzero(last_item[free_space] >= 0)):
        items = last_item[free_space[active]]
        patterns[active, items] += 1
        free_space[active] -= sizes[items]
    return patterns


def _first_fit_decreasing(demand: np.ndarray) -> Plan:
    remaining, plan = demand.copy(), []
    while remaining.any():
        pattern = _build_greedy_pattern(
            np.arange(len(remaining)) + 1, remaining, len(remaining)
        )
        plan.append((pattern, _max_pattern_count(pattern, remaining)))
        remaining -= pattern * plan[-1][1]
    return plan


def _build_greedy_pattern(
    sizes: np.ndarray, available: np.ndarray, free_space: int
) -> np.ndarray:
    pattern = np.zeros(len(sizes), np.int64)
    while len(
        feasible := np.flatnonzero((sizes <= free_space) & (pattern < available))
    ):
        largest = feasible[-1]
        pattern[largest] = min(available[largest], free_space // sizes[largest])
        free_space -= pattern[largest] * sizes[largest]
    return pattern


def _max_pattern_count(pattern: np.ndarray, remaining: np.ndarray) -> int:
    return int((remaining[pattern > 0] // pattern[pattern > 0]).min())
