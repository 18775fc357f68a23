"""L-BFGS minimization using only vector addition, scaling and dot products (``@``).

Individual components are never accessed, so the vectors can stay distributed (vector-free L-BFGS;
Chen, Wang and Zhou, 2014). The line search and convergence criteria match Spark ML's linear models,
so both produce the same coefficients.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

_HISTORY_SIZE = 10
_LOSS_WINDOW_SIZE = 20
_MAX_LINE_SEARCH_STEPS = 10
_LEAST_GAIN, _STEEPEST_END = (
    1e-4,
    0.9,
)  # Wolfe constants: sufficient decrease (c1), curvature (c2)


class EvaluatedPoint(NamedTuple):
    point: Any
    loss: float
    gradient: Any


class _LineSearchTrial(NamedTuple):
    length: float
    loss: float
    slope: float
    position: EvaluatedPoint


def minimize_lbfgs(
    objective: Callable[[Any], EvaluatedPoint],
    initial_point: Any,
    tolerance: float,
    max_iter: int,
) -> tuple[Any, int]:
    """Minimize ``objective`` and return the final point and the number of iterations."""
    current, n_iter = objective(initial_point), 0
    history = deque(maxlen=_HISTORY_SIZE)
    losses = deque([math.inf], _LOSS_WINDOW_SIZE)
    min_improvement = tolerance * current.loss
    while (
        n_iter < max_iter
        and max(losses) - current.loss > min_improvement
        and _norm(current.gradient) > max(tolerance * current.loss, 1e-8)
    ):
        direction = _compute_search_direction(current.gradient, history)
        updated = _line_search(
            objective, current, direction, 1.0 if n_iter else 1 / _norm(direction)
        )
        if updated:
            history.append(
                (updated.point - current.point, updated.gradient - current.gradient)
            )
            losses.append(updated.loss)
            current, n_iter = updated, n_iter + 1
        elif history:
            history.clear()
        else:
            break
    return current.point, n_iter


def _norm(vector: Any) -> float:
    return math.sqrt(vector @ vector)


def _compute_search_direction(gradient: Any, history: Sequence[tuple[Any, Any]]) -> Any:
    direction, alphas = gradient * -1.0, []
    for step, grad_diff in reversed(history):
        alphas.append((step @ direction) / (step @ grad_diff))
        direction = direction - grad_diff * alphas[-1]
    if history:
        step, grad_diff = history[-1]
        direction = direction * ((step @ grad_diff) / (grad_diff @ grad_diff))
    for step, grad_diff in history:
        direction = direction + step * (
            alphas.pop() - (grad_diff @ direction) / (step @ grad_diff)
        )
    return direction


def _line_search(
    objective: Callable[[Any], EvaluatedPoint],
    current: EvaluatedPoint,
    direction: Any,
    step_length: float,
) -> EvaluatedPoint | None:
    """Return a point along ``direction`` meeting the strong Wolfe conditions, if one is found."""
    low = initial = _LineSearchTrial(
        0.0, current.loss, current.gradient @ direction, current
    )
    if initial.slope >= 0:
        return None

    def evaluate_step(step_length: float) -> _LineSearchTrial:
        candidate = objective(current.point + direction * step_length)
        return _LineSearchTrial(
            step_length, candidate.loss, candidate.gradient @ direction, candidate
        )

    def has_sufficient_decrease(trial: _LineSearchTrial) -> bool:
        armijo_bound = initial.loss + _LEAST_GAIN * trial.length * initial.slope
        return trial.loss <= armijo_bound and trial.loss < low.loss

    def satisfies_strong_wolfe(trial: _LineSearchTrial) -> bool:
        return (
            has_sufficient_decrease(trial)
            and abs(trial.slope) <= _STEEPEST_END * -initial.slope
        )

    for _ in range(_MAX_LINE_SEARCH_STEPS):
        if satisfies_strong_wolfe(trial := evaluate_step(step_length)):
            return trial.position
        if not has_sufficient_decrease(trial) or trial.slope >= 0:
            break
        low, step_length = trial, 1.5 * step_length
    else:
        return None
    low, high = (trial, low) if has_sufficient_decrease(trial) else (low, trial)
    for _ in range(_MAX_LINE_SEARCH_STEPS):
        if satisfies_strong_wolfe(
            trial := evaluate_step(_interpolate_cubic(low, high))
        ):
            return trial.position
        if not has_sufficient_decrease(trial):
            high = trial
        elif trial.slope * (high.length - low.length) >= 0:
            low, high = trial, low
        else:
            low = trial
    return None


def _interpolate_cubic(*endpoints: _LineSearchTrial) -> float:
    """Return the minimizer of the cubic through two trials, clamped away from both endpoints."""
    left, right = sorted(endpoints, key=lambda trial: trial.length)
    width = right.length - left.length
    d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
    d2 = math.sqrt(max(d1 * d1 - left.slope * right.slope, 0))
    denominator = right.slope - left.slope + 2 * d2
    backtrack_fraction = (right.slope + d2 - d1) / denominator if denominator else 0.5
    return right.length - width * min(max(backtrack_fraction, 0.1), 0.9)
