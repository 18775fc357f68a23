"""L-BFGS optimizer for fitting the package's small linear models."""

from __future__ import annotations

import warnings
from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 10


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    tolerance: float = 1e-5,
    max_steps: int = 1000,
) -> np.ndarray:
    """Minimize a smooth convex function with L-BFGS, starting from ``x0``.

    ``objective`` returns the function value and gradient. Stops when no gradient component exceeds
    ``tolerance`` in magnitude, and warns if that does not happen within ``max_steps``.
    """
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_steps):
        if np.abs(gradient).max(initial=0) <= tolerance:
            return x
        step = -_apply_inverse_hessian(gradient, history)
        new_value, new_gradient = objective(x + step)
        while new_value > value + 1e-4 * np.vdot(gradient, step):
            step = step / 2
            new_value, new_gradient = objective(x + step)
        if np.vdot(step, new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        x = x + step
        value = new_value
        gradient = new_gradient
    warnings.warn(
        f"the fit did not converge in {max_steps} steps", RuntimeWarning, stacklevel=2
    )
    return x


def _apply_inverse_hessian(
    vector: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(np.vdot(step, vector) / np.vdot(step, grad_diff))
        vector = vector - alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        vector = vector * np.vdot(step, grad_diff) / np.vdot(grad_diff, grad_diff)
    for step, grad_diff in history:
        vector = (
            vector
            + (alphas.pop() - np.vdot(grad_diff, vector) / np.vdot(step, grad_diff))
            * step
        )
    return vector
