"""Numerical optimisation helpers shared by the small models."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimize(
    objective: Objective, initial_point: np.ndarray, steps: int, history_size: int = 10
) -> np.ndarray:
    """Minimise a smooth convex objective, which returns its value and gradient, in at most ``steps`` L-BFGS steps."""
    point, (value, gradient) = initial_point, objective(initial_point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=history_size)
    for _ in range(steps):
        step = -_apply_inverse_hessian(gradient, history)
        if -np.vdot(gradient, step) <= 1e-9 * (1 + abs(value)):
            break
        while not (trial := objective(point + step))[0] <= value + 1e-4 * np.vdot(
            gradient, step
        ):
            step = step / 2
        if np.vdot(step, trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        point, (value, gradient) = point + step, trial
    return point


def log_softmax(scores: np.ndarray) -> np.ndarray:
    """Compute the log-softmax of ``scores`` along the last axis."""
    shifted = scores - scores.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def sum_rows_by(indexes: np.ndarray, rows: np.ndarray, num_groups: int) -> np.ndarray:
    """Sum ``rows`` grouped by ``indexes`` into a matrix with ``num_groups`` rows."""
    return np.column_stack(
        [np.bincount(indexes, column, num_groups) for column in rows.T]
    )


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(np.vdot(step, direction) / np.vdot(step, grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * np.vdot(step, grad_diff) / np.vdot(grad_diff, grad_diff)
    for step, grad_diff in history:
        direction = direction + step * (
            alphas.pop() - np.vdot(grad_diff, direction) / np.vdot(step, grad_diff)
        )
    return direction
