"""Utilities for fitting this package's small linear models on bounded-size inputs."""

from collections import deque
from collections.abc import Callable

import numpy as np

_LBFGS_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def logistic_loss(
    margins: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the element-wise cross-entropy loss and its derivative w.r.t. `margins`."""
    return np.logaddexp(0, margins) - targets * margins, sigmoid(margins) - targets


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_params: int,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimize a smooth convex `objective`, which returns (loss, gradient), using L-BFGS.

    Starts at zero and stops when the relative decrease in loss falls below `tolerance`.
    """
    params = np.zeros(num_params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    while gradient.any():
        step = _descent_direction(gradient, history)
        while (trial := objective(params + step))[0] > loss + _SUFFICIENT_DECREASE * (
            gradient @ step
        ):
            step = step / 2
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
        if not improvement > tolerance * max(loss, 1):
            break
    return params


def _descent_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the quasi-Newton direction by two-loop recursion over past steps and gradient deltas."""
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction = direction + step * (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        )
    return direction
