"""Utilities for fitting small convex models on a bounded sample."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 8


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def minimize(
    objective: Objective, initial_params: np.ndarray, tolerance: float = 1e-6
) -> np.ndarray:
    """Minimize a convex ``objective``, which returns its value and gradient, using L-BFGS.

    Stops once the relative improvement of a step is at most ``tolerance``.
    """
    params, (value, gradient) = initial_params, objective(initial_params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    while True:
        step = -_compute_lbfgs_step(gradient, history)
        while (trial := objective(params + step))[0] > value + 1e-4 * (gradient @ step):
            step /= 2
        if value - trial[0] <= tolerance * max(abs(value), 1):
            return params + step
        history.append((step, trial[1] - gradient))
        params, (value, gradient) = params + step, trial


def _compute_lbfgs_step(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression and return its weights and intercept, both L2-regularized."""
    design_matrix = np.column_stack([features, np.ones(len(features))])

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = design_matrix @ weights
        value = (
            np.logaddexp(0, log_odds).sum()
            - log_odds @ labels
            + l2_penalty / 2 * weights @ weights
        )
        return (
            value,
            design_matrix.T @ (sigmoid(log_odds) - labels) + l2_penalty * weights,
        )

    fitted = minimize(loss, np.zeros(design_matrix.shape[1]), tolerance=1e-9)
    return fitted[:-1], float(fitted[-1])
