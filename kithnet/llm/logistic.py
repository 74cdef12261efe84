"""Logistic regression on a bounded sample, with hard or soft labels."""

from __future__ import annotations

import numpy as np

from kithnet.llm import arrays


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def logit(probs: np.ndarray | float) -> np.ndarray:
    return np.log(probs / (1 - probs))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float, tolerance: float = 1e-8
) -> np.ndarray:
    """Fit weights that minimise log loss plus an L2 ``penalty``, using damped Newton steps."""

    def loss(weights: np.ndarray) -> float:
        margins = features @ weights
        log_loss = np.sum(np.logaddexp(0, margins) - targets * margins)
        return log_loss + penalty * weights @ weights / 2

    weights = np.zeros(features.shape[1])
    while True:
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - targets) + penalty * weights
        hessian = (features.T * (probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + penalty * np.eye(len(weights)), gradient)
        previous_loss = loss(weights)
        while loss(weights - step) > previous_loss:
            step /= 2
        weights = weights - step
        if previous_loss - loss(weights) <= tolerance * previous_loss:
            return weights


def fit_sparse_logistic(
    feature_indices: np.ndarray,
    bounds: np.ndarray,
    offsets: np.ndarray,
    targets: np.ndarray,
    penalty: float,
    tolerance: float = 0.01,
) -> np.ndarray:
    """Like :func:`fit_logistic`, for sparse rows of ``feature_indices`` with logit ``offsets``.

    Uses Nesterov accelerated gradient descent with adaptive restart, preconditioned by a bound on
    each feature's curvature. Stops when no gradient component exceeds ``tolerance`` in magnitude.
    """
    row_indices = arrays.parent_indices(bounds)
    curvature = np.bincount(feature_indices, np.diff(bounds)[row_indices] / 4) + penalty
    weights = np.zeros(len(curvature))
    velocity = 0
    steps = 0
    while True:
        lookahead = weights + steps / (steps + 3) * velocity
        probs = sigmoid(
            offsets + arrays.sums(lookahead[feature_indices], bounds, np.float64)
        )
        gradient = (
            np.bincount(feature_indices, (probs - targets)[row_indices])
            + penalty * lookahead
        )
        if np.abs(gradient).max(initial=0) <= tolerance:
            return lookahead
        velocity = lookahead - gradient / curvature - weights
        weights = weights + velocity
        steps = steps + 1 if (gradient * velocity).sum() < 0 else 0
