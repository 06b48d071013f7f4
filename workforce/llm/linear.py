"""Logistic regression on small dense matrices."""

from __future__ import annotations

import numpy as np


def fit_logistic(
    x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, ridge: float = 1e-4, steps: int = 300
) -> np.ndarray:
    """Fit one binary classifier for each column of ``y`` (0 or 1) by accelerated gradient descent.

    Returns coefficients of shape (features + 1, classifiers); the last row is
    the intercept. ``weight`` weighs the rows.
    """
    x = np.hstack([x, np.ones((len(x), 1), np.float32)]).astype(np.float32)
    y = np.asarray(y, np.float32).reshape(len(x), -1)
    w = np.ones(len(x), np.float32) if weight is None else np.asarray(weight, np.float32)
    w = (w / w.sum())[:, None]
    step = 4 / max(float((w * x * x).sum(1).max() / w.max()), 1e-9)
    penalty = np.full((x.shape[1], 1), ridge, np.float32)
    penalty[-1] = 0
    now = ahead = np.zeros((x.shape[1], y.shape[1]), np.float32)
    for k in range(steps):
        slope = x.T @ (w * (probability(x @ ahead) - y)) + penalty * ahead
        new = ahead - step * slope
        now, ahead = new, new + k / (k + 3) * (new - now)
    return now


def probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def margins(x: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return x @ coefficients[:-1] + coefficients[-1]
