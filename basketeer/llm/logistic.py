"""Logistic regression on small dense or sparse feature sets, in numpy."""

from __future__ import annotations

import numpy as np


def sigmoid(z):
    return 1.0 / (1.0 + np.exp(-np.clip(z, -35, 35)))


def fit_dense(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-4,
              steps: int = 100) -> np.ndarray:
    """Weights, intercept last, by Newton's method; for at most a few columns.

    The penalty acts on standardised columns. Steps that do not lower the loss
    are halved, so the fit also converges for classes that lie far apart.
    """
    mean, spread = features.mean(axis=0), features.std(axis=0) + 1e-9
    x = np.column_stack([(features - mean) / spread, np.ones(len(features))])
    penalty = np.r_[np.full(features.shape[1], ridge * len(x)), 1e-9]

    def loss(w):
        z = x @ w
        return np.logaddexp(0, z).sum() - labels @ z + 0.5 * penalty @ (w * w)

    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ w)
        gradient = x.T @ (p - labels) + penalty * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty + 1e-9), gradient)
        while np.abs(step).max() > 1e-9 and loss(w - step) > loss(w):
            step /= 2
        w = w - step
        if np.abs(step).max() < 1e-7:
            break
    weights = w[:-1] / spread
    return np.r_[weights, w[-1] - weights @ mean]


def fit_sparse(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, labels: np.ndarray,
               width: int, ridge: float = 1e-2, steps: int = 200) -> tuple[np.ndarray, float]:
    """Weights and intercept of entries (row, column, value), by accelerated gradient steps."""
    n = max(1, len(labels))
    row_norms = np.bincount(rows, values * values, minlength=n)
    rate = 1.0 / (0.25 * (row_norms.mean() * 4 + 1) + ridge)
    weights, intercept = np.zeros(width), 0.0
    ahead, ahead_intercept, momentum = weights, intercept, 1.0
    for _ in range(steps):
        z = np.bincount(rows, values * ahead[columns], minlength=n) + ahead_intercept
        error = (sigmoid(z) - labels) / n
        gradient = np.bincount(columns, values * error[rows], minlength=width) + ridge * ahead
        new, new_intercept = ahead - rate * gradient, ahead_intercept - rate * error.sum()
        following = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        pull = (momentum - 1) / following
        ahead = new + pull * (new - weights)
        ahead_intercept = new_intercept + pull * (new_intercept - intercept)
        weights, intercept, momentum = new, new_intercept, following
    return weights, float(intercept)
