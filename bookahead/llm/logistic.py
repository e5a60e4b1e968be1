"""A small logistic regression for calibrating scores."""

from __future__ import annotations

import numpy as np


def fit(x: np.ndarray, y: np.ndarray, penalty: float = 0.01, steps: int = 100) -> np.ndarray:
    """Weights by Newton's method; the first column of ``x`` is the constant and not penalised.

    A step is halved until it improves the penalised likelihood, so that the
    search settles also where the classes can be told apart without error.
    """
    shrink = np.full(x.shape[1], penalty)
    shrink[0] = 1e-6

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float((np.logaddexp(0, z) - y * z).sum() + (shrink * w * w).sum() / 2)

    w = np.zeros(x.shape[1])
    now = loss(w)
    for _ in range(steps):
        p = probability(x, w)
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(shrink + 1e-9)
        step = np.linalg.solve(curve, x.T @ (y - p) - shrink * w)
        size = 1.0
        while size > 1e-6 and not loss(w + size * step) < now:
            size /= 2
        if size <= 1e-6:
            break
        w = w + size * step
        before, now = now, loss(w)
        if before - now < 1e-7 * (1 + now):
            break
    return w


def probability(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w, -40, 40)))
