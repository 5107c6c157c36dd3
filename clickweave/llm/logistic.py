"""Logistic regression for bounded training samples, fitted with limited-memory BFGS."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

MEMORY = 8


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins, -500, 500)))


def fit_logistic(
    dot: Callable[[np.ndarray], np.ndarray],
    back: Callable[[np.ndarray], np.ndarray],
    size: int,
    labels: np.ndarray,
    l2: float = 1.0,
    steps: int = 200,
) -> tuple[np.ndarray, float]:
    """Weights and intercept that minimise the log loss plus ``l2 / 2`` times the squared weights.

    ``dot(w)`` gives the rows' products with ``w`` and ``back(g)`` the features' products with
    ``g``, so that the rows may be stored in any form. The intercept is not penalised; labels
    of one kind alone therefore need ``l2`` and the limit of ``steps`` to stay finite.
    """
    signs = 2.0 * labels - 1

    def loss(z: np.ndarray) -> tuple[float, np.ndarray]:
        margins = signs * (dot(z[:-1]) + z[-1])
        pull = -signs * sigmoid(-margins)
        gradient = np.append(back(pull) + l2 * z[:-1], pull.sum() + 1e-3 * z[-1])
        return np.logaddexp(0, -margins).sum() + l2 / 2 * z[:-1] @ z[:-1] + 5e-4 * z[-1] ** 2, gradient

    z = np.zeros(size + 1)
    value, gradient = loss(z)
    moves: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        direction, parts = gradient.copy(), []
        for s, y in reversed(moves):
            parts.append(s @ direction / (s @ y))
            direction -= parts[-1] * y
        direction *= moves[-1][0] @ moves[-1][1] / (moves[-1][1] @ moves[-1][1]) if moves else 1 / max(1, np.abs(gradient).sum())
        for (s, y), part in zip(moves, reversed(parts)):
            direction += (part - y @ direction / (s @ y)) * s
        step, slope = 1.0, gradient @ direction
        while (new := loss(z - step * direction))[0] > value - 1e-4 * step * slope and step > 1e-10:
            step /= 2
        s, y = -step * direction, new[1] - gradient
        if s @ y > 1e-12:
            moves = [*moves, (s, y)][-MEMORY:]
        done = value - new[0] <= 1e-7 * abs(value)
        z, (value, gradient) = z + s, new
        if done:
            break
    return z[:-1], float(z[-1])


def fit_dense(rows: np.ndarray, labels: np.ndarray, l2: float = 1.0) -> tuple[np.ndarray, float]:
    return fit_logistic(lambda w: rows @ w, lambda g: g @ rows, rows.shape[1], labels, l2)
