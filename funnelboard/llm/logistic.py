"""Logistic regression on a small, bounded table of examples."""

from __future__ import annotations

import numpy as np

_MAX_STEPS = 100
_TOLERANCE = 1e-7


def sigmoid(logits: np.ndarray | float) -> np.ndarray | float:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(logits / 2))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Return the coefficients that minimise weighted logistic loss plus ``l2_penalty`` times half their squared norm.

    ``targets`` are probabilities, so soft labels are allowed. Uses Newton's method with step halving.
    """

    def compute_loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + l2_penalty / 2 * candidate @ candidate
        )

    coefficients = np.zeros(features.shape[1])
    for _ in range(_MAX_STEPS):
        predicted = sigmoid(features @ coefficients)
        gradient = (
            features.T @ (weights * (predicted - targets)) + l2_penalty * coefficients
        )
        hessian = (
            features.T * (weights * predicted * (1 - predicted))
        ) @ features + l2_penalty * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(coefficients)
        while compute_loss(coefficients - step) > current_loss:
            step /= 2
        coefficients = coefficients - step
        if gradient @ step < _TOLERANCE:
            break
    return coefficients
