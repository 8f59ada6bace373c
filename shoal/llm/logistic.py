"""Logistic regression for datasets that fit in memory."""

import numpy as np


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def fit_logistic(
    features: np.ndarray, positives: np.ndarray, totals: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit maximum a posteriori (MAP) coefficients under a unit-variance Gaussian prior with mean ``prior``.

    Each row aggregates ``totals`` examples, of which ``positives`` are positive. Empty input returns the prior.
    """

    def compute_loss(coefficients: np.ndarray) -> float:
        log_odds = features @ coefficients
        return (
            totals @ np.logaddexp(0, log_odds)
            - positives @ log_odds
            + 0.5 * np.square(coefficients - prior).sum()
        )

    coefficients = prior.astype(np.float64)
    while True:
        probs = sigmoid(features @ coefficients)
        gradient = features.T @ (totals * probs - positives) + coefficients - prior
        hessian = (features.T * (totals * probs * (1 - probs))) @ features + np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        while np.abs(step).max() > 1e-8 and compute_loss(
            coefficients - step
        ) >= compute_loss(coefficients):
            step /= 2
        if not np.abs(step).max() > 1e-8:
            return coefficients
        coefficients -= step
