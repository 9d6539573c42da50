"""Logistic regression on low-cardinality features."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Regularisation keeps the coefficients finite when the training data is perfectly separable.
L2_PENALTY = 1.0

_MAX_NEWTON_STEPS = 100
_LINE_SEARCH_STEP_SIZES = 0.5 ** np.arange(50)


def fit_logistic(
    training_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> np.ndarray:
    """Fit one coefficient per feature, after aggregating the rows to exact counts per combination of feature values."""
    counts = (
        training_df.groupBy(*feature_cols)
        .agg(F.count("*"), F.count_if(label_col))
        .collect()
    )
    counts = np.array(sorted(counts), dtype=float).reshape(-1, len(feature_cols) + 2)
    return fit_logistic_from_counts(counts[:, :-2], counts[:, -2], counts[:, -1])


def fit_logistic_from_counts(
    features: np.ndarray, totals: np.ndarray, positives: np.ndarray
) -> np.ndarray:
    """Fit the coefficients by Newton's method, with a line search that halves each step until the loss decreases."""

    def loss(coefficients: np.ndarray) -> float:
        log_odds = features @ coefficients
        log_loss = positives @ np.logaddexp(0, -log_odds) + (
            totals - positives
        ) @ np.logaddexp(0, log_odds)
        return log_loss + L2_PENALTY * coefficients @ coefficients / 2

    beta = np.zeros(features.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probability = (1 + np.tanh(features @ beta / 2)) / 2
        gradient = features.T @ (positives - totals * probability) - L2_PENALTY * beta
        hessian = features.T * (
            totals * probability * (1 - probability)
        ) @ features + L2_PENALTY * np.eye(len(beta))
        candidates = beta + _LINE_SEARCH_STEP_SIZES[:, None] * np.linalg.solve(
            hessian, gradient
        )
        next_beta = next(
            (candidate for candidate in candidates if loss(candidate) < loss(beta)),
            None,
        )
        if next_beta is None:
            break
        beta = next_beta
    return beta
