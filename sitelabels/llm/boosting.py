"""Gradient-boosted trees for binary classification, with monotonic constraints."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    trees: int = 60
    depth: int = 3
    learning_rate: float = 0.2
    bins: int = 64
    l2_penalty: float = 1.0
    min_leaf_rows: int = 2


@dataclass(frozen=True)
class Forest:
    """A tree ensemble flattened into parallel node arrays. A leaf's left and right children point to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int
    bias: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's positive-class probability. Traversal is vectorized over rows and trees, level by level."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            goes_left = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                <= self.threshold[nodes]
            )
            nodes = np.where(goes_left, self.left[nodes], self.right[nodes])
        return _sigmoid(self.bias + self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: Sequence[int],
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Minimize logistic loss with one Newton step per tree. With no training rows, the model always predicts 0.5.

    Args:
        constraints: Monotonic constraint per feature: 1 for non-decreasing, -1 for non-increasing, 0 for none.
    """
    builder = _TreeBuilder(features, np.asarray(constraints), settings)
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(labels), bias)
    roots = []
    for _ in range(settings.trees):
        probabilities = _sigmoid(log_odds)
        roots.append(len(builder.nodes))
        log_odds += builder.add_tree(
            labels - probabilities, probabilities * (1 - probabilities)
        )
    return Forest(
        np.array(roots), *map(np.array, zip(*builder.nodes)), settings.depth, bias
    )


class _TreeBuilder:
    """Builds trees on binned features, storing nodes as (feature, threshold, left, right, value) tuples."""

    def __init__(
        self, features: np.ndarray, constraints: np.ndarray, settings: BoostingSettings
    ):
        self.directions = constraints[:, None]
        self.settings = settings
        self.cuts = [_compute_bin_edges(column, settings.bins) for column in features.T]
        self.binned = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(self.cuts, features.T)
            ]
        )
        self.nodes: list[tuple[int, float, int, int, float]] = []

    def add_tree(self, residuals: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        """Fit one more tree and return its contribution to each row's log odds."""
        updates = np.zeros(len(residuals))

        def build_node(rows: np.ndarray, depth: int, lower: float, upper: float) -> int:
            node_id = len(self.nodes)
            value, _ = self._leaf(
                residuals[rows].sum(), hessians[rows].sum(), lower, upper
            )
            updates[rows] = update = self.settings.learning_rate * value
            self.nodes.append((0, 0.0, node_id, node_id, update))
            if depth > 0 and (
                split := self._best_split(
                    rows, residuals[rows], hessians[rows], lower, upper
                )
            ):
                feature, split_bin, midpoint = split
                # Bounding the two subtrees at the midpoint enforces the monotonic constraint at every depth.
                below = (lower, midpoint)
                above = (midpoint, upper)
                child_bounds = {
                    1: (below, above),
                    -1: (above, below),
                    0: ((lower, upper),) * 2,
                }[self.directions[feature, 0]]
                goes_left = self.binned[feature, rows] <= split_bin
                left = build_node(rows[goes_left], depth - 1, *child_bounds[0])
                right = build_node(rows[~goes_left], depth - 1, *child_bounds[1])
                self.nodes[node_id] = (
                    feature,
                    self.cuts[feature][split_bin],
                    left,
                    right,
                    0.0,
                )
            return node_id

        build_node(np.arange(len(residuals)), self.settings.depth, -np.inf, np.inf)
        return updates

    def _best_split(
        self,
        rows: np.ndarray,
        residuals: np.ndarray,
        hessians: np.ndarray,
        lower: float,
        upper: float,
    ) -> tuple[int, int, float] | None:
        """Return the feature, bin and midpoint of the child values for the highest-gain valid split, or None."""
        binned = self.binned[:, rows]
        histograms = [
            [np.bincount(bins, weights, self.settings.bins) for bins in binned]
            for weights in (residuals, hessians, None)
        ]
        left = np.cumsum(histograms, axis=2)
        total = left[:, :, -1:]
        right = total - left
        left_value, left_gain = self._leaf(left[0], left[1], lower, upper)
        right_value, right_gain = self._leaf(right[0], right[1], lower, upper)
        gain = left_gain + right_gain - self._leaf(total[0], total[1], lower, upper)[1]
        gain[np.minimum(left[2], right[2]) < self.settings.min_leaf_rows] = 0
        gain[self.directions * (right_value - left_value) < 0] = 0
        if gain.max() <= 1e-9:
            return None
        feature = int(gain.max(axis=1).argmax())
        # Splits across a run of empty bins have equal gain; pick the middle one for the widest margin.
        tied_bins = np.flatnonzero(gain[feature] == gain.max())
        split_bin = int(tied_bins[len(tied_bins) // 2])
        return (
            feature,
            split_bin,
            (left_value[feature, split_bin] + right_value[feature, split_bin]) / 2,
        )

    def _leaf(
        self, residual: np.ndarray, hessian: np.ndarray, lower: float, upper: float
    ) -> tuple:
        """Return the optimal leaf value within the bounds and the resulting loss reduction."""
        regularized_hessian = hessian + self.settings.l2_penalty
        value = np.clip(residual / regularized_hessian, lower, upper)
        return value, value * (residual - value * regularized_hessian / 2)


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return fewer than `max_bins` midpoints of adjacent distinct values, chosen at quantiles and the widest gaps."""
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[: max_bins // 4]
    quantiles = np.linspace(
        0, len(midpoints) - 1, max_bins - 1 - len(widest_gaps)
    ).astype(int)
    return midpoints[np.union1d(widest_gaps, quantiles)]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
