"""A small gradient-boosted classifier with monotonic constraints. Trees are stored as flat node arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. ``penalty`` is the L2 penalty on leaf values; ``min_rows`` is the minimum leaf size."""

    n_trees: int = 80
    depth: int = 3
    rate: float = 0.2
    n_bins: int = 128
    penalty: float = 1.0
    min_rows: int = 3


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as parallel node arrays.

    A row moves to ``child``, or to ``child + 1`` if its ``feature`` exceeds ``threshold``. Leaves point to themselves
    and have an infinite threshold, so traversal can be vectorized over all rows and trees for ``depth`` steps.
    """

    prior: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    value: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            nodes = self.child[nodes] + (
                np.take_along_axis(features, self.feature[nodes], 1)
                > self.threshold[nodes]
            )
        return _logistic(self.prior + self.value[nodes].sum(axis=1))


def _logistic(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


class _TreeBuilder:
    """Builds trees on binned features using Newton steps on the logistic loss."""

    def __init__(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        directions: np.ndarray,
        params: BoostingParams,
    ) -> None:
        self.features = features
        self.labels = labels
        self.directions = directions
        self.boosting = params
        ranks = np.column_stack(
            [np.searchsorted(np.sort(column), column) for column in features.T]
        )
        self.bins = ranks * params.n_bins // max(len(labels), 1)
        self.prior = float(
            np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        )
        self.margins = np.full(len(labels), self.prior)
        self.nodes: list[tuple[int, float, int, float]] = []

    def grow_tree(self) -> int:
        """Add a tree and return its root index."""
        predicted = _logistic(self.margins)
        grad_stats = np.stack(
            [
                self.labels - predicted,
                predicted * (1 - predicted),
                np.ones(len(predicted)),
            ]
        )
        root = self._reserve(1)
        self._grow(
            root,
            np.arange(len(predicted)),
            grad_stats,
            self.boosting.depth,
            (-np.inf, np.inf),
        )
        return root

    def _reserve(self, n_nodes: int) -> int:
        self.nodes += [(0, np.inf, 0, 0.0)] * n_nodes
        return len(self.nodes) - n_nodes

    def _leaf(
        self, sums: np.ndarray, bounds: tuple[float, float]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value within ``bounds`` and its loss reduction, given summed gradient statistics."""
        neg_gradient = sums[0]
        hessian = sums[1] + self.boosting.penalty
        value = np.clip(neg_gradient / hessian, *bounds)
        return value, value * neg_gradient - value**2 * hessian / 2

    def _grow(
        self,
        node: int,
        rows: np.ndarray,
        grad_stats: np.ndarray,
        depth: int,
        bounds: tuple[float, float],
    ) -> None:
        node_stats = grad_stats[:, rows]
        value, gain = self._leaf(node_stats.sum(axis=1), bounds)
        split = (
            self._best_split(self.bins[rows], node_stats, bounds, gain)
            if depth
            else None
        )
        if split is None:
            self.nodes[node] = (0, np.inf, node, self.boosting.rate * value)
            self.margins[rows] += self.boosting.rate * value
            return
        feature, split_bin, midpoint = split
        right_mask = self.bins[rows, feature] > split_bin
        values = self.features[rows, feature]
        child = self._reserve(2)
        self.nodes[node] = (
            feature,
            (values[~right_mask].max() + values[right_mask].min()) / 2,
            child,
            0.0,
        )
        # Enforce monotonic constraints by bounding each subtree's leaves at the midpoint of the two child values.
        lower = (bounds[0], midpoint)
        upper = (midpoint, bounds[1])
        left, right = {1: (lower, upper), -1: (upper, lower), 0: (bounds, bounds)}[
            self.directions[feature]
        ]
        self._grow(child, rows[~right_mask], grad_stats, depth - 1, left)
        self._grow(child + 1, rows[right_mask], grad_stats, depth - 1, right)

    def _best_split(
        self,
        bins: np.ndarray,
        grad_stats: np.ndarray,
        bounds: tuple[float, float],
        parent_gain: float,
    ) -> tuple[int, int, float] | None:
        """Return the best split as (feature, last left bin, midpoint of child values), or None if there is no gain."""
        histograms = [
            [np.bincount(column, stat, self.boosting.n_bins) for column in bins.T]
            for stat in grad_stats
        ]
        left = np.cumsum(histograms, axis=2)
        right = left[:, :, -1:] - left
        (left_value, left_gain), (right_value, right_gain) = self._leaf(
            left, bounds
        ), self._leaf(right, bounds)
        is_valid = np.minimum(left[2], right[2]) >= self.boosting.min_rows
        is_valid &= self.directions[:, None] * (right_value - left_value) >= 0
        gains = np.where(is_valid, left_gain + right_gain - parent_gain, 0)
        best = np.unravel_index(gains.argmax(), gains.shape)
        return (
            (*best, (left_value[best] + right_value[best]) / 2)
            if gains[best] > 1e-9
            else None
        )


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    directions: Sequence[int],
    params: BoostingParams,
) -> Forest:
    """Fit boosted trees to 0/1 labels. With no training rows, the model always predicts 0.5.

    ``directions`` sets each feature's monotonic constraint: 1 for non-decreasing, -1 for non-increasing, 0 for none.
    """
    builder = _TreeBuilder(features, labels, np.array(directions), params)
    roots = np.array([builder.grow_tree() for _ in range(params.n_trees)])
    return Forest(
        builder.prior,
        params.depth,
        roots,
        *map(np.array, zip(*builder.nodes, strict=True)),
    )
