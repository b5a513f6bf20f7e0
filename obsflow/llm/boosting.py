"""Gradient-boosted trees for binary classification, with monotonic constraints.

Trees are grown on histograms with second-order gains (Chen and Guestrin, KDD 2016).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_BINS = 64
_LEAF_PENALTY = 1.0
_MIN_LEAF_ROWS = 3
_MIN_GAIN = 0.05


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble stored as flat node arrays.

    A row moves from a node to its ``left`` child, or to ``left + 1`` if its value of ``feature``
    is above ``threshold``. A leaf is its own left child and has an infinite threshold.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int
    bias: float

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row, vectorised over rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (values > self.threshold[nodes])
        return _logistic(self.bias + self.value[nodes].sum(axis=1))


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: Sequence[int],
    num_trees: int = 60,
    max_depth: int = 3,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees with logistic loss. With no training rows, the model always predicts 0.5.

    ``monotone_constraints`` has one entry per feature: 1 makes the probability non-decreasing in
    that feature, -1 makes it non-increasing, and 0 leaves it unconstrained.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(features, np.array(monotone_constraints), learning_rate)
    log_odds, roots = np.full(len(labels), bias), []
    for _ in range(num_trees):
        probability = _logistic(log_odds)
        roots.append(len(builder.nodes))
        log_odds += builder.grow(
            labels - probability, probability * (1 - probability), max_depth
        )
    return BoostedTrees(
        np.array(roots), *map(np.array, zip(*builder.nodes)), max_depth, bias
    )


class _TreeBuilder:
    """Builds trees in a shared list of ``(feature, threshold, left, value)`` nodes."""

    def __init__(
        self,
        features: np.ndarray,
        monotone_constraints: np.ndarray,
        learning_rate: float,
    ) -> None:
        self.nodes: list[tuple[int, float, int, float] | None] = []
        self._directions = monotone_constraints
        self._rate = learning_rate
        self._edges = [_bin_edges(column) for column in features.T]
        self._bins = np.array(list(map(np.searchsorted, self._edges, features.T)))

    def grow(
        self, residuals: np.ndarray, hessians: np.ndarray, max_depth: int
    ) -> np.ndarray:
        """Add a tree and return its update to each row's log odds."""
        updates = np.zeros(len(hessians))
        stats = np.array([residuals, hessians, hessians * 0 + 1])
        stack = [
            (len(self.nodes), np.arange(len(hessians)), max_depth, (-np.inf, np.inf))
        ]
        self.nodes.append(None)
        while stack:
            node, rows, remaining_depth, bounds = stack.pop()
            split = remaining_depth and self._best_split(rows, stats[:, rows], bounds)
            if not split:
                updates[rows] = leaf_value = (
                    self._rate
                    * _leaf_value_and_gain(stats[:, rows].sum(axis=1), bounds)[0]
                )
                self.nodes[node] = (0, np.inf, node, leaf_value)
                continue
            feature, last_bin, midpoint = split
            self.nodes[node] = (
                feature,
                self._edges[feature][last_bin],
                len(self.nodes),
                0.0,
            )
            # Bound both subtrees of a constrained split at the midpoint to preserve monotonicity.
            lower = (bounds[0], midpoint)
            upper = (midpoint, bounds[1])
            bounds_by_constraint = {
                1: (lower, upper),
                0: (bounds, bounds),
                -1: (upper, lower),
            }
            goes_left = self._bins[feature, rows] <= last_bin
            for mask, child_bounds in zip(
                (goes_left, ~goes_left), bounds_by_constraint[self._directions[feature]]
            ):
                stack.append(
                    (len(self.nodes), rows[mask], remaining_depth - 1, child_bounds)
                )
                self.nodes.append(None)
        return updates

    def _best_split(
        self, rows: np.ndarray, stats: np.ndarray, bounds: tuple[float, float]
    ) -> tuple[int, int, float] | None:
        """Return the best split as (feature, last left bin, midpoint of child values), or None."""
        bins = self._bins[:, rows]
        left = np.cumsum(
            [[np.bincount(b, stat, _BINS) for b in bins] for stat in stats], 2
        )
        parent = left[:, :, -1:]
        right = parent - left
        (left_value, left_gain), (right_value, right_gain) = (
            _leaf_value_and_gain(child, bounds) for child in (left, right)
        )
        is_valid = np.minimum(left[2], right[2]) >= _MIN_LEAF_ROWS
        is_valid &= self._directions[:, None] * (right_value - left_value) >= 0
        gain = np.where(
            is_valid,
            left_gain + right_gain - _leaf_value_and_gain(parent, bounds)[1],
            0,
        )
        best = np.unravel_index(gain.argmax(), gain.shape)
        if gain[best] < _MIN_GAIN:
            return None
        return *best, (left_value[best] + right_value[best]) / 2


def _leaf_value_and_gain(
    totals: np.ndarray, bounds: tuple[float, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal leaf value within ``bounds`` and the resulting loss reduction."""
    residual = totals[0]
    hessian = totals[1] + _LEAF_PENALTY
    value = np.clip(residual / hessian, *bounds)
    return value, value * (residual - hessian * value / 2)


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Return bin edges midway between values: evenly spaced by rank, plus the widest gaps."""
    values = np.unique(column)
    gaps = np.arange(len(values) - 1)
    if len(gaps) >= _BINS:
        evenly_spaced = np.linspace(0, len(gaps) - 1, _BINS * 3 // 4 - 1).astype(int)
        gaps = np.union1d(
            evenly_spaced, np.argsort(np.diff(values), kind="stable")[-_BINS // 4 :]
        )
    return (values[gaps] + values[gaps + 1]) / 2


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
