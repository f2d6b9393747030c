"""Gradient-boosted trees with monotonic constraints, stored as flat node arrays.

Spark ML's trees do not support monotonic constraints. These trees are fitted on a bounded sample
with a few features per document, using Newton steps on the logistic loss over binned features.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    trees: int = 60
    depth: int = 3
    learning_rate: float = 0.2
    bins: int = 256
    min_leaf_rows: int = 3
    ridge: float = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


class Forest(NamedTuple):
    """An ensemble of complete binary trees, one per array row. Node n has children 2n and 2n + 1.

    A sample goes right if its ``feature`` exceeds the ``threshold``, which is infinite for nodes
    that were not split. The root is node 1, and ``value`` is only read at the deepest level.
    """

    bias: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Predict log-odds, traversing level by level, vectorized over all samples and trees."""
        tree_idx = np.arange(len(self.value))
        row_idx = np.arange(len(samples))[:, None]
        node = np.ones((len(samples), len(tree_idx)), np.int64)
        for _ in range(self.value.shape[1].bit_length() - 2):
            node = 2 * node + (
                samples[row_idx, self.feature[tree_idx, node]]
                > self.threshold[tree_idx, node]
            )
        return self.bias + self.value[tree_idx, node].sum(axis=1)


class _Split(NamedTuple):
    feature: int
    last_left_bin: int
    left_value: float
    right_value: float


def _find_best_split(
    binned: np.ndarray,
    derivatives: np.ndarray,
    bounds: tuple[float, float],
    directions: np.ndarray,
    params: BoostingParams,
) -> _Split | None:
    """Find the highest-gain split, if any, subject to ``bounds`` and the monotonic constraints."""
    n_features = binned.shape[1]
    bin_idx = (binned + np.arange(n_features) * params.bins).ravel()
    total_bins = n_features * params.bins
    histograms = [
        np.bincount(bin_idx, weights.repeat(n_features), total_bins)
        for weights in derivatives
    ]
    left = np.reshape(histograms, (3, n_features, params.bins)).cumsum(axis=2)
    parent = left[:, :, -1:]
    right = parent - left

    def newton_step(stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        gradient = stats[0]
        hessian = stats[1] + params.ridge
        value = np.clip(-gradient / hessian, *bounds)
        return value, -value * (gradient + hessian * value / 2)

    (left_value, left_gain), (right_value, right_gain) = newton_step(left), newton_step(
        right
    )
    is_valid = np.minimum(left[2], right[2]) >= params.min_leaf_rows
    is_valid &= directions[:, None] * (right_value - left_value) >= 0
    gain = np.where(is_valid, left_gain + right_gain - newton_step(parent)[1], 0)
    best = np.unravel_index(gain.argmax(), gain.shape)
    return (
        _Split(*best, left_value[best], right_value[best])
        if gain[best] > 1e-6
        else None
    )


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    directions: Sequence[int],
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Fit gradient-boosted trees that predict the log-odds of label 1.

    ``directions`` sets each feature's monotonic constraint: 1 for non-decreasing, -1 for
    non-increasing and 0 for unconstrained. To enforce it, both subtrees of a constrained split are
    bounded by the midpoint of the two child values. With no samples, the log-odds are 0.
    """
    shape = (params.trees, 2 ** (params.depth + 1))
    directions = np.array(directions)
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    forest = Forest(
        bias, np.zeros(shape, np.int64), np.full(shape, np.inf), np.zeros(shape)
    )
    if not len(samples):
        return forest
    bin_edges = np.quantile(samples, np.arange(1, params.bins) / params.bins, axis=0)
    binned = np.column_stack(
        [np.searchsorted(e, x) for e, x in zip(bin_edges.T, samples.T, strict=True)]
    )
    margins = np.full(len(samples), bias)
    for tree in range(params.trees):
        p = sigmoid(margins)
        derivatives = np.stack([p - labels, p * (1 - p), np.ones(len(p))])
        stack = [(1, np.arange(len(samples)), 0.0, (-np.inf, np.inf))]
        while stack:
            node, row_idx, value, (low, high) = stack.pop()
            remaining_depth = params.depth + 1 - node.bit_length()
            split = remaining_depth and _find_best_split(
                binned[row_idx],
                derivatives[:, row_idx],
                (low, high),
                directions,
                params,
            )
            if not split:
                forest.value[tree, node << remaining_depth] = (
                    params.learning_rate * value
                )
                margins[row_idx] += params.learning_rate * value
                continue
            left_mask = binned[row_idx, split.feature] <= split.last_left_bin
            feature_values = samples[row_idx, split.feature]
            forest.feature[tree, node] = split.feature
            forest.threshold[tree, node] = (
                feature_values[left_mask].max() + feature_values[~left_mask].min()
            ) / 2
            child_bounds = [(low, high), (low, high)]
            if direction := directions[split.feature]:
                midpoint = (split.left_value + split.right_value) / 2
                child_bounds = [(low, midpoint), (midpoint, high)][::direction]
            stack.append(
                (2 * node, row_idx[left_mask], split.left_value, child_bounds[0])
            )
            stack.append(
                (2 * node + 1, row_idx[~left_mask], split.right_value, child_bounds[1])
            )
    return forest
