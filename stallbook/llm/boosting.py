"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from typing import NamedTuple

import numpy as np

_NUM_BINS = 128
_LEARNING_RATE = 0.15
_L2_PENALTY = 1.0
_MIN_LEAF_HESSIAN = 0.25


class BoostedTrees(NamedTuple):
    """Complete binary trees, one per row, in heap order: node n has children 2n + 1 and 2n + 2."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    bias: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees together level by level."""
        num_trees, num_internal_nodes = self.features.shape
        tree_ids = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return _sigmoid(
            self.bias + self.leaves[tree_ids, nodes - num_internal_nodes].sum(axis=1)
        )


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, num_trees: int = 60, depth: int = 4
) -> BoostedTrees:
    """Fit trees by Newton boosting on the log loss. With no samples, the model predicts 0.5."""
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    features = np.zeros((num_trees, 2**depth - 1), np.intp)
    thresholds = np.full(features.shape, np.inf)
    leaves = np.zeros((num_trees, 2**depth))
    if not len(samples):
        return BoostedTrees(features, thresholds, leaves, bias)

    bin_edges = np.array([_compute_bin_edges(column) for column in samples.T])
    bins = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    margins = np.full(len(samples), bias)
    for tree in range(num_trees):
        probs = _sigmoid(margins)
        gradients, hessians = probs - labels, probs * (1 - probs)
        nodes = np.zeros(len(samples), np.intp)
        for num_nodes in 2 ** np.arange(depth):
            feature, split_bin = _find_best_splits(
                bins, nodes, num_nodes, gradients, hessians
            )
            features[tree, num_nodes - 1 : 2 * num_nodes - 1] = feature
            thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = bin_edges[
                feature, split_bin
            ]
            nodes = 2 * nodes + (
                bins[feature[nodes], np.arange(len(samples))] > split_bin[nodes]
            )
        grad_sum, hess_sum = (
            np.bincount(nodes, weights, 2**depth) for weights in (gradients, hessians)
        )
        leaves[tree] = -_LEARNING_RATE * grad_sum / (hess_sum + _L2_PENALTY)
        margins += leaves[tree, nodes]
    return BoostedTrees(features, thresholds, leaves, bias)


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return upper bin edges: the midpoint between each quantile and the next larger value."""
    values = np.append(np.unique(column), np.inf)
    quantiles = np.quantile(column, np.linspace(0, 1, _NUM_BINS), method="lower")
    return (quantiles + values[np.searchsorted(values, quantiles) + 1]) / 2


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin of the left child for each node in a level.

    If no split has a positive gain, all bins go to the left child.
    """
    histogram_indices = bins + nodes * _NUM_BINS

    def build_cumulative_histograms(weights: np.ndarray) -> np.ndarray:
        sums = [
            np.bincount(idx, weights, num_nodes * _NUM_BINS).reshape(
                num_nodes, _NUM_BINS
            )
            for idx in histogram_indices
        ]
        return np.stack(sums, axis=1).cumsum(axis=2)

    def score_leaf(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + _L2_PENALTY)

    left = np.array(
        [build_cumulative_histograms(gradients), build_cumulative_histograms(hessians)]
    )
    parent = left[..., -1:]
    right = parent - left
    gains = score_leaf(*left) + score_leaf(*right) - score_leaf(*parent)
    gains[np.minimum(left[1], right[1]) < _MIN_LEAF_HESSIAN] = 0
    gains = gains.reshape(num_nodes, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), _NUM_BINS)
    return feature, np.where(gains.max(axis=1) > 0, split_bin, _NUM_BINS - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
