"""Histogram-based gradient-boosted trees for binary classification.

Splits use the second-order gain from Chen and Guestrin, "XGBoost" (2016), evaluated over quantile
bins. Every tree is a complete binary tree, so the ensemble is stored as three arrays, and the
children of node ``i`` are ``2i + 1`` and ``2i + 2``.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """A fitted tree ensemble.

    ``features`` and ``thresholds`` are indexed by (tree, internal node), ``values`` by (tree, leaf).
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    values: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities with a vectorized, level-by-level traversal."""
        num_trees, num_internal = self.features.shape
        tree_ids = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal.bit_length()):
            feature_values = np.take_along_axis(
                samples, self.features[tree_ids, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (feature_values > self.thresholds[tree_ids, nodes])
        return _sigmoid(
            self.bias + self.values[tree_ids, nodes - num_internal].sum(axis=1)
        )


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. ``min_weight`` is the minimum sum of Hessians in a leaf."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    l2: float = 1.0
    min_weight: float = 0.5

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> Forest:
        """Fit an ensemble by minimizing logistic loss. With no samples, it always predicts 0.5."""
        edges = np.array([self._bin_edges(col) for col in samples.T])
        binned = np.array(
            [col_edges.searchsorted(col) for col_edges, col in zip(edges, samples.T)]
        )
        bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        margins = np.full(len(labels), bias)
        features, splits, leaf_values = [], [], []
        for _ in range(self.trees):
            probs = _sigmoid(margins)
            gradients, hessians = probs - labels, probs * (1 - probs)
            nodes = np.zeros(len(labels), np.intp)
            for level in range(self.depth):
                feature, split = self._best_splits(
                    binned, nodes, 2**level, gradients, hessians
                )
                nodes = 2 * nodes + (
                    binned[feature[nodes], np.arange(len(nodes))] > split[nodes]
                )
                features.append(feature)
                splits.append(split)
            grad, hess = (
                np.bincount(nodes, x, 2**self.depth) for x in (gradients, hessians)
            )
            leaf_values.append(-self.learning_rate * grad / (hess + self.l2))
            margins += leaf_values[-1][nodes]
        features, splits = (
            np.concatenate(x).reshape(self.trees, -1) for x in (features, splits)
        )
        return Forest(bias, features, edges[features, splits], np.array(leaf_values))

    def _bin_edges(self, column: np.ndarray) -> np.ndarray:
        """Compute upper bin edges midway between each quantile and the next distinct value.

        The last edge is infinite.
        """
        edges = np.full(self.bins, np.inf)
        if len(column):
            values = np.append(np.sort(column).astype(float), np.inf)
            quantiles = np.unique(
                values[np.arange(1, self.bins) * len(column) // self.bins]
            )
            next_values = values[values.searchsorted(quantiles, "right")]
            edges[: len(quantiles)] = (quantiles + next_values) / 2
        return edges

    def _best_splits(
        self,
        binned: np.ndarray,
        nodes: np.ndarray,
        num_nodes: int,
        gradients: np.ndarray,
        hessians: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the best split feature and the left child's last bin for each node in a level.

        If no split has positive gain, all bins go to the left child.
        """
        bin_ids = binned + nodes * self.bins

        def compute_child_sums(stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            hists = np.array(
                [np.bincount(ids, stats, num_nodes * self.bins) for ids in bin_ids]
            )
            left = hists.reshape(-1, num_nodes, self.bins).swapaxes(0, 1).cumsum(axis=2)
            return left, left[:, :, -1:] - left

        (left_grad, right_grad), (left_hess, right_hess) = compute_child_sums(
            gradients
        ), compute_child_sums(hessians)
        gains = (
            left_grad**2 / (left_hess + self.l2)
            + right_grad**2 / (right_hess + self.l2)
            - (left_grad + right_grad) ** 2 / (left_hess + right_hess + self.l2)
        )
        gains[np.minimum(left_hess, right_hess) < self.min_weight] = 0
        gains = gains.reshape(num_nodes, -1)
        feature, split = np.divmod(gains.argmax(axis=1), self.bins)
        return feature, np.where(gains.max(axis=1) > 1e-9, split, self.bins - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
