"""Histogram-based gradient-boosted trees with logistic loss, stored as flat arrays.

Every tree is complete, so the children of node `n` are `2n + 1` and `2n + 2`, and traversal is
vectorised over all rows and trees, one level at a time. A node without a split sends all rows left.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters. `penalty` is L2 regularisation; `leaf_rows` is the minimum rows per leaf."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    rate: float = 0.2
    penalty: float = 1.0
    leaf_rows: int = 3


@dataclass(frozen=True)
class Forest:
    """A tree ensemble: split features, thresholds and leaf log-odds, with one row per tree."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each sample."""
        tree_indices = np.arange(len(self.leaves))
        nodes = np.zeros((len(samples), len(tree_indices)), np.intp)
        num_internal_nodes = self.features.shape[1]
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                samples, self.features[tree_indices, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_indices, nodes])
        return _sigmoid(
            self.prior
            + self.leaves[tree_indices, nodes - num_internal_nodes].sum(axis=1)
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> Forest:
    """Fit an ensemble to finite features and 0/1 labels. With no samples, it predicts 0.5."""
    num_leaves = 2**config.depth
    prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    forest = Forest(
        prior,
        features=np.zeros((config.trees, num_leaves - 1), np.intp),
        thresholds=np.full((config.trees, num_leaves - 1), np.inf),
        leaves=np.zeros((config.trees, num_leaves)),
    )
    if not len(labels):
        return forest

    bin_edges = np.stack(
        [_compute_bin_edges(column, config.bins) for column in samples.T]
    )
    binned = np.stack(
        [edges.searchsorted(column) for edges, column in zip(bin_edges, samples.T)]
    )
    log_odds = np.full(len(labels), prior)
    sample_indices = np.arange(len(labels))
    for tree in range(config.trees):
        probabilities = _sigmoid(log_odds)
        gradients, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )
        nodes = np.zeros(len(labels), np.intp)
        for num_nodes in 2 ** np.arange(config.depth):
            features, split_bins = _find_best_splits(
                binned, nodes, num_nodes, gradients, hessians, config
            )
            level = slice(num_nodes - 1, 2 * num_nodes - 1)
            forest.features[tree, level] = features
            forest.thresholds[tree, level] = bin_edges[features, split_bins]
            nodes = 2 * nodes + (
                binned[features[nodes], sample_indices] > split_bins[nodes]
            )
        gradient_sums, hessian_sums = (
            np.bincount(nodes, weights, num_leaves) for weights in (gradients, hessians)
        )
        forest.leaves[tree] = (
            config.rate * gradient_sums / (hessian_sums + config.penalty)
        )
        log_odds += forest.leaves[tree, nodes]
    return forest


def _compute_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the upper edge of each quantile bin, halfway to the next distinct value."""
    values = np.append(np.unique(column), np.inf)
    quantile_indices = values.searchsorted(
        np.quantile(column, np.arange(1, num_bins + 1) / num_bins, method="lower")
    )
    return (values[quantile_indices] + values[quantile_indices + 1]) / 2


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    config: BoostingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a level."""
    histogram_indices = binned + nodes * config.bins

    def compute_split_sums(weights: np.ndarray | None) -> np.ndarray:
        """Return left and right child sums, indexed by side, node, feature and split bin."""
        histograms = [
            np.bincount(indices, weights, num_nodes * config.bins)
            for indices in histogram_indices
        ]
        left_sums = (
            np.reshape(histograms, (len(histogram_indices), num_nodes, -1))
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )
        return np.stack([left_sums, left_sums[..., -1:] - left_sums])

    scores = (
        compute_split_sums(gradients) ** 2
        / (compute_split_sums(hessians) + config.penalty)
    ).sum(axis=0)
    is_valid_split = compute_split_sums(None).min(axis=0) >= config.leaf_rows
    gains = np.where(is_valid_split, scores - scores[..., -1:], 0).reshape(
        num_nodes, -1
    )
    features, split_bins = np.divmod(gains.argmax(axis=1), config.bins)
    return features, np.where(gains.max(axis=1) > 1e-9, split_bins, config.bins - 1)
