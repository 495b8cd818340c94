"""Gradient-boosted oblivious trees with logistic loss, for a training set of bounded size.

All nodes at the same level of an oblivious tree split on the same feature, so scoring a batch takes one vectorized
comparison per level. Feature matrices have shape ``(n_features, n_samples)``.
"""

from dataclasses import dataclass

import numpy as np

BINS = 16


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters. Each tree's splits use a feature subsample and about ``rows_per_tree`` gradient-sampled rows."""

    trees: int = 150
    depth: int = 6
    learning_rate: float = 0.25
    l2: float = 5.0
    rows_per_tree: int = 3000
    feature_share: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class ObliviousTree:
    """A decision tree with one split feature and threshold per level, and one value per leaf."""

    features: list[int]
    thresholds: list[np.float32]
    values: np.ndarray


def _get_leaf_indices(
    feature_matrix: np.ndarray, features: list[int], thresholds: list[np.float32]
) -> np.ndarray:
    leaf_indices = np.zeros(feature_matrix.shape[1], np.uint16)
    for feature, threshold in zip(features, thresholds):
        leaf_indices += leaf_indices + (feature_matrix[feature] > threshold)
    return leaf_indices


def predict_log_odds(
    trees: list[ObliviousTree], feature_matrix: np.ndarray
) -> np.ndarray:
    """Predict the log-odds of label 1 for each sample."""
    margins = np.zeros(feature_matrix.shape[1], np.float32)
    for tree in trees:
        margins += tree.values.take(
            _get_leaf_indices(feature_matrix, tree.features, tree.thresholds)
        )
    return margins


def fit_trees(
    feature_matrix: np.ndarray, labels: np.ndarray, settings: BoostingSettings
) -> list[ObliviousTree]:
    """Fit trees sequentially, each taking a Newton step on the current ensemble's loss."""
    rng = np.random.default_rng(settings.seed)
    bin_edges = [_compute_bin_edges(column) for column in feature_matrix]
    binned = np.array(
        [
            np.searchsorted(edges, column).astype(np.uint8)
            for edges, column in zip(bin_edges, feature_matrix)
        ]
    )
    trees = []
    margins = np.zeros(len(labels), np.float32)
    for _ in range(settings.trees if len(labels) else 0):
        probabilities = 0.5 + 0.5 * np.tanh(margins / 2)
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        abs_gradients = np.abs(gradients) + 1e-6
        sampling_probs = np.minimum(
            abs_gradients * (settings.rows_per_tree / abs_gradients.sum()), 1
        )
        rows = np.flatnonzero(rng.random(len(labels), np.float32) < sampling_probs)
        sampled_features = rng.permutation(len(feature_matrix))[
            : max(round(settings.feature_share * len(feature_matrix)), 1)
        ]
        weighted_stats = (
            gradients[rows] / sampling_probs[rows],
            hessians[rows] / sampling_probs[rows],
        )
        splits = _find_best_splits(
            binned[sampled_features[:, None], rows], *weighted_stats, settings
        )

        features = [int(sampled_features[feature]) for feature, _ in splits]
        thresholds = [
            bin_edges[feature][split_bin]
            for feature, (_, split_bin) in zip(features, splits)
        ]
        leaf_indices = _get_leaf_indices(feature_matrix, features, thresholds).astype(
            np.intp
        )
        grad_sums, hess_sums = (
            np.bincount(leaf_indices, stat, 2**settings.depth)
            for stat in (gradients, hessians)
        )
        leaf_values = (
            -settings.learning_rate * grad_sums / (hess_sums + settings.l2)
        ).astype(np.float32)
        trees.append(ObliviousTree(features, thresholds, leaf_values))
        margins += leaf_values[leaf_indices]
    return trees


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return the minimum and quantiles of the values above it, so that sparse features keep their resolution."""
    values = np.sort(column) if len(column) else np.zeros(1, column.dtype)
    last_min_index = np.searchsorted(values, values[0], "right") - 1
    return values[np.linspace(last_min_index, len(values) - 1, BINS).astype(int)[:-1]]


def _find_best_splits(
    binned: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
    settings: BoostingSettings,
) -> list:
    """For each level, find the (feature, last left bin) split that maximizes total gain across all leaves."""
    n_features = len(binned)
    bin_offsets = binned.astype(np.intp) * n_features + np.arange(n_features)[:, None]
    weights = [
        np.tile(stat.astype(np.float64), n_features) for stat in (gradients, hessians)
    ]
    leaf_indices = np.zeros(binned.shape[1], np.intp)
    splits = []
    for level in range(settings.depth):
        hist_indices = (bin_offsets + leaf_indices * (BINS * n_features)).ravel()
        grad_sums, hess_sums = (
            np.bincount(hist_indices, stat, BINS * n_features << level)
            .reshape(-1, BINS, n_features)
            .cumsum(axis=1)
            for stat in weights
        )
        left_gain = grad_sums[:, :-1] ** 2 / (hess_sums[:, :-1] + settings.l2)
        right_gain = (grad_sums[:, -1:] - grad_sums[:, :-1]) ** 2 / (
            hess_sums[:, -1:] - hess_sums[:, :-1] + settings.l2
        )
        split_bin, feature = divmod(
            int((left_gain + right_gain).sum(axis=0).argmax()), n_features
        )
        splits.append((feature, split_bin))
        leaf_indices = 2 * leaf_indices + (binned[feature] > split_bin)
    return splits
