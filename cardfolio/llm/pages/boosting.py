"""Gradient-boosted trees with logistic loss, small enough to serialize with a task and evaluate on NumPy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cardfolio.functions.hashing import DEFAULT_SEED

_BINS = 32


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters: number of ``trees``, ``depth``, learning ``rate`` and ``l2`` regularization.

    Each tree's splits are fitted on a gradient-weighted sample of about ``rows`` rows.
    """

    trees: int = 50
    depth: int = 6
    rate: float = 0.4
    l2: float = 2.0
    rows: int = 3_000


@dataclass(frozen=True)
class SymmetricTree:
    """A symmetric (oblivious) decision tree: all nodes at a level split on the same feature and threshold."""

    features: list[int]
    thresholds: list[float]
    values: np.ndarray

    def leaves(self, matrix: np.ndarray) -> np.ndarray:
        leaf_ids = np.zeros(matrix.shape[1], np.int16)
        for feature, threshold in zip(self.features, self.thresholds):
            leaf_ids = 2 * leaf_ids + (matrix[feature] > threshold)
        return leaf_ids


def predict_log_odds(trees: list[SymmetricTree], matrix: np.ndarray) -> np.ndarray:
    """Predict the log-odds for each sample in a matrix of shape (n_features, n_samples)."""
    return sum(
        (tree.values[tree.leaves(matrix)] for tree in trees), np.zeros(matrix.shape[1])
    )


def _find_best_splits(
    bins: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, config: BoostingConfig
) -> list[tuple]:
    """Greedily select the (feature, bin) split at each level that minimizes the second-order loss approximation."""
    splits = []
    leaf_ids = np.zeros(bins.shape[1], np.int64)
    flat_bins = bins + _BINS * np.arange(len(bins))[:, None]
    for level in range(config.depth):
        shape = (1 << level, len(bins), _BINS)
        histogram_indices = (flat_bins + leaf_ids * len(bins) * _BINS).ravel()
        grad_sums, hess_sums = (
            np.bincount(histogram_indices, np.tile(values, len(bins)), np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
            for values in (gradient, hessian)
        )
        child_sums = (
            (grad_sums, hess_sums),
            (grad_sums[..., -1:] - grad_sums, hess_sums[..., -1:] - hess_sums),
        )
        gains = sum(
            grad_sum**2 / (hess_sum + config.l2) for grad_sum, hess_sum in child_sums
        ).sum(axis=0)
        feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
        splits.append((int(feature), int(split_bin)))
        leaf_ids = 2 * leaf_ids + (bins[feature] > split_bin)
    return splits


def fit_trees(
    matrix: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> list[SymmetricTree]:
    """Fit trees to an (n_features, n_samples) matrix and boolean labels. Leaf values are computed from all samples."""
    bin_edges = np.array(
        [
            np.quantile(np.unique(row), np.linspace(0, 1, _BINS), method="lower")
            for row in matrix
        ]
    )
    bins = np.array(
        [np.searchsorted(edges, row) for edges, row in zip(bin_edges, matrix)], np.uint8
    )
    rng = np.random.default_rng(DEFAULT_SEED)
    log_odds = np.zeros(len(labels))
    trees = []
    for _ in range(config.trees):
        probability = 0.5 + 0.5 * np.tanh(log_odds / 2)
        gradient, hessian = labels - probability, probability * (1 - probability)
        sample_prob = np.minimum(
            np.abs(gradient) * config.rows / (np.abs(gradient).sum() + 1e-12), 1
        )
        mask = rng.random(len(labels)) < sample_prob
        splits = _find_best_splits(
            bins[:, mask],
            gradient[mask] / sample_prob[mask],
            hessian[mask] / sample_prob[mask],
            config,
        )

        features = [feature for feature, _ in splits]
        thresholds = [bin_edges[split] for split in splits]
        tree = SymmetricTree(features, thresholds, np.zeros(1 << config.depth))
        leaf_ids = tree.leaves(matrix)
        grad_sums, hess_sums = (
            np.bincount(leaf_ids, values, len(tree.values))
            for values in (gradient, hessian)
        )
        tree.values[:] = config.rate * grad_sums / (hess_sums + config.l2)
        log_odds += tree.values[leaf_ids]
        trees.append(tree)
    return trees
