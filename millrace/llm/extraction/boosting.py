"""Gradient-boosted oblivious trees for binary classification.

All nodes at one level of an oblivious tree share the same split, so a tree is applied to a whole batch with one
comparison per level. Trees are grown on histograms, with Newton steps on the logistic loss.
"""

from dataclasses import dataclass

import numpy as np

BINS = 32
LEAF_PENALTY = 1.0
EXAMPLES_PER_TREE = 8000


@dataclass(frozen=True)
class BoostedTrees:
    features: np.ndarray
    """Index of the split feature for each tree and level."""
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, matrix: np.ndarray) -> np.ndarray:
        """Predict the log-odds of each example in a matrix of shape (n_features, n_examples)."""
        scores = np.zeros(matrix.shape[1])
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            scores += leaves[_leaf_indices(matrix, features, thresholds)]
        return scores


def _leaf_indices(
    matrix: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    indices = np.zeros(matrix.shape[1], np.uint8)
    for feature, threshold in zip(features, thresholds):
        indices += indices + (matrix[feature] > threshold)
    return indices


def _grow_tree(
    binned: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> list[tuple[int, int]]:
    """Return the (feature, bin) split for each level, chosen greedily by total gain across all leaves."""
    leaf_ids = np.zeros(binned.shape[1], np.int64)
    splits = []
    for level in range(depth):
        bin_ids = leaf_ids * BINS + binned
        histograms = [
            np.bincount(row, weights, BINS << level)
            for weights in (gradients, hessians)
            for row in bin_ids
        ]
        grad_sums, hess_sums = np.reshape(
            histograms, (2, len(bin_ids), -1, BINS)
        ).cumsum(axis=3)
        left_gain = grad_sums**2 / (hess_sums + LEAF_PENALTY)
        right_gain = (grad_sums[..., -1:] - grad_sums) ** 2 / (
            hess_sums[..., -1:] - hess_sums + LEAF_PENALTY
        )
        feature, split_bin = divmod(
            int((left_gain + right_gain).sum(axis=1).argmax()), BINS
        )
        splits.append((feature, split_bin))
        leaf_ids += leaf_ids + (binned[feature] > split_bin)
    return splits


def fit_boosted_trees(
    matrix: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 150,
    depth: int = 6,
    learning_rate: float = 0.25,
) -> BoostedTrees:
    """Fit trees of depth at most eight to a matrix of shape (n_features, n_examples) and its boolean labels.

    Each tree's splits are chosen on a sample weighted toward large gradients. Its leaf values use all examples.
    """
    bin_edges = np.quantile(
        matrix, np.linspace(0, 1, BINS + 1)[:-1], axis=1, method="lower"
    ).T
    bin_edges[:, -1] = np.inf
    binned = np.array(
        [np.searchsorted(edges, row) for edges, row in zip(bin_edges, matrix)], np.uint8
    )
    rng = np.random.default_rng(0)
    log_odds = np.zeros(len(labels))
    trees = []
    for _ in range(n_trees):
        probs = 1 / (1 + np.exp(-log_odds))
        gradients, hessians = labels - probs, probs * (1 - probs)
        importance = np.abs(gradients) + np.abs(gradients).mean() / 4
        sampling_probs = np.minimum(
            importance * EXAMPLES_PER_TREE / importance.sum(), 1
        )
        sampled = np.flatnonzero(rng.random(len(labels)) < sampling_probs)
        reweighted = (
            gradients[sampled] / sampling_probs[sampled],
            hessians[sampled] / sampling_probs[sampled],
        )
        features, split_bins = np.array(
            _grow_tree(binned.take(sampled, axis=1), *reweighted, depth)
        ).T
        leaf_ids = _leaf_indices(binned, features, split_bins)
        grad_sums, hess_sums = (
            np.bincount(leaf_ids, weights, 1 << depth)
            for weights in (gradients, hessians)
        )
        trees.append(
            (
                features,
                bin_edges[features, split_bins],
                learning_rate * grad_sums / (hess_sums + LEAF_PENALTY),
            )
        )
        log_odds += trees[-1][2][leaf_ids]
    return BoostedTrees(*map(np.array, zip(*trees)))
