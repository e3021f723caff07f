"""Vectorized gradient boosting that trains many small, independent models within one task.

Features are rank-encoded against each model's training values, so a split can fall between any two of those values.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from ratewake.ml.ensembles import LEARNING_RATE, SEED

L2_PENALTY = 1.0
MIN_LEAF_WEIGHT = 1.0


class Tree(NamedTuple):
    """One complete binary tree per model. Node 1 is the root, and node ``n`` has children ``2n`` and ``2n + 1``.

    Ranks above the threshold go right, and all others go left.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def descend(
        self, ranks: np.ndarray, model_ids: np.ndarray, node: np.ndarray
    ) -> np.ndarray:
        rank = ranks[np.arange(len(ranks)), self.feature[model_ids, node]]
        return 2 * node + (rank > self.threshold[model_ids, node])

    def predict(self, ranks: np.ndarray, model_ids: np.ndarray) -> np.ndarray:
        num_leaves = self.leaf.shape[1]
        node = np.ones(len(ranks), dtype=np.intp)
        for _ in range(num_leaves.bit_length() - 1):
            node = self.descend(ranks, model_ids, node)
        return self.leaf[model_ids, node - num_leaves]


def _fit_trees(
    ranks: np.ndarray,
    model_ids: np.ndarray,
    residual: np.ndarray,
    weight: np.ndarray,
    level_features: list[np.ndarray],
) -> Tree:
    """Fit one tree per model to the residuals, using the given candidate features at each level."""
    num_models = model_ids.max() + 1
    num_leaves = 2 ** len(level_features)
    num_bins = ranks.max() + 1
    shape = (num_models, num_leaves)
    tree = Tree(np.zeros(shape, np.intp), np.zeros(shape), np.zeros(shape))
    node = np.ones(len(ranks), dtype=np.intp)
    for level, features in enumerate(level_features):
        num_nodes, num_features = 2**level, len(features)
        group_ids = model_ids * num_nodes + node - num_nodes
        bins = (
            (group_ids[:, None] * num_features + np.arange(num_features)) * num_bins
            + ranks[:, features]
        ).ravel()
        left_sum, left_weight = (
            np.bincount(
                bins,
                np.repeat(column, num_features),
                num_models * num_nodes * num_features * num_bins,
            )
            .reshape(num_models, num_nodes, num_features, num_bins)
            .cumsum(axis=-1)
            for column in (residual, weight)
        )
        total_sum = left_sum[..., -1:]
        total_weight = left_weight[..., -1:]
        right_weight = total_weight - left_weight
        gain = (
            left_sum**2 / (left_weight + L2_PENALTY)
            + (total_sum - left_sum) ** 2 / (right_weight + L2_PENALTY)
            - total_sum**2 / (total_weight + L2_PENALTY)
        )
        gain = (
            gain * (np.minimum(left_weight, right_weight) >= MIN_LEAF_WEIGHT)
        ).reshape(num_models, num_nodes, -1)
        best_feature, best_rank = np.divmod(gain.argmax(axis=-1), num_bins)
        tree.feature[:, num_nodes : 2 * num_nodes] = features[best_feature]
        # A node with no positive split gain sends all its samples left.
        tree.threshold[:, num_nodes : 2 * num_nodes] = np.where(
            gain.max(axis=-1) > 0, best_rank, np.inf
        )
        node = tree.descend(ranks, model_ids, node)
    bins = model_ids * num_leaves + node - num_leaves
    leaf_sum, leaf_weight = (
        np.bincount(bins, column, tree.leaf.size) for column in (residual, weight)
    )
    return tree._replace(
        leaf=(LEARNING_RATE * leaf_sum / (leaf_weight + L2_PENALTY)).reshape(shape)
    )


def fit_boosted_trees(
    ranks: np.ndarray, model_ids: np.ndarray, labels: np.ndarray, depth: int
) -> Iterator[Tree]:
    """Yield gradient-boosted trees fitted with logistic loss. Their outputs sum to the log odds of label 1."""
    rng = np.random.default_rng(SEED)
    margin = np.zeros(len(ranks))
    while True:
        probability = 1 / (1 + np.exp(-margin))
        # All features are evaluated; their order only breaks ties between splits with equal gain.
        level_features = [rng.permutation(ranks.shape[1]) for _ in range(depth)]
        tree = _fit_trees(
            ranks,
            model_ids,
            labels - probability,
            probability * (1 - probability),
            level_features,
        )
        margin += tree.predict(ranks, model_ids)
        yield tree
