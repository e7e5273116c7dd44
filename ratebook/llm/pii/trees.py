"""Gradient-boosted trees that are fitted with NumPy and evaluated as a column expression.

The trees are symmetric (oblivious): all nodes at a level share the same split. A tree is therefore
a list of splits and a table of leaf values, and the expression size is independent of tree count.
"""

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, lit, zip_with

from ratebook.functions.binding import let

_TREES_SCHEMA = (
    "array<struct<features: array<int>, limits: array<int>, leaves: array<double>>>"
)
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Tree:
    """A symmetric tree whose level ``k`` tests if feature ``features[k]`` exceeds ``limits[k]``.

    The results form the bits of the leaf index.
    """

    features: list[int]
    limits: list[int]
    leaves: list[float]


@dataclass(frozen=True)
class BoostedTrees:
    """An additive tree ensemble that predicts log odds from integer feature vectors."""

    trees: tuple[Tree, ...]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 60,
        depth: int = 4,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Minimize the logistic loss, with one Newton step per tree."""
        splits = [
            (feature, int(threshold))
            for feature, values in enumerate(features.T)
            for threshold in np.unique(values)[:-1]
        ]
        if not splits:
            return cls(())
        goes_right = np.stack(
            [features[:, feature] > threshold for feature, threshold in splits], axis=1
        )
        right_indicators = goes_right.astype(np.float64)

        trees, log_odds = [], np.zeros(len(labels))
        for _ in range(n_trees):
            probs = 1 / (1 + np.exp(-log_odds))
            grad_hess = np.stack([labels - probs, probs * (1 - probs)])
            leaf_index, tree_splits = np.zeros(len(labels), np.int64), []
            for level in range(depth):
                by_leaf = grad_hess[:, None, :] * (
                    leaf_index == np.arange(1 << level)[:, None]
                )
                right = by_leaf @ right_indicators
                left = by_leaf.sum(axis=2, keepdims=True) - right
                gains = sum(
                    side[0] ** 2 / (side[1] + _L2_PENALTY) for side in (left, right)
                ).sum(axis=0)
                best_split = int(gains.round(9).argmax())
                tree_splits.append(splits[best_split])
                leaf_index = 2 * leaf_index + goes_right[:, best_split]
            gradient, hessian = (
                np.bincount(leaf_index, row, 1 << depth) for row in grad_hess
            )
            leaf_values = (learning_rate * gradient / (hessian + _L2_PENALTY)).round(6)
            log_odds += leaf_values[leaf_index]
            trees.append(Tree(*map(list, zip(*tree_splits)), leaf_values.tolist()))
        return cls(tuple(trees))

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds for each row of a feature matrix."""
        log_odds = np.zeros(len(features))
        for tree in self.trees:
            bit_weights = 1 << np.arange(len(tree.features))[::-1]
            leaf_index = (features[:, tree.features] > tree.limits) @ bit_weights
            log_odds += np.take(tree.leaves, leaf_index)
        return log_odds

    def log_odds(self, features: Column) -> Column:
        """Return the log odds for an array column of features."""
        trees = from_json(
            lit(json.dumps([asdict(tree) for tree in self.trees])), _TREES_SCHEMA
        )

        def sum_trees(values: Column) -> Column:
            def add_tree(total: Column, tree: Column) -> Column:
                goes_right = zip_with(
                    tree["features"],
                    tree["limits"],
                    lambda i, threshold: values[i] > threshold,
                )
                leaf_index = aggregate(
                    goes_right, lit(0), lambda acc, bit: 2 * acc + bit.cast("int")
                )
                return total + tree["leaves"][leaf_index]

            return aggregate(trees, lit(0.0), add_tree)

        return let(features, sum_trees)
