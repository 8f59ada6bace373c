"""Gradient-boosted trees for binary classification, fitted on a small table and evaluated as a Spark expression.

The trees are oblivious: all nodes at a level share one split, so the split outcomes form the bits of the leaf index.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from shoal.llm.logistic import sigmoid

# L2 regularization added to each leaf's Hessian sum, which shrinks the values of leaves with few examples.
_RIDGE = 1.0
_LEARNING_RATE = 0.4


@dataclass(frozen=True)
class Tree:
    """An oblivious tree with one (feature, threshold) split per level and a log-odds contribution per leaf."""

    questions: Sequence[tuple[int, int]]
    leaves: Sequence[float]

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        leaf_ids = np.zeros(len(features), np.intp)
        for feature, threshold in self.questions:
            leaf_ids = 2 * leaf_ids + (features[:, feature] > threshold)
        return np.take(self.leaves, leaf_ids)


def fit_trees(
    features: np.ndarray,
    positives: np.ndarray,
    totals: np.ndarray,
    n_trees: int = 60,
    depth: int = 5,
) -> list[Tree]:
    """Fit trees by Newton boosting on log loss. Each row of integer features represents ``totals`` examples."""
    feature_bins = [np.unique(column, return_inverse=True) for column in features.T]
    margins, trees = np.zeros(len(features)), []
    for _ in range(n_trees):
        probs = sigmoid(margins)
        residuals, hessians = positives - totals * probs, totals * probs * (1 - probs)
        leaf_ids, splits = np.zeros(len(features), np.intp), []
        for level in range(depth):
            gains = [
                _compute_split_gains(
                    leaf_ids, 1 << level, bin_ids, len(values), residuals, hessians
                )
                for values, bin_ids in feature_bins
            ]
            best_feature = int(np.argmax([gain.max() for gain in gains]))
            splits.append(
                (
                    best_feature,
                    int(feature_bins[best_feature][0][gains[best_feature].argmax()]),
                )
            )
            leaf_ids = 2 * leaf_ids + (features[:, best_feature] > splits[-1][1])
        newton_steps = np.bincount(leaf_ids, residuals, 1 << depth) / (
            np.bincount(leaf_ids, hessians, 1 << depth) + _RIDGE
        )
        trees.append(Tree(splits, (_LEARNING_RATE * newton_steps).tolist()))
        margins += trees[-1].margins(features)
    return trees


def predict_margin(trees: Sequence[Tree], features: Column) -> Column:
    """Sum the leaf values for a feature array column. The trees are embedded in the expression as one JSON literal."""

    def get_leaf_value(tree: Column) -> Column:
        def apply_split(leaf_id: Column, split: Column) -> Column:
            return 2 * leaf_id + (features[split[0]] > split[1]).cast("int")

        return tree["leaves"][F.aggregate(tree["questions"], F.lit(0), apply_split)]

    schema = "array<struct<questions: array<array<int>>, leaves: array<double>>>"
    ensemble = F.from_json(F.lit(json.dumps(list(map(asdict, trees)))), schema)
    return F.aggregate(
        ensemble, F.lit(0.0), lambda acc, tree: acc + get_leaf_value(tree)
    )


def _compute_split_gains(
    leaf_ids: np.ndarray,
    n_leaves: int,
    bin_ids: np.ndarray,
    n_bins: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> np.ndarray:
    """Compute the gain from splitting every leaf at each candidate threshold of a feature."""
    cum_residuals, cum_hessians = (
        np.bincount(leaf_ids * n_bins + bin_ids, weights, n_leaves * n_bins)
        .reshape(n_leaves, -1)
        .cumsum(axis=1)
        for weights in (residuals, hessians)
    )
    right_scores = (cum_residuals[:, -1:] - cum_residuals) ** 2 / (
        cum_hessians[:, -1:] - cum_hessians + _RIDGE
    )
    return (cum_residuals**2 / (cum_hessians + _RIDGE) + right_scores).sum(axis=0)
