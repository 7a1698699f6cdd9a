"""A decision tree trained on a small table and evaluated as a column expression, so it works inside array functions."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Split:
    """An internal node. Each child is either another split or a boolean leaf prediction."""

    feature: str
    threshold: float
    at_most: "Tree"
    above: "Tree"


Tree = Split | bool


def fit_tree(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    max_depth: int,
    min_gain: float = 0,
) -> Tree:
    """Fit a tree by minimising Gini impurity weighted by row count, splitting while the gain exceeds ``min_gain``.

    Ties between splits go to the earlier feature, and ties between labels go to False.
    """
    majority_label = bool(2 * labels.sum() > len(labels))
    candidates = [
        (impurity, feature_idx, name, split_value)
        for feature_idx, (name, values) in enumerate(features.items())
        for impurity, split_value in _candidate_splits(values, labels)
    ]
    if (
        not max_depth
        or not candidates
        or _weighted_gini_impurity(len(labels), labels.sum()) - min(candidates)[0]
        <= min_gain
    ):
        return majority_label
    *_, best_feature, threshold = min(candidates)
    left, right = (
        fit_tree(
            {name: values[mask] for name, values in features.items()},
            labels[mask],
            max_depth - 1,
            min_gain,
        )
        for mask in (
            features[best_feature] <= threshold,
            features[best_feature] > threshold,
        )
    )
    return left if left == right else Split(best_feature, threshold, left, right)


def predict_tree(tree: Tree, features: Mapping[str, Column]) -> Column:
    """Return the tree's prediction for the given feature columns."""
    if not isinstance(tree, Split):
        return F.lit(tree)
    left = predict_tree(tree.at_most, features)
    right = predict_tree(tree.above, features)
    return F.when(features[tree.feature] <= tree.threshold, left).otherwise(right)


def _candidate_splits(
    values: np.ndarray, labels: np.ndarray
) -> Iterator[tuple[float, float]]:
    """Return the post-split impurity and the threshold for each midpoint between consecutive distinct values."""
    distinct, inverse = np.unique(values, return_inverse=True)
    n_left, n_left_pos = (
        np.cumsum(np.bincount(inverse, weights))[:-1] for weights in (None, labels)
    )
    impurity = _weighted_gini_impurity(n_left, n_left_pos) + _weighted_gini_impurity(
        len(labels) - n_left, labels.sum() - n_left_pos
    )
    return zip(
        impurity.round(9).tolist(),
        ((distinct[1:] + distinct[:-1]) / 2).tolist(),
        strict=True,
    )


def _weighted_gini_impurity(
    n_rows: np.ndarray | int, n_pos: np.ndarray | int
) -> np.ndarray | float:
    return n_pos * (n_rows - n_pos) / n_rows
