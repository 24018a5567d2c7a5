"""A small binary decision tree with Gini impurity splits and cost-complexity pruning (Breiman et al., 1984)."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    """An internal node. Rows go ``below`` if feature <= threshold, else ``above``. Leaves are boolean predictions."""

    feature: int
    threshold: float
    below: "Split | bool"
    above: "Split | bool"


DecisionTree = Split | bool


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
) -> DecisionTree:
    """Fit a tree, breaking ties between splits by lowest feature index. Empty input predicts False."""
    majority = bool(2 * labels.sum() > len(labels))
    if not max_depth or labels.all() or not labels.any():
        return majority
    impurity, feature, threshold = min(
        (impurity, feature, threshold)
        for feature, values in enumerate(features.T)
        for impurity, threshold in [_find_best_split(values, labels, min_leaf)]
    )
    if np.isinf(impurity):
        return majority
    left_mask = features[:, feature] <= threshold
    left, right = (
        fit_tree(features[mask], labels[mask], max_depth - 1, min_leaf)
        for mask in (left_mask, ~left_mask)
    )
    return left if left == right else Split(feature, threshold, left, right)


def prune(
    tree: DecisionTree,
    features: np.ndarray,
    labels: np.ndarray,
    split_cost: float,
    miss_cost: float,
) -> tuple[DecisionTree, float]:
    """Return the minimum-cost subtree and its cost. False positives cost 1 and false negatives cost ``miss_cost``."""
    leaf = min(
        (False, miss_cost * labels.sum()),
        (True, float((~labels).sum())),
        key=lambda candidate: candidate[1],
    )
    if isinstance(tree, bool):
        return leaf
    left_mask = features[:, tree.feature] <= tree.threshold
    left, left_cost = prune(
        tree.below, features[left_mask], labels[left_mask], split_cost, miss_cost
    )
    right, right_cost = prune(
        tree.above, features[~left_mask], labels[~left_mask], split_cost, miss_cost
    )
    cost = left_cost + right_cost + split_cost
    return (tree._replace(below=left, above=right), cost) if cost < leaf[1] else leaf


def predict(tree: DecisionTree, row: Sequence[float]) -> bool:
    while not isinstance(tree, bool):
        tree = tree.below if row[tree.feature] <= tree.threshold else tree.above
    return tree


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[float, float]:
    """Return the lowest weighted Gini impurity and its threshold. The impurity is infinite if no split is valid."""
    order = np.argsort(values)
    values = values[order]
    n_pos_left = np.cumsum(labels[order])[:-1]
    n_left = np.arange(1, len(values))
    n_right = len(values) - n_left
    n_pos_right = labels.sum() - n_pos_left
    impurities = n_pos_left * (1 - n_pos_left / n_left) + n_pos_right * (
        1 - n_pos_right / n_right
    )
    impurities[
        (values[1:] == values[:-1]) | (np.minimum(n_left, n_right) < min_leaf)
    ] = np.inf
    best = impurities.argmin()
    return round(float(impurities[best]), 9), float(values[best] + values[best + 1]) / 2
