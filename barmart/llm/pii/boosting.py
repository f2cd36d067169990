"""Gradient-boosted trees for binary classification, fitted on a bounded sample, scored in SQL."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from barmart.llm.frames import let
from barmart.llm.pii.arrays import nested_literal

_TREE_DEPTH = 4
_LEARNING_RATE = 0.3
_LEAF_L2_PENALTY = 1.0


class Tree(NamedTuple):
    """A complete binary tree in which node ``n`` has children ``2n + 1`` and ``2n + 2``.

    A row goes to the right child if its value for ``features[n]`` exceeds ``thresholds[n]``.
    """

    features: list[int]
    thresholds: list[int]
    leaves: list[float]


def fit_trees(
    values: np.ndarray, labels: np.ndarray, weights: np.ndarray, num_trees: int
) -> list[Tree]:
    """Fit trees sequentially, each taking a Newton step on the ensemble's logistic loss."""
    splits = [
        (f, int(value))
        for f, column in enumerate(values.T)
        for value in np.unique(column)
    ]
    features, thresholds = np.array(splits).T
    goes_right = values[:, features] > thresholds
    goes_right_float = goes_right.astype(np.float64)
    rows = np.arange(len(values))

    def node_score(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + _LEAF_L2_PENALTY)

    trees, margins = [], np.zeros(len(values))
    for _ in range(num_trees):
        probabilities = sigmoid(margins)
        derivatives = weights * np.array(
            [labels - probabilities, probabilities * (1 - probabilities)]
        )
        nodes, tree_splits = np.zeros(len(values), np.intp), []
        for level in range(_TREE_DEPTH):
            by_node = derivatives[:, None] * (nodes == np.arange(2**level)[:, None])
            right_sums = by_node @ goes_right_float
            gains = node_score(right_sums) + node_score(
                by_node.sum(axis=2, keepdims=True) - right_sums
            )
            best_splits = gains.round(9).argmax(axis=1)
            nodes = 2 * nodes + goes_right[rows, best_splits[nodes]]
            tree_splits += best_splits.tolist()
        neg_gradient, hessian = (
            np.bincount(nodes, d, 2**_TREE_DEPTH) for d in derivatives
        )
        leaves = np.round(
            _LEARNING_RATE * neg_gradient / (hessian + _LEAF_L2_PENALTY), 6
        )
        margins += leaves[nodes]
        trees.append(
            Tree(
                features[tree_splits].tolist(),
                thresholds[tree_splits].tolist(),
                leaves.tolist(),
            )
        )
    return trees


def margin(trees: list[Tree], values: Column) -> Column:
    """Return the raw ensemble score (the sum of leaf values) for an array of feature values."""
    ensemble = nested_literal(
        [tree._asdict() for tree in trees],
        "array<struct<features:array<int>,thresholds:array<int>,leaves:array<double>>>",
    )

    def score_tree(tree: Column, row: Column) -> Column:
        def descend(node: Column, _: Column) -> Column:
            goes_right = row[tree["features"][node]] > tree["thresholds"][node]
            return 2 * node + 1 + goes_right.cast("int")

        leaf_node = F.aggregate(
            F.array_repeat(F.lit(0), _TREE_DEPTH), F.lit(0), descend
        )
        return tree["leaves"][leaf_node - (2**_TREE_DEPTH - 1)]

    return let(
        values,
        lambda row: F.aggregate(
            ensemble, F.lit(0.0), lambda acc, tree: acc + score_tree(tree, row)
        ),
    )


def fit_calibration(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to log odds (Platt scaling, 1999)."""
    positives = weights[labels].sum()
    negatives = weights[~labels].sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.column_stack([margins, np.ones_like(margins)])
    # Use an upper bound on the Hessian of the logistic loss, so every step decreases the loss.
    inv_hessian_bound = np.linalg.pinv(inputs.T * weights @ inputs / 4)
    coefs, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-7:
        step = inv_hessian_bound @ (
            inputs.T @ (weights * (targets - sigmoid(inputs @ coefs)))
        )
        coefs += step
    return float(coefs[0]), float(coefs[1])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2
