"""Gradient-boosted trees that are fitted to a bounded sample and applied as one SQL expression."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class SplitNode(NamedTuple):
    """An internal tree node. Rows with ``feature`` <= ``limit`` go to the ``low`` child. Leaves are floats."""

    feature: int
    limit: float
    low: SplitNode | float
    high: SplitNode | float


type Tree = SplitNode | float


def sigmoid(scores: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(scores / 2)) / 2


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    learning_rate: float = 0.4,
    reg_lambda: float = 1.0,
) -> list[Tree]:
    """Fit trees by Newton boosting of the logistic loss (Friedman, 2001; Chen and Guestrin, 2016)."""
    bin_values, bins = zip(
        *(np.unique(column, return_inverse=True) for column in features.T)
    )
    max_bins = max(map(len, bin_values))
    flat_bins = np.transpose(bins) + max_bins * np.arange(len(bin_values))

    def build_tree(
        rows: np.ndarray,
        residuals: np.ndarray,
        hessians: np.ndarray,
        remaining_depth: int,
    ) -> Tree:
        g, h = residuals[rows].sum(), hessians[rows].sum()
        if remaining_depth:
            left_g, left_h = (
                np.bincount(
                    flat_bins[rows].ravel(),
                    np.repeat(values[rows], len(bin_values)),
                    max_bins * len(bin_values),
                )
                .reshape(-1, max_bins)
                .cumsum(axis=1)
                for values in (residuals, hessians)
            )
            gains = (
                left_g**2 / (left_h + reg_lambda)
                + (g - left_g) ** 2 / (h - left_h + reg_lambda)
                - g**2 / (h + reg_lambda)
            )
            feature, best_bin = np.unravel_index(gains.argmax(), gains.shape)
            if gains[feature, best_bin] > reg_lambda:
                threshold = bin_values[feature][best_bin]
                child_rows = (
                    rows[features[rows, feature] <= threshold],
                    rows[features[rows, feature] > threshold],
                )
                return SplitNode(
                    int(feature),
                    float(threshold),
                    *(
                        build_tree(s, residuals, hessians, remaining_depth - 1)
                        for s in child_rows
                    ),
                )
        return float(learning_rate * g / (h + reg_lambda))

    ensemble, scores = [], np.zeros(len(labels))
    for _ in range(trees):
        probs = sigmoid(scores)
        ensemble.append(
            build_tree(
                np.arange(len(labels)), labels - probs, probs * (1 - probs), depth
            )
        )
        scores += predict(ensemble[-1:], features)
    return ensemble


def predict(trees: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    """Return the predicted log odds for each row."""

    def predict_tree(tree: Tree) -> np.ndarray | float:
        if not isinstance(tree, SplitNode):
            return tree
        return np.where(
            features[:, tree.feature] <= tree.limit,
            predict_tree(tree.low),
            predict_tree(tree.high),
        )

    return sum(map(predict_tree, trees), np.zeros(len(features)))


def trees_to_sql(trees: Sequence[Tree], features_col: str) -> str:
    """Return the SQL equivalent of :func:`predict` over the array named by ``features_col``."""

    def tree_to_sql(tree: Tree) -> str:
        if not isinstance(tree, SplitNode):
            return f"{tree!r}D"
        return f"IF({features_col}[{tree.feature}] <= {tree.limit!r}D, {tree_to_sql(tree.low)}, {tree_to_sql(tree.high)})"

    return f"aggregate(array({', '.join(map(tree_to_sql, trees))}), 0D, (total, leaf) -> total + leaf)"


def fit_calibration(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the slope and intercept that map held-out scores to calibrated log odds (Platt, 1999)."""
    n_positive = labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )
    design = np.column_stack([scores, np.ones(len(scores))])
    coefs = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(design @ coefs)
        hessian = design.T * (probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
        coefs += np.linalg.solve(hessian, design.T @ (targets - probs))
    return float(coefs[0]), float(coefs[1])


def find_best_threshold(
    probs: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Return the minimum-cost threshold, where a false negative costs as much as ``miss_cost`` false positives.

    Ties go to the candidate closest to the optimal threshold for perfectly calibrated probabilities,
    which is also the result for empty input.
    """
    bayes_threshold = 1 / (1 + miss_cost)
    unique_probs = np.unique([0, *probs, 1])
    candidates = np.append((unique_probs[1:] + unique_probs[:-1]) / 2, bayes_threshold)
    false_negatives = np.searchsorted(np.sort(probs[labels]), candidates)
    false_positives = (~labels).sum() - np.searchsorted(
        np.sort(probs[~labels]), candidates
    )
    return float(
        candidates[
            np.lexsort(
                [
                    abs(candidates - bayes_threshold),
                    miss_cost * false_negatives + false_positives,
                ]
            )[0]
        ]
    )
