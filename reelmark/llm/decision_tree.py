"""A small decision tree classifier, fitted with Gini impurity, that tasks can run without a JVM."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class DecisionTree:
    """A decision tree node.

    Rows whose ``feature`` value is at most ``threshold`` go to the ``low`` child, and the rest go
    to ``high``. For leaf nodes, ``feature`` is ``None``.
    """

    label: bool
    feature: int | None = None
    threshold: float = 0.0
    low: "DecisionTree | None" = None
    high: "DecisionTree | None" = None

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Predict a label for each row of the feature matrix."""
        labels = np.full(len(features), self.label)
        if self.feature is not None:
            is_low = features[:, self.feature] <= self.threshold
            labels[is_low] = self.low.predict(features[is_low])
            labels[~is_low] = self.high.predict(features[~is_low])
        return labels


def fit_tree(
    features: np.ndarray, labels: np.ndarray, depth: int, min_leaf: int
) -> DecisionTree:
    """Fit a decision tree to boolean labels. Ties and empty training sets predict ``True``."""
    leaf = DecisionTree(bool(2 * labels.sum() >= len(labels)))
    if depth == 0 or labels.all() or not labels.any():
        return leaf
    splits = [
        (*_find_best_split(values, labels, min_leaf), i)
        for i, values in enumerate(features.T)
    ]
    impurity, threshold, feature_idx = min(splits, key=lambda split: split[0])
    if np.isinf(impurity):
        return leaf
    is_low = features[:, feature_idx] <= threshold
    low, high = (
        fit_tree(features[mask], labels[mask], depth - 1, min_leaf)
        for mask in (is_low, ~is_low)
    )
    return (
        low
        if low == high
        else DecisionTree(leaf.label, feature_idx, threshold, low, high)
    )


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[float, float]:
    order = np.argsort(values, kind="stable")
    values = values[order]
    low_positives = np.cumsum(labels[order])[:-1]
    n_low = np.arange(1, len(values))
    n_high = len(values) - n_low
    high_positives = labels.sum() - low_positives
    impurity = low_positives * (1 - low_positives / n_low) + high_positives * (
        1 - high_positives / n_high
    )
    impurity[(values[1:] == values[:-1]) | (np.minimum(n_low, n_high) < min_leaf)] = (
        np.inf
    )
    best_idx = impurity.argmin()
    return float(impurity[best_idx]), float(values[best_idx : best_idx + 2].mean())
