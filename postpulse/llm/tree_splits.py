"""Splits for small decision trees that are fitted to a bounded table in memory."""

from __future__ import annotations

import numpy as np


def thresholds(table: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Candidate thresholds of each column, and for each value how many of them lie below it."""
    even = [np.linspace(c.min(), c.max(), 33)[1:-1] for c in table.T]
    edges = [np.unique(np.r_[e, np.quantile(c, np.linspace(0.02, 0.98, 49))]) for e, c in zip(even, table.T)]
    return edges, np.stack([np.searchsorted(e, c) for e, c in zip(edges, table.T)], axis=1)


def best_split(bins: np.ndarray, labels: np.ndarray, features: np.ndarray, n_bins: int) -> tuple[int, int] | None:
    """Feature and last lower bin of the split with the least Gini impurity; of equal splits the middle one."""
    best, found = len(labels) * labels.mean() * (1 - labels.mean()) - 1e-9, None
    for feature in features:
        rows = np.cumsum(np.bincount(bins[:, feature], minlength=n_bins))[:-1]
        positive = np.cumsum(np.bincount(bins[:, feature], labels, n_bins))[:-1]
        with np.errstate(divide="ignore", invalid="ignore"):
            rest, rest_positive = len(labels) - rows, labels.sum() - positive
            impurity = positive * (1 - positive / rows) + rest_positive * (1 - rest_positive / rest)
        impurity = np.where((rows > 0) & (rest > 0), impurity, np.inf)
        if impurity.min() < best:
            best = impurity.min()
            equal = np.flatnonzero(impurity <= best + 1e-9)
            found = int(feature), int(equal[len(equal) // 2])
    return found
