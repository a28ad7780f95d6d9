"""Gradient-boosted trees on binned values, stored as flat arrays.

Every tree is complete, so a row finds its leaf by index arithmetic, for all rows at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """``features`` and ``limits`` have one row per tree and one column per inner node, level by level."""

    start: float
    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def score(self, values: np.ndarray) -> np.ndarray:
        """The probability of label 1 for every row of ``values``."""
        rows = np.arange(len(values))
        total = np.full(len(values), self.start)
        inner = self.features.shape[1]
        for features, limits, leaves in zip(self.features, self.limits, self.leaves, strict=True):
            node = np.zeros(len(values), int)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (values[rows, features[node]] > limits[node])
            total += leaves[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(
    values: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64, ridge: float = 1.0
) -> BoostedTrees:
    """Trees that lower the logistic loss of ``labels`` (0 or 1) step by step.

    Values are put into at most ``bins`` quantile bins, and each level of a tree takes one histogram over
    all nodes, columns and bins. Without rows the probability is one half; with labels of one kind it is
    near that label.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    start = float(np.log(share / (1 - share)))
    rows, columns = values.shape
    inner = 2**depth - 1
    features, limits = np.zeros((trees, inner), int), np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    if not 0 < labels.sum() < rows:
        return BoostedTrees(start, features, limits, leaves)

    edges = np.quantile(values, np.arange(1, bins) / bins, axis=0, method="lower")
    binned = np.stack([np.searchsorted(edges[:, k], values[:, k]) for k in range(columns)], axis=1)
    cells = binned + np.arange(columns) * bins
    total = np.full(rows, start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(rows, int)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            flat = (cells + ((node - first) * columns * bins)[:, None]).ravel()
            shape = (count, columns, bins)
            slopes, curves = (
                np.bincount(flat, np.repeat(part, columns), count * columns * bins).reshape(shape).cumsum(axis=2) for part in (slope, curve)
            )
            gain = slopes**2 / (curves + ridge) + (slopes[..., -1:] - slopes) ** 2 / (curves[..., -1:] - curves + ridge)
            best = gain[..., :-1].reshape(count, -1).argmax(axis=1)
            features[tree, first : first + count], edge = np.divmod(best, bins - 1)
            limits[tree, first : first + count] = edges[edge, features[tree, first : first + count]]
            node = 2 * node + 1 + (values[np.arange(rows), features[tree, node]] > limits[tree, node])
        own = node - inner
        leaves[tree] = rate * np.bincount(own, slope, inner + 1) / (np.bincount(own, curve, inner + 1) + ridge)
        total += leaves[tree, own]
    return BoostedTrees(start, features, limits, leaves)
