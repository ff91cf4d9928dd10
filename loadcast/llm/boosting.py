"""Histogram gradient-boosted trees for two classes, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class FlatTrees:
    """Full binary trees: node ``i`` has the children ``2i + 1`` and ``2i + 2``; the last level holds the leaves."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row, stepping through all trees at once, level by level."""
        trees, inner = self.feature.shape
        row, tree = np.arange(len(x))[:, None], np.arange(trees)[None, :]
        node = np.zeros((len(x), trees), "i4")
        for _ in range(inner.bit_length()):
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.threshold[tree, node])
        return 1 / (1 + np.exp(-(self.base + self.leaf[tree, node - inner].sum(axis=1))))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2,
              ridge: float = 1.0, min_weight: float = 1.0) -> FlatTrees:
    """Boost ``trees`` trees on the logistic loss; each split is the best of the features' quantile bins.

    With no rows, or rows of one class only, every score is that class's smoothed share.
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    base, inner = float(np.log(share / (1 - share))), (1 << depth) - 1
    if len(y) == 0 or y.min() == y.max():
        trees = 0
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in x.T] if trees else []
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)], 1) if trees else x
    feature, threshold = np.zeros((trees, inner), "i4"), np.full((trees, inner), np.inf)
    leaf, raw = np.zeros((trees, inner + 1)), np.full(len(y), base)
    columns = np.arange(x.shape[1])
    for t in range(trees):
        p = 1 / (1 + np.exp(-raw))
        gradient, weight, node = y - p, p * (1 - p), np.zeros(len(y), "i4")
        for level in range(depth):
            first, width = (1 << level) - 1, 1 << level
            cell = (((node - first)[:, None] * len(columns) + columns) * BINS + binned).ravel()
            g, w = (np.bincount(cell, np.repeat(v, len(columns)), width * len(columns) * BINS)
                    .reshape(width, len(columns), BINS).cumsum(axis=2) for v in (gradient, weight))
            gain = (g ** 2 / (w + ridge) + (g[..., -1:] - g) ** 2 / (w[..., -1:] - w + ridge)
                    - g[..., -1:] ** 2 / (w[..., -1:] + ridge))
            gain[(w < min_weight) | (w[..., -1:] - w < min_weight)] = 0
            best = gain.reshape(width, -1).argmax(axis=1)
            for k in range(width):
                f, b = divmod(int(best[k]), BINS)
                if gain[k, f, b] > 1e-9 and b < len(edges[f]):
                    feature[t, first + k], threshold[t, first + k] = f, edges[f][b]
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[t, node]] > threshold[t, node])
        at = node - inner
        leaf[t] = rate * np.bincount(at, gradient, inner + 1) / (np.bincount(at, weight, inner + 1) + ridge)
        raw += leaf[t, at]
    return FlatTrees(feature, threshold, leaf, base)
