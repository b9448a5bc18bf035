"""Gradient-boosted decision trees for yes-or-no questions, in numpy."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class BoostedTrees(NamedTuple):
    """Complete binary trees: node k has the children 2k+1 and 2k+2; leaves come last."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        rows, total = np.arange(len(x)), np.zeros(len(x))
        depth = int(np.log2(self.value.shape[1]))
        for feature, cut, value in zip(self.feature, self.cut, self.value):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += value[node - len(feature)]
        return total


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3, bins: int = 24) -> BoostedTrees:
    """Fit second-order boosting of the logistic loss on binned features."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)], axis=1)
    inner, leaves = 2 ** depth - 1, 2 ** depth
    model = BoostedTrees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves)))
    score = np.zeros(len(y))
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        g, h, node = y - p, p * (1 - p), np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            base, width = 2 ** level - 1, 2 ** level
            best = np.full(width, 1e-9)
            for f in range(x.shape[1]):
                cell = (node - base) * bins + binned[:, f]
                gs = np.bincount(cell, g, width * bins).reshape(width, bins).cumsum(axis=1)
                hs = np.bincount(cell, h, width * bins).reshape(width, bins).cumsum(axis=1)
                gain = gs ** 2 / (hs + 1) + (gs[:, -1:] - gs) ** 2 / (hs[:, -1:] - hs + 1) - gs[:, -1:] ** 2 / (hs[:, -1:] + 1)
                gain = gain[:, :len(edges[f])]
                if not gain.shape[1]:
                    continue
                at = gain.argmax(axis=1)
                better = np.flatnonzero(gain[np.arange(width), at] > best)
                best[better] = gain[better, at[better]]
                model.feature[t, base + better] = f
                model.cut[t, base + better] = edges[f][at[better]]
            node = 2 * node + 1 + (x[np.arange(len(x)), model.feature[t, node]] > model.cut[t, node])
        leaf = node - inner
        model.value[t] = rate * np.bincount(leaf, g, leaves) / (np.bincount(leaf, h, leaves) + 1)
        score += model.value[t][leaf]
    return model
