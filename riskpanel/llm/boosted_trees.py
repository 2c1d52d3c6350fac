"""Histogram gradient-boosted trees for two classes, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Complete trees of one depth as flat arrays: node ``i`` has the children ``2 i + 1`` and ``2 i + 2``."""

    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes): larger values go right
    value: np.ndarray  # (trees, leaves)
    base: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of features."""
        total, each, inner = np.full(len(rows), self.base), np.arange(len(rows)), self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), np.int64)
            while node.size and node[0] < inner:
                node = 2 * node + 1 + (rows[each, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15, smoothing: float = 2.0) -> Trees:
    """Boosts ``trees`` trees on the logistic loss, each split chosen from histograms of ``bins`` quantile bins.

    The same rows in any order give the same splits up to rounding.  Without rows
    the model says 0.5 for everything.
    """
    inner, leaves = 2**depth - 1, 2**depth
    share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves)), float(np.log(share / (1 - share))))
    if not len(rows):
        return model
    width = rows.shape[1]
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0, method="lower").T
    binned = np.stack([np.searchsorted(e, rows[:, f], "left") for f, e in enumerate(edges)], 1)
    cells, score = binned + np.arange(width) * bins, np.full(len(rows), model.base)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            at = ((node - first)[:, None] * (width * bins) + cells).ravel()
            g, h = (np.bincount(at, np.repeat(x, width), count * width * bins).reshape(count, width, bins) for x in (slope, bend))
            left_g, left_h = g.cumsum(2), h.cumsum(2)
            all_g, all_h = left_g[:, :, -1:], left_h[:, :, -1:]
            gain = left_g**2 / (left_h + smoothing) + (all_g - left_g) ** 2 / (all_h - left_h + smoothing) - all_g**2 / (all_h + smoothing)
            best = gain[:, :, :-1].reshape(count, -1).argmax(1)
            feature, cut = best // (bins - 1), best % (bins - 1)
            model.feature[t, first : first + count], model.threshold[t, first : first + count] = feature, edges[feature, cut]
            own = node - first
            node = 2 * node + 1 + (binned[np.arange(len(rows)), feature[own]] > cut[own])
        leaf = node - inner
        g, h = np.bincount(leaf, slope, leaves), np.bincount(leaf, bend, leaves)
        model.value[t] = rate * g / (h + smoothing)
        score += model.value[t][leaf]
    return model
