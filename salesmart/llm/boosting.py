"""Gradient-boosted regression trees for a yes/no label, on binned features."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Log-odds as a sum of complete trees of one depth, each split on one feature's threshold."""

    def __init__(self, trees: int = 30, depth: int = 4, rate: float = 0.3, bins: int = 32, smoothing: float = 1.0):
        self.trees, self.depth, self.rate, self.bins, self.smoothing = trees, depth, rate, bins, smoothing
        self.base, self.fitted = 0.0, []

    def fit(self, rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Newton steps on the log loss; every node takes the split with the largest gain."""
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, self.bins + 1)[1:-1])) for column in rows.T]
        binned = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, rows.T)])
        share = np.clip(labels.mean(), 0.01, 0.99)
        self.base = float(np.log(share / (1 - share)))
        scores = np.full(len(rows), self.base)
        for _ in range(self.trees):
            chance = 1 / (1 + np.exp(-scores))
            slope, curve = labels - chance, chance * (1 - chance)
            node = np.zeros(len(rows), dtype=np.int64)
            features, limits = [], []
            for level in range(self.depth):
                width = 2 ** level
                gains, cuts = [], []
                for column in binned:
                    cell = node * self.bins + column
                    g, h = (np.bincount(cell, w, width * self.bins).reshape(width, -1).cumsum(axis=1) for w in (slope, curve))
                    gain = (g ** 2 / (h + self.smoothing) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + self.smoothing))
                    cuts.append(gain.argmax(axis=1))
                    gains.append(gain.max(axis=1))
                best = np.argmax(gains, axis=0)
                cut = np.array(cuts)[best, np.arange(width)]
                features.append(best)
                limits.append(np.array([edges[f][c] if c < len(edges[f]) else np.inf for f, c in zip(best, cut)]))
                node = 2 * node + (binned[best[node], np.arange(len(rows))] > cut[node])
            g, h = (np.bincount(node, w, 2 ** self.depth) for w in (slope, curve))
            leaves = self.rate * g / (h + self.smoothing)
            scores += leaves[node]
            self.fitted.append((features, limits, leaves))
        return self

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        scores, each = np.full(len(rows), self.base), np.arange(len(rows))
        for features, limits, leaves in self.fitted:
            node = np.zeros(len(rows), dtype=np.int64)
            for feature, limit in zip(features, limits):
                node = 2 * node + (rows[each, feature[node]] > limit[node])
            scores += leaves[node]
        return scores
