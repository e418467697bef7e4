"""Gradient-boosted trees for two classes, small enough to send along with a task."""

from __future__ import annotations

import numpy as np

BINS = 32


class BoostedTrees:
    """Complete binary trees of one depth, fitted to the logistic loss with second-order steps."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2,
                 smallest: float = 5.0):
        quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
        self.depth, self.start = depth, float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
        self.feature = np.zeros((trees, 2**depth - 1), dtype=np.int64)
        self.above = np.full((trees, 2**depth - 1), np.inf)
        self.leaf = np.zeros((trees, 2**depth))
        edges = [np.unique(np.quantile(column, quantiles)) for column in x.T]
        binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)])
        total = np.full(len(y), self.start)
        for t in range(trees):
            p = 1 / (1 + np.exp(-total))
            slope, curve, node = p - y, p * (1 - p), np.zeros(len(y), dtype=np.int64)
            for level in range(depth):
                first, n = 2**level - 1, 2**level
                self._split(t, first, n, binned, edges, node, slope, curve, smallest)
                here = first + node
                node = 2 * node + (x[np.arange(len(y)), self.feature[t, here]] > self.above[t, here])
            g, h = (np.bincount(node, weights=w, minlength=2**depth) for w in (slope, curve))
            self.leaf[t] = -rate * g / (h + 1)
            total += self.leaf[t, node]

    def _split(self, t, first, n, binned, edges, node, slope, curve, smallest) -> None:
        """Choose feature and threshold with the highest gain for each node of one level."""
        best = np.full(n, 1e-6)
        for f, bins in enumerate(binned):
            place = node * BINS + bins
            g, h = (np.bincount(place, weights=w, minlength=n * BINS).reshape(n, BINS) for w in (slope, curve))
            left_g, left_h = g.cumsum(axis=1), h.cumsum(axis=1)
            all_g, all_h = left_g[:, -1:], left_h[:, -1:]
            gain = left_g**2 / (left_h + 1) + (all_g - left_g)**2 / (all_h - left_h + 1) - all_g**2 / (all_h + 1)
            gain[(left_h < smallest / 4) | (all_h - left_h < smallest / 4)] = 0
            gain = gain[:, :len(edges[f])]
            if gain.shape[1]:
                cut = gain.argmax(axis=1)
                better = gain[np.arange(n), cut] > best
                best = np.where(better, gain[np.arange(n), cut], best)
                nodes = first + np.flatnonzero(better)
                self.feature[t, nodes], self.above[t, nodes] = f, edges[f][cut[better]]

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """Log odds of class one for every row."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, above, leaf in zip(self.feature, self.above, self.leaf):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > above[node])
            total += leaf[node - len(feature)]
        return total
