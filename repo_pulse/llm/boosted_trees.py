"""Histogram gradient-boosted trees for a two-class score, trained on a bounded sample.

Features are cut into bins once; every level of a tree then needs only sums of gradients per
node and bin. The trained trees are complete and stored as arrays (one row per tree), so
scoring walks all trees of a batch at once with array indexing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class BoostedTrees:
    """Trees of equal depth: node ``i`` has the children ``2 i + 1`` and ``2 i + 2``."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        total = np.full(len(x), self.base)
        depth = int(np.log2(self.leaf.shape[1])) if len(self.leaf) else 0
        rows, trees = np.arange(len(x))[:, None], np.arange(len(self.leaf))[None, :]
        node = np.zeros((len(x), len(self.leaf)), dtype=np.int64)
        for _ in range(depth):
            node = 2 * node + 1 + (x[rows, self.feature[trees, node]]
                                   > self.threshold[trees, node])
        total += self.leaf[trees, node - (2 ** depth - 1)].sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2,
        smooth: float = 5.0) -> BoostedTrees:
    """Fit log-loss trees. With no rows, or rows of one class, the score is constant."""
    rate_one = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(rate_one / (1 - rate_one)))
    inner = 2 ** depth - 1
    empty = BoostedTrees(base, np.zeros((0, inner), int), np.zeros((0, inner)),
                         np.zeros((0, inner + 1)))
    if not len(y) or y.min() == y.max():
        return empty
    cuts = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0, method="lower")
    binned = np.stack([np.searchsorted(cuts[:, f], x[:, f]) for f in range(x.shape[1])])
    total, grown = np.full(len(y), base), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        grad, hess = y - p, p * (1 - p)
        feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            gain = np.zeros((len(binned), width, BINS))
            for f, bins in enumerate(binned):
                at = (node - first) * BINS + bins
                g, h = (np.bincount(at, w, width * BINS).reshape(width, BINS).cumsum(axis=1)
                        for w in (grad, hess))
                gain[f] = (g ** 2 / (h + smooth) + (g[:, -1:] - g) ** 2
                           / (h[:, -1:] - h + smooth) - g[:, -1:] ** 2 / (h[:, -1:] + smooth))
            gain[:, :, -1] = 0
            best = gain.transpose(1, 0, 2).reshape(width, -1)
            choice = best.argmax(axis=1)
            split = np.full(width, BINS)
            for i in np.flatnonzero(best.max(axis=1) > 1e-6):
                feature[first + i], split[i] = divmod(int(choice[i]), BINS)
                threshold[first + i] = cuts[split[i], feature[first + i]]
            local = node - first
            node = 2 * node + 1 + (binned[feature[node], np.arange(len(y))] > split[local])
        at = node - inner
        leaf = rate * np.bincount(at, grad, inner + 1) / (np.bincount(at, hess, inner + 1) + smooth)
        total = total + leaf[at]
        grown.append((feature, threshold, leaf))
    return BoostedTrees(base, *(np.stack(part) for part in zip(*grown)))
