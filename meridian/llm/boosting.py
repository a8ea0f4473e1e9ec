"""Small gradient-boosted trees with monotonic constraints, kept as flat NumPy arrays.

All trees are complete trees of the same depth, so a forest is three arrays
(feature, threshold, leaf value) and scoring walks every tree for every row at
once. A constrained feature can only push the score one way: splits that would
break the order are refused, and each side's later leaves stay on its side of
the split's midpoint.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Forest:
    """``feature`` and ``threshold``: (trees, inner nodes); ``value``: (trees, leaves); ``base``: start score."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        trees, inner = self.feature.shape
        if not trees or not len(x):
            return np.full(len(x), _sigmoid(self.base))
        rows, tree = np.arange(len(x))[:, None], np.arange(trees)[None, :]
        node = np.zeros((len(x), trees), np.int64)
        for _ in range(int(np.log2(inner + 1))):
            right = x[rows, self.feature[tree, node]] > self.threshold[tree, node]
            node = 2 * node + 1 + right
        return _sigmoid(self.base + self.value[tree, node - inner].sum(axis=1))


def _sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -60, 60)))


def fit(
    x: np.ndarray, y: np.ndarray, monotone: np.ndarray,
    trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64, penalty: float = 1.0, least: int = 10,
) -> Forest:
    """Boost ``trees`` trees on logistic loss; ``monotone`` holds -1, 0 or 1 for each feature.

    Without rows, or with one class only, the forest has no trees and returns
    the smoothed share of label 1.
    """
    inner = 2**depth - 1
    base = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))) if len(y) else 0.0
    if not len(y) or y.min() == y.max():
        return Forest(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)), base)
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T)], axis=1)
    feature, threshold = np.zeros((trees, inner), int), np.full((trees, inner), np.inf)
    value, score = np.zeros((trees, inner + 1)), np.full(len(y), base)
    for t in range(trees):
        p = _sigmoid(score)
        grad, hess = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        for n in range(inner):
            rows = np.flatnonzero(node == n)
            best = _best_split(binned[rows], grad[rows], hess[rows], cuts, monotone, low[n], high[n], penalty, least)
            middle = None
            if best:
                f, cut, middle = best
                feature[t, n], threshold[t, n] = f, cuts[f][cut]
                node[rows] = 2 * n + 1 + (binned[rows, f] > cut)
            else:
                node[rows] = 2 * n + 1
            for child in (2 * n + 1, 2 * n + 2):
                low[child], high[child] = low[n], high[n]
            if best and monotone[f]:
                lesser = 2 * n + 1 if monotone[f] > 0 else 2 * n + 2
                high[lesser] = middle
                low[4 * n + 3 - lesser] = middle
        for leaf in range(inner + 1):
            rows = node == leaf + inner
            raw = grad[rows].sum() / (hess[rows].sum() + penalty)
            value[t, leaf] = rate * np.clip(raw, low[leaf + inner], high[leaf + inner])
        score += value[t, node - inner]
    return Forest(feature, threshold, value, base)


def _best_split(binned, grad, hess, cuts, monotone, low, high, penalty, least):
    """(feature, bin, midpoint of both sides' values) of the split that gains most, or None."""
    best, found = 1e-6, None
    if len(grad) < 2 * least:
        return None
    total_g, total_h = grad.sum(), hess.sum()
    for f, edges in enumerate(cuts):
        if not len(edges):
            continue
        size = len(edges) + 1
        g = np.cumsum(np.bincount(binned[:, f], grad, size))[:-1]
        h = np.cumsum(np.bincount(binned[:, f], hess, size))[:-1]
        n = np.cumsum(np.bincount(binned[:, f], minlength=size))[:-1]
        left = np.clip(g / (h + penalty), low, high)
        right = np.clip((total_g - g) / (total_h - h + penalty), low, high)
        gain = g**2 / (h + penalty) + (total_g - g) ** 2 / (total_h - h + penalty) - total_g**2 / (total_h + penalty)
        fair = (n >= least) & (len(grad) - n >= least) & (monotone[f] * (right - left) >= 0)
        gain = np.where(fair, gain, -np.inf)
        if gain.max() > best:
            cut = int(gain.argmax())
            best, found = gain[cut], (f, cut, (left[cut] + right[cut]) / 2)
    return found
