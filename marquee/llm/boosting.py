"""Gradient-boosted trees for yes/no decisions, fitted and applied with numpy.

Small on purpose: a few thousand labelled rows and a few dozen features. Each tree is
a full binary tree of fixed depth stored as arrays, so a fitted model is a few
kilobytes and scores a batch with a handful of array look-ups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    feature: np.ndarray  # (trees, 2**depth - 1) split features
    cut: np.ndarray  # (trees, 2**depth - 1) split thresholds; larger values go right
    leaf: np.ndarray  # (trees, 2**depth) log-odds added by each leaf
    prior: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of "yes" for each row of features."""
        total = np.full(len(rows), self.prior)
        every = np.arange(len(rows))
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            node = np.zeros(len(rows), dtype=np.int64)
            while len(rows) and node[0] < len(feature):
                node = 2 * node + 1 + (rows[every, feature[node]] > cut[node])
            total += leaf[node - len(feature)] if len(rows) else 0.0
        return 1 / (1 + np.exp(-total))


def _best_split(rows, grad, hess, cuts, smooth):
    """The feature and threshold that lower the loss most, or none."""
    best, found = 1e-6, (0, np.inf)
    g_all, h_all = grad.sum(), hess.sum()
    for f, edges in enumerate(cuts):
        if not len(edges) or not len(rows):
            continue
        place = np.searchsorted(edges, rows[:, f])
        g = np.cumsum(np.bincount(place, grad, len(edges) + 1))[:-1]
        h = np.cumsum(np.bincount(place, hess, len(edges) + 1))[:-1]
        gain = g**2 / (h + smooth) + (g_all - g) ** 2 / (h_all - h + smooth) - g_all**2 / (h_all + smooth)
        k = int(np.argmax(gain))
        if gain[k] > best:
            best, found = gain[k], (f, edges[k])
    return found


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees=40, depth=3, rate=0.3, smooth=1.0) -> BoostedTrees:
    """Fit trees one after another on the gradient of the logistic loss."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, 33)))[:-1] for column in rows.T]
    prior = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    total = np.full(len(rows), prior)
    inner = 2**depth - 1
    feature = np.zeros((trees, inner), dtype=np.int64)
    cut = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        grad, hess = labels - p, p * (1 - p)
        node = np.zeros(len(rows), dtype=np.int64)
        for k in range(inner):
            here = np.flatnonzero(node == k)
            feature[t, k], cut[t, k] = _best_split(rows[here], grad[here], hess[here], cuts, smooth)
            node[here] = 2 * k + 1 + (rows[here, feature[t, k]] > cut[t, k])
        node -= inner
        leaf[t] = rate * np.bincount(node, grad, inner + 1) / (np.bincount(node, hess, inner + 1) + smooth)
        total += leaf[t][node]
    return BoostedTrees(feature, cut, leaf, prior)
