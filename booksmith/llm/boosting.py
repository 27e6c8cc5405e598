"""Gradient-boosted trees on binned features, for two classes, trained and applied in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, flattened: the children of node n are 2n+1 and 2n+2.

    `features` and `limits` have one row per tree and one column per inner node; `leaves` has one
    column per leaf. A row goes right where its feature exceeds the limit.
    """

    base: float
    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The probability of the second class for each row of features."""
        score = np.full(len(rows), self.base)
        everyone, inner = np.arange(len(rows)), self.features.shape[1]
        for features, limits, leaves in zip(self.features, self.limits, self.leaves, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            while inner and node[:1].size and node[0] < inner:
                node = 2 * node + 1 + (rows[everyone, features[node]] > limits[node])
            score += leaves[node - inner]
        return 1 / (1 + np.exp(-score))


def fit(rows: np.ndarray, truth: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
        least_weight: float = 3.0, penalty: float = 1.0) -> BoostedTrees:
    """Fits trees to 0/1 labels by second-order boosting of the logistic loss.

    Each feature is cut into at most BINS bins at its quantiles. A split needs `least_weight` of
    curvature on both sides; where none is worth it, all rows go left.
    """
    inner = 2 ** depth - 1
    count = rows.shape[1]
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(count)]
    binned = np.stack([np.searchsorted(c, rows[:, f], side="left") for f, c in enumerate(cuts)], axis=1)
    share = np.clip(truth.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    score = np.full(len(rows), base)
    features = np.zeros((trees, inner), dtype=np.int64)
    limits = np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    offsets = np.arange(count) * BINS
    for t in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, curve = chance - truth, np.maximum(chance * (1 - chance), 1e-9)
        node = np.zeros(len(rows), dtype=np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            cells = ((node - first)[:, None] * count * BINS + offsets + binned).ravel()
            slopes, curves = (np.bincount(cells, np.repeat(x, count), width * count * BINS).reshape(width, count, BINS).cumsum(axis=2)
                              for x in (slope, curve))
            all_slope, all_curve = slopes[:, :, -1:], curves[:, :, -1:]
            worth = (slopes ** 2 / (curves + penalty) + (all_slope - slopes) ** 2 / (all_curve - curves + penalty)
                     - all_slope ** 2 / (all_curve + penalty))
            worth[(curves < least_weight) | (all_curve - curves < least_weight)] = 0
            best = worth.reshape(width, -1).argmax(axis=1)
            for n in np.flatnonzero(worth.reshape(width, -1).max(axis=1) > 1e-6):
                feature, cut = divmod(int(best[n]), BINS)
                features[t, first + n], limits[t, first + n] = feature, cuts[feature][min(cut, len(cuts[feature]) - 1)]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), features[t, node]] > limits[t, node])
        leaf = node - inner
        leaves[t] = -rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + penalty)
        score += leaves[t, leaf]
    return BoostedTrees(base, features, limits, leaves)
