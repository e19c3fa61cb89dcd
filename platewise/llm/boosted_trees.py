"""Gradient-boosted trees in numpy, with monotonic constraints.

A fitted model is a few flat node arrays.  Scoring walks all rows down all trees
at once: one array step per tree level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass
class Trees:
    """Complete binary trees; node ``i`` of a tree has the children ``2i + 1`` and ``2i + 2``."""

    base: float
    feature: np.ndarray  # tree x inner node
    threshold: np.ndarray  # go right above it
    value: np.ndarray  # tree x leaf

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        trees, inner = self.feature.shape
        node = np.zeros((len(x), trees), np.int64)
        tree, row = np.arange(trees), np.arange(len(x))[:, None]
        while trees and node[0:1].max(initial=0) < inner and len(x):
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.threshold[tree, node])
        return self.base + self.value[tree, node - inner].sum(1)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(x)))


def fit(
    x: np.ndarray,
    y: np.ndarray,
    directions: np.ndarray,
    trees: int = 60,
    depth: int = 4,
    rate: float = 0.2,
    penalty: float = 2.0,
) -> Trees:
    """Fit log-odds of ``y`` (0 or 1).

    ``directions`` says for each feature whether the score may only rise (1), only
    fall (-1) or do either (0) as the feature grows.  A split that breaks this is
    refused, and the leaves on its two sides are kept apart by their midpoint.
    """
    inner, features = 2**depth - 1, x.shape[1]
    if not len(y) or y.min() == y.max():
        base = 5.0 if not len(y) or y[0] else -5.0
        return Trees(base, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1])) for f in range(features)]
    bins = np.stack([np.searchsorted(e, x[:, f]) for f, e in enumerate(edges)], 1)
    cut = np.array([np.pad(e, (0, BINS - len(e)), constant_values=np.inf) for e in edges])
    base = float(np.log(y.mean() / (1 - y.mean())))
    score = np.full(len(y), base)
    all_feature, all_threshold, all_value = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, hessian = y - p, p * (1 - p)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            key = ((node - first)[:, None] * features + np.arange(features)) * BINS + bins
            shape = (width, features, BINS)
            sums = [
                np.bincount(key.ravel(), np.repeat(v, features), width * features * BINS).reshape(shape).cumsum(2)
                for v in (gradient, hessian)
            ]
            (g, h), (all_g, all_h) = sums, (s[:, :, -1:] for s in sums)
            bounds = (low[first : first + width, None, None], high[first : first + width, None, None])
            left, right = np.clip(g / (h + penalty), *bounds), np.clip((all_g - g) / (all_h - h + penalty), *bounds)
            whole = np.clip(all_g / (all_h + penalty), *bounds)
            worth = lambda w, a, b: a * w - 0.5 * (b + penalty) * w * w
            gain = worth(left, g, h) + worth(right, all_g - g, all_h - h) - worth(whole, all_g, all_h)
            allowed = ((right - left) * directions[:, None] >= 0) & (h > 1) & (all_h - h > 1) & np.isfinite(cut)
            gain = np.where(allowed, gain, 0).reshape(width, -1)
            best = gain.argmax(1)
            for k in range(width):
                f, b, at = best[k] // BINS, best[k] % BINS, first + k
                low[2 * at + 1 : 2 * at + 3], high[2 * at + 1 : 2 * at + 3] = low[at], high[at]
                if gain[k, best[k]] <= 1e-6:
                    continue
                feature[at], threshold[at] = f, cut[f, b]
                middle = (left[k, f, b] + right[k, f, b]) / 2
                if directions[f]:
                    upper, lower = (2 * at + 1, 2 * at + 2) if directions[f] > 0 else (2 * at + 2, 2 * at + 1)
                    high[upper], low[lower] = min(high[upper], middle), max(low[lower], middle)
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > threshold[node])
        leaf = node - inner
        g, h = (np.bincount(leaf, v, inner + 1) for v in (gradient, hessian))
        value = rate * np.clip(g / (h + penalty), low[inner:], high[inner:])
        score += value[leaf]
        all_feature.append(feature)
        all_threshold.append(threshold)
        all_value.append(value)
    return Trees(base, np.array(all_feature), np.array(all_threshold), np.array(all_value))
