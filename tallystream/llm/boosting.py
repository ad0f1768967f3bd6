"""A small gradient-boosted tree classifier on binned features, for models that ship to every task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

TREES, DEPTH, BINS, RATE = 80, 4, 24, 0.3


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees: feature and threshold per inner node, value per leaf."""

    start: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        score = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[every, features[node]] > thresholds[node])
            score += leaves[node - (2**DEPTH - 1)]
        return 1 / (1 + np.exp(-score))


def fit_trees(rows: np.ndarray, labels: np.ndarray) -> BoostedTrees:
    """Fit log-odds of ``labels`` (0 or 1) by second-order boosting."""
    n, width = rows.shape
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, rows.T, strict=True)], axis=1)
    start = float(np.log((labels.sum() + 1) / (n - labels.sum() + 1)))
    score, trees = np.full(n, start), []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-score))
        slope, weight = labels - p, p * (1 - p)
        inner = 2**DEPTH - 1
        features, thresholds, node = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf), np.zeros(n, dtype=np.int64)
        for level in range(DEPTH):
            first, count = 2**level - 1, 2**level
            best = np.full(count, 1e-6)
            for f in range(width):
                cell = (node - first) * BINS + binned[:, f]
                g, h = (np.bincount(cell, weights=v, minlength=count * BINS).reshape(count, BINS).cumsum(axis=1) for v in (slope, weight))
                gain = g**2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                gain = gain[:, : len(edges[f])]
                for k in np.flatnonzero(gain.max(axis=1, initial=0) > best):
                    best[k], features[first + k], thresholds[first + k] = gain[k].max(), f, edges[f][gain[k].argmax()]
            node = 2 * node + 1 + (rows[np.arange(n), features[node]] > thresholds[node])
        leaf = node - inner
        leaves = RATE * np.bincount(leaf, weights=slope, minlength=inner + 1) / (np.bincount(leaf, weights=weight, minlength=inner + 1) + 1)
        score += leaves[leaf]
        trees.append((features, thresholds, leaves))
    return BoostedTrees(start, *(np.stack(part) for part in zip(*trees, strict=True)))
