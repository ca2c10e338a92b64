"""A generalised additive model with pairwise interactions, as lookup tables.

Each feature is cut into bins, and the score of a row is the sum of one table
entry per feature and one per chosen pair of features.  The tables are learned
by cyclic boosting: feature after feature, round after round, a tree with few
leaves is fitted to what the others leave unexplained and added to the table.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

BINS, PAIR_BINS = 64, 8


@dataclass
class AdditiveModel:
    """``cuts``: bin borders by feature; ``tables``: by feature; ``pairs``: by feature pair."""

    cuts: np.ndarray
    pair_cuts: np.ndarray
    base: float
    tables: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``features``."""
        total = np.full(len(features), self.base)
        for j, table in enumerate(self.tables):
            total += table[np.searchsorted(self.cuts[j], features[:, j])]
        coarse = {j: np.searchsorted(self.pair_cuts[j], features[:, j]) for pair in self.pairs for j in pair}
        for (a, b), table in self.pairs.items():
            total += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-total))


def _tree(gradient: np.ndarray, weight: np.ndarray, leaves: int) -> np.ndarray:
    """Leaf value for each bin of a tree that splits a row of bins where it gains most."""
    borders = [0, len(gradient)]
    g, w = (np.concatenate([[0], np.cumsum(x)]) for x in (gradient, weight))

    def gain(a, b):
        return (g[b] - g[a]) ** 2 / (w[b] - w[a] + 1)
    for _ in range(leaves - 1):
        best = (0.0, None)
        for a, b in zip(borders, borders[1:]):
            middle = np.arange(a + 1, b)
            if len(middle):
                gains = gain(a, middle) + gain(middle, b) - gain(a, b)
                best = max(best, (float(gains.max()), int(middle[gains.argmax()])), key=lambda x: x[0])
        if best[1] is None:
            break
        borders = sorted([*borders, best[1]])
    values = [(g[b] - g[a]) / (w[b] - w[a] + 1) for a, b in zip(borders, borders[1:])]
    return np.repeat(values, np.diff(borders))


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Values of the four quadrants of a grid around the best crossing point."""
    g, w = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (gradient, weight))
    n, best, out = len(gradient), -1.0, np.zeros_like(gradient)
    for i in range(1, n):
        for j in range(1, n):
            quadrants = [(slice(a, b), slice(c, d), g[b, d] - g[a, d] - g[b, c] + g[a, c],
                          w[b, d] - w[a, d] - w[b, c] + w[a, c])
                         for a, b in ((0, i), (i, n)) for c, d in ((0, j), (j, n))]
            gain = sum(q[2] ** 2 / (q[3] + 1) for q in quadrants)
            if gain > best:
                best = gain
                for rows, columns, up, size in quadrants:
                    out[rows, columns] = up / (size + 1)
    return out


def fit(features: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.15, leaves: int = 3,
        n_pairs: int = 4, pair_rounds: int = 40) -> AdditiveModel:
    """Learn the tables from ``features`` (rows by features) and 0/1 ``labels``.

    Without labels of both kinds the model returns their smoothed share.
    """
    n, width = features.shape
    share = (labels.sum() + 1) / (n + 2)
    base = float(np.log(share / (1 - share)))
    cuts, pair_cuts = (np.quantile(features, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T if n
                       else np.zeros((width, bins - 1)) for bins in (BINS, PAIR_BINS))
    tables, pairs = np.zeros((width, BINS)), {}
    if len(np.unique(labels)) < 2:
        return AdditiveModel(cuts, pair_cuts, base, tables, pairs)
    bins = np.array([np.searchsorted(cuts[j], features[:, j]) for j in range(width)])
    total = np.full(n, base)

    def residuals():
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)
    for _ in range(rounds):
        for j in range(width):
            left, weight = residuals()
            step = rate * _tree(np.bincount(bins[j], left, BINS), np.bincount(bins[j], weight, BINS), leaves)
            tables[j] += step
            total += step[bins[j]]
    coarse = np.array([np.searchsorted(pair_cuts[j], features[:, j]) for j in range(width)])

    def grid(a, b, values):
        return np.bincount(coarse[a] * PAIR_BINS + coarse[b], values, PAIR_BINS**2).reshape(PAIR_BINS, -1)
    left, weight = residuals()
    strength = {(a, b): (grid(a, b, left) ** 2 / (grid(a, b, weight) + 1)).sum()
                for a, b in combinations(range(width), 2)}
    pairs = {pair: np.zeros((PAIR_BINS, PAIR_BINS))
             for pair in sorted(strength, key=strength.get, reverse=True)[:n_pairs]}
    for _ in range(pair_rounds):
        for a, b in pairs:
            left, weight = residuals()
            step = rate * _pair_tree(grid(a, b, left), grid(a, b, weight))
            pairs[a, b] += step
            total += step[coarse[a], coarse[b]]
    return AdditiveModel(cuts, pair_cuts, base, tables, pairs)
