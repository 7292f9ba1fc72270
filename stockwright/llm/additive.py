"""Generalised additive models with pairwise interactions, by cyclic boosting.

Each feature is cut into bins.  In every round each feature in turn gets one
shallow tree, fitted to what the model still gets wrong and added to the
feature's table of values, one per bin; so features share the credit instead of
the first taking it all.  The pairs of features that explain most of the rest
then get tables over both bins in the same way.  A score is a sum of looked-up
values, so every contribution can be read from its table.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

# Added to the curvature of each leaf, so that small leaves stay near zero.
RIDGE = 5.0


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class AdditiveModel:
    """Bin edges and value tables of the features, and tables of feature pairs."""

    start: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, f], "right") for f, e in enumerate(self.edges)], 1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        b = self.bins(x) if len(x) else np.zeros((0, len(self.edges)), int)
        total = np.full(len(x), self.start)
        for f, table in enumerate(self.tables):
            total += table[b[:, f]]
        for f, g, table in self.pairs:
            total += table[b[:, f], b[:, g]]
        return sigmoid(total)


def _cut(slope: np.ndarray, curve: np.ndarray) -> tuple[float, int]:
    """The best place to cut a row of bins in two, and what the cut gains."""
    s, c = np.cumsum(slope), np.cumsum(curve)
    gain = (s[:-1] ** 2 / (c[:-1] + RIDGE) + (s[-1] - s[:-1]) ** 2 / (c[-1] - c[:-1] + RIDGE)
            - s[-1] ** 2 / (c[-1] + RIDGE))
    at = int(np.argmax(gain)) if len(gain) else 0
    return (float(gain[at]) if len(gain) else 0.0), at + 1


def _leaf(slope: np.ndarray, curve: np.ndarray) -> float:
    return float(slope.sum() / (curve.sum() + RIDGE))


def _tree(slope: np.ndarray, curve: np.ndarray, depth: int) -> np.ndarray:
    """A shallow tree over one feature's bins, as one value per bin."""
    gain, at = _cut(slope, curve)
    if not depth or gain <= 1e-9:
        return np.full(len(slope), _leaf(slope, curve))
    return np.concatenate([_tree(slope[:at], curve[:at], depth - 1),
                           _tree(slope[at:], curve[at:], depth - 1)])


def _pair_tree(slope: np.ndarray, curve: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree of one cut of the first feature and one of the second on either side."""
    best, out = 0.0, np.zeros_like(slope)
    for at in range(1, len(slope)):
        gain, parts = 0.0, []
        for rows in (slice(0, at), slice(at, None)):
            s, c = slope[rows].sum(0), curve[rows].sum(0)
            more, cut = _cut(s, c)
            gain += more + s.sum() ** 2 / (c.sum() + RIDGE)
            parts.append((rows, cut, _leaf(s[:cut], c[:cut]), _leaf(s[cut:], c[cut:])))
        if gain > best:
            best, out = gain, np.zeros_like(slope)
            for rows, cut, low, high in parts:
                out[rows, :cut], out[rows, cut:] = low, high
    return best, out


def fit(x: np.ndarray, y: np.ndarray, bins: int = 32, rounds: int = 150, pair_rounds: int = 40,
        n_pairs: int = 6, rate: float = 0.15) -> AdditiveModel:
    """Fit labels 0 and 1.  Without rows, every score is 0.5; with one label, near that label."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    start = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) if len(x)
             else np.zeros(0) for f in range(x.shape[1])]
    model = AdditiveModel(start, edges, [np.zeros(len(e) + 1) for e in edges], [])
    if not len(x) or y.min() == y.max():
        return model
    b = model.bins(x)
    total = np.full(len(x), start)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = sigmoid(total)
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for f, table in enumerate(model.tables):
            error, weight = slopes()
            step = rate * _tree(np.bincount(b[:, f], error, len(table)),
                                np.bincount(b[:, f], weight, len(table)), 2)
            table += step
            total += step[b[:, f]]

    def grid(f: int, g: int) -> tuple[float, np.ndarray]:
        shape = len(model.tables[f]), len(model.tables[g])
        cell = b[:, f] * shape[1] + b[:, g]
        error, weight = slopes()
        return _pair_tree(np.bincount(cell, error, shape[0] * shape[1]).reshape(shape),
                          np.bincount(cell, weight, shape[0] * shape[1]).reshape(shape))

    gains = sorted(((grid(f, g)[0], f, g) for f, g in combinations(range(x.shape[1]), 2)), reverse=True)
    for _, f, g in gains[:n_pairs]:
        model.pairs.append((f, g, np.zeros((len(model.tables[f]), len(model.tables[g])))))
    for _ in range(pair_rounds):
        for f, g, table in model.pairs:
            step = rate * grid(f, g)[1]
            table += step
            total += step[b[:, f], b[:, g]]
    return model
