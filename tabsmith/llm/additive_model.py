"""A generalised additive model with pairwise interactions for a yes/no label.

Every feature is cut into bins. Boosting visits the features in turn, fits a
tree of at most four leaves over one feature's bins to what the others leave
unexplained, and adds its values to that feature's lookup table. Then the pairs
of features that explain most of the rest get tables of their own. A score is
the sum of one table entry for each feature and pair, so it can be read off and
is a few vector additions for any number of rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class AdditiveModel:
    rounds: int = 150
    pair_rounds: int = 60
    pairs: int = 4
    bins: int = 32
    pair_bins: int = 8
    rate: float = 0.15
    #: Added to the weight of every leaf, so that leaves of few rows count little.
    prior: float = 2.0
    intercept: float = 0.0
    cuts: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pair_tables: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def fit(self, x: np.ndarray, y: np.ndarray) -> AdditiveModel:
        """Learn from rows ``x`` and 0/1 labels ``y``. Without any row scores are 0.5; with one class, near it."""
        rate = (y.sum() + 0.5) / (len(y) + 1)
        self.intercept = float(np.log(rate / (1 - rate)))
        steps = np.linspace(0, 1, self.bins + 1)[1:-1]
        self.cuts = [np.unique(np.quantile(column, steps)) if len(y) else np.zeros(0) for column in x.T]
        self.tables = [np.zeros(len(c) + 1) for c in self.cuts]
        self.pair_tables = {}
        if len(np.unique(y)) < 2:
            return self
        codes = self._codes(x)
        total = np.full(len(y), self.intercept)
        for _ in range(self.rounds):
            for table, code in zip(self.tables, codes):
                change = self._tree(*self._sums(code, len(table), total, y))
                table += change
                total += change[code]
        coarse = [code * self.pair_bins // len(table) for code, table in zip(codes, self.tables)]
        size = self.pair_bins
        both = {(i, j): coarse[i] * size + coarse[j] for i in range(len(codes)) for j in range(i)}
        gains = {}
        for pair, code in both.items():
            slope, weight = self._sums(code, size * size, total, y)
            gains[pair] = (slope**2 / (weight + self.prior)).sum()
        for pair in sorted(gains, key=gains.get, reverse=True)[: self.pairs]:
            self.pair_tables[pair] = np.zeros(size * size)
        for _ in range(self.pair_rounds):
            for pair, table in self.pair_tables.items():
                change = self._quarters(*(s.reshape(size, size) for s in self._sums(both[pair], size * size, total, y))).ravel()
                table += change
                total += change[both[pair]]
        return self

    def _codes(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(cuts, column, side="right") for cuts, column in zip(self.cuts, x.T)]

    @staticmethod
    def _sums(code: np.ndarray, size: int, total: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of each bin the slope of the log-likelihood and its curvature."""
        p = 1 / (1 + np.exp(-total))
        return np.bincount(code, y - p, size), np.bincount(code, p * (1 - p), size)

    def _tree(self, slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Values for all bins of the best tree of depth two."""
        leaves = [(0, len(slope))]
        for _ in range(2):
            leaves = [part for leaf in leaves for part in self._split(slope, weight, *leaf)]
        out = np.zeros(len(slope))
        for a, b in leaves:
            out[a:b] = self.rate * slope[a:b].sum() / (weight[a:b].sum() + self.prior)
        return out

    def _split(self, slope, weight, a: int, b: int) -> list[tuple[int, int]]:
        if b - a < 2:
            return [(a, b)]
        s, w = np.cumsum(slope[a:b]), np.cumsum(weight[a:b])
        gain = s[:-1] ** 2 / (w[:-1] + self.prior) + (s[-1] - s[:-1]) ** 2 / (w[-1] - w[:-1] + self.prior)
        at = a + 1 + int(gain.argmax())
        return [(a, at), (at, b)]

    def _quarters(self, slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Values for all cells of the best cut of a grid into four quarters."""
        s, w = slope.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)

        def quarters(x: np.ndarray) -> np.ndarray:
            """Sums above left, above right, below left and below right of every cut."""
            corner, right, below = x[:-1, :-1], x[:-1, -1:], x[-1:, :-1]
            return np.stack([corner, right - corner, below - corner, x[-1, -1] - right - below + corner])

        s, w = quarters(s), quarters(w) + self.prior
        i, j = np.unravel_index((s**2 / w).sum(0).argmax(), s.shape[1:])
        values = self.rate * s[:, i, j] / w[:, i, j]
        out = np.empty(slope.shape)
        out[: i + 1, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = values
        return out

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        codes = self._codes(x)
        total = np.full(len(x), self.intercept)
        for table, code in zip(self.tables, codes):
            total += table[code]
        coarse = [code * self.pair_bins // len(table) for code, table in zip(codes, self.tables)]
        for (i, j), table in self.pair_tables.items():
            total += table[coarse[i] * self.pair_bins + coarse[j]]
        return 1 / (1 + np.exp(-total))
