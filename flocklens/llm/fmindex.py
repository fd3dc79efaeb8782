"""FM-index over a sequence of integer symbols, searched many phrases at a time.

The Burrows-Wheeler transform of the sequence sits in a wavelet tree (one bit
vector with running counts per bit of a symbol), which answers how often a
symbol occurs before a position.  Backward search narrows a phrase to its
range of suffixes; positions come from suffixes sampled at regular places.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 8  # every so many positions, a suffix keeps its position


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length."""
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    width = 1
    while True:
        after = np.zeros(n, np.int64)
        after[:n - width] = rank[width:] + 1
        key = rank * (n + 2) + after
        order = np.argsort(key, kind="stable")
        new = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        rank = np.empty(n, np.int64)
        rank[order] = new
        width *= 2
        if new[-1] == n - 1 or width >= n:
            return order


class FMIndex:
    """Index of ``symbols``, which are positive; 0 is the end mark added here."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(np.asarray(symbols, np.int64), 0)
        order = suffix_order(text)
        transform = text[order - 1]
        self.size = len(text)
        self.starts = np.concatenate(([0], np.cumsum(np.bincount(text))))
        self.bits = max(1, int(text.max()).bit_length())
        self.transform = transform
        self.ones = []
        level = transform
        for bit in range(self.bits - 1, -1, -1):
            ones = level >> bit & 1
            self.ones.append(np.concatenate(([0], np.cumsum(ones))).astype(np.int32))
            level = np.concatenate((level[ones == 0], level[ones == 1]))
        sampled = order % SAMPLE == 0
        self.sampled = sampled
        self.sample_rank = np.cumsum(sampled) - 1
        self.samples = order[sampled]

    def rank(self, symbol: np.ndarray, before: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each position."""
        low, high = np.zeros_like(before), before
        for ones, bit in zip(self.ones, range(self.bits - 1, -1, -1)):
            one = symbol >> bit & 1 == 1
            zeros = self.size - ones[-1]
            low = np.where(one, zeros + ones[low], low - ones[low])
            high = np.where(one, zeros + ones[high], high - ones[high])
        return high - low

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix range (low, high) of every row of ``phrases``, by backward search."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.size, np.int64)
        for symbol in phrases.T[::-1]:
            known = symbol < len(self.starts) - 1
            symbol = np.where(known, symbol, 0)
            low = self.starts[symbol] + self.rank(symbol, low)
            high = np.where(known, self.starts[symbol] + self.rank(symbol, high), low)
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each suffix row: step back until a sampled suffix."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while (open_rows := np.flatnonzero(~self.sampled[rows])).size:
            at = rows[open_rows]
            symbol = self.transform[at]
            rows[open_rows] = self.starts[symbol] + self.rank(symbol, at)
            steps[open_rows] += 1
        return self.samples[self.sample_rank[rows]] + steps
