"""A full-text index of integer sequences: suffix order, its Burrows-Wheeler transform, and ranks from a wavelet matrix."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order, by prefix doubling.

    Symbol 0 separates sequences. Each separator sorts before the next one, so no comparison runs on into
    the following sequence and the number of rounds is logarithmic in the longest one.
    """
    n = len(symbols)
    breaks = symbols == 0
    rank = np.where(breaks, np.cumsum(breaks) - 1, symbols + int(breaks.sum()))
    width = 1
    while True:
        follow = np.zeros(n, np.int64)
        follow[:n - width] = rank[width:] + 1
        key = rank * (int(rank.max()) + 2) + follow
        order = np.argsort(key)
        key = key[order]
        fresh = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        if n == 0 or fresh[-1] == n - 1:
            return order
        rank = np.empty(n, np.int64)
        rank[order] = fresh
        width = min(2 * width, n)


class WaveletMatrix:
    """How often a symbol occurs before a position, for many symbols and positions at once."""

    def __init__(self, symbols: np.ndarray, bits: int) -> None:
        self.levels = []
        for level in reversed(range(bits)):
            ones = (symbols >> level & 1).astype(bool)
            self.levels.append((level, np.concatenate([[0], np.cumsum(ones)]).astype(np.int32), int(len(ones) - ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        first, last = np.zeros(len(positions), np.int64), positions
        for level, ones, zeros in self.levels:
            up = (symbols >> level & 1).astype(bool)
            first = np.where(up, zeros + ones[first], first - ones[first])
            last = np.where(up, zeros + ones[last], last - ones[last])
        return last - first


class FMIndex:
    """Finds phrases in a text of symbols, in which 0 separates sequences.

    The text position of every ``step``-th symbol, and of each sequence's first, is stored; the others are
    found by walking back to one of those.
    """

    def __init__(self, symbols: np.ndarray, step: int = 8) -> None:
        self.symbols = np.append(symbols, 0).astype(np.int64)
        order = suffix_order(self.symbols)
        self.before = self.symbols[order - 1]  # the Burrows-Wheeler transform
        self.first_row = np.concatenate([[0], np.cumsum(np.bincount(self.symbols))])
        self.ranks = WaveletMatrix(self.before, int(self.symbols.max()).bit_length())
        stored = (order % step == 0) | (self.before == 0)
        self.stored, self.stored_before, self.positions = stored, np.cumsum(stored) - 1, order[stored]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrases (one a row, of equal length) that occur: their numbers and ranges of rows in suffix order."""
        found = np.flatnonzero((phrases < len(self.first_row) - 1).all(1))
        low, high = np.zeros(len(found), np.int64), np.full(len(found), len(self.symbols))
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[found, column]
            low = self.first_row[symbol] + self.ranks.rank(symbol, low)
            high = self.first_row[symbol] + self.ranks.rank(symbol, high)
            left = low < high
            found, low, high = found[left], low[left], high[left]
        return found, low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of rows in suffix order."""
        positions = np.zeros(len(rows), np.int64)
        walking, steps = np.arange(len(rows)), 0
        while len(walking):
            done = self.stored[rows]
            positions[walking[done]] = self.positions[self.stored_before[rows[done]]] + steps
            walking, rows = walking[~done], rows[~done]
            symbol = self.before[rows]
            rows = self.first_row[symbol] + self.ranks.rank(symbol, rows)
            steps += 1
        return positions
