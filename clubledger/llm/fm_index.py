"""An FM-index over integer symbols: find and locate many phrases at once in numpy."""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by prefix doubling; every 0 is a separator unlike any other."""
    breaks = text == 0
    rank = np.where(breaks, np.cumsum(breaks) - 1, text.astype(np.int64) + breaks.sum())
    width = 1
    while True:
        after = np.append(rank[width:] + 1, np.zeros(min(width, len(rank)), np.int64))
        key = rank * (rank.max() + 2) + after
        order = np.argsort(key, kind="stable")
        place = np.cumsum(np.append(0, np.diff(key[order]) != 0))
        rank[order] = place
        if place[-1] == len(text) - 1:
            return order
        width *= 2


class Ranks:
    """A wavelet tree in its matrix form: how often a symbol stands before a position."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in reversed(range(max(1, int(symbols.max()).bit_length()))):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, np.append(0, np.cumsum(ones)), len(symbols) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def before(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        starts = np.zeros_like(ends)
        for bit, ones, zeros in self.levels:
            one = (symbols >> bit & 1).astype(bool)
            starts = np.where(one, zeros + ones[starts], starts - ones[starts])
            ends = np.where(one, zeros + ones[ends], ends - ones[ends])
        return ends - starts


class FMIndex:
    """Index of one shard: stretches of positive symbols, each closed by a 0.

    Positions are sampled every ``every`` symbols and at each stretch's first
    one, so that locating an occurrence never steps over a separator.
    """

    def __init__(self, text: np.ndarray, every: int = 16):
        order = suffix_order(text)
        self.last = text[order - 1]
        self.ranks = Ranks(self.last)
        self.first = np.append(0, np.cumsum(np.bincount(text)))
        self.sampled = (order % every == 0) | (self.last == 0)
        self.samples = order[self.sampled]
        self.sample_at = np.cumsum(self.sampled) - 1

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of the phrases (one a row, equally long): phrase numbers and start positions."""
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        for column in reversed(range(phrases.shape[1])):
            symbols = phrases[which, column]
            known = symbols < len(self.first) - 1
            which, symbols, low, high = which[known], symbols[known], low[known], high[known]
            low = self.first[symbols] + self.ranks.before(symbols, low)
            high = self.first[symbols] + self.ranks.before(symbols, high)
            found = low < high
            which, low, high = which[found], low[found], high[found]
        counts = high - low
        rows = np.repeat(low - np.append(0, np.cumsum(counts)[:-1]), counts) + np.arange(counts.sum())
        return np.repeat(which, counts), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix ranks: step back to the next sampled position and add the steps."""
        found = np.empty(len(rows), np.int64)
        waiting, steps = np.arange(len(rows)), 0
        while len(waiting):
            done = self.sampled[rows]
            found[waiting[done]] = self.samples[self.sample_at[rows[done]]] + steps
            waiting, rows = waiting[~done], rows[~done]
            rows = self.first[self.last[rows]] + self.ranks.before(self.last[rows], rows)
            steps += 1
        return found
