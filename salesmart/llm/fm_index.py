"""A full-text index of word sequences: suffix order, Burrows-Wheeler transform, wavelet ranks."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length.

    Each round sorts only suffixes that still tie with others.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    slots, positions, keys = np.arange(n), order, symbols[order]
    rank = np.full(2 * n + 1, -1, dtype=np.int64)
    length = 1
    while len(slots):
        new = np.ones(len(slots), dtype=bool)
        new[1:] = keys[1:] != keys[:-1]
        rank[positions] = np.maximum.accumulate(np.where(new, slots, 0))
        alone = new.copy()
        alone[:-1] &= new[1:]
        slots, positions = slots[~alone], positions[~alone]
        keys = rank[positions] * (n + 1) + rank[positions + length] + 1
        by_key = np.argsort(keys, kind="stable")
        positions, keys = positions[by_key], keys[by_key]
        order[slots] = positions
        length = min(2 * length, n)
    return order


class WaveletRanks:
    """Counts of any symbol before any position of a sequence, one bit of the symbol a level."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.shifts = range(max(1, int(alphabet - 1).bit_length()) - 1, -1, -1)
        self.ones, self.zeros = [], []
        for shift in self.shifts:
            bit = (symbols >> shift) & 1
            before = np.zeros(len(symbols) + 1, dtype=np.int32)
            np.cumsum(bit, out=before[1:])
            self.ones.append(before)
            self.zeros.append(len(symbols) - int(before[-1]))
            high = bit.astype(bool)
            symbols = np.concatenate([symbols[~high], symbols[high]])

    def rank(self, symbol: np.ndarray, *positions: np.ndarray) -> list[np.ndarray]:
        """How often ``symbol`` occurs before each of ``positions``."""
        start, ends = np.zeros(len(symbol), dtype=np.int64), list(positions)
        for shift, ones, zeros in zip(self.shifts, self.ones, self.zeros):
            high = ((symbol >> shift) & 1).astype(bool)
            start, *ends = (np.where(high, zeros + ones[p], p - ones[p]) for p in (start, *ends))
        return [end - start for end in ends]

    def at(self, position: np.ndarray) -> np.ndarray:
        """The symbols at ``position``."""
        symbol = np.zeros(len(position), dtype=np.int64)
        for ones, zeros in zip(self.ones, self.zeros):
            high = ones[position + 1] - ones[position]
            symbol = 2 * symbol + high
            position = np.where(high == 1, zeros + ones[position], position - ones[position])
        return symbol


class FMIndex:
    """Finds phrases in a sequence of symbols 0 .. ``alphabet`` - 1 without scanning it.

    Text positions are kept for every ``step``-th suffix only; others are reached by walking back.
    """

    def __init__(self, symbols: np.ndarray, alphabet: int, step: int = 4):
        order = suffix_array(symbols)
        self.size = len(symbols)
        self.ranks = WaveletRanks(symbols[order - 1], alphabet)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=alphabet))])
        self.sampled = np.flatnonzero(order % step == 0)
        self.sampled_positions = order[self.sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of sorted suffixes that begin with each row of ``phrases``, read backwards."""
        low, high = np.zeros(len(phrases), dtype=np.int64), np.full(len(phrases), self.size, dtype=np.int64)
        live = np.arange(len(phrases))
        for column in phrases.T[::-1]:
            symbol = column[live]
            below, upto = self.ranks.rank(symbol, low[live], high[live])
            low[live], high[live] = self.before[symbol] + below, self.before[symbol] + upto
            live = live[upto > below]
        return low, high

    def locate(self, slots: np.ndarray) -> np.ndarray:
        """Text positions of the suffixes at ``slots`` of the sorted order."""
        positions, walked = np.empty(len(slots), dtype=np.int64), 0
        waiting = np.arange(len(slots))
        while len(waiting):
            near = np.minimum(np.searchsorted(self.sampled, slots), len(self.sampled) - 1)
            known = self.sampled[near] == slots
            positions[waiting[known]] = self.sampled_positions[near[known]] + walked
            waiting, slots = waiting[~known], slots[~known]
            symbol = self.ranks.at(slots)
            slots = self.before[symbol] + self.ranks.rank(symbol, slots)[0]
            walked += 1
        return positions
