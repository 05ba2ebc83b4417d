"""An FM-index over word codes in numpy, for many backward searches at once."""

from __future__ import annotations

import numpy as np


class RankedBits:
    """A bit vector that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class FmIndex:
    """Index of a text of symbols (0 separates its parts) for patterns of up to ``depth`` symbols.

    Suffixes are sorted by their first ``depth`` symbols only, which is all that such patterns see.  The
    transformed text is kept in a wavelet matrix, one ranked bit vector per bit of a symbol.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self.n, self.levels = len(text), max(1, int(text.max(initial=1)).bit_length())
        order = self._sorted_suffixes(text, depth)
        self.order = order
        column = text[order - 1]  # the symbol before each suffix
        counts = np.bincount(text, minlength=(1 << self.levels) + 1)
        smaller = np.cumsum(counts) - counts
        symbols, self.bits, self.zeros = column, [], []
        for level in reversed(range(self.levels)):
            bit = (symbols >> level & 1).astype(np.uint8)
            self.bits.append(RankedBits(bit))
            self.zeros.append(int(len(bit) - bit.sum()))
            symbols = np.concatenate((symbols[bit == 0], symbols[bit == 1]))
        first = np.zeros(len(counts), np.int64)
        edges = np.flatnonzero(np.diff(symbols, prepend=-1))
        first[symbols[edges]] = edges
        self.shift = smaller - first

    @staticmethod
    def _sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
        """Start of each suffix in the order of its first ``depth`` symbols; ranks double in reach."""
        rank, reach = text.astype(np.uint64), 1
        while True:
            step = min(reach, depth - reach)
            ahead = np.zeros_like(rank)
            ahead[: len(rank) - step] = rank[step:]
            key = rank * np.uint64(int(rank.max()) + 1) + ahead if step else rank
            order = np.argsort(key, kind="stable")
            reach += step
            if reach >= depth:
                return order
            new = np.empty_like(rank)
            new[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0)
            rank = new

    def extend_left(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix ranges of the patterns with one more symbol in front."""
        at = np.concatenate((low, high))
        both = np.concatenate((symbol, symbol))
        for k, (bits, zeros) in enumerate(zip(self.bits, self.zeros)):
            ones = bits.ones(at)
            at = np.where(both >> (self.levels - 1 - k) & 1, zeros + ones, at - ones)
        at += self.shift[both]
        return at[: len(low)], at[len(low) :]

    def search(self, text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of the patterns text[start : start + length], each known to occur.

        A range of one suffix cannot get smaller, so its search ends early."""
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), self.n, np.int64)
        open_ = np.arange(len(starts))
        for k in reversed(range(length)):
            low[open_], high[open_] = self.extend_left(text[starts[open_] + k], low[open_], high[open_])
            open_ = open_[high[open_] - low[open_] > 1]
        return low, high
