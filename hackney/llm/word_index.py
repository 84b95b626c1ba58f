"""A compressed full-text index over words, searched for many texts at once."""

from __future__ import annotations

from collections import defaultdict
from itertools import chain, count

import numpy as np


class WaveletMatrix:
    """Counts a symbol's occurrences before any place of a sequence, with one bit per place and binary digit."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        self.digits = max(1, int(symbols.max(initial=0)).bit_length())
        for digit in reversed(range(self.digits)):
            ones = symbols >> digit & 1 == 1
            packed = np.packbits(ones, bitorder="little")
            packed = np.append(packed, np.zeros(16 - len(packed) % 8, np.uint8)).view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]])
            self.levels.append((digit, packed, before, len(symbols) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        self.begins = self.descend(np.arange(1 << self.digits), np.zeros(1 << self.digits, np.int64))

    def descend(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for digit, packed, before, zeros in self.levels:
            block, bit = places >> 6, (places & 63).astype(np.uint64)
            ones = before[block] + np.bitwise_count(packed[block] & ((np.uint64(1) << bit) - np.uint64(1)))
            places = np.where(symbols >> digit & 1, zeros + ones, places - ones)
        return places

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        return self.descend(symbols, places) - self.begins[symbols]


class WordIndex:
    """An FM-index over texts given as lists of words, each text owned by a document.

    Besides the index proper it keeps, for every suffix, the range of those that begin with the same
    ``words`` words, and the smallest owner in the range.
    """

    def __init__(self, texts: list[list[bytes]], owners: np.ndarray, words: int):
        self.words = words
        self.sizes = np.array([len(t) for t in texts], np.int64)
        numbers = defaultdict(count(1).__next__)
        total = int(self.sizes.sum()) + len(texts)
        self.ends = np.cumsum(self.sizes + 1) - 1  # every text is followed by a mark of its own
        self.symbols = np.zeros(total, np.int64)
        inside = np.ones(total, bool)
        inside[self.ends] = False
        self.symbols[inside] = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, total - len(texts))
        first = self.symbols + len(texts)
        first[self.ends] = np.arange(len(texts))
        order, alike = self.sort(first)

        self.starts = np.concatenate([[0], np.cumsum(np.bincount(self.symbols, minlength=len(numbers) + 1))])
        self.before = WaveletMatrix(self.symbols[order - 1])
        bounds = np.flatnonzero(np.append(~alike, True))
        number = np.cumsum(~alike) - 1
        self.low, self.high = bounds[number], bounds[number + 1]
        self.smallest = np.minimum.reduceat(np.repeat(owners, self.sizes + 1)[order], bounds[:-1])[number]

    def sort(self, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in order, and whether each begins with the same ``words`` words as the one before it."""
        size, length, reach, half = len(rank), 1, 1, rank
        while True:
            longer = np.zeros(size, np.int64)
            longer[:size - length] = rank[length:] + 1
            key = rank * (size + self.symbols.max() + 2) + longer
            order = np.argsort(key, kind="stable")
            steps = np.diff(key[order], prepend=-1) != 0
            rank = np.empty(size, np.int64)
            rank[order] = np.cumsum(steps) - 1
            length *= 2
            if length <= self.words:
                half, reach = rank, length
            if steps.all() and length >= min(self.words, size):
                break
        # Equal in the first and in the last ``reach`` words, which overlap, is equal in all.
        shift = np.minimum(order + self.words - reach, size - 1)
        alike = (np.diff(half[order], prepend=-1) == 0) & (np.diff(half[shift], prepend=-1) == 0)
        return order, alike & (order + self.words <= size)

    def repeated(self, owners: np.ndarray) -> np.ndarray:
        """Where in the indexed texts ``words`` words begin that a smaller owner has too.

        All texts are read backwards side by side. The range of suffixes that begin with what was read
        narrows with every word; a match longer than ``words`` gives up its last word.
        """
        found = np.zeros(len(self.symbols), bool)
        longest = np.argsort(-self.sizes, kind="stable")
        ends, sizes, owners = self.ends[longest], self.sizes[longest], owners[longest]
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(self.symbols))
        for back in range(1, int(sizes.max(initial=0)) + 1):
            reading = int(np.searchsorted(-sizes, -back, side="right"))
            at = ends[:reading] - back
            word = self.symbols[at]
            low = self.starts[word] + self.before.rank(word, low[:reading])
            high = self.starts[word] + self.before.rank(word, high[:reading])
            if back >= self.words:
                found[at] = self.smallest[low] < owners[:reading]
                low, high = self.low[low], self.high[low]
        return found


def spans(marked: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last + 1 of the words covered by windows that begin at the marked places."""
    steps = np.diff(np.concatenate([[0], marked.astype(np.int8), [0]]))
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1) - 1 + words
