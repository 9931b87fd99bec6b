"""An FM-index over the word ids of one shard, with all searches done side by side."""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by doubling the compared length.

    ``text`` holds ids of 1 or more and gaps of 0. Gaps are ordered by position, so no
    comparison goes on beyond a gap.
    """
    n = len(text)
    gaps = text == 0
    rank = np.where(gaps, np.cumsum(gaps) - 1, text.astype(np.int64) + n)
    length = 1
    while True:
        after = np.zeros(n, np.int64)
        after[:-length] = rank[length:] + 1
        key = rank * (2 * n + int(text.max()) + 2) + after
        order = np.argsort(key, kind="stable")
        changes = np.r_[0, np.cumsum(key[order][1:] != key[order][:-1])]
        rank = np.empty(n, np.int64)
        rank[order] = changes
        length *= 2
        if changes[-1] == n - 1 or length >= n:
            return order


class WaveletRanks:
    """How often an id occurs before a position, from one bit row per binary digit of the ids."""

    def __init__(self, ids: np.ndarray, top: int) -> None:
        self.levels = []
        for bit in reversed(range(max(1, int(top).bit_length()))):
            ones = (ids >> bit & 1).astype(bool)
            self.levels.append((bit, np.r_[0, np.cumsum(ones)].astype(np.int32), len(ids) - int(ones.sum())))
            ids = np.r_[ids[~ones], ids[ones]]

    def rank(self, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
        start = np.zeros_like(at)
        for bit, ones, zeros in self.levels:
            up = (ids >> bit & 1).astype(bool)
            at = np.where(up, zeros + ones[at], at - ones[at])
            start = np.where(up, zeros + ones[start], start - ones[start])
        return at - start


class FMIndex:
    """Backward search and occurrence positions in a sequence of word ids.

    ``text`` has ids of 1 or more, gaps of 0, and ends with a gap. Positions are kept for
    every ``every``-th word and for the first word after each gap.
    """

    def __init__(self, text: np.ndarray, every: int = 16) -> None:
        order = suffix_order(text)
        self.last = text[order - 1]  # the word before each suffix
        top = int(text.max())
        self.before = np.r_[0, np.cumsum(np.bincount(text, minlength=top + 1))]
        self.ranks = WaveletRanks(self.last, top)
        self.sample = np.where((order % every == 0) | (self.last == 0), order, -1)
        self.top = top

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each phrase; shorter phrases are padded with 0 in front."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        for words in phrases.T[::-1]:
            known = (words > 0) & (words <= self.top) & (low < high)
            ids = np.where(known, words, 0)
            first = self.before[ids]
            new_low, new_high = first + self.ranks.rank(ids, low), first + self.ranks.rank(ids, high)
            low = np.where(known, new_low, low)
            high = np.where(known, new_high, np.where(words > self.top, low, high))
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, by stepping back to the nearest kept position."""
        found = np.empty(len(rows), np.int64)
        waiting, steps = np.arange(len(rows)), 0
        while len(waiting):
            at = self.sample[rows[waiting]]
            done = at >= 0
            found[waiting[done]] = at[done] + steps
            waiting = waiting[~done]
            ids = self.last[rows[waiting]]
            rows[waiting] = self.before[ids] + self.ranks.rank(ids, rows[waiting])
            steps += 1
        return found
