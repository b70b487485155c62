"""Longest common prefixes of the suffixes of a word sequence, by difference-cover sampling.

Positions whose remainder by 31 lies in a difference cover are samples: from any two positions, the same
few steps lead to two samples.  Only samples are sorted.  A query compares words up to these, reads the
whole equal blocks off a range minimum over the sorted samples, and compares the words of the block after.
"""

from __future__ import annotations

import numpy as np

from postpulse.llm.word_hashes import Words, mix

BLOCK = 31
# every distance modulo 31 is a difference of two of these
COVER = np.array([0, 1, 3, 8, 12, 18])
_PLACE = np.searchsorted(COVER, np.arange(BLOCK))
_SAMPLED = np.isin(np.arange(BLOCK), COVER)
_ahead = _SAMPLED[(np.arange(BLOCK)[:, None] + np.arange(BLOCK)) % BLOCK]
# steps from two remainders to the next positions that are both samples
_STEPS = (_ahead[:, None] & _ahead[None]).argmax(axis=2)


def _renumbered(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1].astype(np.int64)


class CommonPrefixes:
    """Answers how many words two suffixes of ``words``, an array of word hashes, have in common."""

    def __init__(self, words: np.ndarray):
        # the end matches no word and no other part of the end
        self.words = np.r_[words, mix(np.arange(1, 2 * BLOCK + 1, dtype=np.uint64) ^ np.uint64(1 << 63))]
        samples = (np.arange(len(words) // BLOCK + 1)[:, None] * BLOCK + COVER).ravel()
        _, blocks = Words(self.words, np.array([0, len(self.words)])).windows(BLOCK)
        ranks = _renumbered(blocks[samples])
        levels = [ranks]
        while ranks.max() + 1 < len(ranks):
            after = np.zeros(len(ranks), np.int64)
            ahead = len(COVER) << (len(levels) - 1)
            after[: len(ranks) - ahead] = ranks[ahead:] + 1
            ranks = _renumbered(ranks * (len(ranks) + 1) + after)
            levels.append(ranks)
        self.rank = ranks
        self.least = self._least_shared(np.argsort(ranks), levels[:-1])

    def _least_shared(self, order: np.ndarray, levels: list[np.ndarray]) -> list[np.ndarray]:
        """Equal blocks of neighbours in the order, and their minima over 2, 4, 8... neighbours."""
        a, b = order[:-1].copy(), order[1:].copy()
        shared = np.zeros(len(a), np.int32)
        for k in reversed(range(len(levels))):
            ranks = np.r_[levels[k], -1]
            same = ranks[np.minimum(a, len(order))] == ranks[np.minimum(b, len(order))]
            shared[same] += 1 << k
            a[same] += len(COVER) << k
            b[same] += len(COVER) << k
        table = [shared]
        while table[-1].any() and 2 << (len(table) - 1) <= len(shared):
            half = 1 << (len(table) - 1)
            table.append(np.minimum(table[-1][:-half], table[-1][half:]))
        return table

    def _compared(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from i and j on, ``most`` at most, word by word."""
        found = np.zeros(len(i), np.int64)
        at = np.flatnonzero(most > 0)
        while len(at):
            at = at[self.words[i[at] + found[at]] == self.words[j[at] + found[at]]]
            found[at] += 1
            at = at[found[at] < most[at]]
        return found

    def _equal_blocks(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Equal blocks from the samples i and j on."""
        a, b = (self.rank[x // BLOCK * len(COVER) + _PLACE[x % BLOCK]] for x in (i, j))
        a, b = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(b - a)[1] - 1
        found = np.zeros(len(i), np.int64)
        for k in np.unique(level[level < len(self.least)]):  # no blocks are shared over wider ranges
            own = np.flatnonzero(level == k)
            found[own] = np.minimum(self.least[k][a[own]], self.least[k][b[own] - (1 << int(k))])
        return found

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Common words of the suffixes at i and j, for arrays of different positions."""
        steps = _STEPS[i % BLOCK, j % BLOCK]
        found = self._compared(i, j, steps)
        synced = np.flatnonzero(found == steps)
        i, j = i[synced] + steps[synced], j[synced] + steps[synced]
        blocks = BLOCK * self._equal_blocks(i, j)
        found[synced] += blocks + self._compared(i + blocks, j + blocks, np.full(len(i), BLOCK))
        return found
