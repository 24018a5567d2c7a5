"""A minimal perfect hash of 128-bit digests, built in levels of bit arrays (Limasset et al., 2017)."""

from itertools import count

import numpy as np

from channelmart.llm.words import mix64

BITS_PER_KEY = 2
# Each level resolves over half of its keys, so only duplicate keys can reach this limit.
MAX_LEVELS = 100


class PerfectHash:
    """Maps ``n`` distinct digests, given as rows of two unsigned 64-bit integers, to slots ``0`` to ``n - 1``.

    At each level, the pending digests are hashed into a bit array. A digest with no collision sets its bit, and
    colliding digests move on to the next level. A digest's slot is its bit's rank: the number of set bits before it.
    """

    def __init__(self, digests: np.ndarray):
        levels, pending = [], digests
        for level in count():
            size = 64 * (BITS_PER_KEY * len(pending) // 64 + 1)
            positions = _bit_positions(pending, level, size)
            is_unique = np.bincount(positions, minlength=size) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            if not len(pending := pending[~is_unique[positions]]):
                break
            if level == MAX_LEVELS:
                raise ValueError("the digests must all differ")
        self._sizes = [64 * len(words) for words in levels]
        self._words = np.concatenate(levels)
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._ones_before = popcounts.cumsum() - popcounts

        slots = self._probe(digests)
        if not np.array_equal(
            np.bincount(slots, minlength=len(digests)), np.ones(len(digests))
        ):
            raise RuntimeError("two digests were given one slot")
        self.digests = np.empty_like(digests)
        self.digests[slots] = digests

    def __len__(self) -> int:
        return len(self.digests)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Return each digest's slot, or -1 if absent. Comparing with the full stored digest rules out false positives."""
        slots = self._probe(digests)
        hits = np.flatnonzero(slots >= 0)
        slots[hits[(self.digests[slots[hits]] != digests[hits]).any(axis=1)]] = -1
        return slots

    def _probe(self, digests: np.ndarray) -> np.ndarray:
        slots = np.full(len(digests), -1)
        pending = np.arange(len(digests))
        level_offset = 0
        for level, size in enumerate(self._sizes):
            positions = level_offset + _bit_positions(digests[pending], level, size)
            words = self._words[positions >> 6]
            masks = np.uint64(1) << (positions & 63).astype(np.uint64)
            is_set = words & masks != 0
            slots[pending[is_set]] = (
                self._ones_before[positions >> 6]
                + np.bitwise_count(words & (masks - 1))
            )[is_set]
            pending = pending[~is_set]
            level_offset = level_offset + size
        return slots


def _bit_positions(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix64(mix64(digests[:, 0] + level) ^ digests[:, 1]) % size).astype(np.int64)
