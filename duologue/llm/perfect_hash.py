"""A minimal perfect hash of 64-bit keys using about four bits per key (Limasset et al., SEA 2017).

Each level is a bitmap with a bit set for every key that hashes without a collision. Colliding keys
are rehashed at the next level. A key's slot is its bit's rank: the number of set bits before it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_BITS_PER_KEY = 2
# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


class PerfectHash:
    """Maps the ``n`` keys that it was built from onto the slots 0 to ``n - 1``."""

    def __init__(self, levels: Sequence[bytes]):
        self.levels = levels
        self._words = np.frombuffer(b"".join(levels), "<u8")
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._before = popcounts.cumsum() - popcounts

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build a perfect hash over the distinct values of ``keys``."""
        levels, keys = [], np.unique(keys)
        while len(keys):
            n_bits = 64 * -(-_BITS_PER_KEY * len(keys) // 64)
            positions = _hash_keys(keys, len(levels), n_bits)
            is_unique = np.bincount(positions, minlength=n_bits) == 1
            levels.append(np.packbits(is_unique, bitorder="little").tobytes())
            keys = keys[~is_unique[positions]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. Unknown keys get arbitrary slots, so callers must verify keys."""
        slots = np.zeros(len(keys), np.int64)
        pending = np.arange(len(keys))
        bit_offset = 0
        for level, bitmap in enumerate(self.levels):
            positions = bit_offset + _hash_keys(keys[pending], level, 8 * len(bitmap))
            # Shift the key's bit into the sign bit, leaving the word's preceding bits below it.
            shifted = self._words[positions >> 6] << (~positions & 63).astype(np.uint64)
            is_set = shifted.view(np.int64) < 0
            ranks = (
                self._before[positions[is_set] >> 6]
                + np.bitwise_count(shifted[is_set])
                - 1
            )
            slots[pending[is_set]] = ranks
            pending = pending[~is_set]
            bit_offset = bit_offset + 8 * len(bitmap)
        return slots


def _hash_keys(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    mixed = keys.astype(np.uint64) + np.uint64((level + 1) * _GAMMA % 2**64)
    mixed = (mixed ^ mixed >> 30) * np.uint64(_FIRST)
    mixed = (mixed ^ mixed >> 27) * np.uint64(_SECOND)
    return ((mixed ^ mixed >> 31) % np.uint64(n_bits)).astype(np.int64)
