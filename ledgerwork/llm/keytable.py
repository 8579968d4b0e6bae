"""A fixed map from 64-bit keys to their positions, looked up for whole arrays at once."""

from __future__ import annotations

import numpy as np

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class KeyTable:
    """Positions of distinct uint64 keys in a numpy hash table with linear probing."""

    def __init__(self, keys: np.ndarray):
        self.bits = max(4, int(4 * len(keys)).bit_length())
        self.keys = np.zeros(1 << self.bits, np.uint64)
        self.places = np.full(1 << self.bits, -1, np.int32)
        left, slots = np.arange(len(keys), dtype=np.int32), self._slots(keys)
        while len(left):
            free = self.places[slots] < 0
            self.places[slots[free]] = left[free]
            placed = self.places[slots] == left
            self.keys[slots[placed]] = keys[left[placed]]
            left, slots = left[~placed], (slots[~placed] + 1) & (len(self.keys) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * MULTIPLIER) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key, or -1 where it is not in the table."""
        slots = self._slots(keys)
        found = self.places[slots]
        odd = np.flatnonzero(found >= 0)
        odd = odd[self.keys[slots[odd]] != keys[odd]]
        while len(odd):
            slots[odd] = (slots[odd] + 1) & (len(self.keys) - 1)
            found[odd] = self.places[slots[odd]]
            odd = odd[(found[odd] >= 0) & (self.keys[slots[odd]] != keys[odd])]
        return found
