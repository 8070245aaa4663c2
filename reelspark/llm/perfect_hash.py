"""Minimal perfect hashing over 128-bit keys, built and probed with NumPy.

A key tries one bit position per level; keys that are alone at their position
settle there, the others move on to the next, smaller level.  The rank of a
key's bit among all set bits is its slot, so ``n`` keys fill slots 0 to n-1.
"""

from __future__ import annotations

import numpy as np

_MIX_A, _MIX_B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LEVEL = 0x9E3779B97F4A7C15
_MAX_LEVELS = 200


def _positions(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    x = high ^ (low * np.uint64((2 * level + 1) * _LEVEL & 0xFFFFFFFFFFFFFFFF | 1))
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return ((x ^ (x >> np.uint64(31))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Slots of a fixed set of distinct keys, each given as two uint64 halves."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        set_bits = np.bitwise_count(bits).astype(np.int64)
        self.ranks = np.concatenate([[0], np.cumsum(set_bits)])
        self.starts = np.concatenate([[0], np.cumsum(sizes)])

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> PerfectHash:
        """``high`` and ``low`` hold distinct keys; a repeated key raises."""
        sizes, levels = [], []
        while len(high):
            if len(sizes) == _MAX_LEVELS:
                raise ValueError("perfect hash: the keys are not distinct")
            size = -(-2 * len(high) // 64) * 64
            at = _positions(high, low, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            rest = ~alone[at]
            high, low = high[rest], low[rest]
        flat = np.concatenate(levels) if levels else np.zeros(0, bool)
        return cls(np.array(sizes, np.int64), np.packbits(flat, bitorder="little").view(np.uint64))

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Slot of each key.  A key outside the set gets -1 or any slot, so
        callers compare what the slot holds with the key."""
        out = np.full(len(high), -1, np.int64)
        left = np.arange(len(high))
        for level, size in enumerate(self.sizes):
            if not len(left):
                break
            at = self.starts[level] + _positions(high[left], low[left], level, int(size))
            word, bit = at >> 6, (at & 63).astype(np.uint64)
            here = (self.bits[word] >> bit) & np.uint64(1) == 1
            below = self.bits[word] & ((np.uint64(1) << bit) - np.uint64(1))
            found = self.ranks[word] + np.bitwise_count(below)
            out[left[here]] = found[here]
            left = left[~here]
        return out

    def to_bytes(self) -> tuple[bytes, bytes]:
        return self.sizes.tobytes(), self.bits.tobytes()

    @classmethod
    def from_bytes(cls, sizes: bytes, bits: bytes) -> PerfectHash:
        return cls(np.frombuffer(sizes, np.int64), np.frombuffer(bits, np.uint64))
