"""A minimal perfect hash over 64-bit keys, built and read with array operations."""

from __future__ import annotations

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(keys: np.ndarray, level: int) -> np.ndarray:
    """Scrambles 64-bit keys one to one, differently at each level."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) + np.uint64(level + 1) * _STEP
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """32-bit marks that tell stored keys from others."""
    return (mix(keys, 1 << 20) >> np.uint64(32)).astype(np.uint32)


class KeyHash:
    """Gives each of n distinct keys its own slot from 0 to n - 1.

    At each level the keys that land alone in a bit array take their place there;
    the others go on to the next, smaller array. A key's slot is the number of set
    bits before its own. This takes about four bits a key and no stored keys.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes.astype(np.int64), bits.astype(bool)
        self.first = np.concatenate([[0], np.cumsum(self.sizes)])
        self.rank = np.cumsum(self.bits) - self.bits

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyHash:
        """``keys`` must be distinct."""
        sizes, levels, rest = [], [], keys.astype(np.uint64)
        while len(rest):
            size = max(8, len(rest) * 3 // 2)
            place = (mix(rest, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(place, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            rest = rest[~alone[place]]
        return cls(np.array(sizes, np.int64), np.concatenate([np.zeros(0, bool), *levels]))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; -1 where a key surely isn't stored. Others need their fingerprint compared."""
        keys, found = keys.astype(np.uint64), np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            if not len(open_):
                break
            place = self.first[level] + (mix(keys[open_], level) % np.uint64(size)).astype(np.int64)
            hit = self.bits[place]
            found[open_[hit]] = self.rank[place[hit]]
            open_ = open_[~hit]
        return found
