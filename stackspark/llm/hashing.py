"""Vectorised 64-bit hashes of all substrings of an array, from prefix sums of a polynomial modulo 2^64."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """``base ** i`` modulo 2^64 for i below ``count``, grown by doubling and kept for the next call."""
    have = _powers.get(base, np.ones(1, np.uint64))
    while len(have) < count:
        have = np.concatenate([have, have * np.uint64(pow(base, len(have), 1 << 64))])
    _powers[base] = have
    return have[:count]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread all bits of each value over the whole word."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(32)
    return x


SPREAD = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))


class Spans:
    """Hashes of any spans of ``codes`` (bytes, or larger unsigned values); equal spans have equal hashes."""

    def __init__(self, codes: np.ndarray):
        seeds = SPREAD[codes] if codes.dtype == np.uint8 else mixed((codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F))
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(seeds * powers(BASE, len(codes)), out=self.sums[1:])
        self.back = powers(INVERSE, len(codes) + 1)

    def raw(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return (self.sums[high] - self.sums[low]) * self.back[low]

    def of(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return mixed(self.raw(low, high))

    def windows(self, width: int) -> np.ndarray:
        """The hash of the ``width`` codes from each position that has as many."""
        count = max(0, len(self.sums) - width)
        return mixed((self.sums[width:] - self.sums[:count]) * self.back[:count])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours, by doubling."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values
