"""Hashes of many stretches of one byte string, in time linear in its length."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15


class SubstringHasher:
    """64-bit hashes by running sums of bytes times powers of an odd number.

    The inverse power of a stretch's start makes its hash independent of where it
    stands.  The tables of powers grow with the longest string seen.
    """

    def __init__(self) -> None:
        self._power = self._inverse = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        size = 1 << n.bit_length()
        for name, base in (("_power", _BASE), ("_inverse", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            setattr(self, name, np.cumprod(table))

    def hash(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for each ``data[start:end]``."""
        if len(data) > len(self._power):
            self._grow(len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * self._power[: len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self._inverse[starts])


def mix(value: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    value = value ^ (value >> np.uint64(32))
    value = value * np.uint64(0xD6E8FEB86659FD93)
    return value ^ (value >> np.uint64(32))
