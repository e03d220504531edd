"""Polynomial rolling hashes of substrings, modulo 2^64."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# Any odd base has an inverse modulo 2^64. This one is 2^64 divided by the golden ratio.
BASE = 0x9E3779B97F4A7C15


class PrefixHashes:
    """Precomputed prefix hashes of a byte string, for hashing any substring in constant time."""

    def __init__(self, data: np.ndarray, base: int = BASE):
        powers, self._inverses = _compute_power_tables(base, len(data).bit_length())
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * powers[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (self._sums[starts + lengths] - self._sums[starts]) * self._inverses[
            starts
        ]

    def windows(self, length: int) -> np.ndarray:
        """Return the hash of every substring of `length` bytes, ordered by start offset."""
        return (self._sums[length:] - self._sums[:-length]) * self._inverses[
            : len(self._sums) - length
        ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer so that each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_rows(words: np.ndarray) -> np.ndarray:
    """Hash an array of unsigned 64-bit words along its last axis."""
    hashes = np.zeros(words.shape[:-1], np.uint64)
    for column in np.moveaxis(words, -1, 0):
        hashes = mix64(hashes + column + np.uint64(BASE))
    return hashes


@lru_cache(maxsize=4)
def _compute_power_tables(base: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return lookup tables of base^(i + 1) and base^-i, modulo 2^64, for 0 <= i < 2^bits."""
    powers = np.cumprod(np.full(1 << bits, base, np.uint64))
    return powers, np.cumprod(
        np.full(1 << bits, pow(base, -1, 2**64), np.uint64)
    ) * np.uint64(base)
