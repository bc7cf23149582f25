"""Polynomial rolling hashes of arbitrary substrings, computed from one prefix sum over the text.

Collisions are easy to construct, so the hashes only filter or partition candidates for comparison.
"""

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15

# Powers for texts of up to this length are computed once.
_DEFAULT_LENGTH = 1 << 20


@lru_cache(maxsize=1)
def _powers(n_powers: int) -> list[np.ndarray]:
    bases = BASE, pow(BASE, -1, 1 << 64)
    return [np.cumprod(np.full(n_powers, base, np.uint64)) for base in bases]


class RollingHash:
    """A rolling hash over bytes or code points. Spans may extend up to `padding` past the end."""

    def __init__(self, codes: np.ndarray, padding: int = 0):
        self._n_codes = len(codes)
        padded = np.pad(codes, (1, padding))
        powers, self._falling = _powers(max(len(padded), _DEFAULT_LENGTH))
        self._sums = np.cumsum(padded * powers[: len(padded)])

    def at(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the hashes of the spans with the given `starts` and `lengths`."""
        return (self._sums[starts + lengths] - self._sums[starts]) * self._falling[
            starts
        ]

    def everywhere(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of the given `length`."""
        n_windows = max(0, self._n_codes - length + 1)
        return (
            self._sums[length:][:n_windows] - self._sums[:n_windows]
        ) * self._falling[:n_windows]
