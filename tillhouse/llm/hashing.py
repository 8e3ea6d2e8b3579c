"""Vectorized hash functions for numpy arrays. All arithmetic wraps around at 64 bits."""

import numpy as np

# The odd number nearest to 2**64 divided by the golden ratio.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


class PrefixHashes:
    """Polynomial prefix hashes of a sequence, for hashing any slice in constant time."""

    def __init__(self, symbols: np.ndarray, base: int = GOLDEN_GAMMA):
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(_powers(base, len(symbols)) * symbols, out=self._sums[1:])
        self._unshift = _powers(pow(base, -1, 2**64), len(symbols) + 1)

    def of(self, start: np.ndarray | slice, stop: np.ndarray | slice) -> np.ndarray:
        """Return the position-independent hash of ``symbols[start:stop]`` for each pair of bounds."""
        return (self._sums[stop] - self._sums[start]) * self._unshift[start]


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, out=factors)
