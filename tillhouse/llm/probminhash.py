"""Weighted word shingles, their ProbMinHash signatures and their exact similarity.

The probability Jaccard similarity (Moulton and Jiang, 2018) weights each shingle by its frequency
in the text, and reduces to standard Jaccard similarity when no shingle repeats. It equals the
probability that two ProbMinHash signatures (Ertl, 2020) match in a given slot.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.batches import (
    flatten_bytes,
    is_space,
    counts_to_offsets,
    concat_ranges,
)
from tillhouse.llm.hashing import GOLDEN_GAMMA, PrefixHashes, mix

# Sort keys pack the text's index within its batch into the bits above the shingle hash.
_HASH_BITS = 48
_MAX_ARRIVALS_PER_STEP = 64


class Shingles(NamedTuple):
    """Distinct shingles and their counts for a batch, grouped by text and sorted by hash."""

    offsets: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray

    def of(self, text_idx: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and weights of one text."""
        span = slice(self.offsets[text_idx], self.offsets[text_idx + 1])
        return self.hashes[span], self.weights[span]


def build_shingles(texts: pa.Array, width: int) -> Shingles:
    """Build ASCII-lowercased shingles of ``width`` words. A shorter text yields one shingle."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    in_word = np.r_[False, ~is_space(data), False]
    is_mid_word = in_word[:-1] & in_word[1:]
    is_mid_word[offsets] = False
    starts, stops = (
        np.flatnonzero(mask & ~is_mid_word) for mask in (in_word[1:], in_word[:-1])
    )
    words = mix(
        PrefixHashes(data).of(starts, stops) + ((stops - starts).view(np.uint64) << 32)
    )

    word_offsets = np.searchsorted(starts, offsets)
    counts = np.maximum(np.diff(word_offsets) - width + 1, 1)
    shingle_starts = concat_ranges(word_offsets[:-1], counts)
    shingle_stops = np.minimum(
        shingle_starts + width, np.repeat(word_offsets[1:], counts)
    )
    hashes = mix(PrefixHashes(words).of(shingle_starts, shingle_stops)) >> (
        64 - _HASH_BITS
    )
    prefixes = np.arange(len(texts) + 1, dtype=np.uint64) << _HASH_BITS
    keys, weights = np.unique(
        np.repeat(prefixes[:-1], counts) | hashes, return_counts=True
    )
    return Shingles(
        np.searchsorted(keys, prefixes), keys & (2**_HASH_BITS - 1), weights
    )


def concat_shingles(batches: Iterable[Shingles]) -> Shingles:
    """Concatenate the shingles of several batches."""
    offsets, hashes, weights = zip(*batches)
    counts = np.concatenate([np.diff(batch_offsets) for batch_offsets in offsets])
    return Shingles(
        counts_to_offsets(counts), np.concatenate(hashes), np.concatenate(weights)
    )


def compute_signatures(shingles: Shingles, slots: int) -> np.ndarray:
    """Compute each text's signature: one byte per slot, representing the first shingle to arrive.

    Each shingle generates arrivals at random slots as a Poisson process, seeded by its hash and
    with its weight as the rate. Sampling stops once its time exceeds the earliest arrival in every
    slot, which takes a single arrival for most shingles of a long text.
    """
    n_texts = len(shingles.offsets) - 1
    min_times = np.full(n_texts * slots, np.inf)
    signatures = np.zeros(n_texts * slots, np.uint8)
    text_idx = np.repeat(np.arange(n_texts), np.diff(shingles.offsets))
    seed = shingles.hashes
    rate = shingles.weights
    elapsed = np.zeros(len(text_idx))
    n_drawn = 0
    while len(text_idx):
        count = min(n_drawn // 2 + 1, _MAX_ARRIVALS_PER_STEP)
        draw_idx = np.arange(n_drawn + 1, n_drawn + count + 1, dtype=np.uint64)
        random_bits = mix(seed + draw_idx[:, None] * GOLDEN_GAMMA)
        uniform = ((random_bits >> 24).view(np.int64) + 0.5) / 2**40
        times = elapsed - np.cumsum(np.log(uniform), axis=0) / rate
        cells = text_idx * slots + ((random_bits & 0xFFFF) * slots >> 16).view(np.int64)
        np.minimum.at(min_times, cells.ravel(), times.ravel())
        min_idx = np.flatnonzero(min_times[cells] == times)
        signatures[cells.take(min_idx)] = random_bits.take(min_idx) >> 16 & 0xFF
        active = np.flatnonzero(
            times[-1] < min_times.reshape(-1, slots).max(axis=1)[text_idx]
        )
        text_idx = text_idx[active]
        seed = seed[active]
        rate = rate[active]
        elapsed = times[-1][active]
        n_drawn += count
    return signatures.reshape(-1, slots)


def similarity(shingles: Shingles, x_idx: int, y_idx: int) -> float:
    """Compute probability Jaccard similarity: the sum over shared i of 1 / Σ max(xj/xi, yj/yi)."""
    (x_hashes, all_x), (y_hashes, all_y) = shingles.of(x_idx), shingles.of(y_idx)
    positions = np.searchsorted(x_hashes[:-1], y_hashes)
    is_shared = x_hashes[positions] == y_hashes
    x = all_x[positions[is_shared]]
    y = all_y[is_shared]
    # After sorting by x/y, the maximum is the y term for j <= i and the x term for j > i.
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix = all_x.sum() - np.cumsum(x)
    y_prefix = all_y.sum() - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_suffix / x + y_prefix / y)))


def similarity_upper_bounds(
    shingles: Shingles, x_idx: int, candidates: np.ndarray
) -> np.ndarray:
    """Upper-bound one text's similarity to each candidate using their shared shingle weight."""
    x_hashes, x_weights = shingles.of(x_idx)
    counts = shingles.offsets[candidates + 1] - shingles.offsets[candidates]
    indices = concat_ranges(shingles.offsets[candidates], counts)
    starts = np.cumsum(counts) - counts
    positions = np.searchsorted(x_hashes[:-1], shingles.hashes[indices])
    is_shared = x_hashes[positions] == shingles.hashes[indices]
    y_weights = shingles.weights[indices]
    a = np.add.reduceat(x_weights[positions] * is_shared, starts) / x_weights.sum()
    b = np.add.reduceat(y_weights * is_shared, starts) / np.add.reduceat(
        y_weights, starts
    )
    return np.divide(a * b, a + b - a * b, out=np.zeros(len(candidates)), where=a > 0)
