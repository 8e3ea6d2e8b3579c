"""Hash-based suffix sorting for the part of a corpus assigned to one task.

A window is a suffix truncated to a fixed length. Its anchor is its minimizer: the n-gram with the
lowest hash, taking the leftmost on ties (Roberts et al., 2004). The anchor depends only on the
window's contents, so equal windows have the same anchor at the same offset, and only windows that
share both need to be sorted together.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.batches import concat_ranges
from tillhouse.llm.hashing import GOLDEN_GAMMA, PrefixHashes, mix

# Returns the longest common prefix (LCP) length of each suffix pair, capped at the window length.
CommonPrefixFn = Callable[[np.ndarray, np.ndarray], np.ndarray]

_COMPARE_CHUNK_BYTES = 2**21


class Windows(NamedTuple):
    """The windows of a batch of texts, ordered by position. None crosses a text boundary."""

    owner: np.ndarray
    start: np.ndarray
    anchor_start: np.ndarray
    anchor: np.ndarray


def build_anchored_windows(
    data: np.ndarray, offsets: np.ndarray, window: int, gram: int
) -> Windows:
    """Return all windows of the texts delimited by ``offsets``, with anchors of ``gram`` bytes."""
    counts = np.maximum(np.diff(offsets) - window + 1, 0)
    start = concat_ranges(offsets[:-1], counts)
    n_grams = max(len(data) - gram + 1, 0)
    hashes = mix(PrefixHashes(data).of(slice(n_grams), slice(gram, gram + n_grams)))
    minimizers = hashes >> 32 << 32 | np.arange(n_grams, dtype=np.uint64)
    grams_covered = 1
    grams_per_window = window - gram + 1
    while grams_covered < grams_per_window:
        step = min(grams_covered, grams_per_window - grams_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        grams_covered += step
    anchor_start = (minimizers[start] & 0xFFFFFFFF).view(np.int64)
    row_idx = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    return Windows(row_idx, start, anchor_start, hashes[anchor_start])


def find_repeated_windows(
    data: np.ndarray, windows: Windows, window: int, base: int = GOLDEN_GAMMA
) -> np.ndarray:
    """Return a mask of duplicate windows, found by comparing adjacent suffix array entries.

    The first sort compares hashes. Its order is then verified by comparing the bytes of adjacent
    entries; if a hash collision corrupted it, the sort is repeated with byte comparisons.
    """
    bucket_keys = windows.anchor + (windows.anchor_start - windows.start).view(
        np.uint64
    )
    order = np.argsort(bucket_keys)
    bucket_starts = np.flatnonzero(np.r_[True, np.diff(bucket_keys[order]) != 0])
    sizes = np.diff(bucket_starts, append=len(order))
    bucket_starts = bucket_starts[sizes > 1]
    sizes = sizes[sizes > 1]
    suffixes = windows.start[order[concat_ranges(bucket_starts, sizes)]]
    rank = concat_ranges(np.zeros_like(sizes), sizes)
    successor_idx = np.flatnonzero(rank)

    lcp_by_bytes = partial(_common_prefix_by_bytes, data, window)
    for lcp_fn in (
        partial(_common_prefix_by_hash, PrefixHashes(data, base), window),
        lcp_by_bytes,
    ):
        suffixes = _merge_sort(
            suffixes, rank, partial(_is_in_order, data, window, lcp_fn)
        )
        left = suffixes[successor_idx - 1]
        right = suffixes[successor_idx]
        lcp = lcp_by_bytes(left, right)
        if _is_ordered_after_prefix(data, window, left, right, lcp).all():
            break
    is_repeated = np.zeros(len(data), bool)
    is_repeated[left[lcp == window]] = is_repeated[right[lcp == window]] = True
    return is_repeated[windows.start]


def _common_prefix_by_hash(
    hashes: PrefixHashes, window: int, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Compute each pair's LCP length by binary search over prefix hashes."""
    lcp = np.full(len(one), window)
    unequal = np.flatnonzero(
        hashes.of(one, one + window) != hashes.of(other, other + window)
    )
    one = one[unequal]
    other = other[unequal]
    length = np.zeros(len(unequal), np.int64)
    for power in reversed(range(window.bit_length())):
        probe_length = np.minimum(length + (1 << power), window)
        is_match = hashes.of(one, one + probe_length) == hashes.of(
            other, other + probe_length
        )
        length += is_match * (1 << power)
    lcp[unequal] = length
    return lcp


def _common_prefix_by_bytes(
    data: np.ndarray, window: int, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    lcp = np.empty(len(one), np.int64)
    chunk_size = _COMPARE_CHUNK_BYTES // window + 1
    for start in range(0, len(one), chunk_size):
        chunk = slice(start, start + chunk_size)
        windows = sliding_window_view(data, window)
        differs = windows[one[chunk]] != windows[other[chunk]]
        first_diff = differs.argmax(axis=1)
        lcp[chunk] = np.where(
            differs[np.arange(len(first_diff)), first_diff], first_diff, window
        )
    return lcp


def _is_in_order(
    data: np.ndarray,
    window: int,
    extension: CommonPrefixFn,
    one: np.ndarray,
    other: np.ndarray,
) -> np.ndarray:
    return _is_ordered_after_prefix(data, window, one, other, extension(one, other))


def _is_ordered_after_prefix(
    data: np.ndarray, window: int, one: np.ndarray, other: np.ndarray, lcp: np.ndarray
) -> np.ndarray:
    """Check each pair's order by the byte after its common prefix; equal windows are in order."""
    offset = np.minimum(lcp, window - 1)
    return data[one + offset] <= data[other + offset]


def _merge_sort(
    suffixes: np.ndarray, rank: np.ndarray, is_in_order: CommonPrefixFn
) -> np.ndarray:
    """Merge sort all buckets at once, bottom up. ``rank`` is each suffix's index in its bucket."""
    for level in range(int(rank.max(initial=0)).bit_length()):
        width = 1 << level
        is_right = rank & width > 0
        right_idx = np.flatnonzero(is_right)
        run_offset = rank[right_idx] & (width - 1)
        # Binary search the left run for the insertion point of each suffix in the right run.
        middle = right_idx - run_offset
        right_suffixes = suffixes[right_idx]
        insert_idx = middle - width
        for step in [*(1 << power for power in reversed(range(level))), 1]:
            insert_idx += step * is_in_order(
                suffixes[insert_idx + step - 1], right_suffixes
            )
        # Keep the result a permutation even if a hash collision gave a wrong insertion point.
        target_idx = np.maximum.accumulate(insert_idx) + run_offset
        is_free = np.ones(len(suffixes), bool)
        is_free[target_idx] = False
        merged = np.empty_like(suffixes)
        merged[target_idx], merged[is_free] = right_suffixes, suffixes[~is_right]
        suffixes = merged
    return suffixes
