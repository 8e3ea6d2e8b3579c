"""Partition pruning based on min/max statistics of an integer key."""

from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.storage.table import Table

# Lookup keys are collected to the driver as at most this many equal-width buckets.
KEY_BUCKETS = 50_000


def find_candidate_ranges(
    ranges: Mapping[str, Sequence[int]], keys: DataFrame, key: str
) -> set[str]:
    """Return the names of the inclusive ranges that may contain any of the keys."""
    if not ranges:
        return set()
    min_key = min(low for low, _ in ranges.values())
    max_key = max(high for _, high in ranges.values())
    shift = ((max_key - min_key) // KEY_BUCKETS).bit_length()
    keys_in_range = keys.filter(F.col(key).between(min_key, max_key))
    buckets = sorted(
        keys_in_range.agg(F.collect_set(F.shiftright(key, shift))).first()[0]
    )
    return {
        name
        for name, (low, high) in ranges.items()
        if bisect_left(buckets, low >> shift) < bisect_right(buckets, high >> shift)
    }


def put_with_range(table: Table, rows: DataFrame, label: object, key: str) -> None:
    """Write a partition with ``Table.put``, recording its min and max key in the same commit."""
    table.put(
        rows,
        label,
        **{f"lowest_in_{label}": F.min(key), f"highest_in_{label}": F.max(key)},
    )


def find_candidate_partitions(table: Table, keys: DataFrame, key: str) -> set[str]:
    """Return partitions that may contain any of the keys, including those without statistics."""
    notes = table.notes()
    partitions = table.partitions()
    with_stats = {label for label in partitions if f"lowest_in_{label}" in notes}
    ranges = {
        label: (notes[f"lowest_in_{label}"], notes[f"highest_in_{label}"])
        for label in with_stats
    }
    non_null_ranges = {
        label: bounds for label, bounds in ranges.items() if None not in bounds
    }
    return (partitions - with_stats) | find_candidate_ranges(non_null_ranges, keys, key)
