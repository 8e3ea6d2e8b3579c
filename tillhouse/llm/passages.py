"""Find long word sequences that occur more than once in a corpus, regardless of byte length.

Texts are split into overlapping segments whose word windows share an anchor (see
``suffix_sort``). Identical segments are duplicates in full, so individual windows are counted only
where different segments share an anchor. Words, windows and segments are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import flatten_bytes, is_space, concat_ranges, slice_batches
from tillhouse.llm.frames import join_findings, merge_ranges, store, get_column_type
from tillhouse.llm.hashing import PrefixHashes, mix
from tillhouse.llm.suffix_sort import build_anchored_windows
from tillhouse.operators.joins import lookup_join, union_all


def find_repeated_passages(texts: DataFrame, window: int) -> DataFrame:
    """Find the maximal word ranges covered by repeated windows of ``window`` words.

    Expects ``key`` and ``data`` columns, with words separated by any ASCII whitespace.
    Returns ``key``, plus ``start`` and ``stop`` as 0-based word offsets.
    """
    schema = f"key {get_column_type(texts, 'key')}, anchor long, digest long, start int, stop int"
    segments = store(
        texts.mapInArrow(partial(_hash_segments, window=window), schema), "word_anchors"
    )
    occurrences = store(_filter_duplicated(segments, "anchor"), "word_segments")
    unique_segments = occurrences.groupBy("anchor", "digest").agg(
        F.expr("count(*) AS copies"), F.expr("min(struct(key, start, stop)) AS place")
    )
    unique_segments = unique_segments.select("anchor", "digest", "copies", "place.*")
    candidates = (
        _filter_duplicated(unique_segments, "anchor")
        .groupBy("key")
        .agg(F.expr("array_agg(struct(digest, start, stop)) AS segments"))
    )
    windows = join_findings(texts, candidates, "key", "inner").mapInArrow(
        partial(_hash_windows, window=window), "digest long, start int, hash long"
    )
    repeated_windows = _filter_duplicated(store(windows, "word_windows"), "hash")
    repeated_ranges = [
        unique_segments.filter("copies > 1").selectExpr(
            "digest", "0 AS start", "stop - start AS stop"
        ),
        repeated_windows.selectExpr("digest", "start", f"start + {window} AS stop"),
    ]
    matches = lookup_join(
        occurrences.selectExpr("digest", "key", "start AS offset"),
        merge_ranges(union_all(repeated_ranges), "digest").hint("shuffle_hash"),
        "digest",
        "inner",
    )
    return merge_ranges(
        matches.selectExpr("key", "offset + start AS start", "offset + stop AS stop"),
        "key",
    )


def _filter_duplicated(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose ``column`` value occurs more than once."""
    duplicate_keys = df.groupBy(column).count().filter("count > 1")
    return lookup_join(df, duplicate_keys.hint("shuffle_hash"), column, "left_semi")


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the offsets that delimit each text."""
    data, offsets = flatten_bytes(texts)
    in_word = np.r_[False, ~is_space(data), False]
    is_edge = in_word[1:] != in_word[:-1]
    is_edge[offsets] = True
    starts = np.flatnonzero(is_edge & in_word[1:])
    stops = np.flatnonzero(is_edge & in_word[:-1])
    # Mix in the length to distinguish words that differ only by trailing zero bytes.
    hashes = mix(
        mix(PrefixHashes(data).of(starts, stops)) + (stops - starts).view(np.uint64)
    )
    return hashes, np.searchsorted(starts, offsets)


def _hash_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the bounds and hash of each segment (consecutive windows that share an anchor)."""
    for batch in slice_batches(batches, "data"):
        words, offsets = _words(batch["data"])
        windows = build_anchored_windows(words, offsets, window, window // 3 + 1)
        if not len(windows.start):
            continue
        first_windows = np.flatnonzero(np.diff(windows.anchor_start, prepend=-1))
        text_idx = windows.owner[first_windows]
        start = windows.start[first_windows]
        stop = start + np.diff(first_windows, append=len(windows.start)) + window - 1
        yield pa.record_batch(
            {
                "key": batch["key"].take(text_idx),
                "anchor": windows.anchor[first_windows].view(np.int64),
                "digest": PrefixHashes(words).of(start, stop).view(np.int64),
                "start": (start - offsets[text_idx]).astype(np.int32),
                "stop": (stop - offsets[text_idx]).astype(np.int32),
            }
        )


def _hash_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the hash and segment-relative start of every window in each text's ``segments``."""
    for batch in slice_batches(batches, "data"):
        words, offsets = _words(batch["data"])
        digest, start, stop = map(np.asarray, batch["segments"].flatten().flatten())
        counts = stop - start - window + 1
        start = start + np.repeat(offsets[:-1], batch["segments"].value_lengths())
        positions = concat_ranges(start, counts)
        yield pa.record_batch(
            {
                "digest": np.repeat(digest, counts),
                "start": (positions - np.repeat(start, counts)).astype(np.int32),
                "hash": PrefixHashes(words)
                .of(positions, positions + window)
                .view(np.int64),
            }
        )
