"""Exact substring deduplication: remove long repeated byte strings (Lee et al., 2022).

The suffix array of a large corpus does not fit on one machine, so it is built in shards. Texts are
split into overlapping segments whose windows share an anchor (see ``suffix_sort``). Only segments
whose anchor occurs more than once are shuffled to the task that sorts that anchor's suffixes, and
they are deduplicated first. A skewed anchor, with too many distinct segments for one shard, is
split without losing matches: its segments are split again by longer anchors, up to whole windows.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import flatten_bytes, map_groups, slice_batches
from tillhouse.llm.frames import (
    join_findings,
    add_document_key,
    merge_ranges,
    store,
    get_column_type,
)
from tillhouse.llm.passages import find_repeated_passages
from tillhouse.llm.suffix_sort import build_anchored_windows, find_repeated_windows
from tillhouse.operators.joins import lookup_join, union_all


def dedup_substrings(
    docs: DataFrame,
    window: int = 400,
    shard_segments: int = 256,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that occurs more than once.

    Returns each row's ``doc_id``, the UTF-8 length of its text (``n_bytes``), the maximal removed
    ``spans`` (``start`` inclusive, ``stop`` exclusive) and the ``kept`` bytes. Spans can split a
    character, which ``make_valid_utf8`` repairs. All occurrences are removed, including those that
    overlap or share a document. Matches are found in the original input and never cross documents.

    A repeated passage of many short words can be smaller than a window. If ``passage_words`` is
    set, an extra ``passages`` column lists repeats of at least that many words, removed or not, as
    maximal word ranges. This requires a second search and does not affect what is removed.

    Null text is treated as empty. Each row is a separate document, with or without an id, so
    duplicate rows lose their entire text if it is at least one window long.
    """
    if window < 1:
        raise ValueError("window must be at least one byte")
    if passage_words is not None and passage_words < 1:
        raise ValueError("a passage must have at least one word")
    texts = add_document_key(docs).selectExpr(
        "key", "binary(nvl(document.text, '')) AS data"
    )
    gram_sizes = sorted({window // 4 + 1, window - window // 8, window})
    ranges = merge_ranges(
        _find_repeated_ranges(texts, window, gram_sizes, shard_segments), "key"
    )
    annotated_df = _with_ranges(texts, ranges, "spans")
    if passage_words:
        annotated_df = _with_ranges(
            annotated_df, find_repeated_passages(texts, passage_words), "passages"
        )
    deduped_expr = _bind_data_once("""array_join(zip_with(
            array_prepend(spans.stop, 0), array_append(spans.start, length(whole)),
            (start, stop) -> string(substring(whole, start + 1, stop - start))), '')""")
    return annotated_df.selectExpr(
        "key.doc_id",
        "bigint(length(data)) AS n_bytes",
        "spans",
        f"if(size(spans) = 0, data, binary({deduped_expr})) AS kept",
        *(["passages"] if passage_words else []),
    )


def _with_ranges(texts: DataFrame, ranges: DataFrame, name: str) -> DataFrame:
    """Add a column ``name`` containing each text's ranges as a sorted array."""
    ranges_by_key = ranges.groupBy("key").agg(
        F.expr(f"sort_array(array_agg(struct(start, stop))) AS {name}")
    )
    return join_findings(texts, store(ranges_by_key, name), "key").withColumn(
        name, F.nvl(name, F.array())
    )


def _bind_data_once(expression: str) -> str:
    """Bind ``data`` to the name ``whole``, since each reference to a binary column copies it."""
    return f"transform(array(data), whole -> {expression})[0]"


def _find_repeated_ranges(
    texts: DataFrame, window: int, gram_sizes: Sequence[int], shard_segments: int
) -> DataFrame:
    """Return ranges (``key``, ``start``, ``stop``) that cover exactly the repeated windows."""
    gram, *larger_gram_sizes = gram_sizes
    segments = store(_find_candidate_segments(texts, window, gram), "segments")
    unique_segments = segments.groupBy("digest", "anchor", "data").count()
    unique_segments = store(
        unique_segments.withColumn("stop", F.length("data")), "distinct"
    )
    shard_sizes = unique_segments.groupBy("anchor").agg(F.expr("count(*) AS size"))
    # Skewed anchors are usually few enough to broadcast, so segments are shuffled only for sorting.
    skewed_anchors = store(
        shard_sizes.filter(f"size > {shard_segments} AND {bool(larger_gram_sizes)}"),
        "crowded",
    )
    range_dfs = [
        unique_segments.filter("count > 1").selectExpr("digest", "0 AS start", "stop"),
        map_groups(
            lookup_join(unique_segments, skewed_anchors, "anchor", "left_anti"),
            ["anchor"],
            partial(_find_repeats_in_shards, window=window, gram=gram),
            "digest binary, start int, stop int",
            batch_rows=256,
        ),
    ]
    if not skewed_anchors.isEmpty():
        skewed_segments = lookup_join(
            unique_segments, skewed_anchors, "anchor", "left_semi"
        ).selectExpr("digest AS key", "data")
        skewed_ranges = _find_repeated_ranges(
            skewed_segments, window, larger_gram_sizes, shard_segments
        )
        range_dfs.append(skewed_ranges.withColumnRenamed("key", "digest"))
    # Merge before the join, which emits one row per range for every copy of a segment.
    repeated_ranges = merge_ranges(union_all(range_dfs), "digest")
    segment_offsets = segments.selectExpr("digest", "key", "start AS offset")
    joined_df = lookup_join(segment_offsets, repeated_ranges, "digest", "inner")
    return joined_df.selectExpr(
        "key", "offset + start AS start", "offset + stop AS stop"
    ).distinct()


def _find_candidate_segments(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """Return the segments whose anchor occurs more than once in the texts, with their bytes."""
    schema = f"key {get_column_type(texts, 'key')}, anchor long, start int, stop int, places int"
    runs = store(
        texts.mapInArrow(partial(_find_anchor_runs, window=window, gram=gram), schema),
        "anchors",
    )
    repeated_anchors = (
        runs.groupBy("anchor").agg(F.expr("sum(places) AS places")).filter("places > 1")
    )
    candidate_runs = (
        lookup_join(runs, repeated_anchors, "anchor", "left_semi")
        .groupBy("key")
        .agg(F.expr("collect_set(struct(anchor, start, stop)) AS runs"))
    )
    segments_expr = _bind_data_once(
        """transform(runs, run -> struct(run.anchor, run.start,
            substring(whole, run.start + 1, run.stop - run.start) AS data))"""
    )
    return (
        join_findings(texts, candidate_runs, "key", "inner")
        .selectExpr("key", f"inline({segments_expr})")
        .withColumn("digest", F.expr("unhex(sha2(data, 256))"))
    )


def _find_anchor_runs(
    batches: Iterator[pa.RecordBatch], window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    """Yield the bounds and anchor occurrence count of each run of windows sharing an anchor."""
    for batch in slice_batches(batches, "data"):
        data, offsets = flatten_bytes(batch["data"])
        windows = build_anchored_windows(data, offsets, window, gram)
        if not len(windows.start):
            continue
        run_starts = np.flatnonzero(np.diff(windows.anchor_start, prepend=-1))
        row_idx = windows.owner[run_starts]
        anchor = windows.anchor[run_starts].view(np.int64)
        start = windows.start[run_starts] - offsets[row_idx]
        # In periodic text an anchor recurs every few bytes; merge its runs per window-sized block.
        boundaries = np.diff(row_idx) | np.diff(anchor) | np.diff(start // window)
        merged_idx = np.flatnonzero(np.r_[1, boundaries])
        n_windows = np.diff(run_starts[merged_idx], append=len(windows.start))
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_idx[merged_idx]),
                "anchor": anchor[merged_idx],
                "start": start[merged_idx].astype(np.int32),
                "stop": (start[merged_idx] + n_windows + window - 1).astype(np.int32),
                "places": np.diff(merged_idx, append=len(run_starts)).astype(np.int32),
            }
        )


def _find_repeats_in_shards(
    batch: pa.RecordBatch, _: np.ndarray, window: int, gram: int
) -> pa.RecordBatch:
    """Sort the suffixes in a batch of complete shards and return each segment's repeated ranges."""
    data, offsets = flatten_bytes(batch["data"])
    windows = build_anchored_windows(data, offsets, window, gram)
    is_repeated = find_repeated_windows(data, windows, window)
    row_idx = windows.owner[is_repeated]
    start = (windows.start[is_repeated] - offsets[row_idx]).astype(np.int32)
    is_range_start = (np.diff(row_idx, prepend=-1) != 0) | (
        np.diff(start, prepend=0) > window
    )
    return pa.record_batch(
        {
            "digest": batch["digest"].take(row_idx[is_range_start]),
            "start": start[is_range_start],
            "stop": start[np.roll(is_range_start, -1)] + window,
        }
    )
