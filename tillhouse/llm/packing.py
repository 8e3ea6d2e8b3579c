"""Pack tokenized documents into training sequences without splitting those that fit.

Bin packing uses the minimum bin slack heuristic (Gupta and Ho, 1999), seeding each bin with the
longest remaining piece (Fleszar and Hindi, 2002). It only needs a histogram of piece lengths, so
one plan covers the whole corpus, and its size is bounded by the sequence length, not by the data.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    from_bytes,
    counts_to_offsets,
    concat_ranges,
    slice_batches,
)
from tillhouse.llm.frames import store, get_column_type
from tillhouse.llm.tokens import Encoder
from tillhouse.operators.joins import lookup_join
from tillhouse.session import create_small_df

# Target number of rows per shard when ranking pieces of the same length.
SHARD_ROWS = 1000
# Plans with up to this many slots (about 20 MB) are broadcast; larger ones use a shuffle join.
MAX_BROADCAST_SLOTS = 250_000
_SLICE_BYTES = 2**21


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split it only if it exceeds ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` and ``length`` in tokens, and ``ids`` as
    little-endian uint32 values. Only a document's first piece can be shorter than ``capacity``. A
    null or empty text yields just ``eos_id``. Every row is treated as a document, including
    duplicates and rows with a null id.
    """
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            ids, offsets = state["encoder"].encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            yield _build_piece_batch(
                batch["doc_id"], ids, np.diff(offsets) + 1, capacity
            )

    schema = f"doc_id {get_column_type(docs, 'doc_id')}, piece int, start long, length long, ids binary"
    return docs.selectExpr("doc_id", "make_valid_utf8(text) AS text").mapInArrow(
        tokenize_batches, schema
    )


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, capacity: int
) -> pa.RecordBatch:
    counts = -(-sizes // capacity)
    doc_idx = np.repeat(np.arange(len(sizes)), counts)
    piece = concat_ranges(np.zeros_like(counts), counts)
    stop = sizes[doc_idx] - (counts[doc_idx] - 1 - piece) * capacity
    length = np.minimum(stop, capacity)
    packed = from_bytes(ids, 4 * counts_to_offsets(length)).cast(pa.binary())
    columns = [
        doc_ids.take(doc_idx),
        piece.astype(np.int32),
        stop - length,
        length,
        packed,
    ]
    return pa.record_batch(columns, names=["doc_id", "piece", "start", "length", "ids"])


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a 0-based ``sequence_id`` and an ``offset``.

    Each sequence is contiguous from offset 0 and holds at most ``capacity`` tokens. The result is
    independent of row order, and duplicate rows get separate positions. Existing ``sequence_id``
    and ``offset`` columns are replaced; all others are preserved. Raises ``ValueError`` if a
    length is null, below 1 or above ``capacity``.
    """
    payload = pieces.drop("sequence_id", "offset")
    rows = store(
        payload.selectExpr("struct(*) AS item", "bigint(length) AS length"), "pieces"
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(rows.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )

    slots = list(_assign_slots(plan_bins(counts, capacity)))
    schema = "size long, first_rank long, stop_rank long, per_bin long, first_bin long, at long"
    plan = create_small_df(pieces.sparkSession, slots, schema)
    assigned = _rank_within_length(rows, max(counts.values(), default=1)).join(
        F.broadcast(plan) if len(slots) <= MAX_BROADCAST_SLOTS else plan,
        F.expr("length = size AND rank >= first_rank AND rank < stop_rank"),
    )
    return assigned.selectExpr(
        "item.*",
        "first_bin + (rank - first_rank) DIV per_bin AS sequence_id",
        "at + (rank - first_rank) % per_bin * size AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build each sequence's ``ids``, with its pieces' ``doc_ids`` and ``lengths`` for masking."""
    pieces = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces, binary(''), (ids, next) -> concat(ids, next.ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """Run ``fill_bins`` with one, two and three seeds and return the plan with the fewest bins."""
    plans = (list(fill_bins(counts, capacity, n_seeds)) for n_seeds in (1, 2, 3))
    return min(plans, key=lambda plan: sum(n_bins for _, n_bins in plan))


def fill_bins(
    counts: Mapping[int, int], capacity: int, n_seeds: int = 1
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (piece counts by length) and the number of bins that use it.

    A bin is seeded with the longest pieces that fit, then filled with the best-fitting combination.
    More seeds stop early bins from exhausting the short pieces and leaving only medium-length ones
    that pack poorly.
    """
    remaining = dict(sorted(counts.items(), reverse=True))
    while remaining:
        available = dict(remaining)
        seeds = []
        free_space = capacity
        for length in remaining:
            while length <= free_space and available[length] and len(seeds) < n_seeds:
                seeds.append(length)
                available[length] -= 1
                free_space -= length
        pattern = Counter(seeds) + _find_best_fit(available, free_space)
        # A pattern remains the best fit until its pieces run out.
        n_bins = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= count * n_bins
            if not remaining[length]:
                del remaining[length]
        yield pattern, n_bins


def _find_best_fit(available: Mapping[int, int], free_space: int) -> Counter:
    """Find the pieces that best fill ``free_space`` (subset sum), preferring longer ones.

    Expects ``available`` in descending order of length.
    """
    reachable = 1
    capacity_mask = (2 << free_space) - 1
    steps = []
    for length in [length for length in available if length <= free_space]:
        count = min(available[length], free_space // length)
        group_size = 1
        # Binary decomposition: groups of 1, 2, 4, ... pieces can represent any count.
        while count:
            group_size = min(group_size, count)
            steps.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & capacity_mask
            count = count - group_size
            group_size = 2 * group_size
        if reachable >> free_space:
            break
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, group_size, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def _assign_slots(plan: list[tuple[Counter, int]]) -> Iterator[dict]:
    """Map rank ranges of each piece length to their bins and offsets."""
    used, first_bin = Counter(), 0
    for pattern, n_bins in plan:
        offset = 0
        for size, per_bin in sorted(pattern.items(), reverse=True):
            ranks = {
                "first_rank": used[size],
                "stop_rank": used[size] + per_bin * n_bins,
            }
            yield {
                "size": size,
                **ranks,
                "per_bin": per_bin,
                "first_bin": first_bin,
                "at": offset,
            }
            used[size] += per_bin * n_bins
            offset += per_bin * size
        first_bin += n_bins


def _rank_within_length(df: DataFrame, max_rows_per_length: int) -> DataFrame:
    """Assign a 0-based rank within each length, sharding to avoid skew on common lengths."""
    # Above a million pieces per length, shard size and shard count both grow as the square root.
    n_shards = min(
        math.ceil(max_rows_per_length / SHARD_ROWS), math.isqrt(max_rows_per_length)
    )
    sortable = (
        f.name for f in df.schema["item"].dataType if "map<" not in f.simpleString()
    )
    sort_cols = [F.col("item")[name] for name in sortable]
    df = df.withColumn("shard", F.pmod(F.xxhash64(*sort_cols), F.lit(n_shards)))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("shard"))
    offsets = (
        df.groupBy("length", "shard")
        .count()
        .withColumn("before", running_total - F.col("count"))
    )
    shard_rank = F.row_number().over(
        Window.partitionBy("length", "shard").orderBy(*sort_cols)
    )
    joined = lookup_join(df, offsets, ["length", "shard"], "inner")
    return joined.select(
        "item", "length", (F.col("before") + shard_rank - 1).alias("rank")
    )
