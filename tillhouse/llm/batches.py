"""Working on Arrow batches inside a task: bounded slices, whole groups and raw bytes."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Per-byte work makes arrays many times the size of the text, which should stay in the CPU cache.
SLICE_BYTES = 2**18
_ROW_BYTES = 32


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of whole rows that hold about ``size`` bytes of ``column``."""
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + _ROW_BYTES
        )
        cuts = np.flatnonzero(np.diff(ends // size, prepend=-1))
        for start, stop in pairwise([*cuts, len(batch)]):
            yield batch.slice(start, stop - start)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
    batch_rows: int = 1024,
) -> DataFrame:
    """Call ``function(batch, bounds)`` on batches of whole groups; ``bounds`` delimits them.

    Unlike ``applyInArrow`` this pays its overhead once for many small groups. The caller must
    have bounded the size of a group.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unfinished = []
        for batch in batches:
            for start in range(0, len(batch), batch_rows):
                held = pa.concat_batches([*unfinished, batch.slice(start, batch_rows)])
                changes = [
                    np.asarray(pc.not_equal(held[k][1:], held[k][:-1])) for k in keys
                ]
                bounds = np.flatnonzero(np.r_[True, np.any(changes, axis=0)])
                if bounds[-1]:
                    yield function(held.slice(0, bounds[-1]), bounds)
                unfinished = [held.slice(bounds[-1])]
        for last in unfinished:
            yield function(last, np.array([0, len(last)]))

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings end to end, and the offsets that delimit them; null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``, as binary values."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.r_[0, np.cumsum(counts, dtype=np.int64)]


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``count`` consecutive numbers from each start, end to end."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
