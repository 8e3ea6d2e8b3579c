"""Vectorized SentencePiece BPE encoding with dropout for batches of texts.

Each adjacent symbol pair that forms a piece is a merge candidate in a priority queue. The best
candidate (leftmost on ties) is popped and either dropped or merged; a merge adds up to two new
candidates. Texts are split into segments at boundaries that no piece can span, and the queues of
all short segments are processed in lockstep as the rows of a matrix.
"""

import heapq
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.batches import (
    flatten_bytes,
    from_bytes,
    counts_to_offsets,
    concat_ranges,
)
from tillhouse.llm.hashing import GOLDEN_GAMMA, mix

_SPACE_MARK = "▁"
_UNKNOWN, _ABSORBED = -1, -2
_NO_MERGE = np.iinfo(np.int32).max
# Segments are bucketed by these maximum lengths, one matrix per bucket; longer ones use a heap.
_WIDTHS = (1, 4, 8, 16, 32, 128)


class PieceModel:
    """Lookup tables for a BPE model with byte fallback and no text normalization."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        probe = " ﬁ  A\t\U0010ffff"
        if model.decode(model.encode(probe)) != probe:
            raise ValueError(
                f"{path} normalises texts or lacks byte fallback, so it is lossy"
            )
        self.adds_space = model.normalize("a") != "a"
        self.size = model.get_piece_size()
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32
        )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = {
            model.id_to_piece(i).replace(_SPACE_MARK, " "): i
            for i in range(self.size)
            if not any(is_special(i) for is_special in special_checks)
        }
        surfaces = {i: piece.encode() for piece, i in ids.items()}
        surfaces |= {i: bytes([byte]) for byte, i in enumerate(self.byte_ids)}
        self.surfaces = pa.array(map(surfaces.get, range(self.size)), pa.large_binary())

        char_ids = {ord(piece): i for piece, i in ids.items() if len(piece) == 1}
        self.letter_ids = np.full(max(char_ids) + 2, _UNKNOWN)
        self.letter_ids[list(char_ids)] = list(char_ids.values())

        # Also index characters that are adjacent within any piece, as non-merging pairs.
        pairs = {
            pair: (_NO_MERGE, _UNKNOWN) for piece in ids for pair in pairwise(piece)
        }
        _, ranks = np.unique(
            [-model.get_score(i) for i in range(self.size)], return_inverse=True
        )
        for piece, i in ids.items():
            pairs |= {
                (piece[:pos], piece[pos:]): (ranks[i], i)
                for pos in range(1, len(piece))
            }
        pairs = {
            pair: merge
            for pair, merge in pairs.items()
            if all(part in ids for part in pair)
        }
        self._pairs = pd.Index([ids[left] << 32 | ids[right] for left, right in pairs])
        merges = np.array([*pairs.values(), (_NO_MERGE, _UNKNOWN)], np.int32)
        self.ranks, self.merged = merges.T.copy()

    def pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each symbol pair's index into ``ranks`` and ``merged``, or -1 if in no piece."""
        return self._pairs.get_indexer(left << 32 | right)

    def one_pair(self, left: int, right: int) -> int:
        """Look up a single symbol pair; the scalar version of ``pair``."""
        key = left << 32 | right
        return self._pairs.get_loc(key) if key in self._pairs else -1

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.Array:
        """Encode texts as token ids. Dropout is determined by text key, position and symbol pair."""
        prefixed = (
            pc.replace_substring_regex(texts, "(?s)^(.)", r" \1")
            if self.adds_space
            else texts
        )
        data, offsets = flatten_bytes(prefixed)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        is_lead_byte = data & 0xC0 != 0x80
        char_offsets = counts_to_offsets(is_lead_byte)
        counts = np.diff(char_offsets[offsets])
        positions = concat_ranges(np.zeros_like(counts), counts)
        salts = np.repeat(keys.astype(np.uint64), counts) + (
            positions.astype(np.uint64) << 24
        )

        merger = _Merger(
            self, self.letter_ids.take(code_points, mode="clip"), salts, dropout
        )
        symbols = merger.run(positions == 0)[char_offsets[1:] - 1]
        is_byte = symbols == _UNKNOWN
        is_token = is_byte | (is_lead_byte & (symbols >= 0))
        symbols[is_byte] = self.byte_ids[data[is_byte]]
        token_starts = np.flatnonzero(is_token)
        bounds = np.searchsorted(token_starts, offsets)
        ids = symbols[token_starts].astype(np.int32)
        return pa.ListArray.from_arrays(
            bounds.astype(np.int32), ids, mask=texts.is_null()
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, skipping null, control and unknown ids."""
        flat = ids.flatten()
        known = pc.if_else(
            pc.and_(pc.greater_equal(flat, 0), pc.less(flat, self.size)), flat, None
        )
        data, bounds = flatten_bytes(self.surfaces.take(known))
        counts = np.asarray(pc.list_value_length(ids).fill_null(0))
        texts = from_bytes(data, bounds[counts_to_offsets(counts)]).cast(pa.binary())
        if self.adds_space:
            texts = pc.replace_substring_regex(texts, "^ ", "", max_replacements=1)
        return pc.if_else(ids.is_null(), None, texts)


class _Merger:
    """Merges symbols in a doubly linked list, storing each result at the left symbol's position."""

    def __init__(
        self, model: PieceModel, symbols: np.ndarray, salts: np.ndarray, dropout: float
    ):
        self.model = model
        self.symbols = symbols
        self.salts = salts
        self.skip_below = round(dropout * 2**32)
        self.offered = np.r_[model.pair(symbols[:-1], symbols[1:]), -1][: len(symbols)]
        self.before = np.arange(len(symbols)) - 1
        self.after = np.arange(len(symbols)) + 1

    def run(self, is_text_start: np.ndarray) -> np.ndarray:
        """Drain the merge queue of every segment and return the resulting symbols."""
        starts = np.flatnonzero(is_text_start | np.roll(self.offered < 0, 1))
        lengths = np.diff(starts, append=len(self.symbols))
        ends = starts + lengths - 1
        self.before[starts] = self.after[ends] = self.offered[ends] = -1
        for prev_width, width in pairwise(_WIDTHS):
            in_bucket = (lengths > prev_width) & (lengths <= width)
            self._in_step(starts[in_bucket], ends[in_bucket], width)
        for start, end in zip(
            starts[lengths > _WIDTHS[-1]], ends[lengths > _WIDTHS[-1]]
        ):
            self._by_heap(start, end)
        return self.symbols

    def _is_taken(self, at: np.ndarray) -> np.ndarray:
        seed = self.salts[at] + self.offered[at].astype(np.uint64)
        return mix(seed * GOLDEN_GAMMA) >> 32 >= self.skip_below

    def _merge(self, at: np.ndarray) -> np.ndarray:
        right = self.after[at]
        self.symbols[at], self.symbols[right] = (
            self.model.merged[self.offered[at]],
            _ABSORBED,
        )
        self.after[at] = self.after[right]
        return right

    def _in_step(self, starts: np.ndarray, ends: np.ndarray, width: int) -> None:
        positions = np.minimum(starts[:, None] + np.arange(width), ends[:, None])
        queues = self.model.ranks[self.offered[positions]]
        while len(starts):
            cells = queues.reshape(-1)
            best = queues.argmin(axis=1)
            rows = np.flatnonzero(
                cells[np.arange(0, cells.size, width) + best] != _NO_MERGE
            )
            starts = starts[rows]
            at = starts + best[rows]
            cell_offsets = rows * width - starts
            cells[at + cell_offsets] = _NO_MERGE
            accepted = np.flatnonzero(self._is_taken(at))
            at = at[accepted]
            cell_offsets = cell_offsets[accepted]
            cells[self._merge(at) + cell_offsets] = _NO_MERGE

            left = np.concatenate([self.before[at], at])
            right = np.concatenate([at, self.after[at]])
            in_bounds = np.flatnonzero(left | right >= 0)
            left, right = left[in_bounds], right[in_bounds]
            self.before[right] = left
            pair_ids = self.offered[left] = self.model.pair(
                self.symbols[left], self.symbols[right]
            )
            cells[left + cell_offsets.take(in_bounds, mode="wrap")] = self.model.ranks[
                pair_ids
            ]
            queues = queues.take(rows, axis=0)

    def _by_heap(self, start: int, end: int) -> None:
        pair_ids = self.offered[start:end]
        heap = sorted(
            zip(
                self.model.ranks[pair_ids].tolist(),
                range(start, end),
                pair_ids.tolist(),
            )
        )
        while heap and heap[0][0] != _NO_MERGE:
            _, at, pair_id = heapq.heappop(heap)
            if self.offered[at] != pair_id or not self._is_taken(np.array([at])):
                continue
            self.offered[self._merge(at)] = -1
            self.offered[at] = -1
            for left, right in ((int(self.before[at]), at), (at, int(self.after[at]))):
                if left >= 0 and right >= 0:
                    self.before[right] = left
                    pair_id = self.model.one_pair(
                        self.symbols[left], self.symbols[right]
                    )
                    self.offered[left] = pair_id
                    heapq.heappush(
                        heap, (int(self.model.ranks[pair_id]), left, pair_id)
                    )
