"""Tokenize text using a ``tokenizers`` file, caching each distinct word's token ids per worker."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.batches import flatten_bytes, from_bytes, is_space, counts_to_offsets
from tillhouse.llm.hashing import PrefixHashes, mix

# Per-worker word cache: memory budget and number of hash table slots (4 bytes each).
CACHE_BYTES = 64 * 2**20
CACHE_SLOTS = 2**23
_ENCODE_BATCH_SIZE = 4096


class Encoder:
    """Caching encoder that matches the tokenizer's output on whole texts, adding no special tokens.

    Cached words are stored in flat arrays, so lookups create no Python objects. The cache is
    direct-mapped: each word hashes to one slot and is re-encoded if a collision evicts it.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_before_white_space(json.loads(definition))
        self._empty_cache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, treating nulls as empty."""
        data, offsets = flatten_bytes(texts)
        is_boundary = (
            _word_end_mask(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_bytes(data, boundaries).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._looked_up(words.dictionary).take(words.indices)
        )
        return ids.view("<u4"), id_offsets[np.searchsorted(boundaries, offsets)] // 4

    def _empty_cache(self) -> None:
        """Reset the cache so every slot points to the empty word, which has no token ids."""
        self._words = self._ids = pa.array([b""], pa.large_binary())
        self._places = np.zeros(CACHE_SLOTS, np.int32)

    def _looked_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of the given distinct words as bytes, caching any misses."""
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._empty_cache()
        data, offsets = flatten_bytes(words)
        slots = mix(PrefixHashes(data).of(offsets[:-1], offsets[1:])) % len(
            self._places
        )
        indices = self._places[slots]
        is_miss = np.asarray(pc.not_equal(self._words.take(indices), words))
        misses = words.filter(is_miss)
        indices[is_miss] = len(self._words) + np.arange(len(misses))
        batches = (
            misses.slice(i, _ENCODE_BATCH_SIZE)
            for i in range(0, len(misses), _ENCODE_BATCH_SIZE)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._encoded, batches)])
        self._words = pa.concat_arrays([self._words, misses])
        self._places[slots[is_miss]] = indices[is_miss]
        return self._ids.take(indices)

    def _encoded(self, words: pa.Array) -> pa.Array:
        strings = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return from_bytes(np.array(encoding.ids, "<u4"), 4 * counts_to_offsets(counts))


def _splits_before_white_space(definition: dict) -> bool:
    """Return whether words can be tokenized independently, as in byte-level BPE."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and not definition["model"].get("dropout")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["rstrip"] or any(map(str.isspace, token["content"]))
            for token in definition.get("added_tokens", ())
        )
    )


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Mark positions where ASCII whitespace follows a character known not to be whitespace."""
    space_mask = is_space(data)
    may_end_space = data <= 0x20
    # In UTF-8, all non-ASCII whitespace starts with byte C2 or E1 to E3.
    may_end_space[1:] |= data[:-1] == 0xC2
    may_end_space[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[1:-1] = space_mask[1:] & ~may_end_space[:-1]
    return is_word_end
