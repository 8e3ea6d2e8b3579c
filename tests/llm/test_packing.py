import bisect
import random
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows
from tests.llm.corpora import create_documents_df, edge_case_documents, generate_prose
from tillhouse.llm import tokens
from tillhouse.llm.frames import get_tokenizer_path
from tillhouse.llm.jobs import BYTE_TOKENIZER
from tillhouse.llm.packing import (
    tokenize_and_split,
    fill_bins,
    pack,
    plan_bins,
    assemble_sequences,
)

FRAGMENTS = [*" \n\t\r\v\x1c\x00 \u0085 　.é漢1", "'s", "the", "<|endoftext|>"]


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    path = get_tokenizer_path(request.param)
    return tokens.Encoder(Path(path).read_text()), Tokenizer.from_file(path)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=4)
)
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, reference_tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == expected


def test_encoding_is_correct_after_full_cache_resets(encoders, monkeypatch):
    encoder, reference_tokenizer = encoders
    monkeypatch.setattr(tokens, "CACHE_BYTES", 1000)
    for text in (generate_prose(1, 500), generate_prose(2, 500)):
        expected = reference_tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(pa.array([text]))[0].tolist() == expected


def test_cache_slot_collisions_do_not_corrupt_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_SLOTS", 3)
    path = get_tokenizer_path(BYTE_TOKENIZER)
    encoder = tokens.Encoder(Path(path).read_text())
    reference_tokenizer = Tokenizer.from_file(path)
    for text in (
        generate_prose(1, 9000),
        generate_prose(2, 500),
        generate_prose(1, 9000),
    ):
        expected = reference_tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(pa.array([text]))[0].tolist() == expected


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=10))
def test_each_bin_contains_longest_remaining_piece_and_is_maximally_filled(lengths):
    remaining = Counter(lengths)
    for pattern, n_bins in fill_bins(remaining.copy(), 30):
        for _ in range(n_bins):
            longest, *rest = sorted(remaining.elements(), reverse=True)
            subset_sums = {
                longest + sum(c)
                for n in range(len(rest) + 1)
                for c in combinations(rest, n)
            }
            assert pattern <= remaining and longest in pattern
            assert sum(pattern.elements()) == max(
                total for total in subset_sums if total <= 30
            )
            remaining -= pattern
    assert not remaining


def test_outperforms_best_fit_decreasing():
    assert (
        sum(n_bins for _, n_bins in fill_bins({4: 2 * 10**9, 3: 4 * 10**9}, 10))
        == 2 * 10**9
    )


@pytest.mark.parametrize("n_pieces", [300, 1000, 5000])
def test_uses_no_more_bins_than_best_fit_decreasing_on_realistic_lengths(n_pieces):
    rng, free_space = random.Random(n_pieces), []
    lengths = [int(rng.lognormvariate(6.5, 0.9)) % 1024 + 1 for _ in range(n_pieces)]
    for length in sorted(lengths, reverse=True):
        best_fit_index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (
                free_space.pop(best_fit_index)
                if best_fit_index < len(free_space)
                else 1024
            )
            - length,
        )
    assert sum(n_bins for _, n_bins in plan_bins(Counter(lengths), 1024)) <= len(
        free_space
    )


def test_sequences_contain_every_token_exactly_once(spark):
    rng = random.Random(0)
    path = get_tokenizer_path(BYTE_TOKENIZER)
    rows = [
        *edge_case_documents(),
        *((i, generate_prose(i, rng.randrange(1, 90))) for i in range(300)),
    ]
    rows += [(1000 + n, " a" * n) for n in (126, 127, 128, 255)]
    reference_tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece, stop in enumerate(reversed(range(len(ids), 0, -128))):
            start = max(stop - 128, 0)
            expected_row = {
                "doc_id": doc_id,
                "piece": piece,
                "start": start,
                "length": stop - start,
            }
            expected.append(
                expected_row | {"ids": np.array(ids[start:stop], "<u4").tobytes()}
            )

    packed_df = pack(
        tokenize_and_split(create_documents_df(spark, rows), path, 128, 2), 128
    )
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    sequences = {}
    for row in sorted(packed_df.collect(), key=lambda row: row.offset):
        assert 4 * row.offset == len(sequences.setdefault(row.sequence_id, b""))
        sequences[row.sequence_id] += row.ids
    assert sequences == {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) == 4 * 128
    assert len(sequences) <= 1.01 * sum(piece["length"] for piece in expected) / 128


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    pieces_df = spark.range(9000).selectExpr(
        "id AS rank",
        "if(id % 3 = 0, 4, 3) AS length",
        "0 AS offset",
        "map(1, id) AS item",
    )
    single_partition_rows, multi_partition_rows = (
        sorted(pack(pieces_df.repartition(n), 10).collect()) for n in (1, 7)
    )
    assert single_partition_rows == multi_partition_rows
    assert len({(row.sequence_id, row.offset) for row in single_partition_rows}) == 9000
    assert {row.sequence_id for row in single_partition_rows} == set(range(3000))


def test_handles_empty_table_and_rejects_invalid_piece_lengths(spark):
    pieces_df = tokenize_and_split(
        create_documents_df(spark, []), get_tokenizer_path(BYTE_TOKENIZER), 8, 2
    )
    assert pack(pieces_df, 8).collect() == []
    with pytest.raises(ValueError, match="2 pieces"):
        pack(spark.createDataFrame([(9,), (None,), (8,)], "length int"), 8)
