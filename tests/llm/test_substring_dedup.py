import random
import re
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    create_documents_df,
    replace_random_words,
    edge_case_documents,
    generate_prose,
)
from tillhouse.llm import jobs, suffix_sort
from tillhouse.llm.batches import flatten_bytes
from tillhouse.llm.hashing import GOLDEN_GAMMA
from tillhouse.llm.substring_dedup import dedup_substrings


def brute_force_dedup_substrings(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                duplicate_mask[i : i + window] = b"\1" * window
        spans = [run.span() for run in re.finditer(b"\1+", duplicate_mask)]
        deduped = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield {
            "doc_id": doc_id,
            "n_bytes": len(text),
            "spans": str(spans),
            "kept": deduped,
        }


def assert_matches_brute_force(spark, rows, window, **kwargs):
    result = dedup_substrings(
        create_documents_df(spark, rows), window, **kwargs
    ).collect()
    actual = [
        row.asDict() | {"spans": str(list(map(tuple, row.spans)))} for row in result
    ]
    assert_same_rows(actual, list(brute_force_dedup_substrings(rows, window)))


def test_dedup_matches_brute_force(spark):
    passage = generate_prose("passage", 80)
    original = generate_prose("original", 400)
    ascii_text = passage.encode("ascii", "ignore").decode()[::-1]
    rows = [
        *edge_case_documents(),
        *(
            (i, f"{generate_prose(i, 30 + i)} {passage} {generate_prose(-i, 70)}")
            for i in range(30)
        ),
        *((40 + i, replace_random_words(original, i, 3)) for i in range(8)),
        (50, f"<{ascii_text[:400]}>"),
        (51, f"[{ascii_text[:400]}]"),
        (52, ascii_text.upper()[:399]),
        (53, ascii_text.upper()[:399]),
        (54, "ab" * 200),
        (55, "cd" * 201),
        (56, f"{generate_prose('own', 90)} and again {generate_prose('own', 90)}"),
    ]
    assert_matches_brute_force(spark, rows, 400)


def test_skewed_anchors_are_split_without_missing_duplicates(spark):
    rng = random.Random(0)
    rows = [(i, "".join(rng.choices("aab", k=rng.randrange(120)))) for i in range(150)]
    assert_matches_brute_force(spark, rows, 16, shard_segments=1)


def test_empty_table(spark):
    assert dedup_substrings(create_documents_df(spark, [])).collect() == []


def brute_force_passages(rows, window):
    texts = [tuple((text or "").encode().split()) for _, text in rows]
    counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                duplicate_mask[i : i + window] = b"\1" * window
        passages = [run.span() for run in re.finditer(b"\1+", duplicate_mask)]
        yield {"doc_id": doc_id, "passages": str(passages)}


def test_word_level_passages_match_brute_force(spark):
    # Synthetic texts with a vocabulary small enough that passages repeat by chance.
    rng = random.Random(0)
    words = ["a ", "a\n\t", "a\0 ", "é "]
    rows = [
        (i, "".join(rng.choices(words, k=rng.randrange(60))).strip()) for i in range(80)
    ]
    rows += edge_case_documents()
    result = dedup_substrings(
        create_documents_df(spark, rows), passage_words=9
    ).collect()
    actual = [
        {"doc_id": r.doc_id, "passages": str(list(map(tuple, r.passages)))}
        for r in result
    ]
    assert_same_rows(actual, list(brute_force_passages(rows, 9)))


def test_job_counts_passages_over_50_words_but_requires_400_bytes_for_removal(
    spark, tmp_path
):
    # Synthetic data: each passage appears in two documents with no other overlap.
    sizes = {"a": 50, "b": 51, "longer_": 51}
    passages = [
        " ".join(f"{prefix}{i}" for i in range(n)) for prefix, n in sizes.items()
    ]
    rows = [(i, f"<{i} {passage} {i}>") for i, passage in enumerate(passages * 2)]
    rows.append((6, generate_prose("alone", 300)))
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result = jobs.repeated_substrings(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.n_repeated_words for row in result] == [0, 51, 51, 0, 51, 51, 0]
    assert [row.n_removed for row in result] == [0, 0, len(passages[2]) + 2] * 2 + [0]
    digests = [
        sha256(row["kept"]).hexdigest()
        for row in brute_force_dedup_substrings(rows, 400)
    ]
    assert [row.kept_sha256 for row in result] == digests


# With a hash base of 1, all anagrams collide.
@pytest.mark.parametrize("base", [GOLDEN_GAMMA, 1])
@settings(deadline=None, database=None, max_examples=200)
@given(
    texts=st.lists(st.text("ab\0", max_size=80), max_size=6), window=st.integers(1, 9)
)
def test_sort_finds_exact_duplicates_despite_hash_collisions(base, texts, window):
    data, offsets = flatten_bytes(pa.array(texts, pa.string()))
    windows = suffix_sort.build_anchored_windows(data, offsets, window, 1)
    substrings = [
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    ]
    is_repeated = suffix_sort.find_repeated_windows(data, windows, window, base)
    assert is_repeated.tolist() == [
        substrings.count(substring) > 1 for substring in substrings
    ]


def test_hash_comparisons_sort_correctly_without_retry(monkeypatch):
    calls, merge_sort = [], suffix_sort._merge_sort
    monkeypatch.setattr(
        suffix_sort, "_merge_sort", lambda *a: calls.append(1) or merge_sort(*a)
    )
    data, offsets = flatten_bytes(
        pa.array(["".join(random.Random(1).choices("ab", k=20_000))])
    )
    windows = suffix_sort.build_anchored_windows(data, offsets, 21, 3)
    assert suffix_sort.find_repeated_windows(data, windows, 21).any()
    assert len(calls) == 1
