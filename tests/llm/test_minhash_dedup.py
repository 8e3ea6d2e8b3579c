from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    find_connected_components,
    create_documents_df,
    replace_random_words,
    edge_case_documents,
    generate_prose,
)
from tillhouse.llm import probminhash
from tillhouse.llm.minhash_dedup import (
    MinHashConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)


def count_shingles(text, shingle_size=5):
    words = (text or "").encode().lower().split()
    return Counter(
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
    )


def exact_probability_jaccard(x, y):
    if x.keys().isdisjoint(y.keys()):
        return 0
    weights = Counter((x[key], y[key]) for key in x.keys() | y.keys())
    return sum(
        n / sum(m * max(c / a, d / b) for (c, d), m in weights.items())
        for (a, b), n in weights.items()
        if a and b
    )


def generate_corpus():
    tight_cluster_base = generate_prose("tight", 300)
    loose_cluster_base = generate_prose("loose", 200)
    edit_chain = [generate_prose("chain", 150)]
    for step in range(8):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 2))
    texts = [
        *(replace_random_words(tight_cluster_base, i, 1) for i in range(60)),
        *(replace_random_words(loose_cluster_base, i, 1 + i % 5) for i in range(50)),
        *(f"{generate_prose('shared', 70)} {generate_prose(i, 30)}" for i in range(30)),
        *[generate_prose("copy", 80)] * 40,
        generate_prose("copy", 80).replace("the", "THE").replace(" ", "\t "),
        *edit_chain,
        "two words",
        "Two  words",
        "two other words",
    ]
    return [
        *edge_case_documents(),
        *enumerate(texts),
        (None, generate_prose("copy", 80)),
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("abC \n", max_size=60), min_size=2, max_size=4))
def test_similarity_matches_probability_jaccard_and_respects_upper_bound(texts):
    shingles = probminhash.build_shingles(pa.array(texts), 2)
    upper_bounds = probminhash.similarity_upper_bounds(
        shingles, 0, np.arange(len(texts))
    )
    for i, text in enumerate(texts):
        expected = exact_probability_jaccard(
            count_shingles(texts[0], 2), count_shingles(text, 2)
        )
        assert probminhash.similarity(shingles, 0, i) == pytest.approx(expected)
        assert upper_bounds[i] >= expected - 1e-12


@pytest.mark.parametrize(
    "texts",
    [
        ("a " * 30 + "b c", "a " * 3 + "b " * 9 + "c"),
        (
            generate_prose(1, 5000),
            replace_random_words(generate_prose(1, 5000), 1, 900),
        ),
    ],
    ids=["weighted", "long"],
)
def test_signature_collision_rate_approximates_similarity(texts):
    signature_a, signature_b = probminhash.compute_signatures(
        probminhash.build_shingles(pa.array(texts), 1), 4096
    )
    expected = exact_probability_jaccard(*(count_shingles(text, 1) for text in texts))
    assert (signature_a == signature_b).mean() == pytest.approx(expected, abs=0.03)
    single_text_signatures = probminhash.compute_signatures(
        probminhash.build_shingles(pa.array(texts[1:]), 1), 4096
    )
    assert (single_text_signatures[0] == signature_b).all()


@pytest.mark.parametrize("block_rows", [256, 4])
def test_clusters_match_brute_force(spark, block_rows):
    rows = generate_corpus()
    shingle_counts = [count_shingles(text) for _, text in rows]
    expected = []
    components = find_connected_components(
        len(rows),
        lambda i, j: exact_probability_jaccard(shingle_counts[i], shingle_counts[j])
        >= 0.8 - 1e-9,
    )
    for (doc_id, _), component in zip(rows, components):
        min_id = min({rows[i][0] for i in component} - {None}, default=None)
        expected_row = {
            "doc_id": doc_id,
            "class_id": min_id,
            "class_size": len(component),
        }
        expected.append(expected_row | {"kept": doc_id == min_id})
    result_df = cluster_near_duplicates(
        create_documents_df(spark, rows), MinHashConfig(block_rows=block_rows)
    )
    assert_same_rows(result_df, expected)


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs = create_documents_df(spark, edge_case_documents())
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = Counter([-3, -4, -5, -6, -7, -8, -9, -9, None, 2**63 - 1])
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == expected


def test_does_not_broadcast_data_that_scales_with_corpus(spark, tmp_path, monkeypatch):
    create_documents_df(spark, generate_corpus()).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    plans = []
    original_write = type(docs).write.fget

    def capture_plan_on_write(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df)

    monkeypatch.setattr(type(docs), "write", property(capture_plan_on_write))
    cluster_near_duplicates(docs).write.parquet(str(tmp_path / "classes"))
    assert any("Join" in plan and "explode" in plan for plan in plans)
    assert not any("BroadcastExchange" in plan for plan in plans)


def test_empty_table(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).collect() == []
