"""Check the generic operators against brute-force results, and their query plans under data skew."""

import random
import re
from contextlib import contextmanager
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tillhouse.jobs.shop import ShopDataset
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join, as_of_join
from tillhouse.operators.ranking import latest_row_per_key, with_row_number
from tillhouse.operators.similarity import find_best_matches, find_long_set_candidates
from tillhouse.sources import pages

# Simulate large data: disable broadcast joins and treat a few kilobytes as a large partition.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@contextmanager
def settings(spark, values):
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def create_skewed_facts(spark):
    """Return a fact DataFrame in which a third of the rows have key 0."""
    return spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key",
        "md5(string(id)) AS payload",
        "timestamp(id) AS at",
    )


def test_latest_row_per_key_reduces_hot_key_before_shuffle(spark, capsys):
    plan = get_final_plan(
        latest_row_per_key(create_skewed_facts(spark), ["key"], ["payload"]), capsys
    )
    assert re.search(
        r"Exchange hashpartitioning\(key.*\n.*WindowGroupLimit .* Partial", plan
    )


def test_lookup_join_uses_skew_join_with_deduplicated_lookup(spark, capsys):
    lookup_df = latest_row_per_key(
        spark.range(9000).selectExpr("id % 5000 AS key", "id"), ["key"], ["id"]
    )
    with settings(spark, LARGE_DATA_CONF):
        joined_df = lookup_join(create_skewed_facts(spark), lookup_df, "key")
        assert "skew=true" in get_final_plan(
            joined_df.groupBy("id").agg(F.max("payload")), capsys
        )


def test_as_of_join_uses_skew_join(spark, capsys):
    history_df = spark.range(5000).selectExpr(
        "id AS key",
        "timestamp(0) AS valid_from",
        "timestamp(nullif(id, id)) AS valid_to",
        "id",
    )
    with settings(spark, LARGE_DATA_CONF):
        joined_df = as_of_join(create_skewed_facts(spark), history_df, "key", "at")
        assert "skew=true" in get_final_plan(joined_df, capsys)


def test_pages_are_flattened_once_per_downstream_query(spark, odd_dir, capsys):
    parsed_df = pages.parse_pages(ShopDataset(spark, odd_dir).read("price_pages"))
    for df in (pages.explode_offers(parsed_df), pages.get_unparsed_pages(parsed_df)):
        assert get_final_plan(df, capsys).count("flatten_all") == 1


def test_row_numbers_are_exact_when_group_spans_range_partitions(spark):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id % 7) AS key", "hash(id) AS at", "id"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_rows = with_row_number(df, "key", ["at", "id"], "number").collect()
    counts_by_key = {}
    for row in sorted(numbered_rows, key=lambda row: (row.at, row.id)):
        counts_by_key[row.key] = counts_by_key.get(row.key, 0) + 1
        assert row.number == counts_by_key[row.key]
    assert sum(counts_by_key.values()) == 30_000


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(1000, 1200), 200)
    edges = [(n, n + 1) for n in range(-100, 100)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(2500, n) for n in range(2000, 3000)] + [(7000, 7000), (7001, None)]
    edges += [
        (rng.randrange(4000, 4300), rng.randrange(4000, 4300)) for _ in range(200)
    ]
    components = {}
    for edge in edges:
        if None not in edge:
            merged = set(edge).union(*(components.get(node, ()) for node in edge))
            components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b"
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


def any_words(chance):
    vocab_size = chance.choice([5, 10, 14, 22])
    return [
        f"w{n}" for n in chance.sample(range(vocab_size), chance.randint(0, vocab_size))
    ]


def near_copy(chance):
    """Return tokens for a near-duplicate name: a long shared prefix plus a few rare model codes."""
    shared_tokens = [f"w{n}" for n in range(chance.choice([7, 10, 11, 14]))]
    return shared_tokens + [
        f"code{n}" for n in chance.sample(range(200), chance.randint(1, 4))
    ]


def test_near_duplicate_long_names_do_not_generate_all_pairs(spark):
    tokens_expr = "transform(sequence(1, 11), n -> 'w' || n)"
    names_df = spark.range(5000).selectExpr(
        "id", f"array_append({tokens_expr}, 'code' || id) AS tokens"
    )
    queries_df, catalogue_df = (
        names_df.withColumnRenamed("id", key) for key in ("query_id", "match_id")
    )
    assert (
        5000
        <= find_long_set_candidates(queries_df, catalogue_df, Fraction(7, 10)).count()
        <= 2 * 5000
    )


def test_candidate_count_scales_linearly_for_long_names_with_common_tokens(spark):
    def count_candidates(n_names):
        rng = random.Random(n_names)
        names = [[f"w{n}" for n in rng.sample(range(500), 13)] for _ in range(n_names)]
        names_df = spark.createDataFrame(
            enumerate(names), "id bigint, words array<string>"
        )
        queries_df = names_df.selectExpr(
            "id AS query_id", "slice(words, 1, 12) AS tokens"
        )
        catalogue_df = names_df.selectExpr(
            "id AS match_id", "slice(words, 2, 12) AS tokens"
        )
        return find_long_set_candidates(
            queries_df, catalogue_df, Fraction(7, 10)
        ).count()

    assert all(
        n_names <= count_candidates(n_names) <= 1.01 * n_names
        for n_names in (2000, 8000)
    )


def very_long(chance):
    size = chance.choice([20, 24, 32, 44, 104, 130])
    return [
        f"w{n}"
        for n in chance.sample(range(size * 5 // 4), size + chance.randint(-2, 2))
    ]


@pytest.mark.parametrize("make", [any_words, near_copy, very_long])
def test_best_matches_equal_brute_force_results(spark, make):
    rng, threshold = random.Random(5), Fraction(7, 10)
    queries, catalogue = (
        [(i, sorted(make(rng))) for i in range(n)] for n in (400, 150)
    )
    expected = {}
    for query_id, tokens in queries:
        scores = [
            (
                Fraction(
                    len({*tokens} & {*match_tokens}), len({*tokens, *match_tokens}) or 1
                ),
                -match_id,
            )
            for match_id, match_tokens in catalogue
        ]
        similarity, negated_id = max(scores)
        if similarity >= threshold:
            expected[query_id] = (-negated_id, float(similarity))
    result_df = find_best_matches(
        spark.createDataFrame(queries, "query_id bigint, tokens array<string>"),
        spark.createDataFrame(catalogue, "match_id bigint, tokens array<string>"),
        threshold,
    )
    assert {
        row.query_id: (row.match_id, row.similarity) for row in result_df.collect()
    } == expected
