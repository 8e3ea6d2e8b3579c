import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpora import find_connected_components
from tillhouse.llm.embedding_dedup import find_near_duplicate_vectors
from tillhouse.llm.tiles import assign_tiles

SCHEMA = "vec_id long, embedding array<double>, label int"


def generate_vectors():
    rng = np.random.default_rng(1)
    centroid_a, centroid_b = rng.standard_normal((2, 16))
    arc = [[math.cos(0.3 * i), math.sin(0.3 * i)] + [0.0] * 14 for i in range(9)]
    groups = [
        rng.standard_normal((120, 16)),
        centroid_a + 0.02 * rng.standard_normal((150, 16)),
        centroid_a + 0.2 * rng.standard_normal((60, 16)),
        centroid_b + 0.25 * rng.standard_normal((80, 16)),
        [centroid_b] * 30,
        arc,
    ]
    rows = [
        (i, vector.tolist(), int(i % 11 == 0))
        for i, vector in enumerate(np.vstack(groups))
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 16,
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, 2.0],
    ]
    return [
        *rows,
        *((-1 - i, vector, 0) for i, vector in enumerate(edge_cases + edge_cases)),
        *((-20 - i, centroid_a.tolist(), None) for i in range(2)),
        (-30, (centroid_a * 1e300).tolist(), 0),
        (None, centroid_b.tolist(), 0),
        (None, None, None),
        rows[5],
    ]


def brute_force_near_duplicates(rows):
    def normalize(vector, label):
        values = np.array(vector or [], float)
        if label is None or not np.isfinite(values).all() or not values.any():
            return None
        values = values / abs(values).max()
        return values / np.linalg.norm(values)

    unit_vectors = [normalize(vector, label) for _, vector, label in rows]

    def is_near_duplicate(i, j):
        if (
            unit_vectors[i] is None
            or unit_vectors[j] is None
            or rows[i][2] != rows[j][2]
        ):
            return False
        return (
            i != j
            and len(unit_vectors[i]) == len(unit_vectors[j])
            and unit_vectors[i] @ unit_vectors[j] >= 0.93
        )

    for i, component in enumerate(
        find_connected_components(len(rows), is_near_duplicate)
    ):
        min_id = min({rows[j][0] for j in component} - {None}, default=None)
        n_links = sum(bool(is_near_duplicate(i, j)) for j in range(len(rows)))
        yield dict(
            vec_id=rows[i][0],
            n_links=n_links,
            component_id=min_id,
            kept=min_id == rows[i][0],
        )


@pytest.mark.parametrize("settings", [{}, {"hub_sample": 12, "block_rows": 16}])
def test_matches_brute_force(spark, settings):
    rows = generate_vectors()
    vectors_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS node", "map() AS kept"
    )
    result_df = find_near_duplicate_vectors(vectors_df, miss_rate=1e-7, **settings)
    assert_same_rows(result_df, list(brute_force_near_duplicates(rows)))


def test_empty_table(spark):
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    )


def test_tiles_cover_each_cross_family_pair_once_and_stay_bounded_under_skew(spark):
    members_df = spark.range(600).selectExpr(
        "0 AS bucket", "id AS node", "least(id, 45) AS family"
    )
    tiles = assign_tiles(members_df, ["bucket"], 20).groupBy("low_block", "high_block")
    pair_counts, tile_sizes = Counter(), []
    for low_block, high_block, rows in tiles.agg(
        F.expr("collect_list(struct(node, family, block))")
    ).collect():
        tile_sizes.append(len(rows))
        pair_counts.update(
            (a.node, b.node)
            for a, b in combinations(sorted(rows), 2)
            if a.family != b.family and (low_block == high_block or a.block != b.block)
        )
    assert pair_counts == Counter((a, b) for a in range(45) for b in range(a + 1, 600))
    assert max(tile_sizes) < 60 and sum(tile_sizes) < 6 * 600
