"""Split hash buckets into bounded tiles for pairwise comparison, and merge the linked clusters."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import store
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join, shuffle_lookup_join

# Together with the bucket columns, these identify a tile.
TILE_COLUMNS = ("low_block", "high_block")


def assign_tiles(
    members: DataFrame, bucket_cols: Sequence[str], block_rows: int
) -> DataFrame:
    """Assign each bucket's members to tiles so that every cross-cluster pair is compared once.

    Each member has a ``node`` and a cluster id, ``family``; pairs within a cluster are skipped. A
    bucket of up to ``block_rows`` members is a single tile. A larger one is hash-partitioned into
    blocks of about that size, and a tile is a pair of blocks. Its largest cluster gets dedicated
    blocks that are never paired with each other, so a large duplicate cluster costs linear work if
    the bucket has few other members, and no work if it has none.
    """
    large_buckets = store(
        members.groupBy(*bucket_cols).count().filter(f"count > {block_rows}"),
        "large-buckets",
    )
    block_counts = (
        lookup_join(members, large_buckets, bucket_cols, "left_semi")
        .groupBy(*bucket_cols, "family")
        .count()
        .groupBy(*bucket_cols)
        .agg(
            F.expr("max_by(family, count) AS core"),
            F.expr(f"int(ceil(max(count) / {block_rows})) AS core_blocks"),
            F.expr(
                f"int(ceil((sum(count) - max(count)) / {block_rows})) AS rim_blocks"
            ),
        )
    )
    block_expr = """if(family = core,
        rim_blocks + pmod(xxhash64(node), core_blocks), pmod(xxhash64(node), rim_blocks))"""
    paired_blocks_expr = (
        "sequence(0, rim_blocks + if(family = core, 0, core_blocks) - 1)"
    )
    return (
        lookup_join(members, store(block_counts, "cuts"), bucket_cols)
        .fillna({"core_blocks": 0, "rim_blocks": 1})
        .filter("rim_blocks > 0")
        .selectExpr(
            *members.columns,
            f"int({block_expr}) AS block",
            f"explode({paired_blocks_expr}) AS partner",
        )
        .selectExpr(
            *members.columns,
            "block",
            "least(block, partner) AS low_block",
            "greatest(block, partner) AS high_block",
        )
    )


def tile_pair_mask(
    cluster_ids: np.ndarray, block_ids: np.ndarray, is_single_block: bool
) -> np.ndarray:
    """Return an upper-triangular mask of the pairs to compare within a tile."""
    mask = cluster_ids[:, None] != cluster_ids
    return np.triu(
        mask if is_single_block else mask & (block_ids[:, None] != block_ids)
    )


def min_matching_slots(n_slots: int, match_prob: float) -> float:
    """Return a threshold five standard deviations below the expected number of matching slots."""
    return n_slots * match_prob - 5 * math.sqrt(n_slots * match_prob * (1 - match_prob))


def merge_families(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign nodes the same ``family`` if edges (``one``, ``other``) connect their clusters."""
    components = connected_components(edges, "one", "other").withColumnRenamed(
        "node", "family"
    )
    return (
        shuffle_lookup_join(nodes, components, "family")
        .withColumn("family", F.coalesce("component", "family"))
        .drop("component")
    )
