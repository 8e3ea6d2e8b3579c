"""Near-duplicate detection using random-hyperplane LSH (Charikar, 2002) and exact cosine similarity.

Only signatures are shuffled to the LSH buckets. Embeddings are joined in for the few tiles where
they have a candidate pair. Each tile emits counts and one edge per vector instead of all pairs.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import flatten_bytes, from_bytes, map_groups
from tillhouse.llm.frames import bounded_sample, store
from tillhouse.llm.tiles import (
    TILE_COLUMNS,
    min_matching_slots,
    merge_families,
    tile_pair_mask,
    assign_tiles,
)
from tillhouse.operators.joins import lookup_join

# Target number of unrelated vectors per bucket; determines the number of sign bits per table.
BUCKET_ROWS = 32
MIN_BITS = 6

_BUCKET_KEYS = ("signs", "hash_table", "label", "dimensions")
_IS_USABLE = """label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> nvl(abs(x) < double('inf'), false))"""


class _Hub(NamedTuple):
    """The unit vector at the centre of a dense cluster within a label."""

    label: object
    direction: np.ndarray


class _LshIndex(NamedTuple):
    """LSH parameters for one dataset of vectors."""

    threshold: float
    n_tables: int
    bits: int
    seed: int


def _collision_probability(cosine: float) -> float:
    """Return the probability that two vectors fall on the same side of a random hyperplane."""
    return 1 - math.acos(cosine) / math.pi


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    miss_rate: float = 1e-4,
    hub_sample: int = 1024,
    block_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Cluster rows (``vec_id``, ``embedding``, ``label``) by cosine similarity within each label.

    Returns each row's ``vec_id``, ``n_links`` (the number of other rows with a similarity of at
    least ``threshold``), ``component_id`` (the smallest id in its connected component) and ``kept``
    (whether the two ids are equal). Pairs below the threshold are never linked. The number of hash
    tables is chosen so that a pair exactly at the threshold is missed with probability
    ``miss_rate``, regardless of input size.

    Dense clusters need no pairwise comparison. Identical vectors are deduplicated, and hubs are
    chosen from a sample of ``hub_sample`` vectors: by the triangle inequality, all vectors within
    half the threshold angle of a hub are linked to each other. Sampling is only an optimisation;
    every vector is still hashed and compared.

    Rows with a null label or a null, empty, zero or non-finite vector have no links. Vectors of
    different dimensions are never linked. Duplicate rows link to each other. Rows with a null id
    are linked as usual, but ``component_id`` is null only if every id in the component is null.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1")
    df = vectors.select("vec_id", "label", "embedding")
    distinct = df.filter(_IS_USABLE).groupBy("label", "embedding")
    distinct = distinct.agg(
        F.expr("count(*) AS copies"), F.expr("min(vec_id) AS first_id")
    )
    distinct = store(
        distinct.withColumn("node", F.monotonically_increasing_id()), "vectors"
    )

    max_label_count = (
        distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    )
    bits = max(MIN_BITS, math.ceil(math.log2(max_label_count / BUCKET_ROWS)))
    n_tables = math.ceil(
        math.log(miss_rate) / math.log1p(-(_collision_probability(threshold) ** bits))
    )
    search = _LshIndex(threshold, n_tables, bits, seed)
    add_signatures = partial(
        _add_signatures, search=search, hubs=_find_hubs(distinct, threshold, hub_sample)
    )
    schema = f"{distinct.schema.toDDL()}, buckets array<bigint>, signature binary, family bigint"
    nodes = store(
        distinct.mapInArrow(lambda batches: map(add_signatures, batches), schema),
        "signs",
    )

    links = store(_find_verified_links(nodes, search, block_rows), "similar")
    link_stats = _aggregate_links(nodes, links)
    return lookup_join(df, link_stats, ["label", "embedding"]).selectExpr(
        "vec_id",
        "nvl(n_links, 0) AS n_links",
        "nvl(lowest_id, vec_id) AS component_id",
        "vec_id <=> nvl(lowest_id, vec_id) AS kept",
    )


def _find_verified_links(
    nodes: DataFrame, search: _LshIndex, block_rows: int
) -> DataFrame:
    """Return the count of new neighbours (``partners``) and a spanning edge per tile and linked node."""
    bucket_members = nodes.selectExpr(
        "node",
        "family",
        "signature",
        "label",
        "size(embedding) AS dimensions",
        "posexplode(buckets) AS (hash_table, signs)",
    )

    def filter_candidates(batch: pa.RecordBatch, bounds: np.ndarray) -> pa.RecordBatch:
        indices = [
            start + pairs.ravel()
            for start, _, pairs in _find_candidate_pairs(batch, bounds, search)
        ]
        return batch.take(np.unique(np.concatenate(indices)))

    tiled = assign_tiles(bucket_members, _BUCKET_KEYS, block_rows)
    candidates = store(
        map_groups(
            tiled, _BUCKET_KEYS + TILE_COLUMNS, filter_candidates, tiled.schema.toDDL()
        ),
        "near",
    )
    return map_groups(
        lookup_join(
            candidates, nodes.select("node", "copies", "embedding"), "node", "inner"
        ),
        _BUCKET_KEYS + TILE_COLUMNS,
        partial(_verify_candidate_pairs, search=search),
        "node bigint, partners bigint, one bigint, other bigint",
    )


def _aggregate_links(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return each distinct vector's link count and the smallest id in its connected component."""
    family_counts = nodes.groupBy("family").agg(F.expr("sum(copies) - 1 AS relatives"))
    neighbour_counts = links.groupBy("node").agg(F.expr("sum(partners) AS partners"))
    node_counts = lookup_join(
        nodes.select("node", "family", "first_id"), family_counts, "family"
    )
    components = store(
        merge_families(lookup_join(node_counts, neighbour_counts, "node"), links),
        "components",
    )
    min_ids = components.groupBy("family").agg(F.expr("min(first_id) AS lowest_id"))
    return lookup_join(
        nodes, lookup_join(components, min_ids, "family").drop("family"), "node"
    ).selectExpr(
        "label", "embedding", "relatives + nvl(partners, 0) AS n_links", "lowest_id"
    )


def _normalize_embeddings(embeddings: pa.Array) -> np.ndarray:
    """Stack vectors of equal dimension into a matrix and L2-normalize its rows without overflow."""
    matrix = np.asarray(embeddings.flatten(), np.float64).reshape(len(embeddings), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _half_angle_cosine(threshold: float) -> float:
    """Return the cosine of half the threshold angle, plus an epsilon so rounding cannot add links."""
    return math.sqrt((1 + threshold) / 2) + 1e-9


def _find_hubs(distinct: DataFrame, threshold: float, sample_size: int) -> list[_Hub]:
    """Greedily select sampled vectors with close neighbours as hubs, largest cluster first."""
    sample = bounded_sample(distinct, sample_size, "embedding")
    by_label = sample.groupBy("label", F.size("embedding")).agg(
        F.collect_list("embedding")
    )
    hubs = []
    for label, _, embeddings in by_label.collect():
        unit_vectors = _normalize_embeddings(pa.array(embeddings))
        is_close = unit_vectors @ unit_vectors.T >= _half_angle_cosine(threshold)
        while (cluster_sizes := is_close.sum(axis=1)).max() > 1:
            centre = cluster_sizes.argmax()
            hubs.append(_Hub(label, unit_vectors[centre]))
            is_close &= ~is_close[centre]
    return hubs


def _add_signatures(
    batch: pa.RecordBatch, search: _LshIndex, hubs: list[_Hub]
) -> pa.RecordBatch:
    """Add each vector's LSH buckets, packed signature and ``family`` (a nearby hub or its own node)."""
    threshold, n_tables, bits, seed = search
    signs = np.zeros((len(batch), n_tables, bits), bool)
    family = np.array(batch["node"])
    labels = np.asarray(batch["label"])
    lengths = pc.list_value_length(batch["embedding"])
    for dimensions in lengths.unique().to_pylist():
        indices = np.flatnonzero(np.asarray(lengths) == dimensions)
        unit_vectors = _normalize_embeddings(batch["embedding"].take(indices))
        hyperplanes = np.random.default_rng(seed).standard_normal(
            (n_tables, dimensions, bits)
        )
        for table in range(n_tables):
            signs[indices, table] = unit_vectors @ hyperplanes[table] > 0
        for hub_index, hub in enumerate(hubs):
            if len(hub.direction) == dimensions:
                is_close = unit_vectors @ hub.direction >= _half_angle_cosine(threshold)
                is_eligible = (labels[indices] == hub.label) & (family[indices] >= 0)
                family[indices[is_close & is_eligible]] = -1 - hub_index
    buckets = sum(signs[..., bit] * (1 << bit) for bit in range(bits))
    bucket_lists = pa.FixedSizeListArray.from_arrays(buckets.ravel(), n_tables)
    packed = np.packbits(signs.reshape(len(batch), -1), axis=1)
    signature = from_bytes(packed.ravel(), np.arange(len(batch) + 1) * packed.shape[1])
    return (
        batch.append_column("buckets", bucket_lists.cast(pa.list_(pa.int64())))
        .append_column("signature", signature.cast(pa.binary()))
        .append_column("family", pa.array(family))
    )


def _find_candidate_pairs(
    batch: pa.RecordBatch, bounds: np.ndarray, search: _LshIndex
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield each tile's bounds and candidate pairs.

    A candidate pair has enough matching sign bits and no collision in an earlier hash table.
    """
    family, block, table, low_block, high_block = (
        np.asarray(batch[name])
        for name in ("family", "block", "hash_table", *TILE_COLUMNS)
    )
    n_signs = search.n_tables * search.bits
    min_matching_bits = min_matching_slots(
        n_signs, _collision_probability(search.threshold)
    )
    packed = flatten_bytes(batch["signature"])[0].reshape(len(batch), -1)
    signs = np.unpackbits(packed, axis=1, count=n_signs)
    buckets = signs.reshape(len(batch), -1, search.bits) @ (1 << np.arange(search.bits))
    signs = 2 * signs.astype(np.float32) - 1
    for start, stop in pairwise(bounds):
        matching_bits = (signs[start:stop] @ signs[start:stop].T + n_signs) / 2
        pair_mask = tile_pair_mask(
            family[start:stop], block[start:stop], low_block[start] == high_block[start]
        )
        pairs = np.array(np.nonzero(pair_mask & (matching_bits >= min_matching_bits)))
        for earlier_buckets in buckets[
            start:stop, : table[start] if pairs.size else 0
        ].T:
            pairs = pairs[:, earlier_buckets[pairs[0]] != earlier_buckets[pairs[1]]]
        yield start, stop, pairs


def _verify_candidate_pairs(
    batch: pa.RecordBatch, bounds: np.ndarray, search: _LshIndex
) -> pa.RecordBatch:
    """Verify candidate pairs by computing their exact cosine similarity in double precision."""
    node, family, copies = (
        np.asarray(batch[name]) for name in ("node", "family", "copies")
    )
    neighbour_counts = np.zeros(len(batch), np.int64)
    root = np.arange(len(batch))
    for start, stop, pairs in _find_candidate_pairs(batch, bounds, search):
        unit_vectors = _normalize_embeddings(batch["embedding"][start:stop])
        src, dst = (
            start
            + pairs[:, (unit_vectors @ unit_vectors.T)[*pairs] >= search.threshold]
        )
        np.add.at(neighbour_counts, np.r_[src, dst], copies[np.r_[dst, src]])
        _union_components(root, src, dst)
    linked = np.flatnonzero(neighbour_counts)
    columns = [
        node[linked],
        neighbour_counts[linked],
        family[linked],
        family[root[linked]],
    ]
    return pa.record_batch(columns, names=["node", "partners", "one", "other"])


def _union_components(root: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Run union-find over the edges, updating ``root`` in place so connected rows share a root."""
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root[:] = root[root]
