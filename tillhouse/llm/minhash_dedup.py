"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

Candidate pairs are never materialized as rows. Identical texts collapse to one node, the nodes in
an LSH bucket are compared in tiles of bounded size, and each tile emits only a spanning forest of
verified edges. The first pass splits each bucket into blocks that share a leader, which connects
even a huge group of near duplicates in linear time. The second pass compares nodes that are still
disconnected across blocks, so no edge is missed.

Bands, signatures, texts and clusters all grow with the corpus, so none of them is broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import probminhash
from tillhouse.llm.batches import flatten_bytes, from_bytes, map_groups, slice_batches
from tillhouse.llm.frames import join_findings, store, get_column_type
from tillhouse.llm.tiles import (
    TILE_COLUMNS,
    min_matching_slots,
    merge_families,
    tile_pair_mask,
    assign_tiles,
)
from tillhouse.operators.joins import shuffle_lookup_join

_TILE_KEYS = ("bucket", *TILE_COLUMNS)
# The low bits of a bucket id encode its band index.
_MAX_BANDS = 256
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MinHashConfig:
    """Configuration for the near-duplicate search.

    With the defaults, banding misses 1 in 20,000 pairs exactly at the threshold, and 1 in two
    million pairs at a similarity of 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_slots: int = 5
    block_rows: int = 256

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.bands <= _MAX_BANDS):
            raise ValueError(
                f"the threshold can be at most 1, and the bands {_MAX_BANDS}"
            )

    @property
    def slots(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_slots


def cluster_near_duplicates(
    docs: DataFrame, search: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id``, ``class_size`` (in rows) and ``kept`` flag.

    Two texts match if the probability Jaccard similarity of their word shingles reaches the
    threshold. Clusters are the connected components of these matches. The smallest id in a cluster
    becomes its ``class_id`` and is kept. Words are split on ASCII whitespace, and only ASCII
    letters are lowercased.

    A text shorter than one shingle only matches texts with the same words, so all null, empty and
    blank texts form one cluster. Duplicate rows get identical results. A row with a null id is
    kept only if all ids in its cluster are null, and ties on id are broken by the text's digest.
    """
    signatures, clusters = _cluster_digests(docs, search)
    return shuffle_lookup_join(signatures, clusters, "digest", "inner").selectExpr(
        "doc_id",
        "class_id",
        "class_size",
        "is_kept_text AND doc_id <=> class_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, search: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster of ``cluster_near_duplicates``."""
    _, clusters = _cluster_digests(docs, search)
    representatives = _select_representatives(
        docs, store(clusters.filter("is_kept_text"), "kept")
    )
    return representatives.select("document.*")


def _add_digest(docs: DataFrame) -> DataFrame:
    digest = F.expr("unhex(sha2(nvl(text, ''), 256)) AS digest")
    return docs.select(F.struct("*").alias("document"), "doc_id", digest)


def _select_representatives(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Select one ``document`` per ``node``: the one with the smallest id for that text."""
    # Include the id in the join key to avoid skew from heavily duplicated texts.
    rows = _add_digest(docs).selectExpr("document", "struct(doc_id, digest) AS holder")
    lookup = nodes.selectExpr(
        "node", "is_repeated", "struct(first_id AS doc_id, digest) AS holder"
    )
    matched = join_findings(rows, lookup, "holder", "inner")
    return (
        matched
        if lookup.filter("is_repeated").isEmpty()
        else matched.dropDuplicates(["node"])
    )


def _cluster_digests(
    docs: DataFrame, search: MinHashConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the ``digest`` of each row's text, and the cluster assignment of each digest."""
    docs = docs.select("doc_id", "text")
    texts = _add_digest(docs).select("doc_id", "digest", "document.text")
    schema = (
        f"doc_id {get_column_type(docs, 'doc_id')}, digest binary, signature binary"
    )
    signatures = store(
        texts.mapInArrow(lambda batches: _compute_signatures(batches, search), schema),
        "signed",
    )
    nodes = (
        signatures.groupBy("digest", "signature")
        .agg(
            F.expr("min(doc_id) AS first_id"),
            F.expr("count(*) AS copies"),
            F.expr("count(*) > count(DISTINCT doc_id) AS is_repeated"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    nodes = store(nodes, "texts")
    members = shuffle_lookup_join(
        nodes.drop("signature"), _find_components(docs, nodes, search), "node"
    )
    members = members.withColumn("family", F.coalesce("family", "node"))
    cluster_stats = members.groupBy("family").agg(
        F.expr("min(struct(first_id IS NULL, first_id, digest)) AS first"),
        F.expr("sum(copies) AS class_size"),
    )
    return signatures, shuffle_lookup_join(members, cluster_stats, "family").selectExpr(
        *members.columns,
        "class_size",
        "first.first_id AS class_id",
        "digest = first.digest AS is_kept_text",
    )


def _find_components(
    docs: DataFrame, nodes: DataFrame, search: MinHashConfig
) -> DataFrame:
    """Find the connected component (``family``) of each ``node`` that shares a bucket."""
    band = f"substring(signature, band * {search.band_slots} + 1, {search.band_slots})"
    members = nodes.selectExpr(
        "*", f"explode(sequence(0, {search.bands - 1})) AS band"
    ).selectExpr("node", f"(xxhash64({band}) & -{_MAX_BANDS}) + band AS bucket")
    buckets = members.groupBy("bucket").agg(
        F.expr("count(*) AS size"),
        F.expr("min_by(node, xxhash64(node, bucket)) AS leader"),
    )
    shared_buckets = buckets.filter("size > 1")
    collisions = store(
        shuffle_lookup_join(members, shared_buckets, "bucket", "inner"), "buckets"
    )
    candidate_ids = collisions.select("node").distinct()
    candidates = store(
        shuffle_lookup_join(nodes, candidate_ids, "node", "left_semi"), "near"
    )
    texts = store(
        _select_representatives(docs, candidates).select("node", "document.text"),
        "wording",
    )

    def merge_components(components: DataFrame, tiles: DataFrame) -> DataFrame:
        with_signatures = shuffle_lookup_join(
            tiles, candidates.select("node", "signature"), "node"
        )
        return store(
            merge_families(
                components, _find_verified_links(with_signatures, texts, search)
            ),
            "families",
        )

    components = merge_components(
        candidates.selectExpr("node", "node AS family"),
        _split_buckets(collisions, search),
    )
    large_buckets = collisions.filter(F.col("size") > search.block_rows).select(
        "bucket", "node"
    )
    if large_buckets.isEmpty():
        return components
    cross_block_tiles = assign_tiles(
        shuffle_lookup_join(large_buckets, components, "node"),
        ["bucket"],
        search.block_rows,
    )
    pending_tiles = store(cross_block_tiles, "tiles")
    return (
        components
        if pending_tiles.isEmpty()
        else merge_components(components, pending_tiles)
    )


def _split_buckets(collisions: DataFrame, search: MinHashConfig) -> DataFrame:
    """Hash-partition each bucket into single-block tiles, replicating its leader to every tile."""
    n_blocks = f"int(ceil(size / {search.block_rows}))"
    own_block = f"int(pmod(xxhash64(bucket, node), {n_blocks}))"
    blocks = f"if(node = leader, sequence(0, {n_blocks} - 1), array({own_block}))"
    assigned = collisions.selectExpr(
        "bucket", "node", "node AS family", f"explode({blocks}) AS block"
    )
    return assigned.withColumns(dict.fromkeys(TILE_COLUMNS, F.col("block")))


def _find_verified_links(
    tiles: DataFrame, texts: DataFrame, search: MinHashConfig
) -> DataFrame:
    """Return verified edges. A text is shuffled only to tiles where it is in a candidate pair."""

    def filter_candidates(batch: pa.RecordBatch, bounds: np.ndarray) -> pa.RecordBatch:
        masks = [
            pairs.any(0) | pairs.any(1)
            for _, pairs in _find_candidate_pairs(batch, bounds, search)
        ]
        return batch.filter(np.concatenate(masks))

    candidates = map_groups(tiles, _TILE_KEYS, filter_candidates, tiles.schema.toDDL())
    return map_groups(
        shuffle_lookup_join(candidates, texts, "node", "inner"),
        _TILE_KEYS,
        lambda batch, bounds: _verify_candidate_pairs(batch, bounds, search),
        "one long, other long",
        batch_rows=256,
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], search: MinHashConfig
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        shingles = probminhash.build_shingles(batch["text"], search.shingle_words)
        slots = probminhash.compute_signatures(shingles, search.slots)
        signature = from_bytes(slots.ravel(), np.arange(len(batch) + 1) * search.slots)
        yield batch.drop_columns("text").append_column(
            "signature", signature.cast(pa.binary())
        )


def _find_candidate_pairs(
    batch: pa.RecordBatch, bounds: np.ndarray, search: MinHashConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each tile's offset and a mask of similar-signature pairs that share no earlier band."""
    component, block, bucket, low, high = (
        np.asarray(batch[name]) for name in ("family", "block", *_TILE_KEYS)
    )
    by_slot = flatten_bytes(batch["signature"])[0].reshape(len(batch), -1).T.copy()
    by_band = by_slot.reshape(search.bands, search.band_slots, -1)
    min_matches = min_matching_slots(search.slots, search.threshold)
    for start, stop in pairwise(bounds):
        tile = by_band[..., start:stop]
        matches = tile[..., None] == tile[..., None, :]
        pairs = tile_pair_mask(
            component[start:stop], block[start:stop], low[start] == high[start]
        )
        pairs &= ~matches[: bucket[start] % _MAX_BANDS].all(axis=1).any(axis=0)
        yield start, pairs & (matches.sum(axis=(0, 1), dtype=np.uint16) >= min_matches)


def _verify_candidate_pairs(
    batch: pa.RecordBatch, bounds: np.ndarray, search: MinHashConfig
) -> pa.RecordBatch:
    """Verify candidate pairs by exact similarity, skipping pairs that are already connected."""
    shingles = probminhash.concat_shingles(
        probminhash.build_shingles(chunk["text"], search.shingle_words)
        for chunk in slice_batches([batch], "text")
    )
    min_similarity = search.threshold - _ROUNDING_TOLERANCE
    components = np.array(batch["family"])
    edges = []
    for start, pairs in _find_candidate_pairs(batch, bounds, search):
        component = components[start : start + len(pairs)]
        for i in np.flatnonzero(pairs.any(axis=1)):
            candidates = np.flatnonzero(pairs[i] & (component != component[i]))
            if len(candidates) > 1:
                upper_bounds = probminhash.similarity_upper_bounds(
                    shingles, start + i, start + candidates
                )
                candidates = candidates[upper_bounds >= min_similarity]
            for j in candidates:
                if component[j] == component[i]:
                    continue
                if (
                    probminhash.similarity(shingles, start + i, start + j)
                    >= min_similarity
                ):
                    edges.append((component[i], component[j]))
                    component[component == component[j]] = component[i]
    return pa.record_batch(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"]
    )
