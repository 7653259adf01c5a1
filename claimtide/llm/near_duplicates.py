"""Near-duplicate detection using ProbMinHash signatures, LSH banding and exact verification.

Texts that match on every slot of a band share a *bucket*. Two texts in a bucket are linked if
their exact probability Jaccard similarity meets the threshold. Each connected component of the
resulting graph is a duplicate class.

Candidate pairs are never materialized. Identical texts are first collapsed into one node. The
first pass compares each member with its bucket's pivot, which connects most true duplicates in
linear time. The second pass compares members outside the bucket's largest component with all the
others, so no link is missed. A group of similar texts shares a bucket in every band, so buckets
with the same pivot or the same largest component are searched together as one *pool*. Pools are
partitioned into bounded-size *tiles* that are distributed across tasks.

Pages generated from one template can also share a bucket without being near duplicates. Before
the second pass, an exact similarity bound therefore prunes texts with too much unique content.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide.functions.columns import alias_columns
from claimtide.llm import arrays
from claimtide.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    checkpoint,
    mark_first_per_group,
    select_distinct_by_keys,
    select_with_key,
    text_or_empty,
)
from claimtide.llm.probminhash import (
    probability_jaccard,
    compute_signatures,
    build_weighted_shingles,
)
from claimtide.llm.tasks import Columns, map_batches, map_groups
from claimtide.operators.components import connected_components
from claimtide.operators.joins import skew_join

_LINKS = "node bigint, component bigint"
_MERGED_LINK_BYTES = 4 << 20
# Each text counts as at least this many bytes, which bounds a tile's row count as well as its size.
_MIN_NODE_BYTES = 8 << 10
# Skip verification when signature agreement is this many standard deviations below the threshold.
# This misses about two in a million pairs whose similarity is exactly at the threshold.
_STD_DEVIATIONS = 4.8
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    A pair with similarity ``s`` shares no bucket with probability ``(1 - s**band_slots)**bands``:
    with the defaults, 6 in 100,000 at 0.8 and 3 in 10 million at 0.85. ``tile_bytes`` is the
    target text size on each side of a tile and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 6
    tile_bytes: int = 2 << 20

    @property
    def slots(self) -> int:
        """The signature length."""
        return self.bands * self.band_slots

    @property
    def least_agreement(self) -> float:
        """The minimum number of matching slots for a pair to be verified."""
        expected = self.slots * self.threshold
        return expected - _STD_DEVIATIONS * math.sqrt(expected * (1 - self.threshold))


def find_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Assign each row to a class of near duplicates.

    Returns ``doc_id``, ``class_id`` (the lowest id in the class), ``class_size`` and ``kept``.

    Shingles are lowercased word n-grams, weighted higher when they repeat in the text. A text
    shorter than one shingle matches only texts with the same words, so null, empty and
    whitespace-only texts form one class. Exactly one row per class is kept, one with the lowest
    ``doc_id``, even if that row is itself duplicated.
    """
    classes = _classes(documents, similarity or SimilarityConfig())
    classes = classes.withColumnsRenamed(
        {"keep_id": "class_id", "group_size": "class_size"}
    )
    return classes.select("doc_id", "class_id", "class_size", "kept")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Return the rows of ``documents`` that ``find_near_duplicates`` marks as kept."""
    return select_distinct_by_keys(
        documents, _classes(documents, similarity or SimilarityConfig()).where("kept")
    )


def _classes(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    with_bands = _compute_lsh_bands(documents, similarity)
    first_row = F.min_by(F.struct(*KEY, "room", "bands"), "row_number").alias("first")
    nodes = with_bands.groupBy("digest").agg(
        F.min("row_number").alias("node"), first_row
    )
    nodes = checkpoint(nodes.select("digest", "node", "first.*"), "nodes")
    bucket_members = _build_bucket_members(nodes)
    candidate_nodes = nodes.join(bucket_members, "node", "left_semi")
    texts = (
        select_with_key(documents, text_or_empty())
        .join(candidate_nodes, KEY)
        .dropDuplicates(KEY)
    )
    texts = checkpoint(texts.select("node", "text"), "candidates")

    links = _links(_build_pivot_search(bucket_members), texts, similarity)
    unresolved = _with_shared_weight(
        _build_unresolved_pools(bucket_members, links), texts, similarity.shingle_words
    )
    links = links.union(
        _links(
            _build_cross_component_search(unresolved, similarity.threshold),
            texts,
            similarity,
        )
    )
    components = connected_components(texts.select("node"), links)

    roots = nodes.join(components, "node", "left").select(
        "digest", F.nvl("component", "node")
    )
    members = with_bands.join(roots.toDF("digest", "root"), "digest").drop(
        "digest", "room", "bands"
    )
    return mark_first_per_group(checkpoint(members, "members"), "root")


def _compute_lsh_bands(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's text ``digest`` and the LSH bucket for each of its ``bands``."""

    def hash_bands(batch: pa.RecordBatch) -> Columns:
        shingles = build_weighted_shingles(batch["text"], similarity.shingle_words)
        signatures = compute_signatures(shingles, similarity.slots)
        bands = signatures.reshape(len(batch), similarity.bands, -1).sum(axis=2)
        return *batch.drop_columns("text").columns, arrays.matrix_to_lists(
            bands.view(np.int64)
        )

    digest = F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")
    node_bytes = F.greatest(
        F.octet_length(text_or_empty()), F.lit(_MIN_NODE_BYTES)
    ).alias("room")
    schema = (
        f"{KEY_SCHEMA}, doc_id bigint, digest binary, room int, bands array<bigint>"
    )
    with_bands = map_batches(
        select_with_key(documents, "doc_id", digest, node_bytes, text_or_empty()),
        hash_bands,
        schema,
    )
    return checkpoint(
        with_bands.withColumn("row_number", F.monotonically_increasing_id()), "signed"
    )


def _build_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``pivot``, ``node`` and ``room`` per member of each non-singleton bucket.

    Buckets with identical members are deduplicated.
    """
    bucket_members = nodes.select("node", "room", F.explode("bands").alias("bucket"))
    buckets = bucket_members.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.min("node").alias("pivot"),
        F.bit_xor(F.xxhash64("node")).alias("members"),
    )
    by_membership = buckets.where(F.col("size") > 1).groupBy("pivot", "members")
    distinct_buckets = checkpoint(
        by_membership.agg(F.min("bucket").alias("bucket")).drop("members"), "buckets"
    )
    return checkpoint(bucket_members.join(distinct_buckets, "bucket"), "seats")


def _build_pivot_search(bucket_members: DataFrame) -> DataFrame:
    """Build the first pass, where each node is its own component and only pivots are probes."""
    is_pivot = F.col("node") == F.col("pool")
    return _build_search_sides(
        _build_pools(bucket_members, "pivot", "node"),
        "pivot",
        probes=is_pivot,
        members=~is_pivot,
    )


def _build_cross_component_search(pools: DataFrame, threshold: float) -> DataFrame:
    """Build the second pass, where nodes outside a pool's largest component probe all candidates.

    Texts with shared weight fractions ``a`` and ``b`` have similarity at most
    ``1 / (1/a + 1/b - 1)``. A link therefore requires both fractions to meet the threshold, and
    one text to have high overlap: a fraction of at least the harmonic mean of the threshold and 1.
    """
    shared_weight = F.col("shared_weight") + _ROUNDING_TOLERANCE
    candidates = pools.where(shared_weight >= threshold)
    outside_largest = F.col("component") != F.col("pool")
    high_overlap = shared_weight >= 2 - 2 / (1 + threshold)
    high_overlap_sides = _build_search_sides(
        candidates,
        "derivative",
        probes=outside_largest & high_overlap,
        members=F.lit(True),
    )
    low_overlap_sides = _build_search_sides(
        candidates,
        "original",
        probes=outside_largest & ~high_overlap,
        members=~outside_largest & high_overlap,
    )
    return high_overlap_sides.union(low_overlap_sides)


def _build_unresolved_pools(bucket_members: DataFrame, links: DataFrame) -> DataFrame:
    """Pool the buckets that ``links`` do not fully connect, keyed by their largest component.

    Components are merged only within each task. A partially merged component costs extra
    comparisons but does not affect the result.
    """
    merged = map_batches(links, _merge_links, _LINKS, _MERGED_LINK_BYTES)
    components = merged.groupBy("node").agg(F.min("component").alias("component"))
    bucket_members = bucket_members.where(F.col("node") != F.col("pivot")).join(
        components, "node", "left"
    )
    bucket_members = checkpoint(
        bucket_members.withColumn("component", F.nvl("component", "node")), "open-seats"
    )
    component_sizes = bucket_members.groupBy("bucket", "component").count()
    largest = F.min(F.struct(-F.col("count"), "component"))["component"].alias(
        "largest"
    )
    unresolved = (
        component_sizes.groupBy("bucket")
        .agg(largest, F.count("*").alias("parts"))
        .where("parts > 1")
    )
    return _build_pools(
        skew_join(bucket_members, unresolved, "bucket", "inner"), "largest", "component"
    )


def _build_pools(bucket_members: DataFrame, pool: str, component: str) -> DataFrame:
    members = bucket_members.select(
        "node", "room", *alias_columns(pool=pool, component=component)
    )
    return checkpoint(members.distinct(), "pools")


def _with_shared_weight(
    pools: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Add ``shared_weight``, the fraction of a text's shingle weight shared with other components."""

    def explode_shingles(batch: pa.RecordBatch) -> Columns:
        hashes, weights, offsets = build_weighted_shingles(batch["text"], shingle_words)
        row_indices = arrays.offsets_to_row_indices(offsets)
        fractions = weights / np.bincount(row_indices, weights)[row_indices]
        return (
            *batch.drop_columns("text").take(row_indices).columns,
            hashes.view(np.int64),
            fractions,
        )

    members = checkpoint(pools.select("node", "component").distinct(), "pooled")
    member_texts = texts.join(members, "node").select("node", "component", "text")
    node_shingles = map_batches(
        member_texts, explode_shingles, f"{_LINKS}, shingle bigint, part double"
    )
    shingle_flags = node_shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("many")
    )
    shared_shingles = checkpoint(
        shingle_flags.where("many").select("shingle"), "shared-shingles"
    )
    shared_by_node = node_shingles.join(
        shared_shingles, "shingle", "left_semi"
    ).groupBy("node")
    return checkpoint(
        pools.join(shared_by_node.agg(F.sum("part").alias("shared_weight")), "node"),
        "pools",
    )


def _build_search_sides(
    pools: DataFrame, name: str, probes: Column, members: Column
) -> DataFrame:
    """Emit one row for each side of a pool's comparison (probe or member) that a node is on."""
    sides = F.explode(
        F.array_compact(F.array(F.when(probes, True), F.when(members, False)))
    )
    search_columns = alias_columns(
        pool=F.xxhash64("pool", F.lit(name)), probes=probes, as_probe=sides
    )
    return pools.select("node", "room", "component", *search_columns)


def _links(
    sides: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough links to connect each probe to all similar members of its pool."""
    tiles = _assign_tiles(sides, similarity.tile_bytes).join(texts, "node")
    search = partial(_search_tiles, similarity=similarity)
    return checkpoint(map_groups(tiles, "tile", search, _LINKS), "links")


def _assign_tiles(sides: DataFrame, tile_bytes: int) -> DataFrame:
    """Replicate rows so each pair of probe and member blocks in a pool shares one ``tile``."""

    def count_blocks(node_bytes: Column) -> Column:
        return F.ceil(F.sum(node_bytes) / tile_bytes)

    def assign_block(count_column: str) -> Column:
        return F.pmod(F.xxhash64("node"), count_column)

    block_counts = sides.groupBy("pool").agg(
        count_blocks(F.when(F.col("as_probe"), F.col("room"))).alias("probe_blocks"),
        count_blocks(F.when(~F.col("as_probe"), F.col("room"))).alias("member_blocks"),
    )
    num_replicas = F.when(F.col("as_probe"), F.col("member_blocks")).otherwise(
        F.col("probe_blocks")
    )
    probe_tile = F.xxhash64("pool", assign_block("probe_blocks"), "block")
    member_tile = F.xxhash64("pool", "block", assign_block("member_blocks"))
    return (
        skew_join(sides, block_counts, "pool", "inner")
        .withColumn("block", F.explode(F.sequence(F.lit(0), num_replicas - 1)))
        .withColumn(
            "tile", F.when(F.col("as_probe"), probe_tile).otherwise(member_tile)
        )
        .select("tile", "component", "probes", "as_probe", "node")
    )


class _UnionFind:
    """Disjoint sets of connected nodes, each rooted at its lowest node id."""

    def __init__(self) -> None:
        self._parents: dict[int, int] = {}

    def root(self, node: int) -> int:
        while (parent := self._parents.get(node)) is not None:
            grandparent = self._parents.get(parent, parent)
            self._parents[node], node = grandparent, grandparent
        return node

    def join(self, left: int, right: int) -> None:
        min_root, max_root = sorted([self.root(left), self.root(right)])
        if min_root != max_root:
            self._parents[max_root] = min_root

    def links(self) -> Columns:
        return list(self._parents), [self.root(node) for node in self._parents]


def _merge_links(links: pa.RecordBatch) -> Columns:
    union_find = _UnionFind()
    for left, right in zip(*links.to_pydict().values(), strict=True):
        union_find.join(left, right)
    return union_find.links()


def _search_tiles(tiles: pa.RecordBatch, similarity: SimilarityConfig) -> Columns:
    """Verify each probe against members with similar signatures, highest agreement first."""
    tile_ids, node_ids, component_ids, is_probe, on_probe_side = (
        tiles[name].to_numpy(zero_copy_only=False)
        for name in ("tile", "node", "component", "probes", "as_probe")
    )
    shingles = build_weighted_shingles(tiles["text"], similarity.shingle_words)
    # One byte per slot distinguishes values almost as well as all eight.
    sketches = compute_signatures(shingles, similarity.slots).astype(np.uint8)
    union_find = _UnionFind()
    component_by_row = component_ids.tolist()

    def rank_candidates(probe: int, members: np.ndarray) -> list[int]:
        # A pair of probes appears twice; compare it only when the lower node id is the probe.
        is_eligible = ~is_probe[members] | (node_ids[members] > node_ids[probe])
        members = members[
            is_eligible & (component_ids[members] != component_ids[probe])
        ]
        agreement = np.count_nonzero(sketches[members] == sketches[probe], axis=1)
        order = np.argsort(-agreement)
        return members[order[agreement[order] >= similarity.least_agreement]].tolist()

    def is_similar(probe: int, member: int) -> bool:
        # Round so that floating-point error does not drop pairs exactly at the threshold.
        return (
            round(probability_jaccard(shingles, probe, member), 12)
            >= similarity.threshold
        )

    for tile_rows in map(np.arange, *arrays.find_run_bounds(tile_ids)):
        for probe in tile_rows[on_probe_side[tile_rows]]:
            for member in rank_candidates(probe, tile_rows[~on_probe_side[tile_rows]]):
                probe_root = union_find.root(component_by_row[probe])
                member_root = union_find.root(component_by_row[member])
                if probe_root != member_root and is_similar(probe, member):
                    union_find.join(probe_root, member_root)
    return union_find.links()
