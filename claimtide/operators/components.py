"""Connected components by iterative graph contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020). Each node
merges into the neighbour with the lowest seeded hash, leaving at most three quarters of the
nodes on average, so even a long chain converges in O(log n) iterations. Each task also merges
the components within its own partition of the edges, which eliminates most of those iterations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.operators.joins import skew_join
from claimtide.runtime import materialize

_MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by the component's minimum node.

    ``nodes`` has one column of distinct integer ids and ``edges`` has two columns of those ids.
    Edges are undirected and may include duplicates and self-loops.
    """
    is_not_self_loop = F.col("a") != F.col("b")
    edges = materialize(
        edges.toDF("a", "b").where(is_not_self_loop).distinct(), "edges"
    )
    contractions = []
    while not edges.isEmpty():
        representatives = materialize(
            _find_representatives(edges, seed=len(contractions)), "leaders"
        )
        contractions.append(representatives)
        contracted = _relabel(
            _relabel(edges, "a", representatives), "b", representatives
        )
        edges = materialize(contracted.where(is_not_self_loop).distinct(), "edges")

    # Compose the mappings in reverse order, since later ones are smaller.
    mappings = [nodes.toDF("node").withColumn("leader", F.col("node")), *contractions]
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _relabel(mapping, "leader", labels)
    component_ids = labels.groupBy("leader").agg(F.min("node").alias("component"))
    return materialize(
        skew_join(labels, component_ids, "leader").select("node", "component"),
        "components",
    )


def _relabel(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    joined = skew_join(
        df, representatives.select("node", "leader").toDF(column, "_moved_to"), column
    )
    return joined.withColumn(column, F.coalesce("_moved_to", column)).select(
        *df.columns
    )


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node in any of its task-local components."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _MAX_EDGES_IN_MEMORY:
                yield find_local_components(buffer)
                buffer = []
        if buffer:
            yield find_local_components(buffer)

    def find_local_components(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, a_hash, b_hash = (
            c.to_numpy() for c in pa.Table.from_batches(batches).columns
        )
        nodes, first_indices, endpoints = np.unique(
            np.r_[a, b], return_index=True, return_inverse=True
        )
        hash_order = np.argsort(np.r_[a_hash, b_hash][first_indices])
        endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)
        parent = np.arange(len(nodes))
        while (parent[endpoints[0]] != parent[endpoints[1]]).any():
            np.minimum.at(
                parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
            )
            while (parent != parent[parent]).any():
                parent = parent[parent]
        return pa.record_batch(
            {"node": nodes[hash_order], "leader": nodes[hash_order][parent]}
        )

    def hash_node(column: str):
        return F.xxhash64(column, F.lit(seed)).alias(f"{column}_draw")

    # Rebalancing co-locates a node's edges while capping partitions at the advisory size.
    return (
        edges.union(edges.select("b", "a"))
        .hint("rebalance", "a")
        .select(F.col("a").cast("bigint"), F.col("b").cast("bigint"))
        .select("a", "b", hash_node("a"), hash_node("b"))
        .mapInArrow(process_partition, "node bigint, leader bigint")
        .groupBy("node")
        .agg(F.min_by("leader", hash_node("leader")).alias("leader"))
    )
