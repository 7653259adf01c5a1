"""Weighted PageRank with one join and one aggregation per iteration.

Rank that does not propagate along an edge (teleport mass and the rank of dangling nodes) is
redistributed uniformly. Summing it would require an action and a second scan of the ranks in
every iteration, so it is instead routed through a virtual node with a null id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.functions.columns import alias_columns
from claimtide.operators.joins import skew_join, null_safe_join
from claimtide.runtime import materialize

_ITERATIONS_PER_PLAN = 5


def page_rank(
    nodes_df: DataFrame, edges_df: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Return ``node`` and ``rank`` after exactly ``iterations`` steps.

    Initial ranks are uniform and sum to 1. ``nodes_df`` has one column of distinct, non-null ids;
    ``edges_df`` has source, target and a positive weight. Both are scanned more than once, so
    they should be cheap to read.
    """
    nodes_df, edges_df = nodes_df.toDF("node"), edges_df.toDF(
        "node", "target", "weight"
    )
    uniform_share = 1 / max(nodes_df.count(), 1)
    out_weights_df = edges_df.groupBy("node").agg(F.sum("weight").alias("sent"))
    dangling_nodes_df = nodes_df.join(out_weights_df, "node", "anti").toDF("target")
    virtual_node = F.lit(None).cast(nodes_df.schema["node"].dataType)

    def add_virtual_node_edges(df: DataFrame) -> DataFrame:
        """Also route dangling nodes' inbound rank to the virtual node, to redistribute next step."""
        dangling_shares_df = (
            skew_join(df, dangling_nodes_df, "target", "semi")
            .groupBy("node")
            .sum("share")
        )
        virtual_edges_df = dangling_shares_df.select(
            "node", virtual_node, damping * F.col("sum(share)")
        )
        self_loop_df = nodes_df.limit(1).select(virtual_node, virtual_node, F.lit(0.0))
        return df.union(virtual_edges_df).union(self_loop_df)

    def aggregate_ranks(df: DataFrame) -> DataFrame:
        teleport_mass = F.when(F.col("node").isNull(), 1 - damping).otherwise(0.0)
        totals_df = df.groupBy(F.col("target").alias("node")).agg(
            F.sum("share").alias("rank")
        )
        return totals_df.withColumn("rank", F.col("rank") + teleport_mass)

    uniform_edges_df = nodes_df.select(
        *alias_columns(node=virtual_node, target="node", share=F.lit(uniform_share))
    )
    damped_edges_df = skew_join(edges_df, out_weights_df, "node", "inner").select(
        "node", "target", (damping * F.col("weight") / F.col("sent")).alias("share")
    )
    transitions_df = materialize(
        add_virtual_node_edges(damped_edges_df.union(uniform_edges_df)), "transitions"
    )

    ranks_df = aggregate_ranks(add_virtual_node_edges(uniform_edges_df))
    for iteration in range(iterations):
        if iteration % _ITERATIONS_PER_PLAN == 0:
            ranks_df = materialize(ranks_df, "ranks")
        joined_df = null_safe_join(transitions_df, ranks_df, ["node"])
        ranks_df = aggregate_ranks(
            joined_df.select("target", (F.col("share") * F.col("rank")).alias("share"))
        )
    return ranks_df.where(F.col("node").isNotNull())
