"""Resolve the roots of a parent-child hierarchy of any depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.functions.columns import alias_columns
from claimtide.operators.joins import flag_matches
from claimtide.runtime import materialize


def find_roots(parents: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root`` and depth (``steps``), both null if it hits a cycle.

    ``parents`` has two columns: a unique node and its parent. A root is a node whose parent is
    null or unknown. Pointer jumping doubles the distance covered per iteration, so depth ``d``
    takes about ``log2(d)`` joins. Iteration stops when no additional node resolves to its root.
    """
    parents = parents.toDF("node", "parent")
    flagged = flag_matches(
        parents, parents.select(F.col("node").alias("parent")), "has_parent"
    )
    has_parent = F.col("has_parent")
    pointers = flagged.select(
        "node",
        *alias_columns(
            ancestor=F.when(has_parent, F.col("parent")).otherwise(F.col("node")),
            steps=has_parent.cast("bigint"),
            arrived=~has_parent,
        ),
    )
    prev_resolved_count, resolved_count = -1, 0
    while resolved_count > prev_resolved_count:
        next_pointers = pointers.toDF(
            "ancestor", "next_ancestor", "more_steps", "arrives"
        )
        updated_pointers = pointers.join(next_pointers, "ancestor").select(
            "node",
            *alias_columns(
                ancestor="next_ancestor",
                steps=F.col("steps") + F.col("more_steps"),
                arrived="arrives",
            ),
        )
        pointers = materialize(updated_pointers, "ancestors")
        prev_resolved_count = resolved_count
        resolved_count = pointers.where("arrived").count()
    return pointers.select(
        "node",
        F.when(F.col("arrived"), F.col("ancestor")).alias("root"),
        F.when(F.col("arrived"), F.col("steps")).alias("steps"),
    )
