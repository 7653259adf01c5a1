"""Exact frequent itemset mining with a maximum itemset size.

Uses pattern growth over projected baskets, as in Li et al., "PFP: parallel FP-growth" (2008),
with one pass per itemset size. MLlib's ``FPGrowth`` has no size limit, so a few large, similar
baskets would make it enumerate exponentially many itemsets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide.functions.aggregates import coalesce_zero, sorted_set
from claimtide.functions.columns import alias_columns
from claimtide.runtime import materialize


class Baskets:
    """Baskets of distinct items. Identical baskets are deduplicated and weighted by count."""

    def __init__(self, df: DataFrame, basket_column: str, item_column: str):
        basket_items = df.groupBy(F.col(basket_column).alias("basket")).agg(
            sorted_set(item_column).alias("rest")
        )
        initial_projections = basket_items.withColumns(
            {"prefix": F.slice("rest", 1, 0), "weight": F.lit(1)}
        )
        self._whole = materialize(_merged(initial_projections), "baskets")
        self.count = self._whole.agg(coalesce_zero(F.sum("weight"))).first()[0]

    def frequent_sets(self, min_support: int, largest_size: int) -> DataFrame:
        """Return sorted ``items`` and ``support`` for itemsets in at least ``min_support`` baskets.

        A projected basket consists of a ``prefix`` and the items that follow it (``rest``).
        Between passes, items that are infrequent with the prefix are pruned and identical
        projections are merged. This preserves every frequent itemset and distributes a large
        basket across as many rows, and tasks, as it has items.
        """
        projections, itemsets_by_size = self._whole, []
        num_partitions = int(
            projections.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        for size in range(1, largest_size + 1):
            # Repartition first: projections compress well, so small files can hold many items.
            extensions = projections.repartition(
                num_partitions, "basket", "prefix"
            ).select("basket", "weight", "prefix", F.explode("rest").alias("item"))
            support_counts = extensions.groupBy("prefix", "item").agg(
                F.sum("weight").alias("support")
            )
            frequent = support_counts.where(F.col("support") >= min_support)
            if size < largest_size:
                frequent = materialize(frequent, f"sets-of-{size}")
                frequent_extensions = extensions.join(frequent, ["prefix", "item"])
                projections = materialize(
                    _project(frequent_extensions), f"projections-of-{size}"
                )
            items = F.sort_array(_extend_prefix(F.col("item")))
            itemsets_by_size.append(
                frequent.select(
                    *alias_columns(items=items, size=F.lit(size)), "support"
                )
            )
        return reduce(DataFrame.union, itemsets_by_size)


def _extend_prefix(item: Column) -> Column:
    return F.concat("prefix", F.array(item))


def _project(extensions: DataFrame) -> DataFrame:
    """Extend each basket's prefix with each item, keeping the more frequent items as ``rest``.

    Ordering by ascending support gives the most common prefixes the shortest suffixes.
    """
    items_by_support = F.sort_array(F.collect_list(F.struct("support", "item")))["item"]
    suffix = F.slice("items", F.col("position") + 2, F.size("items"))
    projections = (
        extensions.groupBy("basket", "weight", "prefix")
        .agg(items_by_support.alias("items"))
        .select("*", F.posexplode("items").alias("position", "item"))
        .where(F.col("position") < F.size("items") - 1)
        .select(
            "basket",
            "weight",
            *alias_columns(prefix=_extend_prefix(F.col("item")), rest=suffix),
        )
    )
    return _merged(projections)


def _merged(projections: DataFrame) -> DataFrame:
    """Deduplicate projections, summing their weights and keeping the minimum basket id."""
    return projections.groupBy("prefix", "rest").agg(
        F.min("basket").alias("basket"), F.sum("weight").alias("weight")
    )
