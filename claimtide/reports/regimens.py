"""Market basket analysis of drugs. A basket is the set of drugs in one request."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.domain.facts import get_requested_drugs
from claimtide.functions.columns import alias_columns
from claimtide.operators.itemsets import Baskets
from claimtide.sources.tables import Source, open_tables


def co_prescribed_drugs(
    spark: SparkSession, source: Source, least_baskets: int = 3
) -> DataFrame:
    """Find drug pairs that co-occur in at least ``least_baskets`` requests.

    ``lift`` is the ratio of observed co-occurrences to those expected under independence.
    """
    baskets = _build_baskets(spark, source)
    itemsets = baskets.frequent_sets(least_baskets, largest_size=2)
    items = F.col("items")
    item_support = itemsets.where(F.col("size") == 1).select(items[0], "support")
    support_product = F.col("count_a").cast("double") * F.col("count_b")
    return (
        itemsets.where(F.col("size") == 2)
        .select(*alias_columns(drug_a=items[0], drug_b=items[1], together="support"))
        .join(item_support.toDF("drug_a", "count_a"), "drug_a")
        .join(item_support.toDF("drug_b", "count_b"), "drug_b")
        .select(
            "drug_a",
            "drug_b",
            "together",
            "count_a",
            "count_b",
            (F.col("together").cast("double") * baskets.count / support_product).alias(
                "lift"
            ),
        )
    )


def frequent_drug_sets(
    spark: SparkSession,
    source: Source,
    least_baskets: int = 5,
    one_in: int = 10_000,
    largest_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of two to ``largest_size`` drugs.

    An itemset must appear in at least ``least_baskets`` baskets and ``1 / one_in`` of all baskets.
    """
    baskets = _build_baskets(spark, source)
    min_support = max(least_baskets, ceil(baskets.count / one_in))
    return (
        baskets.frequent_sets(min_support, largest_size)
        .where(F.col("size") > 1)
        .select(
            *alias_columns(drug_codes="items", set_size="size", basket_count="support")
        )
    )


def _build_baskets(spark: SparkSession, source: Source) -> Baskets:
    return Baskets(
        get_requested_drugs(open_tables(spark, source)), "request_id", "drug_code"
    )
