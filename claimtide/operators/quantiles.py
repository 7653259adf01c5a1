"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide.operators.joins import null_safe_join
from claimtide.operators.ordered import OrderedGroups, running_sum
from claimtide.runtime import materialize


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return ``row_count``, ``value_count`` and one column per percentile for each group.

    Percentile ``p`` of ``n`` non-null values is the value at position ``ceil(n * p / 100)`` in
    ascending order (nearest-rank method). Spark's ``percentile`` holds all of a group's values in
    one task; this builds a histogram first and computes cumulative counts per slice.
    """
    histogram_df = materialize(
        df.groupBy(*keys, value_column).agg(F.count("*").alias("_rows")), "counts"
    )
    non_null_count = F.when(F.col(value_column).isNotNull(), F.col("_rows")).otherwise(
        0
    )
    group_counts_df = histogram_df.groupBy(*keys).agg(
        F.sum("_rows").alias("row_count"), F.sum(non_null_count).alias("value_count")
    )
    cumulative_df = (
        OrderedGroups.of(histogram_df, keys, [value_column])
        .add(_reached=running_sum(non_null_count))
        .rows
    )

    def compute_percentile(percent: int) -> Column:
        meets_threshold = F.col("_reached") * 100 >= F.col("value_count") * percent
        return F.min(F.when(meets_threshold, F.col(value_column)))

    return (
        null_safe_join(cumulative_df, group_counts_df, keys)
        .groupBy(*keys, "row_count", "value_count")
        .agg(
            *[
                compute_percentile(percent).alias(name)
                for name, percent in percentiles.items()
            ]
        )
    )
