"""Find high-frequency values without counting every distinct value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.runtime import materialize

_BUCKETS_PER_HITTER = 16


def heavy_hitters(df: DataFrame, one_in: int) -> DataFrame:
    """Return distinct rows with frequency at least ``1 / one_in``, with ``hits`` and ``total``.

    The first pass counts rows in a fixed number of hash buckets (Fang et al., "Computing iceberg
    queries efficiently", 1998). A heavy hitter's bucket always meets the threshold, and at most
    ``one_in`` buckets can, which bounds the broadcast size. The second pass counts only values in
    those buckets, so there are no false negatives and most rare values are never aggregated.
    """
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(one_in * _BUCKETS_PER_HITTER))
    bucketed = df.withColumn("_bucket", bucket)
    is_heavy = F.col("hits") * one_in >= F.col("total")
    bucket_counts = bucketed.groupBy("_bucket").agg(F.count("*").alias("hits"))
    bucket_counts = materialize(bucket_counts, "bucket-counts")
    total = bucket_counts.agg(F.sum("hits")).scalar()
    heavy_buckets = (
        bucket_counts.withColumn("total", total).where(is_heavy).drop("hits")
    )
    return (
        bucketed.join(F.broadcast(heavy_buckets), "_bucket")
        .groupBy(*df.columns)
        .agg(F.count("*").alias("hits"), F.max("total").alias("total"))
        .where(is_heavy)
    )
