"""Deterministic stratified sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimtide.operators.joins import null_safe_join

_BUCKET_BITS = 14


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    id_column: str,
    sample_interval: int,
    seed: int,
) -> DataFrame:
    """Uniformly sample ``ceil(n / sample_interval)`` rows from each stratum of ``n`` rows.

    Adds ``stratum_size`` and ``sample_size``. Selects the rows with the lowest seeded hash of
    their unique id, so the sample doesn't depend on row order or partitioning. To avoid sorting
    an entire stratum, rows are counted per hash-range bucket. Cumulative counts identify the
    buckets that contain sampled rows, and only those are ranked, each independently.
    """
    hashed_df = df.withColumn("_draw", F.xxhash64(id_column, F.lit(seed))).withColumn(
        "_bucket", F.shiftright("_draw", 64 - _BUCKET_BITS)
    )
    stratum_window = Window.partitionBy(*strata)
    bucket_keys = [*strata, "_bucket"]
    selected_buckets_df = (
        hashed_df.groupBy(*bucket_keys)
        .agg(F.count("*").alias("_rows"))
        .withColumn(
            "_before",
            F.sum("_rows").over(stratum_window.orderBy("_bucket")) - F.col("_rows"),
        )
        .withColumn("stratum_size", F.sum("_rows").over(stratum_window))
        .withColumn("sample_size", F.ceil(F.col("stratum_size") / sample_interval))
        .where(F.col("_before") < F.col("sample_size"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("_draw", id_column)
    )
    return (
        null_safe_join(hashed_df, selected_buckets_df, bucket_keys)
        .withColumn("_place", F.col("_before") + rank_in_bucket)
        .where(F.col("_place") <= F.col("sample_size"))
        .select(*df.columns, "stratum_size", "sample_size")
    )
