"""Partitioning helpers that bound per-task memory when grouping by high-cardinality keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTITION_ROWS_SETTING = "spark.claimtide.portionRows"
DEFAULT_PARTITION_ROWS = 200_000


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Hash-partition by ``keys``, deriving the number of partitions from ``row_count``.

    A plain aggregation holds the keys of an entire file split in memory, then those of an entire
    shuffle partition. Both are sized in compressed bytes and can contain millions of narrow
    rows. A subsequent aggregation by ``keys`` needs no additional shuffle.
    """
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        row_count // _get_rows_per_partition(df) + 1,
    )
    return df.repartition(num_partitions, *keys)


def find_skewed_keys(df: DataFrame, key: str) -> DataFrame:
    """Return keys that exceed the target partition size, with partitions needed as ``portions``.

    There are fewer skewed keys than partitions, so the result is always safe to broadcast.
    """
    num_partitions = F.ceil(F.count("*") / _get_rows_per_partition(df))
    return (
        df.groupBy(key)
        .agg(num_partitions.alias("portions"))
        .where(F.col("portions") > 1)
    )


def _get_rows_per_partition(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(PARTITION_ROWS_SETTING, str(DEFAULT_PARTITION_ROWS))
    )
