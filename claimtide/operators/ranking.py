"""Select the first, last or top N rows per group.

Spark optimizes ``row_number() <= n`` into a limit that each task applies before the shuffle, so
a hot key shuffles at most ``n`` rows per task, regardless of its row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK_COLUMN = "_place"


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group sorted by ``order_by``, ranked from 1."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, rank).where(F.col(rank_column) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group by ``order_by``. Nulls sort lowest."""
    return top_per_key(df, keys, order_by, 1, _RANK_COLUMN).drop(_RANK_COLUMN)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group by ``order_by``. Nulls sort lowest."""
    return top_per_key(
        df, keys, [F.desc(column) for column in order_by], 1, _RANK_COLUMN
    ).drop(_RANK_COLUMN)
