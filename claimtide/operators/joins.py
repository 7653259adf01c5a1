"""Joins that tolerate skewed join keys.

None of these joins forces a broadcast. Spark broadcasts a side that is below its size
threshold, and otherwise shuffles and splits the skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ANY_PARTITION_COUNT = 2**20
_LAST_ASCII = 127


def skew_join(
    left: DataFrame, right: DataFrame, on: str | list[str] | Column, how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``left`` side to a ``right`` side aggregated by the join key.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly
    from a shuffle. A side just grouped by the join key would reuse its partitioning instead,
    sending the hot key to a single task. Calling ``coalesce`` with more than the current number of
    partitions moves no data but makes Spark discard that partitioning information.
    """
    return left.join(right.coalesce(_ANY_PARTITION_COUNT), on, how)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Apply ``skew_join`` on shared key columns using null-safe equality."""
    key_aliases = {key: f"_other_{position}" for position, key in enumerate(keys)}
    join_condition = F.lit(True)
    for key, alias in key_aliases.items():
        join_condition &= F.col(key).eqNullSafe(F.col(alias))
    return skew_join(
        left, right.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def flag_matches(df: DataFrame, lookup: DataFrame, flag_column: str) -> DataFrame:
    """Add a boolean ``flag_column`` marking rows that match ``lookup`` on all of its columns.

    The row count is preserved even if ``lookup`` has duplicates. Null keys never match.
    """
    lookup_keys = lookup.distinct().withColumn(flag_column, F.lit(True))
    flagged = skew_join(df, lookup_keys, lookup.columns)
    return flagged.select(
        *df.columns, F.col(flag_column).isNotNull().alias(flag_column)
    )


def text_range_join(
    df: DataFrame,
    ranges: DataFrame,
    value: str,
    start: str,
    end: str,
    how: str = "inner",
) -> DataFrame:
    """Join each row to every range where ``start <= value <= end``, compared by code point.

    A plain ``between`` would require a nested loop join. Exploding each range over the first
    characters it spans allows a hash join on that character, so a row is compared only with
    ranges in its bucket. Reversed ranges and ranges with a null bound match nothing.
    """
    bucketed_ranges = ranges.where(F.col(start) <= F.col(end)).withColumn(
        "_initial",
        F.explode(F.sequence(_first_char_bucket(start), _first_char_bucket(end))),
    )
    in_range = F.col(value).between(F.col(start), F.col(end))
    return df.join(
        bucketed_ranges,
        (_first_char_bucket(value) == F.col("_initial")) & in_range,
        how,
    ).drop("_initial")


def _first_char_bucket(column: str) -> Column:
    """Return an order-preserving bucket for the first character; non-ASCII maps to the last."""
    return F.least(F.ascii(column), F.lit(_LAST_ASCII))
