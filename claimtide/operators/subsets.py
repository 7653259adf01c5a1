"""Filter large child tables to a subset of parent rows using predicate pushdown."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide.runtime import materialize

# Each range adds planning time, so only exclude gaps of at least this fraction of the remaining span.
_MOST_RANGES, _LEAST_SAVING = 128, 1 / 64
# Ids are grouped into about 2**12 equal-width buckets; only their bounds reach the driver.
_CELL_BITS = 12


class Subset:
    """Materialized parent rows, such as one run's requests, used to filter child tables.

    Spark cannot predict that a filter selects only five minutes of a huge table, and would
    shuffle the child tables in full. Materializing the parents makes their size known, so Spark
    broadcasts the subset only if it is small. Id range predicates are pushed down to the child
    scans to skip the pages, or database rows, that belong to other parents.
    """

    def __init__(self, parents: DataFrame, id_column: str):
        self.rows = materialize(parents, f"{id_column}-subset")
        self._id_column = id_column
        self._is_near = covering_filter(self.rows, id_column)

    def nearby(self, child_df: DataFrame) -> DataFrame:
        """Return child rows in the subset's id ranges, which may also include other parents' rows."""
        return child_df.where(self._is_near)

    def children(self, child_df: DataFrame) -> DataFrame:
        """Return the child rows whose parent is in the subset."""
        return self.nearby(child_df).join(self.rows, self._id_column, "left_semi")


def covering_filter(df: DataFrame, id_column: str) -> Column:
    """Build a predicate from a few ranges that cover every ``id_column`` value in ``df``.

    Ranges are split at the widest gaps, so an outlier adds one short range instead of extending
    a single range over months of data. The predicate has the same form for any number of ids.
    """
    ids_df = df.select(F.col(id_column).cast("bigint").alias("id")).dropna()
    min_id, max_id = ids_df.agg(F.min("id"), F.max("id")).first()
    if min_id is None:
        return F.lit(False)
    bucket = F.shiftright("id", max(0, (max_id - min_id).bit_length() - _CELL_BITS))
    bounds = sorted(
        row[1:]
        for row in ids_df.groupBy(bucket).agg(F.min("id"), F.max("id")).collect()
    )
    gaps = [
        (b[0] - a[1] - 1, index)
        for index, (a, b) in enumerate(pairwise(bounds), start=1)
    ]
    split_indices = [0, len(bounds)]
    covered_span = max_id - min_id + 1
    for gap, index in sorted(gaps, reverse=True)[: _MOST_RANGES - 1]:
        if gap >= covered_span * _LEAST_SAVING:
            split_indices.append(index)
            covered_span -= gap
    ranges = [
        (bounds[start][0], bounds[end - 1][1])
        for start, end in pairwise(sorted(split_indices))
    ]
    return F.col(id_column).between(min_id, max_id) & F.expr(
        _build_gap_exclusion_sql(id_column, ranges)
    )


def _build_gap_exclusion_sql(column: str, ranges: Sequence[tuple[int, int]]) -> str:
    """Build a SQL predicate that excludes the gaps between ranges, nested as a binary search."""
    if len(ranges) == 1:
        return "true"
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    return (
        f"(`{column}` <= {lower[-1][1]} AND {_build_gap_exclusion_sql(column, lower)}"
        f" OR `{column}` >= {upper[0][0]} AND {_build_gap_exclusion_sql(column, upper)})"
    )
