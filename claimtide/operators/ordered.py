"""Skew-tolerant window functions.

A standard window sorts each group in a single task, which stalls when one channel, patient or
payer accounts for a third of the table. ``OrderedGroups`` samples the rows, range-partitions each
large group into slices, and evaluates the window per slice. Per-slice aggregates then supply the
contribution of the other slices. Results are identical to those of a standard window, which is
used directly when no group is large.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from claimtide.operators.joins import null_safe_join
from claimtide.runtime import materialize

# The sampling interval (one in N rows), and therefore also the minimum average slice size.
SLICE_ROWS_SETTING = "spark.claimtide.sliceRows"
DEFAULT_SLICE_ROWS = 5_000

_BOUNDARIES_PER_PARTITION = 16
_MIN_BOUNDARIES = 3
_SAMPLE_PARTITIONS = 8
_SLICE_COLUMN = "_slice"
_IS_BOUNDARY_COLUMN = "_is_cut"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into within-slice and cross-slice steps."""

    inside: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce


def previous_row(*columns: Column | str) -> SlicedWindowFunction:
    """Get the previous row's ``columns`` as a struct, or null for a group's first row."""
    row = F.struct(*columns)
    return SlicedWindowFunction(
        inside=F.lag(row).over,
        summary=lambda sort_key: F.max_by(row, sort_key),
        across=lambda summary, window: F.lag(summary).over(window),
    )


def next_row(*columns: Column | str) -> SlicedWindowFunction:
    """Get the next row's ``columns`` as a struct, or null for a group's last row."""
    row = F.struct(*columns)
    return SlicedWindowFunction(
        inside=F.lead(row).over,
        summary=lambda sort_key: F.min_by(row, sort_key),
        across=lambda summary, window: F.lead(summary).over(window),
    )


def last_non_null(value: Column) -> SlicedWindowFunction:
    """Forward-fill with the last non-null value up to and including the current row."""
    return SlicedWindowFunction(
        inside=lambda window: F.last(value, ignorenulls=True).over(
            _cumulative_frame(window)
        ),
        summary=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        across=lambda summary, window: F.last(summary, ignorenulls=True).over(
            _preceding_frame(window)
        ),
    )


def preceding_max(value: Column) -> SlicedWindowFunction:
    """Compute the maximum over all preceding rows, excluding the current row."""
    return SlicedWindowFunction(
        inside=lambda window: F.max(value).over(_preceding_frame(window)),
        summary=lambda sort_key: F.max(value),
        across=lambda summary, window: F.max(summary).over(_preceding_frame(window)),
        combine=F.greatest,
    )


def running_sum(value: Column) -> SlicedWindowFunction:
    """Compute the cumulative sum up to and including the current row."""
    return SlicedWindowFunction(
        inside=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summary=lambda sort_key: F.sum(value),
        across=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        combine=lambda local_sum, offset: F.coalesce(
            local_sum + offset, local_sum, offset
        ),
    )


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``, which must be unique per group."""

    _rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    _has_windows: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Detect large groups and split them into slices. Triggers one sampling job."""
        return cls(_with_slices(df, keys, order_by), keys, order_by)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame, including all window columns added so far."""
        return self._rows.drop(_SLICE_COLUMN, _IS_BOUNDARY_COLUMN)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows. Columns added later are computed over the remaining rows only."""
        return replace(self, _rows=self._rows.where(condition))

    def add(self, **columns: SlicedWindowFunction) -> OrderedGroups:
        """Add one window column per keyword argument."""
        df = self._rows
        if _SLICE_COLUMN not in df.columns:
            group_window = Window.partitionBy(*self.keys).orderBy(*self.order)
            new_columns = {
                name: func.inside(group_window) for name, func in columns.items()
            }
            return replace(self, _rows=df.withColumns(new_columns))

        if self._has_windows:
            # The input is read twice below; materialize it so the plan doesn't double per call.
            materialized_df = materialize(df, "sliced-rows")
            return replace(self, _rows=materialized_df, _has_windows=False).add(
                **columns
            )

        slice_window = Window.partitionBy(*self.keys, _SLICE_COLUMN).orderBy(
            *self.order
        )
        partial_df = df.withColumns(
            {name: func.inside(slice_window) for name, func in columns.items()}
        )
        joined_df = null_safe_join(
            partial_df, self._carried(columns), [*self.keys, _SLICE_COLUMN], "left"
        )
        types = {
            name: partial_df.schema[name].dataType.simpleString() for name in columns
        }
        new_columns = {
            name: func.combine(F.col(name), F.col("_carried")[name]).cast(types[name])
            for name, func in columns.items()
        }
        return replace(
            self,
            _rows=joined_df.withColumns(new_columns).drop("_carried"),
            _has_windows=True,
        )

    def _carried(self, columns: dict[str, SlicedWindowFunction]) -> DataFrame:
        """Compute cross-slice contributions. The number of boundaries limits the result size."""
        sort_key = F.struct(*self.order)
        summaries_df = (
            self._rows.where(_IS_BOUNDARY_COLUMN)
            .groupBy(*self.keys, _SLICE_COLUMN)
            .agg(
                *[func.summary(sort_key).alias(name) for name, func in columns.items()]
            )
        )
        window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        contributions = [
            func.across(F.col(name), window).alias(name)
            for name, func in columns.items()
        ]
        return F.broadcast(
            summaries_df.select(
                *self.keys, _SLICE_COLUMN, F.struct(*contributions).alias("_carried")
            )
        )


def _with_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Assign slice numbers within large groups. All other groups remain a single slice."""
    group_hash = F.xxhash64(*keys)
    sort_key = F.struct(*order_by)
    boundaries_df = _sample_slice_boundaries(
        df.select(group_hash.alias("_group"), sort_key.alias("_position"))
    )
    boundaries = boundaries_df.toArrow()
    if not boundaries.num_rows:
        return df

    lookup_df = F.broadcast(
        df.sparkSession.createDataFrame(boundaries, boundaries_df.schema)
    )
    sliced_df = df.join(lookup_df, group_hash == F.col("_group"), "left")
    sliced_df = sliced_df.withColumns(
        {_IS_BOUNDARY_COLUMN: F.col("_group").isNotNull(), _SLICE_COLUMN: F.lit(0)}
    )
    # Count the boundaries at or before each row with an unrolled binary search.
    max_boundaries = max(
        len(group_boundaries) for group_boundaries in boundaries["_cuts"]
    )
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate = F.col(_SLICE_COLUMN) + 2**bit
        should_advance = F.get("_cuts", candidate - 1) <= sort_key
        sliced_df = sliced_df.withColumn(
            _SLICE_COLUMN,
            F.when(should_advance, candidate).otherwise(F.col(_SLICE_COLUMN)),
        )
    return sliced_df.drop("_group", "_cuts")


def _sample_slice_boundaries(sort_keys_df: DataFrame) -> DataFrame:
    """Sample sort keys as slice boundaries, keeping only groups with enough samples.

    The boundary count is capped at a multiple of the shuffle partition count, regardless of data
    size. Boundaries only affect how groups are split, never the resulting rows or values.
    """
    conf = sort_keys_df.sparkSession.conf
    sample_interval = int(conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
    max_boundaries = _BOUNDARIES_PER_PARTITION * int(
        conf.get("spark.sql.shuffle.partitions")
    )
    sample_hash = F.xxhash64("_position")
    return (
        sort_keys_df.where(sample_hash % sample_interval == 0)
        .repartition(_SAMPLE_PARTITIONS)
        .orderBy(sample_hash)
        .limit(max_boundaries)
        .groupBy("_group")
        .agg(F.sort_array(F.collect_set("_position")).alias("_cuts"))
        .where(F.size("_cuts") >= _MIN_BOUNDARIES)
    )
