"""As-of join: match each row to the nearest preceding or following event with the same key."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide.functions.columns import all_not_null
from claimtide.functions.times import epoch_micros
from claimtide.operators.ordered import OrderedGroups, last_non_null

_ORDER_COLUMNS = ["_time", "_is_row", "_id"]


class Timeline(NamedTuple):
    """A DataFrame with the names of its time column and integer tie-breaker column."""

    rows: DataFrame
    time: str
    id: str


def as_of_join(
    left: Timeline,
    events: Timeline,
    keys: Sequence[str],
    output_column: str,
    forward: bool = False,
) -> DataFrame:
    """Add the struct ``output_column``: the latest same-key event at or before each left row.

    With ``forward``, match the earliest event at or after the row. Ties go to the highest id, and
    events with a null timestamp are a fallback for every row. Null keys never match. Both sides
    are unioned and sorted, which avoids a many-to-many join.
    """

    def build_sort_columns(side: Timeline, is_left: bool) -> list[Column]:
        micros = epoch_micros(side.time)
        sort_key = -micros if forward else micros, F.lit(is_left), F.col(side.id)
        return [
            column.alias(alias)
            for column, alias in zip(sort_key, _ORDER_COLUMNS, strict=True)
        ]

    event = F.struct(*[column for column in events.rows.columns if column not in keys])
    keyed_events = events.rows.where(all_not_null(*keys))
    combined = left.rows.select("*", *build_sort_columns(left, True)).unionByName(
        keyed_events.select(
            *keys, *build_sort_columns(events, False), event.alias("_event")
        ),
        allowMissingColumns=True,
    )
    matched = OrderedGroups.of(combined, keys, _ORDER_COLUMNS).add(
        **{output_column: last_non_null(F.col("_event"))}
    )
    return matched.rows.where("_is_row").select(*left.rows.columns, output_column)
