"""Aggregate expressions with the data types and default values used in job outputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(38,2)"


def sorted_set(element: Column | str, where: Column | None = None) -> Column:
    """Collect a group's distinct non-null elements in ascending order (empty if there are none).

    Sorting makes output documents deterministic, so they can be compared and hashed.
    """
    element = F.col(element) if isinstance(element, str) else element
    return F.sort_array(
        F.collect_set(element if where is None else F.when(where, element))
    )


def sorted_distinct(sorted_array: str) -> Column:
    """Deduplicate a sorted array. Avoids ``array_distinct``, which is quadratic on structs."""
    return F.filter(
        sorted_array, lambda element, i: ~element.eqNullSafe(F.get(sorted_array, i - 1))
    )


def sorted_contains(sorted_array: str, value: Column) -> Column:
    """Binary search a sorted array for a non-null value. ``array_contains`` is a linear scan."""

    def search_step(index: Column, bit: Column) -> Column:
        candidate = index + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate) <= value, candidate).otherwise(
            index
        )

    highest_bit = F.log2(F.greatest(F.size(sorted_array) - 1, F.lit(1))).cast("int")
    final_index = F.aggregate(F.sequence(highest_bit, F.lit(0)), F.lit(0), search_step)
    return F.get(sorted_array, final_index).eqNullSafe(value)


def coalesce_zero(column: Column | str, data_type: str = "bigint") -> Column:
    """Cast a column to ``data_type`` and replace null with 0."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast(data_type), F.lit(0).cast(data_type))


def or_empty(array: str) -> Column:
    """Replace null with an empty array, preserving the column name."""
    return F.coalesce(array, F.array()).alias(array)


def total(amount: Column | str, amount_type: str = AMOUNT_TYPE) -> Column:
    """Return the exact sum of a group's amounts, or 0 if there are no non-null amounts."""
    return coalesce_zero(F.sum(amount), amount_type)
