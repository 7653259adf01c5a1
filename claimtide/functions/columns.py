"""Helpers for building projections, structs and labels."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(**columns: Column | str) -> list[Column]:
    """Alias each column, given as a ``Column`` or a name, to its keyword argument name."""
    return [
        (F.col(column) if isinstance(column, str) else column).alias(name)
        for name, column in columns.items()
    ]


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(and_, (F.col(column).isNotNull() for column in columns))


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def as_double(column: str) -> Column:
    """Cast a decimal column to double, the type documents use for amounts, preserving its name."""
    return F.col(column).cast("double").alias(column)


def first_matching_label(
    rules: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the name of the first matching rule. A rule that evaluates to null doesn't match."""
    labels = [F.when(rule, F.lit(name)) for name, rule in rules.items()]
    return F.coalesce(*labels, F.lit(default))


def all_matching_labels(rules: Mapping[str, Column]) -> Column:
    """Return the names of all matching rules, in the order given."""
    return F.array_compact(
        F.array(*[F.when(rule, F.lit(name)) for name, rule in rules.items()])
    )
