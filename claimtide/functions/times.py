"""Expressions for wall-clock timestamps, all independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = date(1970, 1, 1)
MICROS_PER_SECOND = 1_000_000


def time_literal(value: datetime | date) -> Column:
    """Build a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return time_literal(EPOCH) + interval(timedelta(microseconds=1)) * F.unix_micros(
        timestamp
    )


def interval(duration: timedelta) -> Column:
    """Build an interval literal to add to a timestamp or compare with a timestamp difference."""
    return F.expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def format_document_time(time: str) -> Column:
    """Format a timestamp as ``yyyy/MM/dd HH:mm:ss`` for the search index, truncated to seconds.

    Avoids ``date_format``, which uses the session time zone and shifts times in a DST gap.
    """
    return F.translate(F.substring(F.col(time).cast("string"), 1, 19), "-", "/")


def parse_document_time(column: str) -> Column:
    """Parse a string produced by ``format_document_time`` into a ``timestamp_ntz``."""
    return F.to_timestamp_ntz(F.col(column), F.lit("yyyy/MM/dd HH:mm:ss"))


def month_label(time: str) -> Column:
    """Format a timestamp as its calendar month, e.g. ``2020-03``."""
    return F.date_format(F.col(time).cast("date"), "yyyy-MM")


def quarter_label(time: str) -> Column:
    """Format a timestamp as its calendar quarter, e.g. ``2020-Q1``."""
    return F.concat(
        F.year(time).cast("string"), F.lit("-Q"), F.quarter(time).cast("string")
    )


def hour_start(time: str) -> Column:
    """Truncate a timestamp to the hour."""
    parts = F.year(time), F.month(time), F.dayofmonth(time), F.hour(time)
    return F.make_timestamp_ntz(*parts, F.lit(0), F.lit(0))


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return (_exact_seconds(start, end) * MICROS_PER_SECOND).cast("bigint")


def epoch_micros(time: str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(time_literal(EPOCH), F.col(time))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from ``start`` to ``end``, rounded down."""
    return F.floor(_exact_seconds(start, end)).cast("bigint")


def _exact_seconds(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(18,6)")
