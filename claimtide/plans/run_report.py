"""Row count and watermark reporting for a job's loads."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.functions.aggregates import coalesce_zero
from claimtide.plans.load import LoadResult, watermark_literal
from claimtide.runtime import small_frame
from claimtide.stores.marks import WatermarkValue


def build_run_report(spark: SparkSession, results: Sequence[LoadResult]) -> DataFrame:
    """Report ``rows_taken``, ``rows_stored`` and ``mark_time`` or ``mark_key`` per ``load_name``.

    Loads count only their delta. The target tables are counted here in a single pass, so that
    cost is incurred only when a report is requested.
    """
    load_metrics = small_frame(
        spark,
        [
            (result.name, result.rows_taken, *split_watermark(result.mark))
            for result in results
        ],
        "load_name string, rows_taken bigint, mark_time timestamp_ntz, mark_key bigint",
    )
    row_counts = get_stored_rows(results).groupBy("load_name").count()
    return load_metrics.join(row_counts, "load_name", "left").select(
        "load_name",
        "rows_taken",
        coalesce_zero("count").alias("rows_stored"),
        "mark_time",
        "mark_key",
    )


def get_stored_rows(results: Sequence[LoadResult]) -> DataFrame:
    """Return the ``load_name`` of every row in the results' table snapshots."""
    tagged_dfs = [
        result.stored().select(F.lit(result.name).alias("load_name"))
        for result in results
    ]
    return reduce(DataFrame.union, tagged_dfs)


def watermark_columns(value: WatermarkValue) -> list[Column]:
    """Convert a watermark to literal ``mark_time`` and ``mark_key`` columns, one of which is null."""
    time_col, key_col = (
        F.lit(None) if part is None else watermark_literal(part)
        for part in split_watermark(value)
    )
    return [
        time_col.cast("timestamp_ntz").alias("mark_time"),
        key_col.cast("bigint").alias("mark_key"),
    ]


def split_watermark(value: WatermarkValue | None) -> tuple[datetime | None, int | None]:
    """Split a watermark into ``(mark_time, mark_key)``, at least one of which is None."""
    return (value, None) if isinstance(value, datetime) else (None, value)
