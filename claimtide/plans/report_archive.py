"""Archive of report lines, partitioned by month to support backfills.

Partitions are plain Parquet under ``<path>/line_month=<yyyy-MM>``. A load stages its partitions
under ``<path>/_incoming`` and writes a journal entry before swapping them in, so the next load can
complete an interrupted swap. Replaced partitions are retained for rollback under
``<path>/_replaced``, which readers ignore.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from operator import or_
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide import files
from claimtide.functions.aggregates import AMOUNT_TYPE, coalesce_zero
from claimtide.functions.times import month_label, time_literal
from claimtide.operators.joins import null_safe_join
from claimtide.runtime import materialize
from claimtide.sources.schemas import SCHEMAS
from claimtide.stores.journal import Journal

MONTH_COLUMN = "line_month"
_GROUP_COLUMNS = [MONTH_COLUMN, "line_source"]


class ReportArchive:
    """Report lines partitioned by month, with a separate partition for null dates."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._loads = Journal(spark, f"{path}/_loads")

    def read(self) -> DataFrame:
        """Read the archived lines, including the ``line_month`` partition column."""
        schema = f"{SCHEMAS['report_lines']}, {MONTH_COLUMN} string"
        return self._spark.read.schema(schema).parquet(self._path)

    def first_load(self, lines: DataFrame) -> None:
        """Create the archive, raising ``FileExistsError`` if it already exists."""
        if self._finish_last_load():
            raise FileExistsError(f"{self._path} already holds an archive")
        self._load(lines, months=())

    def backfill(self, lines: DataFrame, months: Sequence[str]) -> None:
        """Overwrite only the partitions for ``months`` (``yyyy-MM``) with their rows in ``lines``.

        A requested month with no rows in ``lines`` is cleared.
        """
        if not self._finish_last_load():
            raise FileNotFoundError(f"no archive has been stored at {self._path}")
        self._load(
            lines.where(reduce(or_, map(_in_month, months), F.lit(False))), months
        )

    def obsolete_folders(self) -> list[str]:
        """List the backup directories of replaced partitions, one per backfill."""
        backup_root = f"{self._path}/_replaced"
        return sorted(
            f"{backup_root}/{name}"
            for name in files.list_names(self._spark, backup_root)
        )

    def tally(self) -> DataFrame:
        """Snapshot the line count and quantity per month and source, unaffected by later backfills."""
        totals = F.count("*").alias("lines"), F.sum("quantity").cast(AMOUNT_TYPE).alias(
            "total_quantity"
        )
        return materialize(self.read().groupBy(*_GROUP_COLUMNS).agg(*totals), "tally")

    def compared_with(self, previous_totals: DataFrame) -> DataFrame:
        """Return before/after line counts and current quantity for each month and source now archived."""
        previous_counts = previous_totals.select(
            *_GROUP_COLUMNS, F.col("lines").alias("lines_before")
        )
        return null_safe_join(
            self.tally(), previous_counts, _GROUP_COLUMNS, "left"
        ).select(
            *_GROUP_COLUMNS,
            coalesce_zero("lines_before").alias("lines_before"),
            F.col("lines").alias("lines_after"),
            "total_quantity",
        )

    def _load(self, lines: DataFrame, months: Sequence[str]) -> None:
        load_number = self._loads.last_number() + 1
        load_id = f"{load_number:06d}-{uuid4().hex}"
        staging_path = f"{self._path}/_incoming/{load_id}"
        # Rebalance so that small partitions get one file and large ones are split across tasks.
        by_month = lines.withColumn(MONTH_COLUMN, month_label("line_date")).hint(
            "rebalance", MONTH_COLUMN
        )
        by_month.write.parquet(staging_path, partitionBy=MONTH_COLUMN)
        staged_partitions = [
            name
            for name in files.list_names(self._spark, staging_path)
            if MONTH_COLUMN in name
        ]
        empty_partitions = sorted(
            {f"{MONTH_COLUMN}={month}" for month in months} - set(staged_partitions)
        )
        self._loads.write(
            load_number,
            {"load": load_id, "filled": staged_partitions, "emptied": empty_partitions},
        )
        self._finish_last_load()

    def _finish_last_load(self) -> bool:
        """Complete the last load's pending partition swaps. Return False if there was no load."""
        entry = self._loads.latest()
        for partition in entry.get("filled", []) + entry.get("emptied", []):
            target_path = f"{self._path}/{partition}"
            staging_path = f"{self._path}/_incoming/{entry['load']}/{partition}"
            is_staged = files.exists(self._spark, staging_path)
            if (is_staged or partition in entry["emptied"]) and files.exists(
                self._spark, target_path
            ):
                backup_path = f"{self._path}/_replaced/{entry['load']}/{partition}"
                files.move_folder(self._spark, target_path, backup_path)
            if is_staged:
                files.move_folder(self._spark, staging_path, target_path)
        return bool(entry)


def _in_month(month: str) -> Column:
    """Build a ``line_date`` range predicate, which can be pushed down unlike a month label comparison."""
    start = date.fromisoformat(f"{month}-01")
    end = (start + timedelta(days=31)).replace(day=1)
    return (F.col("line_date") >= time_literal(start)) & (
        F.col("line_date") < time_literal(end)
    )
