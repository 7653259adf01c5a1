"""Incrementally maintain the report lines from each reference's highest-priority source.

Once a source is superseded for an ``auth_ref``, it stays superseded. One tombstone per reference
and source therefore permanently deletes all lower-priority lines, whether they arrive before or
after it. A micro-batch never has to read the store, so its cost is independent of the store's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimtide.domain.facts import LINE_PRIORITY
from claimtide.functions.columns import all_not_null
from claimtide.stores.parquet import StoredTable
from claimtide.streaming.runner import MicroBatch, Landing, StreamState

_TOMBSTONE_COLUMN = "is_withdrawal"


class BestSourceStore(StoredTable):
    """Stores report lines and tombstones. Compaction removes superseded and duplicate lines."""

    def add_and_withdraw(self, batch: MicroBatch) -> None:
        """Commit a batch's lines together with tombstones for the lines they supersede."""
        source = F.col("line_source")
        lines = batch.rows.where(source.isin(*LINE_PRIORITY.sources))
        superseding_lines = lines.where(
            (source != LINE_PRIORITY.sources[-1]) & all_not_null("auth_ref")
        )
        self.append(_with_tombstones(lines, superseding_lines), batch.note)

    def standing_lines(self) -> DataFrame:
        """Return the distinct lines that have not been superseded."""
        return _get_active_lines(self.read())

    def _merged(
        self, batches: Sequence[int], schema: StructType, is_whole: bool
    ) -> DataFrame:
        entries = super()._merged(batches, schema, is_whole)
        return _with_tombstones(
            _get_active_lines(entries), entries.where(_TOMBSTONE_COLUMN)
        )


def follow_report_lines(
    spark: SparkSession, lines: Landing, state: StreamState
) -> DataFrame:
    """Maintain and return the distinct lines from the highest-priority source per ``auth_ref``.

    The result is unaffected by arrival order or duplicate file deliveries.
    """
    stream = lines.stream(spark, "report_lines")
    store = BestSourceStore(spark, state.data)
    store.create(stream.withColumn(_TOMBSTONE_COLUMN, F.lit(False)).schema)
    state.run(stream, store, store.add_and_withdraw)
    return store.standing_lines()


def _with_tombstones(lines: DataFrame, superseding_lines: DataFrame) -> DataFrame:
    tombstones = superseding_lines.select(
        "auth_ref", "line_source", F.lit(True).alias(_TOMBSTONE_COLUMN)
    ).distinct()
    return lines.withColumn(_TOMBSTONE_COLUMN, F.lit(False)).unionByName(
        tombstones, allowMissingColumns=True
    )


def _get_active_lines(entries: DataFrame) -> DataFrame:
    lines = entries.where(~F.col(_TOMBSTONE_COLUMN)).drop(_TOMBSTONE_COLUMN)
    return LINE_PRIORITY.union(lines, rivals=entries.where(_TOMBSTONE_COLUMN))
