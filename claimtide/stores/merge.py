"""Merge record versions into a snapshot, handling late, duplicate and out-of-order arrivals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.operators.joins import null_safe_join
from claimtide.operators.ranking import last_per_key
from claimtide.stores.parquet import KeyedTable


def upsert_latest(
    snapshot: KeyedTable, versions_df: DataFrame, order_by: Sequence[str]
) -> None:
    """Upsert the latest version of each key, unless the stored row is at least as recent.

    Versions are compared on the ``order_by`` columns, nulls lowest, and replace the entire row.
    Only newer rows are written, so a stale or replayed batch leaves the data unchanged.
    """
    latest_df = last_per_key(versions_df, snapshot.key, order_by)
    snapshot.upsert(filter_newer_than_stored(snapshot, latest_df, order_by))


def filter_newer_than_stored(
    snapshot: KeyedTable, df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is missing from the snapshot or stored with an older version."""
    if not snapshot.exists():
        return df
    version = F.struct(*order_by)
    stored_df = snapshot.read().select(*snapshot.key, version.alias("_stored"))
    # Semi-join first so that a small batch is broadcast and the snapshot is not shuffled.
    matched_df = null_safe_join(
        stored_df, df.select(*snapshot.key), snapshot.key, "left_semi"
    )
    is_newer = F.col("_stored").isNull() | (version > F.col("_stored"))
    return (
        null_safe_join(df, matched_df, snapshot.key, "left")
        .where(is_newer)
        .drop("_stored")
    )
