"""Single-table loads that add audit columns so consumers can distinguish between runs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.domain.dimensions import VERSION_ORDER
from claimtide.functions.columns import as_double
from claimtide.operators.subsets import Subset
from claimtide.plans.load import (
    Delta,
    Load,
    Location,
    WriteMode,
    watermark_literal,
    run_load,
)
from claimtide.stores.marks import TrackingType
from claimtide.stores.merge import upsert_latest
from claimtide.stores.parquet import KeyedTable

DECISIONS = Load("decisions", "auth_activity_id", TrackingType.KEY)
PROVIDER_CHANGES = Load(
    "provider_changes", "updated_at", TrackingType.TIMESTAMP, WriteMode.REPLACE
)

_DECISION_NUMERIC_COLUMNS = (
    "quantity",
    "net_amt",
    "list_amt",
    "patient_share",
    "payment_amt",
)


def append_decisions(
    decisions_df: DataFrame, location: Location, run_no: int
) -> DataFrame:
    """Append decisions above the 64-bit watermark and return all stored decisions.

    Amounts are cast to double.
    """

    def transform_decisions(delta: Delta) -> DataFrame:
        numeric_columns = {
            column: as_double(column) for column in _DECISION_NUMERIC_COLUMNS
        }
        audit_columns = {
            "run_no": F.lit(run_no),
            "mark_after": watermark_literal(delta.mark_after),
        }
        return delta.rows.withColumns(numeric_columns | audit_columns)

    return run_load(DECISIONS, decisions_df, location, transform_decisions).stored()


def publish_provider_changes(providers_df: DataFrame, location: Location) -> DataFrame:
    """Overwrite the extract with the providers updated since the last run, and return it."""

    def add_audit_columns(delta: Delta) -> DataFrame:
        watermarks = {"mark_before": delta.mark_before, "mark_after": delta.mark_after}
        return delta.rows.withColumns(
            {name: watermark_literal(value) for name, value in watermarks.items()}
        )

    return run_load(
        PROVIDER_CHANGES, providers_df, location, add_audit_columns
    ).stored()


def merge_clinician_versions(versions_df: DataFrame, path: str) -> DataFrame:
    """Upsert a batch of clinician versions into the snapshot at ``path`` and return the snapshot."""
    snapshot = KeyedTable(versions_df.sparkSession, path, ["clinician_key"])
    non_key_columns = [
        column for column in versions_df.columns if column != "clinician_key"
    ]
    upsert_latest(
        snapshot, versions_df.select("clinician_key", *non_key_columns), VERSION_ORDER
    )
    return snapshot.read()


def reload_requests(
    requests_df: DataFrame,
    location: Location,
    run_no: int,
    overlap: timedelta = timedelta(hours=72),
) -> DataFrame:
    """Upsert requests created after the watermark minus ``overlap``; return all stored requests.

    Each request keeps the audit values from the run that first loaded it: ``loaded_run``, and
    ``rescued``, which is true if that run would have missed it without the overlap.
    """
    key = "request_id"
    load = Load(
        "requests",
        "created_on",
        TrackingType.TIMESTAMP,
        WriteMode.UPSERT,
        (key,),
        overlap=overlap,
    )
    table = load.table(requests_df.sparkSession, location)

    def add_audit_columns(delta: Delta) -> DataFrame:
        is_late_arrival = F.col("created_on") <= watermark_literal(delta.mark_before)
        audit_columns = {"loaded_run": F.lit(run_no), "rescued": is_late_arrival}
        if not table.exists():
            return delta.rows.withColumns(audit_columns)
        delta_keys = Subset(delta.rows.select(key), key)
        existing_df = delta_keys.children(table.read().select(key, *audit_columns))
        merged_audit_columns = {
            name: F.coalesce(name, value) for name, value in audit_columns.items()
        }
        return delta.rows.join(existing_df, key, "left").withColumns(
            merged_audit_columns
        )

    return run_load(load, requests_df, location, add_audit_columns).stored()


def get_reload_coverage(requests_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return every source request with the run that loaded it, or null if it is still missing."""
    audit_df = stored_df.select("request_id", "loaded_run", "rescued")
    coverage_df = requests_df.select("request_id", "created_on").join(
        audit_df, "request_id", "left"
    )
    return coverage_df.fillna({"rescued": False})
