"""Incrementally upsert source query results as flat documents, using an integer watermark."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from claimtide.documents.reference_links import ReferenceLinks
from claimtide.domain.facts import ERX, filter_by_channel
from claimtide.functions.columns import all_not_null
from claimtide.operators.ranking import last_per_key
from claimtide.operators.subsets import Subset
from claimtide.plans.load import Load, Location, WriteMode, LoadResult, run_load
from claimtide.runtime import materialize
from claimtide.sources.tables import Tables
from claimtide.stores.marks import TrackingType


def upsert_rows(
    tables: Tables,
    tracked_table: str,
    query: Callable[[DataFrame], DataFrame],
    tracking_column: str,
    id_column: str,
    location: Location,
) -> LoadResult:
    """Upsert the ``query`` results above the watermark as documents keyed by ``id_column``.

    ``query`` receives the rows of ``tracked_table`` above the watermark and is skipped if there
    are none. Rows are deduplicated by id, keeping the one with the highest tracking value.
    """
    load = Load(
        f"rows_by_{id_column}",
        tracking_column,
        TrackingType.KEY,
        WriteMode.UPSERT,
        (id_column,),
    )
    pending_rows = load.pending(tables, tracked_table, location)
    return run_load(
        load,
        pending_rows,
        location,
        live=tables.live,
        qualify=lambda batch: query(batch.rows),
    )


def upsert_decided_prescriptions(tables: Tables, location: Location) -> LoadResult:
    """Upsert each prescription with its latest decision as a flat document keyed by request id."""
    links = ReferenceLinks(tables.spark, f"{location.data}-links", ERX, "requests")

    def build_documents(decisions: DataFrame) -> DataFrame:
        return _join_latest_decisions(tables, decisions, links)

    result = upsert_rows(
        tables,
        "authorization_activities",
        build_documents,
        "auth_activity_id",
        "request_id",
        location,
    )
    if result.rows_taken:
        links.extend(tables)
    return result


def _join_latest_decisions(
    tables: Tables, decisions: DataFrame, links: ReferenceLinks
) -> DataFrame:
    """Join each prescription to the latest of ``decisions`` across its authorizations.

    Requests with the same ``auth_ref`` share all its decisions. Only the latest is kept, so
    decisions are deduplicated before the join to avoid a many-to-many fan-out.
    """
    new_decisions = Subset(
        last_per_key(decisions, ["auth_key"], ["auth_activity_id"]), "auth_key"
    )
    authorizations = filter_by_channel(
        new_decisions.nearby(tables.authorizations), ERX
    ).where(all_not_null("auth_ref"))
    latest_decisions = last_per_key(
        new_decisions.rows.join(authorizations, "auth_key"),
        ["auth_ref"],
        ["auth_activity_id"],
    )
    latest_decisions = materialize(latest_decisions, "newest-decisions")
    requests = filter_by_channel(links.narrow(tables, latest_decisions).requests, ERX)
    return requests.join(latest_decisions, "auth_ref").select(
        "request_id",
        "auth_ref",
        "provider_licence",
        "payer_licence",
        "transaction_date",
        "auth_key",
        "auth_result",
        "denial_code",
        "auth_activity_id",
        "activity_code",
        "quantity",
        "net_amt",
        "payment_amt",
    )
