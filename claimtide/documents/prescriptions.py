"""Jobs that maintain one stored document per denied prescription (eRx)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.documents.prescription_builder import (
    get_answers_with_decisions,
    build_erx_documents,
    get_clinician_details,
    latest_decision_id,
)
from claimtide.documents.reference_links import ReferenceLinks
from claimtide.domain.facts import ERX, filter_by_channel, filter_by_auth_ref
from claimtide.functions.columns import first_matching_label
from claimtide.operators.joins import skew_join
from claimtide.plans.layout import Layout
from claimtide.plans.load import Delta, Load, WriteMode, LoadResult, run_load
from claimtide.plans.profiles import CLINICIANS
from claimtide.plans.static_dimensions import (
    get_dimension_table,
    with_stored_dimensions,
)
from claimtide.runtime import materialize
from claimtide.sources.tables import Source, Tables, open_tables
from claimtide.stores.marks import INITIAL_KEY_WATERMARK, Watermark, TrackingType
from claimtide.stores.parquet import DELETED_COLUMN, KeyedTable

LOAD = Load(
    "erx_requests",
    "auth_activity_id",
    TrackingType.KEY,
    WriteMode.UPSERT,
    ("request_id",),
)


def erx_request_docs(
    spark: SparkSession, source: Source, layout: Layout | None = None
) -> DataFrame:
    """Upsert one enriched document per denied prescription and return all stored documents.

    Starts from empty state unless ``layout`` is given. Reruns on the same input are idempotent.
    """
    return run_erx_job(
        open_tables(spark, source), layout or Layout.scratch(spark)
    ).stored()


def erx_store(spark: SparkSession, layout: Layout) -> KeyedTable:
    """Return the target table that the job upserts into."""
    return LOAD.table(spark, layout.document_store(LOAD.name))


def run_erx_job(
    tables: Tables, layout: Layout, run_no: int | None = None
) -> LoadResult:
    """Upsert documents that have a decision above the watermark, then advance the watermark.

    Decisions for one prescription may arrive months apart. New decisions only identify the affected
    documents, which are rebuilt from all their decisions so that earlier ones are preserved.
    The watermark is the latest decision in any document, so later decisions that are missing their
    authorization or request are retried. If given, ``run_no`` (the scheduler's run number) is
    stored as ``last_run``.
    """
    location = layout.document_store(LOAD.name)
    links = ReferenceLinks(
        tables.spark, layout.links(LOAD.name), ERX, "requests", "authorizations"
    )

    def build_changed_documents(delta: Delta) -> DataFrame:
        documents = _build_incremental_documents(tables, delta, links)
        return documents.withColumn(LOAD.tracking_column, latest_decision_id())

    def prepare_output(delta: Delta) -> DataFrame:
        documents = delta.rows.drop(LOAD.tracking_column)
        return (
            documents
            if run_no is None
            else documents.withColumn("last_run", F.lit(run_no))
        )

    decisions = LOAD.pending(tables, "authorization_activities", location)
    result = run_load(
        LOAD,
        decisions,
        location,
        prepare_output,
        tables.live,
        qualify=build_changed_documents,
    )
    if result.rows_taken:
        links.extend(tables)
    return result


def _build_incremental_documents(
    tables: Tables, delta: Delta, links: ReferenceLinks
) -> DataFrame:
    if delta.mark_before == INITIAL_KEY_WATERMARK:
        return build_erx_documents(
            tables.replacing(authorization_activities=delta.rows)
        )
    changed_refs = materialize(
        get_answers_with_decisions(tables, delta.rows).select("auth_key", "auth_ref"),
        "due",
    )
    pruned_tables = links.narrow(tables, changed_refs)
    decisions = tables.authorization_activities.where(
        F.col("auth_activity_id") <= delta.mark_after
    )
    authorizations = filter_by_auth_ref(pruned_tables.authorizations, changed_refs)
    input_tables = pruned_tables.replacing(
        authorizations=authorizations, authorization_activities=decisions
    )
    return build_erx_documents(input_tables).where(
        latest_decision_id() > delta.mark_before
    )


def refresh_from_profile(tables: Tables, layout: Layout) -> DataFrame:
    """Run ``refresh_clinicians`` for changes to the stored clinician profile since the last call.

    Call this after each static dimension load.
    """
    spark = tables.spark
    new_tables = with_stored_dimensions(tables, layout)
    profile = get_dimension_table(spark, layout, CLINICIANS)
    watermark = Watermark(
        spark, f"{layout.marks}/refreshed/{LOAD.name}", TrackingType.KEY, first=1
    )
    old_tables = new_tables.replacing(clinicians=profile.read(watermark.read()))
    version = profile.version()
    new_tables = new_tables.replacing(clinicians=profile.read(version))
    changes = refresh_clinicians(erx_store(spark, layout), old_tables, new_tables)
    watermark.save(version)
    return changes


def refresh_clinicians(
    store: KeyedTable, old_tables: Tables, new_tables: Tables
) -> DataFrame:
    """Apply clinician changes between ``old_tables`` and ``new_tables`` to the stored documents.

    Only prescriptions under a licence whose clinician changed are affected. Their documents are
    updated with the new details, deleted if the licence no longer has a clinician, or inserted if
    it has one for the first time. Returns one row per changed document, with ``action``,
    ``old_clinician`` and ``new_clinician``.
    """
    old_details = get_clinician_details(old_tables).withColumnRenamed(
        "clinician", "old_clinician"
    )
    new_details = get_clinician_details(new_tables).withColumnRenamed(
        "clinician", "new_clinician"
    )
    is_changed = ~F.col("old_clinician").eqNullSafe(F.col("new_clinician"))
    changed_licences = materialize(
        old_details.join(new_details, "clinician_licence", "full").where(is_changed),
        "licences",
    )

    stored_docs = store.read()
    changed_docs = (
        stored_docs.withColumn("clinician_licence", F.col("clinician.licence"))
        .join(changed_licences.drop("old_clinician"), "clinician_licence")
        .withColumnRenamed("clinician", "old_clinician")
        .where(is_changed)
        .drop("clinician_licence")
    )
    new_licences = changed_licences.where(F.col("old_clinician").isNull())
    candidate_requests = skew_join(
        filter_by_channel(new_tables.requests, ERX),
        new_licences,
        "clinician_licence",
        "semi",
    )
    # The five-minute job may have built some of these since the master table changed.
    candidate_requests = candidate_requests.drop("remarks").join(
        stored_docs, "request_id", "anti"
    )
    candidate_requests = materialize(candidate_requests, "admitted-requests")
    authorizations = filter_by_auth_ref(new_tables.authorizations, candidate_requests)
    new_docs = build_erx_documents(
        new_tables.replacing(requests=candidate_requests, authorizations=authorizations)
    )
    new_docs = new_docs.withColumnRenamed("clinician", "new_clinician")

    changes = materialize(
        changed_docs.unionByName(new_docs, allowMissingColumns=True), "changes"
    )
    is_deleted = F.col("new_clinician").isNull()
    documents = changes.withColumn("clinician", F.col("new_clinician"))
    store.upsert(
        documents.select(*stored_docs.columns, is_deleted.alias(DELETED_COLUMN))
    )

    action = first_matching_label(
        {"insert": F.col("old_clinician").isNull(), "delete": is_deleted}, "update"
    )
    return changes.select(
        "request_id", action.alias("action"), "old_clinician", "new_clinician"
    )
