"""Build prescription (eRx) documents.

A prescription gets a document once one of its drugs has a decision in an authorization with a
known denial reason, provided its clinician, payer and provider are known and at least one diagnosis
matches a category. ``claimtide.quality.dropped_requests`` reports why the others are excluded.

Activities and diagnoses are independent, so each is aggregated into sets per request before they
are joined. This avoids join fan-out: cost scales with their sum rather than their product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide.domain.dimensions import (
    clinician_by_licence,
    lookup_by_code,
    provider_by_licence,
    with_diagnosis_ranges,
)
from claimtide.domain.facts import (
    ERX,
    PRINCIPAL,
    SECONDARY,
    filter_by_channel,
    filter_by_auth_ref,
)
from claimtide.functions.aggregates import sorted_set
from claimtide.functions.columns import as_double, all_not_null, alias_columns
from claimtide.functions.times import format_document_time
from claimtide.operators.joins import skew_join
from claimtide.operators.subsets import Subset
from claimtide.runtime import materialize
from claimtide.sources.tables import Tables
from claimtide.stores.marks import INITIAL_KEY_WATERMARK

DOCUMENT_COLUMNS = (
    "request_id",
    "header",
    "clinician",
    "payer",
    "provider",
    "secondary_diagnoses",
    "principal_diagnoses",
    "activities",
)


def build_erx_documents(tables: Tables) -> DataFrame:
    """Build documents for all eligible prescriptions in ``tables``.

    ``authorizations`` is the driving table: filter it to build a subset of the documents.
    """
    denials = Subset(_get_denials(tables), "auth_key")
    requests = Subset(
        filter_by_auth_ref(_get_prescriptions(tables), denials.rows), "request_id"
    )
    tables = _prune_master_tables(requests.rows, tables)

    documents = requests.rows.join(
        _collect_activity_sets(tables, requests, denials), "request_id"
    ).join(_collect_diagnosis_sets(tables, requests), "request_id")
    documents = skew_join(
        documents, _get_payer_details(tables), "payer_licence", "inner"
    )
    documents = skew_join(
        documents, get_clinician_details(tables), "clinician_licence", "inner"
    )
    documents = skew_join(
        documents, _get_provider_details(tables), "provider_licence", "inner"
    )
    return documents.select(*DOCUMENT_COLUMNS)


def get_answers_with_decisions(tables: Tables, decisions: DataFrame) -> DataFrame:
    """Return eRx authorizations that have a denial code and at least one row in ``decisions``."""
    auth_keys = Subset(decisions.select("auth_key").distinct(), "auth_key")
    return auth_keys.children(
        filter_by_channel(tables.authorizations, ERX).where(all_not_null("denial_code"))
    )


def latest_decision_id() -> Column:
    """Return the maximum ``auth_activity_id`` in a document."""
    return F.array_max(F.col("activities.auth_activity_id"))


def get_clinician_details(tables: Tables) -> DataFrame:
    """Return the ``clinician`` struct embedded in documents for each ``clinician_licence``."""
    details = alias_columns(
        key="clinician_key",
        licence="clinician_licence",
        name="clinician_name",
        gender="gender",
        facility="facility_licence",
        status="licence_status",
        since="active_from",
        until="active_to",
        dept="department_key",
        spec="speciality_key",
        created="created_at",
        updated="updated_at",
    )
    clinicians = clinician_by_licence(tables)
    return clinicians.select("clinician_licence", F.struct(*details).alias("clinician"))


def _prune_master_tables(requests: DataFrame, tables: Tables) -> Tables:
    """Filter out clinicians and providers that never held a licence referenced by ``requests``.

    Ranking the master tables requires shuffles, so this limits it to the rows this run needs.
    """

    def filter_by_licence(master_df: DataFrame, licence_column: str) -> DataFrame:
        return skew_join(
            master_df,
            requests.select(licence_column).distinct(),
            licence_column,
            "semi",
        )

    keys = (
        filter_by_licence(tables.clinicians, "clinician_licence")
        .select("clinician_key")
        .distinct()
    )
    return tables.replacing(
        clinicians=skew_join(
            tables.clinicians, materialize(keys, "holders"), "clinician_key", "semi"
        ),
        providers=filter_by_licence(tables.providers, "provider_licence"),
    )


def _get_payer_details(tables: Tables) -> DataFrame:
    details = F.struct("lookup_key", "code", "lookup_name", "parent_key")
    return lookup_by_code(tables, "payer").select(
        *alias_columns(payer_licence="code", payer=details)
    )


def _get_provider_details(tables: Tables) -> DataFrame:
    details = F.struct(
        *alias_columns(
            key="provider_key", licence="provider_licence", name="provider_name"
        ),
        "facility_category",
        "authority_key",
        "city_key",
        "phone",
        "email",
        *alias_columns(created="created_at", updated="updated_at"),
    )
    return provider_by_licence(tables).select(
        "provider_licence", details.alias("provider")
    )


def _get_denials(tables: Tables) -> DataFrame:
    """Return one row per eRx authorization and denial reason matching its denial code."""
    reasons = tables.lookup("denial_reason").select(
        *alias_columns(denial_code="code", reason="lookup_name")
    )
    denials = filter_by_channel(tables.authorizations, ERX).join(reasons, "denial_code")
    return denials.select(
        "auth_key", "auth_ref", "auth_result", "denial_code", "reason"
    )


def _get_prescriptions(tables: Tables) -> DataFrame:
    header = F.struct(
        "request_id",
        format_document_time("transaction_date").alias("transaction_date"),
        "disposition_flag",
        "request_type",
    )
    return filter_by_channel(tables.requests, ERX).select(
        "request_id",
        "auth_ref",
        "clinician_licence",
        "payer_licence",
        "provider_licence",
        header.alias("header"),
    )


def _collect_activity_sets(
    tables: Tables, requests: Subset, denials: Subset
) -> DataFrame:
    drugs = tables.drugs.select(F.col("drug_code").alias("activity_code"), "trade_name")
    # Filter by parent id first: the ids can be broadcast even when the full rows are too large.
    request_activities = (
        requests.children(tables.request_activities)
        .join(requests.rows.select("request_id", "auth_ref"), "request_id")
        .join(drugs, "activity_code")
    )
    decisions = (
        denials.children(tables.authorization_activities)
        .where(F.col("auth_activity_id") > INITIAL_KEY_WATERMARK)
        .drop("activity_code")
        .join(denials.rows, "auth_key")
    )
    activity_fields = alias_columns(
        id="activity_id",
        drug="activity_code",
        trade_name="trade_name",
        auth_activity_id="auth_activity_id",
        quantity=as_double("quantity"),
        net=as_double("net_amt"),
        share=as_double("patient_share"),
        payment=as_double("payment_amt"),
        result="auth_result",
        denial_code="denial_code",
        reason="reason",
    )
    return (
        request_activities.join(decisions, ["auth_ref", "activity_reference"])
        .groupBy("request_id")
        .agg(sorted_set(F.struct(*activity_fields)).alias("activities"))
    )


def _collect_diagnosis_sets(tables: Tables, requests: Subset) -> DataFrame:
    """Collect the principal and secondary diagnosis sets per request.

    A request is included if it has a categorized diagnosis of any type.
    """
    diagnosis = F.struct(
        *alias_columns(
            lookup_key="range_key",
            diagnosis_code="diagnosis_code",
            lookup_name="range_name",
            code="range_start",
            code_end="range_end",
            related_codes="range_specialities",
            diagnosis_type="diagnosis_type",
        )
    )
    diagnosis_type = F.col("diagnosis_type")
    return (
        with_diagnosis_ranges(requests.children(tables.request_diagnoses), tables)
        .groupBy("request_id")
        .agg(
            sorted_set(diagnosis, diagnosis_type == SECONDARY).alias(
                "secondary_diagnoses"
            ),
            sorted_set(diagnosis, diagnosis_type == PRINCIPAL).alias(
                "principal_diagnoses"
            ),
        )
    )
