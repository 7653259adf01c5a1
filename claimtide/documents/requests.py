"""Request-level views: diagnoses, latest authorization and line-level decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.domain.dimensions import (
    clinician_by_licence,
    drug_by_code,
    lookup_by_code,
    provider_by_licence,
    with_diagnosis_ranges,
)
from claimtide.domain.facts import (
    ANSWER_JOIN_KEYS,
    ERX,
    PRINCIPAL,
    PRIOR,
    SECONDARY,
    join_decisions_to_answers,
    filter_by_channel,
    with_payment_total,
)
from claimtide.functions.aggregates import or_empty, coalesce_zero, sorted_set
from claimtide.functions.columns import (
    as_double,
    all_not_null,
    first_matching_label,
    alias_columns,
)
from claimtide.functions.decisions import decision_flags
from claimtide.functions.times import format_document_time
from claimtide.operators.joins import skew_join
from claimtide.sources.tables import Source, open_tables


def request_diagnosis_sets(spark: SparkSession, source: Source) -> DataFrame:
    """Return each request with its principal, secondary and other diagnosis codes as sorted sets.

    A diagnosis type that is null or not an exact match is classified as other.
    """
    tables = open_tables(spark, source)
    is_principal = F.col("diagnosis_type").eqNullSafe(PRINCIPAL)
    is_secondary = F.col("diagnosis_type").eqNullSafe(SECONDARY)
    conditions = {
        "principal_codes": is_principal,
        "secondary_codes": is_secondary,
        "other_codes": ~is_principal & ~is_secondary,
    }
    diagnosis_sets = tables.request_diagnoses.groupBy("request_id").agg(
        *[
            sorted_set("diagnosis_code", condition).alias(name)
            for name, condition in conditions.items()
        ]
    )
    requests = tables.requests.join(diagnosis_sets, "request_id", "left")
    return requests.select("request_id", *map(or_empty, conditions))


def diagnosis_range_match(spark: SparkSession, source: Source) -> DataFrame:
    """Join each recorded diagnosis to every category whose code range contains it.

    Full codes are compared lexicographically, so ``A09.9`` is outside ``A00`` to ``A09``.
    """
    tables = open_tables(spark, source)
    return with_diagnosis_ranges(tables.request_diagnoses, tables).drop(
        "range_specialities"
    )


def latest_answer_per_request(spark: SparkSession, source: Source) -> DataFrame:
    """Return each request's authorization count and latest authorization with its payment total."""
    tables = open_tables(spark, source)
    auth_struct = F.struct("answered_on", "auth_key", "auth_result", "denial_code")
    latest_auths = (
        tables.authorizations.where(all_not_null("auth_ref"))
        .groupBy(*ANSWER_JOIN_KEYS)
        .agg(F.count("*").alias("answer_count"), F.max(auth_struct).alias("latest"))
        .select(*ANSWER_JOIN_KEYS, "answer_count", "latest.*")
    )
    return skew_join(
        tables.requests, with_payment_total(latest_auths, tables), ANSWER_JOIN_KEYS
    ).select(
        "request_id",
        coalesce_zero("answer_count").alias("answer_count"),
        "auth_key",
        "answered_on",
        "auth_result",
        "denial_code",
        "payment_total",
    )


def prior_activity_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return every prior-request activity with each of its authorizations and decisions.

    The documents show anything unpaid as Rejected. Here ``stage`` distinguishes an actual rejection
    (decided) from a line omitted by its authorization (undecided) or without one (unanswered).
    """
    tables = open_tables(spark, source)
    stage = first_matching_label(
        {
            "unanswered": ~all_not_null("auth_key"),
            "undecided": ~all_not_null("auth_activity_id"),
        },
        "decided",
    )
    join_keys = ["auth_key", "activity_code", "activity_reference"]
    return (
        filter_by_channel(tables.requests, PRIOR)
        .join(tables.authorizations, ANSWER_JOIN_KEYS, "left")
        .join(tables.request_activities, "request_id")
        .join(tables.authorization_activities, join_keys, "left")
        .select(
            "activity_id",
            "auth_key",
            "auth_activity_id",
            "request_id",
            "activity_code",
            "requested_amt",
            "net_amt",
            "payment_amt",
            "patient_share",
            "line_denial_code",
            *decision_flags(),
            stage.alias("stage"),
        )
    )


def erx_enriched_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each prescription line that has a decision with names from five dimensions.

    Unlike the documents, this keeps approved lines and lines with an unknown licence or code.
    """
    tables = open_tables(spark, source)
    decisions = join_decisions_to_answers(tables).drop("activity_code")
    lines = (
        filter_by_channel(tables.requests, ERX)
        .join(tables.request_activities, "request_id")
        .join(decisions, [*ANSWER_JOIN_KEYS, "activity_reference"])
    )
    payers = lookup_by_code(tables, "payer")
    reasons = lookup_by_code(tables, "denial_reason")
    dimensions = [
        clinician_by_licence(tables).select("clinician_licence", "clinician_name"),
        provider_by_licence(tables).select("provider_licence", "provider_name"),
        drug_by_code(tables).select(
            *alias_columns(activity_code="drug_code"), "trade_name"
        ),
        payers.select(*alias_columns(payer_licence="code", payer_name="lookup_name")),
        reasons.select(*alias_columns(denial_code="code", denial_reason="lookup_name")),
    ]
    for dimension in dimensions:
        lines = skew_join(lines, dimension, dimension.columns[0])
    return lines.select(
        "activity_id",
        "auth_activity_id",
        "request_id",
        format_document_time("transaction_date").alias("transaction_date"),
        "activity_code",
        "denial_code",
        as_double("quantity"),
        as_double("payment_amt"),
        *[dimension.columns[1] for dimension in dimensions],
    )
