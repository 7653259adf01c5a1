"""Drop reasons for prescriptions that produce no document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.domain.dimensions import (
    get_current_clinicians,
    lookup_codes,
    with_diagnosis_ranges,
)
from claimtide.domain.facts import ERX, join_decisions_to_answers, filter_by_channel
from claimtide.functions.columns import all_not_null, first_matching_label
from claimtide.operators.joins import skew_join, flag_matches
from claimtide.sources.tables import Source, Tables, open_tables


def erx_dropped_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Return each prescription that has no document, with the first check it fails.

    These rows and the documents together cover each prescription exactly once. The most common
    drop reason is expected behaviour: only prescriptions with a denial reason are indexed.
    """
    tables = open_tables(spark, source)
    prescriptions = filter_by_channel(tables.requests, ERX)
    lookups_by_flag = {
        "has_answer": filter_by_channel(tables.authorizations, ERX).select("auth_ref"),
        "has_clinician": get_current_clinicians(tables).select("clinician_licence"),
        "has_payer": lookup_codes(tables, "payer", "payer_licence"),
        "has_provider": tables.providers.select("provider_licence"),
    }
    flagged_df = prescriptions
    for flag, lookup_df in lookups_by_flag.items():
        flagged_df = flag_matches(flagged_df, lookup_df, flag)
    diagnoses = (
        with_diagnosis_ranges(tables.request_diagnoses, tables, "left")
        .groupBy("request_id")
        .agg(F.bool_or(all_not_null("range_key")).alias("has_range"))
    )
    drop_conditions = {
        "no_diagnosis": ~all_not_null("has_range"),
        "no_activity": ~all_not_null("has_decision"),
        "no_answer": ~F.col("has_answer"),
        "no_decision": ~F.col("has_decision"),
        "unknown_clinician": ~F.col("has_clinician"),
        "unknown_payer": ~F.col("has_payer"),
        "unknown_provider": ~F.col("has_provider"),
        "unknown_drug": ~F.col("has_decided_drug"),
        "no_denial_reason": ~F.col("has_denied_drug"),
        "no_diagnosis_range": ~F.col("has_range"),
    }
    return (
        flagged_df.join(diagnoses, "request_id", "left")
        .join(_get_activity_progress(prescriptions, tables), "request_id", "left")
        .select(
            "request_id", first_matching_label(drop_conditions).alias("drop_reason")
        )
        .where(all_not_null("drop_reason"))
    )


def _get_activity_progress(prescriptions: DataFrame, tables: Tables) -> DataFrame:
    """Flag, per prescription, the checks that at least one of its activities passes.

    Decisions are aggregated before the join.
    """
    join_keys = ["auth_ref", "activity_reference"]
    decisions = filter_by_channel(join_decisions_to_answers(tables), ERX).where(
        F.col("auth_activity_id") > 0
    )
    decision_flags = (
        flag_matches(
            decisions,
            lookup_codes(tables, "denial_reason", "denial_code"),
            "has_reason",
        )
        .groupBy(*join_keys)
        .agg(F.bool_or("has_reason").alias("has_reason"))
    )
    activities = flag_matches(
        tables.request_activities.join(prescriptions, "request_id"),
        tables.drugs.select(F.col("drug_code").alias("activity_code")),
        "is_drug",
    )
    is_decided = all_not_null("has_reason")
    is_decided_drug = is_decided & F.col("is_drug")
    return (
        skew_join(activities, decision_flags, join_keys)
        .groupBy("request_id")
        .agg(
            F.bool_or(is_decided).alias("has_decision"),
            F.bool_or(is_decided_drug).alias("has_decided_drug"),
            F.bool_or(is_decided_drug & F.col("has_reason")).alias("has_denied_drug"),
        )
    )
