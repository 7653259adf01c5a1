"""Shared filters, joins and totals for requests, authorization responses and report lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.domain.dimensions import with_diagnosis_ranges
from claimtide.functions.aggregates import AMOUNT_TYPE
from claimtide.functions.columns import all_not_null
from claimtide.operators.joins import skew_join
from claimtide.operators.priority import SourcePriority
from claimtide.sources.tables import Tables

# ERX and PRIOR are the request channels. Together with CLAIM, they form the reporting views.
ERX = "eRx"
PRIOR = "Prior"
CLAIM = "Claim"

# Diagnosis types that are listed separately in output documents.
PRINCIPAL = "Principal"
SECONDARY = "Secondary"

ANSWER_JOIN_KEYS = ["channel", "auth_ref"]
"""Join keys between an authorization response and its request."""

LINE_PRIORITY = SourcePriority("line_source", (ERX, PRIOR, CLAIM), "auth_ref")
"""Source priority per authorization: prescription, then prior request, then claim."""


def filter_by_channel(df: DataFrame, channel: str) -> DataFrame:
    """Filter requests or responses to a single channel."""
    return df.where(F.col("channel") == channel)


def filter_by_auth_ref(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Keep the rows whose ``auth_ref`` appears in ``reference_df``."""
    return skew_join(df, reference_df.select("auth_ref").distinct(), "auth_ref", "semi")


def best_source_lines(tables: Tables) -> DataFrame:
    """Return distinct report lines from each authorization's highest-priority source."""
    return LINE_PRIORITY.union(tables.report_lines)


def get_requested_drugs(tables: Tables) -> DataFrame:
    """Return ``request_id`` and ``drug_code`` for each drug activity, including duplicates."""
    is_drug = (F.col("activity_type") == "Drug") & all_not_null("activity_code")
    return tables.request_activities.where(is_drug).select(
        "request_id", F.col("activity_code").alias("drug_code")
    )


def get_principal_diagnoses(tables: Tables) -> DataFrame:
    """Return ``request_id`` and ``diagnosis_code`` for principal diagnoses with a non-null code."""
    is_principal = (F.col("diagnosis_type") == PRINCIPAL) & all_not_null(
        "diagnosis_code"
    )
    return tables.request_diagnoses.where(is_principal).select(
        "request_id", "diagnosis_code"
    )


def get_principal_diagnosis_ranges(tables: Tables) -> DataFrame:
    """Join each principal diagnosis to every category whose code range contains it."""
    return with_diagnosis_ranges(get_principal_diagnoses(tables), tables)


def with_requested_total(requests: DataFrame, tables: Tables) -> DataFrame:
    """Add ``requested_total``, summed over each request's activities (null if no amounts)."""
    totals = tables.request_activities.groupBy("request_id").agg(
        F.sum("requested_amt").cast(AMOUNT_TYPE).alias("requested_total")
    )
    return requests.join(totals, "request_id", "left")


def with_payment_total(responses: DataFrame, tables: Tables) -> DataFrame:
    """Add ``payment_total``, summed over each response's decisions (null if no amounts)."""
    totals = tables.authorization_activities.groupBy("auth_key").agg(
        F.sum("payment_amt").cast(AMOUNT_TYPE).alias("payment_total")
    )
    return responses.join(totals, "auth_key", "left")


def join_decisions_to_answers(tables: Tables) -> DataFrame:
    """Inner join decisions to their authorization responses on ``auth_key``."""
    return tables.authorization_activities.join(tables.authorizations, "auth_key")
