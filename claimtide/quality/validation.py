"""Validate requests before indexing and quarantine the invalid ones."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.domain.dimensions import lookup_codes
from claimtide.domain.facts import get_principal_diagnoses
from claimtide.functions.columns import all_matching_labels, all_not_null, is_true
from claimtide.operators.joins import flag_matches
from claimtide.runtime import materialize, run_concurrently, new_scratch_folder
from claimtide.sources.tables import Source, Tables, open_tables
from claimtide.stores.parquet import StoredTable


def request_validation(
    spark: SparkSession, source: Source, path: str | None = None
) -> DataFrame:
    """Validate requests, store the valid ones and quarantine the rest with failure reasons.

    Writes all columns to the ``accepted`` and ``quarantine`` tables under ``path`` (a scratch
    folder if None). Returns each request's validation result, read back from those tables.
    """
    tables = open_tables(spark, source)
    path = path or new_scratch_folder(spark, "request_validation")
    accepted, quarantine = (
        StoredTable(spark, f"{path}/{t}") for t in ("accepted", "quarantine")
    )

    # Validate a narrow projection; the wide rows, which include remarks, only join to the results.
    requests = (
        materialize(tables.requests, "requests") if tables.live else tables.requests
    )
    violations = materialize(
        find_invalid_requests(tables.replacing(requests=requests)), "faults"
    )
    run_concurrently(
        spark,
        [
            partial(accepted.replace, requests.join(violations, "request_id", "anti")),
            partial(quarantine.replace, requests.join(violations, "request_id")),
        ],
    )
    passed = accepted.read().select(
        "request_id", F.lit(True), F.array().cast("array<string>")
    )
    failed = quarantine.read().select(
        "request_id", F.lit(False).alias("is_valid"), "reasons"
    )
    return failed.union(passed)


def find_invalid_requests(tables: Tables) -> DataFrame:
    """Return ``request_id`` and ``reasons`` for each request that fails a validation rule."""
    reference_keys = {
        "has_provider": tables.providers.select("provider_licence"),
        "has_clinician": tables.clinicians.select("clinician_licence"),
        "has_payer": lookup_codes(tables, "payer", "payer_licence"),
        "has_principal": get_principal_diagnoses(tables).select("request_id"),
    }
    flagged = tables.requests
    for flag, keys in reference_keys.items():
        flagged = flag_matches(flagged, keys, flag)
    rules = {
        "no_created_on": ~all_not_null("created_on"),
        "no_auth_ref": ~is_true(F.trim("auth_ref") != ""),
        "unknown_provider": ~F.col("has_provider"),
        "unknown_clinician": ~F.col("has_clinician"),
        "unknown_payer": ~F.col("has_payer"),
        "no_activity": ~all_not_null("has_bad_amount"),
        "bad_amount": F.col("has_bad_amount"),
        "repeated_reference": F.col("has_repeated_label"),
        "no_principal_diagnosis": ~F.col("has_principal"),
    }
    return (
        flagged.join(
            _validate_activities(tables.request_activities), "request_id", "left"
        )
        .select("request_id", all_matching_labels(rules).alias("reasons"))
        .where(F.size("reasons") > 0)
    )


def _validate_activities(activities: DataFrame) -> DataFrame:
    is_duplicate = all_not_null("activity_reference") & (F.col("lines") > 1)
    is_invalid_amount = ~is_true(F.col("requested_amt") >= 0)
    return (
        activities.groupBy("request_id", "activity_reference")
        .agg(F.count("*").alias("lines"), F.bool_or(is_invalid_amount).alias("bad"))
        .groupBy("request_id")
        .agg(
            F.bool_or("bad").alias("has_bad_amount"),
            F.bool_or(is_duplicate).alias("has_repeated_label"),
        )
    )
