"""Prescribing anomaly reports: early refills, amount outliers and speciality mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.domain.dimensions import clinician_by_licence, lookup_names
from claimtide.domain.facts import (
    ERX,
    filter_by_channel,
    get_principal_diagnosis_ranges,
    get_requested_drugs,
)
from claimtide.functions.columns import all_not_null, is_true
from claimtide.operators.joins import skew_join
from claimtide.operators.ordered import OrderedGroups, previous_row
from claimtide.operators.quantiles import exact_percentiles
from claimtide.operators.ranking import first_per_key
from claimtide.runtime import materialize
from claimtide.sources.tables import Source, open_tables


def early_refills(
    spark: SparkSession, source: Source, within_days: int = 7
) -> DataFrame:
    """Find repeat prescriptions for the same patient and drug at most ``within_days`` apart.

    Gaps are in calendar days. Resubmissions reuse an ``auth_ref`` and do not count as refills.
    """
    tables = open_tables(spark, source)
    group_keys = ["member_id", "drug_code"]
    order_by = ["transaction_date", "request_id"]
    prescriptions = (
        filter_by_channel(tables.requests, ERX)
        .where(all_not_null("member_id", "auth_ref", "transaction_date"))
        .join(get_requested_drugs(tables), "request_id")
    )
    originals = first_per_key(prescriptions, [*group_keys, "auth_ref"], order_by)
    originals = materialize(
        originals.select(*group_keys, *order_by, "provider_licence"), "prescribed"
    )
    return (
        OrderedGroups.of(originals, group_keys, order_by)
        .add(before=previous_row(*order_by, "provider_licence"))
        .rows.select(
            "request_id",
            "drug_code",
            "member_id",
            F.col("before.request_id").alias("previous_request_id"),
            F.datediff("transaction_date", "before.transaction_date").alias("gap_days"),
            is_true(
                F.col("provider_licence") != F.col("before.provider_licence")
            ).alias("other_provider"),
        )
        .where(F.col("gap_days") <= within_days)
    )


def requested_amount_outliers(
    spark: SparkSession, source: Source, least_rows: int = 20, spreads: int = 3
) -> DataFrame:
    """Find activities whose requested amount is a high outlier for their drug or service.

    The threshold for each code is its upper quartile plus ``spreads`` times the interquartile
    range (IQR). Codes with fewer than ``least_rows`` amounts are skipped.
    """
    activities = open_tables(spark, source).request_activities
    priced = activities.where(all_not_null("activity_code", "requested_amt"))
    quartiles = exact_percentiles(
        priced,
        ["activity_code"],
        "requested_amt",
        {"lower_quartile": 25, "upper_quartile": 75},
    ).where(F.col("value_count") >= least_rows)
    q1 = F.col("lower_quartile")
    q3 = F.col("upper_quartile")
    return (
        priced.join(materialize(quartiles, "quartiles"), "activity_code")
        .where(F.col("requested_amt") > q3 + spreads * (q3 - q1))
        .select("activity_id", "request_id", "activity_code", "requested_amt", q1, q3)
    )


def speciality_mismatch(spark: SparkSession, source: Source) -> DataFrame:
    """Count each clinician's requests with a principal diagnosis outside their speciality.

    A request is checked if the speciality and at least one principal diagnosis category are
    known. It is a mismatch if the speciality treats none of those categories.
    """
    tables = open_tables(spark, source)
    expected_specialities = (
        get_principal_diagnosis_ranges(tables)
        .groupBy("request_id")
        .agg(F.flatten(F.collect_set("range_specialities")).alias("treated_by"))
    )
    specialists = (
        clinician_by_licence(tables)
        .join(
            lookup_names(tables, "speciality", speciality_code="code"), "speciality_key"
        )
        .where(all_not_null("speciality_code"))
        .select("clinician_licence", "clinician_key", "speciality_code")
    )
    mismatch_count = F.count_if(
        ~is_true(F.array_contains("treated_by", F.col("speciality_code")))
    )
    return (
        skew_join(tables.requests, specialists, "clinician_licence", "inner")
        .join(expected_specialities, "request_id")
        .groupBy("clinician_key", "speciality_code")
        .agg(
            F.count("*").alias("checked_requests"),
            mismatch_count.alias("mismatched_requests"),
            (mismatch_count / F.count("*")).alias("mismatch_share"),
        )
    )
