"""Checks for late-arriving requests, duplicate submissions and unlicensed clinicians."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.domain.dimensions import VERSION_ORDER
from claimtide.functions.aggregates import sorted_set
from claimtide.functions.columns import all_not_null, first_matching_label, is_true
from claimtide.functions.text import ascii_upper
from claimtide.functions.times import interval, micros_between, seconds_between
from claimtide.operators.as_of import Timeline, as_of_join
from claimtide.operators.ordered import OrderedGroups, preceding_max, previous_row
from claimtide.runtime import materialize
from claimtide.sources.tables import Source, open_tables


def late_request_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find requests that arrived with a ``created_on`` at or before their channel's watermark.

    An incremental load that had already reached that watermark would miss them.
    ``behind_micros`` shows the lookback needed to pick them up.
    """
    return find_late_requests(open_tables(spark, source).requests, F.col("channel"))


def find_late_requests(requests: DataFrame, watermark_key: Column) -> DataFrame:
    """Return requests at or before the watermark, which is tracked per ``watermark_key``."""
    columns = "request_id", "channel", "created_on", watermark_key.alias("load")
    dated_requests = requests.where(all_not_null("created_on")).select(*columns)
    created_on = F.col("created_on")
    watermark = F.col("mark_at_arrival")
    return (
        OrderedGroups.of(dated_requests, ["load"], ["request_id"])
        .add(mark_at_arrival=preceding_max(created_on))
        .where(created_on <= watermark)
        .rows.withColumn("behind_micros", micros_between(created_on, watermark))
        .drop("load")
    )


def duplicate_submissions(
    spark: SparkSession, source: Source, within: timedelta = timedelta(days=7)
) -> DataFrame:
    """Find requests that duplicate a recent request for the same patient and provider.

    Duplicates have the same channel and set of activity codes and are at most ``within`` apart.
    ``same_ref`` flags explicit resubmissions, which reuse the ``auth_ref``.
    """
    tables = open_tables(spark, source)
    activity_codes = (
        tables.request_activities.where(all_not_null("activity_code"))
        .groupBy("request_id")
        .agg(sorted_set("activity_code").alias("codes"))
    )
    match_keys = ["channel", "member_id", "provider_licence", "codes"]
    order_by = ["created_on", "request_id"]
    submissions = (
        tables.requests.where(
            all_not_null("member_id", "provider_licence", "created_on")
        )
        .join(activity_codes, "request_id")
        .select(*match_keys, *order_by, "auth_ref")
    )
    previous_created_on = F.col("before.created_on")
    created_on = F.col("created_on")
    return (
        OrderedGroups.of(materialize(submissions, "submissions"), match_keys, order_by)
        .add(before=previous_row(*order_by, "auth_ref"))
        .where(created_on - previous_created_on <= interval(within))
        .rows.select(
            "request_id",
            F.col("before.request_id").alias("previous_request_id"),
            seconds_between(previous_created_on, created_on).alias("gap_seconds"),
            is_true(F.col("auth_ref") == F.col("before.auth_ref")).alias("same_ref"),
        )
    )


def inactive_clinician_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Find requests whose clinician was unlicensed according to the master data at request time.

    Each request is joined to the latest clinician version with the same licence whose
    ``updated_at`` is null or no later than the request's ``created_on``.
    """
    tables = open_tables(spark, source)
    requests = tables.requests.where(
        all_not_null("created_on", "clinician_licence")
    ).select("request_id", "clinician_licence", "created_on")
    versions = tables.clinicians.select(
        "clinician_licence",
        *VERSION_ORDER,
        "licence_status",
        "active_from",
        "active_to",
    )
    joined = as_of_join(
        Timeline(requests, "created_on", "request_id"),
        Timeline(versions, "updated_at", "version_id"),
        ["clinician_licence"],
        "version",
    )
    version = F.col("version")
    request_date = F.to_date("created_on")
    findings = {
        "not_on_file": version.isNull(),
        "not_active": ~is_true(ascii_upper(version["licence_status"]) == "ACTIVE"),
        "not_yet_active": request_date < version["active_from"],
        "expired": request_date > version["active_to"],
    }
    flagged = joined.withColumn("finding", first_matching_label(findings)).where(
        all_not_null("finding")
    )
    return flagged.select(
        "request_id", "clinician_licence", "version.version_id", "finding"
    )
