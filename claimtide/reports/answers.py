"""Reports on payer answers: approval rates, denial reasons, turnaround times and revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.domain.dimensions import lookup_by_code
from claimtide.domain.facts import (
    ANSWER_JOIN_KEYS,
    join_decisions_to_answers,
    with_payment_total,
)
from claimtide.functions.aggregates import AMOUNT_TYPE, coalesce_zero, total
from claimtide.functions.columns import (
    all_not_null,
    first_matching_label,
    alias_columns,
)
from claimtide.functions.decisions import is_approved, is_fully_approved
from claimtide.functions.times import month_label, seconds_between
from claimtide.operators.as_of import Timeline, as_of_join
from claimtide.operators.joins import skew_join
from claimtide.operators.quantiles import exact_percentiles
from claimtide.operators.ranking import top_per_key
from claimtide.sources.tables import Source, open_tables


def payer_approval_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute line approval and full-approval rates per answering payer, channel and month."""
    decision_count = F.count("*")
    approved = F.count_if(is_approved())
    fully_approved = F.count_if(is_fully_approved())
    return (
        join_decisions_to_answers(open_tables(spark, source))
        .groupBy(
            "auth_sender", "channel", month_label("answered_on").alias("answer_month")
        )
        .agg(
            *alias_columns(
                decision_count=decision_count,
                approved_count=approved,
                fully_approved_count=fully_approved,
                approval_rate=approved / decision_count,
                full_approval_rate=fully_approved / decision_count,
                net_total=total("net_amt"),
                payment_total=total("payment_amt"),
            )
        )
    )


def denial_reason_ranking(
    spark: SparkSession, source: Source, places: int = 3
) -> DataFrame:
    """Return each provider's top denial reasons by denied net amount.

    An unpaid line uses its own denial code, falling back to the answer-level code.
    """
    tables = open_tables(spark, source)
    denied = (
        join_decisions_to_answers(tables)
        .withColumn("reason_code", F.coalesce("line_denial_code", "denial_code"))
        .where(~is_approved() & all_not_null("auth_receiver", "reason_code"))
        .groupBy("auth_receiver", "reason_code")
        .agg(
            F.count("*").alias("denied_lines"), total("net_amt").alias("denied_amount")
        )
    )
    top = top_per_key(
        denied, ["auth_receiver"], [F.desc("denied_amount"), "reason_code"], places
    )
    reason_names = lookup_by_code(tables, "denial_reason").select(
        *alias_columns(reason_code="code", reason_name="lookup_name")
    )
    return skew_join(top, reason_names, "reason_code").select(
        "auth_receiver",
        "place",
        "reason_code",
        "reason_name",
        "denied_lines",
        "denied_amount",
    )


def answer_turnaround(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the exact median, p90 and p99 turnaround in seconds per payer and channel.

    Turnaround runs from the request's ``created_on`` to the first answer at or after that time.
    """
    tables = open_tables(spark, source)
    requests = tables.requests.where(all_not_null("created_on")).select(
        "request_id", *ANSWER_JOIN_KEYS, "payer_licence", "created_on"
    )
    answers = tables.authorizations.where(all_not_null("answered_on")).select(
        "auth_key", *ANSWER_JOIN_KEYS, "answered_on"
    )
    turnaround_times = as_of_join(
        Timeline(requests, "created_on", "request_id"),
        Timeline(answers, "answered_on", "auth_key"),
        ANSWER_JOIN_KEYS,
        "answer",
        forward=True,
    ).withColumn(
        "wait", seconds_between(F.col("created_on"), F.col("answer.answered_on"))
    )
    percentiles = {"median_seconds": 50, "p90_seconds": 90, "p99_seconds": 99}
    summary = exact_percentiles(
        turnaround_times, ["payer_licence", "channel"], "wait", percentiles
    )
    return summary.withColumnsRenamed(
        {"row_count": "request_count", "value_count": "answered_count"}
    )


def revised_answer_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the first and last payment of each authorization with multiple answers."""
    tables = open_tables(spark, source)
    dated_answers = tables.authorizations.where(all_not_null("auth_ref", "answered_on"))
    answer = F.struct(
        "answered_on",
        "auth_key",
        coalesce_zero("payment_total", AMOUNT_TYPE).alias("payment"),
    )
    revised = (
        with_payment_total(dated_answers, tables)
        .groupBy(*ANSWER_JOIN_KEYS)
        .agg(
            F.count("*").alias("answer_count"),
            F.min(answer)["payment"].alias("first_payment"),
            F.max(answer)["payment"].alias("last_payment"),
        )
        .where(F.col("answer_count") > 1)
    )
    first_payment = F.col("first_payment")
    last_payment = F.col("last_payment")
    outcomes = {
        "overturned": (first_payment <= 0) & (last_payment > 0),
        "revoked": (first_payment > 0) & (last_payment <= 0),
        "raised": last_payment > first_payment,
        "lowered": last_payment < first_payment,
    }
    return revised.join(
        tables.requests.groupBy(*ANSWER_JOIN_KEYS).count(), ANSWER_JOIN_KEYS, "left"
    ).select(
        *ANSWER_JOIN_KEYS,
        "answer_count",
        coalesce_zero("count").alias("request_count"),
        first_payment,
        last_payment,
        first_matching_label(outcomes, "unchanged").alias("outcome"),
    )
