"""Payer exposure reports: pending requests, open authorizations and policy limit usage."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimtide.domain.facts import (
    ANSWER_JOIN_KEYS,
    with_payment_total,
    with_requested_total,
)
from claimtide.functions.aggregates import AMOUNT_TYPE, coalesce_zero, total
from claimtide.functions.columns import (
    all_not_null,
    first_matching_label,
    alias_columns,
)
from claimtide.functions.times import interval, time_literal
from claimtide.operators.joins import skew_join
from claimtide.operators.ordered import OrderedGroups, running_sum
from claimtide.operators.ranking import last_per_key
from claimtide.reports.consumption import PERIOD_END, PERIOD_START
from claimtide.runtime import materialize
from claimtide.sources.tables import Source, open_tables

# Maps each age band to its exclusive upper bound in days.
_AGE_BANDS = {"0-6": 7, "7-29": 30, "30-89": 90}
_OLDEST_BAND = "90+"


def pending_request_aging(
    spark: SparkSession, source: Source, as_of: date | datetime = date(2021, 7, 1)
) -> DataFrame:
    """Aggregate the requests still unanswered at ``as_of`` by payer, channel and age band.

    An answer with a null ``answered_on`` is treated as received before ``as_of``.
    """
    tables = open_tables(spark, source)
    cutoff = time_literal(as_of)
    is_answered = F.col("answered_on").isNull() | (F.col("answered_on") < cutoff)
    answered_keys = (
        tables.authorizations.where(is_answered).select(*ANSWER_JOIN_KEYS).distinct()
    )
    requests = tables.requests.where(F.col("created_on") < cutoff)
    age = cutoff - F.col("created_on")
    bands = {band: age < interval(timedelta(days)) for band, days in _AGE_BANDS.items()}
    return (
        with_requested_total(
            skew_join(requests, answered_keys, ANSWER_JOIN_KEYS, "anti"), tables
        )
        .groupBy(
            "payer_licence",
            "channel",
            first_matching_label(bands, _OLDEST_BAND).alias("age_band"),
        )
        .agg(
            F.count("*").alias("pending_requests"),
            total("requested_total").alias("pending_amount"),
            F.min("created_on").alias("oldest_created_on"),
        )
    )


def open_authorizations_daily(
    spark: SparkSession,
    source: Source,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Count and sum open authorizations with a positive payment per payer and day in the period.

    To avoid exploding authorizations by day, each emits a positive delta on its first day and a
    negative delta on the day after its last. Running sums of the deltas give the daily balances.
    """
    tables = open_tables(spark, source)
    valid_auths = tables.authorizations.where(F.col("valid_from") <= F.col("valid_to"))
    open_date = F.greatest(F.to_date("valid_from"), F.lit(start))
    close_date = F.date_add(F.least(F.to_date("valid_to"), F.lit(end)), 1)
    amount = F.col("payment_total")
    deltas = F.array(
        F.struct(*alias_columns(day=open_date, opened=F.lit(1), amount=amount)),
        F.struct(*alias_columns(day=close_date, opened=F.lit(-1), amount=-amount)),
    )
    payer_window = Window.partitionBy("auth_sender").orderBy("day")
    balances = (
        with_payment_total(valid_auths.where(open_date < close_date), tables)
        .where(amount > 0)
        .select("auth_sender", F.inline(deltas))
        .groupBy("auth_sender", "day")
        .agg(F.sum("opened").alias("opened"), F.sum("amount").alias("amount"))
        .withColumns(
            {
                "open_count": F.sum("opened").over(payer_window),
                "open_amount": F.sum("amount").over(payer_window),
                "last_day": F.date_sub(F.lead("day").over(payer_window), 1),
            }
        )
    )
    open_day = F.explode(F.sequence("day", "last_day")).alias("open_day")
    return balances.where(F.col("open_count") > 0).select(
        "auth_sender", open_day, "open_count", "open_amount"
    )


def policy_limit_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Return the total paid and first request to exceed the limit per policy, member and year.

    Resubmissions and revisions are deduplicated to each authorization's latest request and answer.
    """
    tables = open_tables(spark, source)
    latest_answers = (
        tables.authorizations.where(all_not_null("auth_ref"))
        .groupBy(*ANSWER_JOIN_KEYS)
        .agg(F.max("auth_key").alias("auth_key"))
    )
    group_keys = ["policy_key", "member_id", "usage_year"]
    order_by = ["created_on", "request_id"]
    payments = (
        last_per_key(
            tables.requests.where(all_not_null("auth_ref")),
            ANSWER_JOIN_KEYS,
            ["request_id"],
        )
        .where(all_not_null("member_id", "created_on"))
        .join(with_payment_total(latest_answers, tables), ANSWER_JOIN_KEYS)
        .join(tables.policies, "policy_key")
        .withColumn("usage_year", F.year("created_on"))
        .select(
            *group_keys,
            *order_by,
            "annual_limit",
            coalesce_zero("payment_total", AMOUNT_TYPE).alias("paid"),
        )
    )
    over_limit = F.when(
        F.col("paid_so_far") > F.col("annual_limit"), F.struct(*order_by)
    )
    return (
        OrderedGroups.of(materialize(payments, "payments"), group_keys, order_by)
        .add(paid_so_far=running_sum(F.col("paid")))
        .rows.groupBy(*group_keys)
        .agg(
            total("paid").alias("paid_total"),
            F.max("annual_limit").alias("annual_limit"),
            F.min(over_limit)["request_id"].alias("exceeded_by_request"),
        )
    )
