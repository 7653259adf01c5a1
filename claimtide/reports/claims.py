"""Reconcile claims against their prescriptions and prior requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimtide.domain.facts import CLAIM, ERX, PRIOR
from claimtide.functions.aggregates import AMOUNT_TYPE
from claimtide.functions.columns import all_not_null, first_matching_label
from claimtide.functions.times import month_label
from claimtide.operators.joins import flag_matches
from claimtide.sources.tables import Source, open_tables

_QUANTITY_COLUMNS = {ERX: "erx_qty", PRIOR: "prior_qty", CLAIM: "claim_qty"}


def unauthorized_claims(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct claim lines and unauthorized lines per provider and month.

    A line is unauthorized if its ``auth_ref`` matches no prescription or prior request,
    regardless of provider or date. Lines with a null ``auth_ref`` are counted separately.
    """
    lines = open_tables(spark, source).report_lines
    authorized_refs = lines.where(F.col("line_source").isin(ERX, PRIOR)).select(
        "auth_ref"
    )
    # Pre-aggregate by reference so that a hot key contributes only a few rows to the join.
    claims = (
        lines.where(F.col("line_source") == CLAIM)
        .distinct()
        .groupBy(
            "provider_licence", month_label("line_date").alias("line_month"), "auth_ref"
        )
        .count()
    )
    is_unauthorized = all_not_null("auth_ref") & ~F.col("is_backed")

    def count_lines_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        flag_matches(claims, authorized_refs, "is_backed")
        .groupBy("provider_licence", "line_month")
        .agg(
            F.sum("count").alias("claim_lines"),
            count_lines_if(~all_not_null("auth_ref")).alias("lines_without_ref"),
            count_lines_if(is_unauthorized).alias("unbacked_lines"),
            F.count_if(is_unauthorized).alias("unbacked_refs"),
        )
    )


def source_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Compare claimed and allowed quantities per authorization and drug.

    The allowed quantity comes from the prescription, falling back to the prior request. Only
    authorizations with a claim and at least one of those are compared. A null quantity counts as 1.
    """
    line_source = F.col("line_source")
    quantity = F.coalesce("quantity", F.lit(1))
    quantities = (
        open_tables(spark, source)
        .report_lines.where(
            line_source.isin(*_QUANTITY_COLUMNS) & all_not_null("auth_ref", "drug_code")
        )
        .distinct()
        .groupBy("auth_ref", "drug_code")
        .agg(
            *[
                F.sum(F.when(line_source == name, quantity))
                .cast(AMOUNT_TYPE)
                .alias(column)
                for name, column in _QUANTITY_COLUMNS.items()
            ]
        )
    )
    claimed = F.col("claim_qty")
    allowed = F.coalesce("erx_qty", "prior_qty")
    findings = {
        "not_requested": allowed.isNull(),
        "not_claimed": claimed.isNull(),
        "over": claimed > allowed,
        "under": claimed < allowed,
    }
    # Each window partition has one row per drug code, regardless of the authorization's line count.
    auth_window = Window.partitionBy("auth_ref")
    min_count = F.least(
        F.count(claimed).over(auth_window), F.count(allowed).over(auth_window)
    )
    return (
        quantities.withColumn("is_comparable", min_count > 0)
        .where("is_comparable")
        .select(
            *quantities.columns,
            first_matching_label(findings, "equal").alias("finding"),
        )
    )
