"""Payment quantiles, frequent drug-diagnosis pairs, and audit sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.domain.facts import join_decisions_to_answers
from claimtide.functions.columns import all_not_null
from claimtide.operators.heavy_hitters import heavy_hitters
from claimtide.operators.sampling import stratified_sample
from claimtide.sources.tables import Source, open_tables

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_payment_quantiles(
    spark: SparkSession, source: Source, accuracy: int = 2_000
) -> DataFrame:
    """Estimate the p50, p90 and p99 of positive payments for each responding payer.

    Each task keeps a bounded-size summary with a relative rank error of at most ``1 / accuracy``.
    """
    payments = join_decisions_to_answers(open_tables(spark, source)).where(
        F.col("payment_amt") > 0
    )
    amount = F.col("payment_amt").cast("double")
    quantiles = F.percentile_approx(amount, list(_QUANTILES.values()), accuracy)
    return payments.groupBy("auth_sender").agg(
        F.count("*").alias("payment_count"),
        *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
    )


def approx_heavy_drug_diagnoses(
    spark: SparkSession, source: Source, one_in: int = 2_000
) -> DataFrame:
    """Find drug-diagnosis pairs that appear in at least ``1 / one_in`` of the report lines."""
    pair_cols = ["drug_code", "diagnosis_code"]
    lines = open_tables(spark, source).report_lines.where(all_not_null(*pair_cols))
    return heavy_hitters(lines.select(*pair_cols), one_in).toDF(
        *pair_cols, "approx_count", "total_lines"
    )


def payer_audit_sample(
    spark: SparkSession, source: Source, one_in: int = 50, seed: int = 0
) -> DataFrame:
    """Sample ``1 / one_in`` of the requests per payer and channel, with at least one per stratum.

    The sample is deterministic for the same requests and ``seed``.
    """
    strata = ["payer_licence", "channel"]
    requests = open_tables(spark, source).requests.select("request_id", *strata)
    return stratified_sample(requests, strata, "request_id", one_in, seed)
