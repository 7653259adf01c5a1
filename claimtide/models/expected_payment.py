"""Predict the amount a payer will approve for a request.

The model is the median ratio of paid to requested amount, grouped by request size band, payer
and channel. The median minimizes absolute error and is robust to tenfold data entry errors.
Each group's estimate is shrunk towards its parent rollup level, more strongly for small groups.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.domain.facts import (
    ANSWER_JOIN_KEYS,
    with_payment_total,
    with_requested_total,
)
from claimtide.functions.aggregates import AMOUNT_TYPE, coalesce_zero
from claimtide.models.examples import CUTOFF, get_first_answers, is_new, is_settled
from claimtide.operators.joins import skew_join
from claimtide.runtime import materialize, new_scratch_folder
from claimtide.sources.tables import Source, open_tables
from claimtide.stores.parquet import StoredTable

_GROUP_COLUMNS = ("size_band", "payer_licence", "channel")


def expected_payment_model(
    spark: SparkSession,
    source: Source,
    model_path: str | None = None,
    cutoff: date = CUTOFF,
    prior_examples: float = 25.0,
) -> DataFrame:
    """Predict payments for requests since ``cutoff``, training on those settled before it.

    The model overwrites the table at ``model_path`` (a scratch folder if None) and is reloaded
    for prediction. ``actual_payment`` is the first answer's payment, or null if unanswered.
    ``prior_examples`` is the pseudo-count given to the parent group's estimate during shrinkage.
    """
    tables = open_tables(spark, source)
    model = StoredTable(
        spark, model_path or new_scratch_folder(spark, "expected-payment-model")
    )
    payments = with_payment_total(get_first_answers(tables), tables).select(
        *ANSWER_JOIN_KEYS,
        "answered_on",
        coalesce_zero("payment_total", AMOUNT_TYPE).alias("actual_payment"),
    )
    requests = tables.requests.select(
        "request_id", *ANSWER_JOIN_KEYS, "payer_licence", "created_on"
    )
    examples = skew_join(
        with_requested_total(requests, tables), payments, ANSWER_JOIN_KEYS
    )
    examples = materialize(examples, "examples")
    model.replace(train(examples.where(is_settled(cutoff))))
    return predict(examples.where(is_new(cutoff)), model.read(), prior_examples).select(
        "request_id", "actual_payment", "expected_payment"
    )


def train(examples: DataFrame) -> DataFrame:
    """Compute the median ``paid_share`` per rollup group; ``depth`` counts its grouping columns."""
    paid_share = F.col("actual_payment").cast("double") / F.col("requested")
    depth = sum(1 - F.grouping(column) for column in _GROUP_COLUMNS)
    return (
        _with_size_band(examples)
        .where(F.col("requested") > 0)
        .rollup(*_GROUP_COLUMNS)
        .agg(
            depth.alias("depth"),
            F.count("*").alias("examples"),
            F.percentile_approx(paid_share, 0.5, 500).alias("paid_share"),
        )
    )


def predict(requests: DataFrame, model: DataFrame, prior_examples: float) -> DataFrame:
    """Add ``expected_payment``, defaulting to the full requested amount if the model is empty."""
    global_share = model.where(F.col("depth") == 0).select("paid_share").scalar()
    estimates = _with_size_band(requests).withColumn(
        "share", F.coalesce(global_share, F.lit(1.0))
    )
    group_weight = F.col("examples") / (F.col("examples") + prior_examples)
    smoothed_share = F.coalesce(
        group_weight * F.col("paid_share") + (1 - group_weight) * F.col("share"),
        "share",
    )
    for depth in range(1, len(_GROUP_COLUMNS) + 1):
        join_keys = list(_GROUP_COLUMNS[:depth])
        stat_columns = ["examples", "paid_share"]
        level_stats = model.where(F.col("depth") == depth).select(
            *join_keys, *stat_columns
        )
        estimates = (
            estimates.join(level_stats, join_keys, "left")
            .withColumn("share", smoothed_share)
            .drop(*stat_columns)
        )
    paid_share = F.greatest("share", F.lit(0.0))
    return estimates.select(
        *requests.columns, (F.col("requested") * paid_share).alias("expected_payment")
    )


def _with_size_band(requests: DataFrame) -> DataFrame:
    requested_amount = F.greatest(F.col("requested_total").cast("double"), F.lit(0.0))
    return requests.withColumns(
        {"requested": requested_amount, "size_band": F.floor(F.log1p(requested_amount))}
    )
