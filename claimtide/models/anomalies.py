"""Detect providers whose pricing, prescribing or denials are outliers within their peer group.

Four measures are computed for each licence:

``price``
    per activity, the log amount minus the mean log amount for its activity code;
``quantity``
    per activity, the log quantity minus the mean log quantity for its activity code;
``basket``
    per request, the log of the activity count;
``denial``
    per decision, the denial indicator minus the responding payer's denial rate.

Peer groups are defined by licensing authority, which determines the unit of quantities, and
facility category. Each licence's mean is compared with the peer mean as in a funnel plot adjusted
for over-dispersion (Spiegelhalter, "Handling over-dispersion of performance indicators", 2005).
This avoids flagging small providers for sampling noise or large ones for trivial differences. The
baseline excludes the provider itself and the most extreme 10%, so outliers cannot mask themselves
by inflating it.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.domain.dimensions import provider_by_licence
from claimtide.domain.facts import join_decisions_to_answers
from claimtide.functions.aggregates import coalesce_zero
from claimtide.functions.columns import all_not_null, alias_columns
from claimtide.functions.decisions import is_approved
from claimtide.operators.joins import skew_join, null_safe_join
from claimtide.runtime import materialize
from claimtide.sources.tables import Source, Tables, open_tables

MEASURES = ("price", "quantity", "basket", "denial")

_PEER_GROUP_KEY = ("authority_key", "facility_category")
_PROVIDER_COLUMNS = ("provider_key", "provider_licence", *_PEER_GROUP_KEY)
_MIN_VARIANCE = 1e-12
# The fraction of providers assumed to be inliers, and the corresponding squared z-score bound.
_INLIER_FRACTION = 0.9
_MAX_INLIER_Z_SQUARED = NormalDist().inv_cdf((1 + _INLIER_FRACTION) / 2) ** 2


def provider_anomaly_scores(
    spark: SparkSession, source: Source, threshold: float = 3.0
) -> DataFrame:
    """Return a z-score per measure, and their maximum, for each provider with activity.

    Only positive deviations count, so ``anomaly_score`` is at least 0. ``top_signal`` is the
    highest-scoring measure, and ``is_flagged`` marks scores at or above ``threshold`` for review.
    A licence shared by several providers is attributed to the one with the lowest key.
    """
    tables = open_tables(spark, source)
    provider_stats = (
        _build_observations(tables)
        .where(all_not_null("value"))
        .groupBy("provider_licence", "measure")
        .agg(
            *alias_columns(
                n=F.count("*"), mean=F.avg("value"), variance=F.var_pop("value")
            )
        )
    )
    provider_stats = provider_stats.join(
        provider_by_licence(tables).select(*_PROVIDER_COLUMNS), "provider_licence"
    )

    def get_measure_value(measure: str, column: str) -> Column:
        return F.max(F.when(F.col("measure") == measure, F.col(column)))

    score = F.greatest(F.max("z"), F.lit(0.0))
    return (
        _with_z_scores(materialize(provider_stats, "provider-means"))
        .groupBy(*_PROVIDER_COLUMNS)
        .agg(
            coalesce_zero(get_measure_value("basket", "n")).alias("request_count"),
            *[
                get_measure_value(measure, "z").alias(f"{measure}_z")
                for measure in MEASURES
            ],
            score.alias("anomaly_score"),
            F.when(score > 0, F.max_by("measure", F.struct("z", "measure"))).alias(
                "top_signal"
            ),
            (score >= threshold).alias("is_flagged"),
        )
    )


def _build_observations(tables: Tables) -> DataFrame:
    """Return all observations in long format: ``provider_licence``, ``measure``, ``value``."""
    request_providers = tables.requests.select("request_id", "provider_licence")
    lines = tables.request_activities.withColumns(
        {"price": F.log("requested_amt"), "quantity": F.log("requested_qty")}
    )
    lines = _subtract_group_mean(lines, "activity_code", "price", "quantity").join(
        request_providers, "request_id"
    )
    basket_sizes = (
        tables.request_activities.groupBy("request_id")
        .count()
        .join(request_providers, "request_id")
    )
    decisions = join_decisions_to_answers(tables).withColumn(
        "denial", (~is_approved()).cast("double")
    )
    decisions = _subtract_group_mean(decisions, "auth_sender", "denial")
    return (
        lines.unpivot("provider_licence", ["price", "quantity"], "measure", "value")
        .union(basket_sizes.select("provider_licence", F.lit("basket"), F.log("count")))
        .union(decisions.select("auth_receiver", F.lit("denial"), "denial"))
    )


def _subtract_group_mean(df: DataFrame, key: str, *columns: str) -> DataFrame:
    group_means = df.groupBy(key).agg(
        *[F.avg(column).alias(f"usual_{column}") for column in columns]
    )
    residuals = {column: F.col(column) - F.col(f"usual_{column}") for column in columns}
    return skew_join(df, group_means, key, "inner").withColumns(residuals)


def _with_z_scores(provider_stats: DataFrame) -> DataFrame:
    """Add the z-score column ``z``, null if the provider has no peers or the variance is zero."""
    n = F.col("n")
    mean = F.col("mean")
    group_keys = [*_PEER_GROUP_KEY, "measure"]
    group_stats = provider_stats.groupBy(*group_keys).agg(
        *alias_columns(
            group_n=F.sum(n),
            group_sum=F.sum(n * mean),
            within=F.try_divide(F.sum(n * F.col("variance")), F.sum(n - 1)),
        )
    )
    peer_n = F.nullif(F.col("group_n") - n, F.lit(0))
    deviation = mean - (F.col("group_sum") - n * mean) / peer_n
    sampling_variance = F.col("within") * (1 / n + 1 / peer_n)
    joined = null_safe_join(provider_stats, group_stats, group_keys)

    # Estimate between-provider variance as the amount needed to keep inlier z-scores in bounds.
    between_variance = F.percentile_approx(
        deviation**2 / _MAX_INLIER_Z_SQUARED - sampling_variance, _INLIER_FRACTION
    )
    overdispersion = joined.groupBy("measure").agg(
        F.greatest(between_variance, F.lit(0.0)).alias("between")
    )
    variance = sampling_variance + F.col("between")
    z = F.when(variance > _MIN_VARIANCE, deviation / F.sqrt(variance))
    return skew_join(joined, overdispersion, "measure").withColumn("z", z)
