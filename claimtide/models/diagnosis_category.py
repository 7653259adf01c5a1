"""Predict a diagnosis category for requests with a missing or invalid diagnosis.

The features are activity codes and clinicians. The model has one rule per feature value: its most
frequent category and a reliability score. Predictions are a reliability-weighted vote over a
request's features. The rules are kept in a DataFrame so the model scales with the clinician count.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.domain.facts import get_principal_diagnosis_ranges
from claimtide.functions.columns import all_not_null
from claimtide.models.examples import CUTOFF, is_new
from claimtide.operators.joins import skew_join
from claimtide.runtime import materialize
from claimtide.sources.tables import Source, open_tables

_FEATURE_KEYS = ["clue_kind", "clue"]


def diagnosis_category_model(
    spark: SparkSession, source: Source, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict a diagnosis category for requests since ``cutoff``, training on earlier ones.

    ``actual_range_key`` is the minimum category key of a request's principal diagnoses. Requests
    with no known feature fall back to the most common category, or null without training data.
    """
    tables = open_tables(spark, source)
    labels = (
        get_principal_diagnosis_ranges(tables)
        .groupBy("request_id")
        .agg(F.min("range_key").alias("actual_range_key"))
    )
    requests = tables.requests.select("request_id", "clinician_licence", "created_on")
    labelled = materialize(requests.join(labels, "request_id", "left"), "labelled")
    examples = labelled.where(~is_new(cutoff) & all_not_null("actual_range_key"))
    new_requests = labelled.where(is_new(cutoff))

    rules = _rules(_extract_features(examples, tables.request_activities))
    predictions = _predict_by_weighted_vote(
        _extract_features(
            new_requests.drop("actual_range_key"), tables.request_activities
        ),
        rules,
    )
    most_common_category = examples.agg(
        F.mode("actual_range_key", deterministic=True)
    ).scalar()
    return new_requests.join(predictions, "request_id", "left").select(
        "request_id",
        "actual_range_key",
        F.coalesce("range_key", most_common_category).alias("suggested_range_key"),
    )


def _extract_features(requests: DataFrame, activities: DataFrame) -> DataFrame:
    codes = activities.select(
        "request_id", F.col("activity_code").alias("clue")
    ).distinct()
    code_features = requests.join(codes, "request_id").withColumn(
        "clue_kind", F.lit("code")
    )
    clinician_features = requests.withColumns(
        {"clue": F.col("clinician_licence"), "clue_kind": F.lit("clinician")}
    )
    return code_features.unionByName(clinician_features).where(all_not_null("clue"))


def _rules(features: DataFrame) -> DataFrame:
    # Adding 1 to the denominator down-weights rare features. Decimal arithmetic makes vote totals
    # independent of summation order, so near-ties resolve deterministically.
    reliability = (F.max("count") / (F.sum("count") + 1)).cast("decimal(8,7)")
    return (
        features.groupBy(*_FEATURE_KEYS, F.col("actual_range_key").alias("range_key"))
        .count()
        .groupBy(*_FEATURE_KEYS)
        .agg(
            F.max_by("range_key", F.struct("count", "range_key")).alias("range_key"),
            reliability.alias("reliability"),
        )
    )


def _predict_by_weighted_vote(features: DataFrame, rules: DataFrame) -> DataFrame:
    return (
        skew_join(features, rules, _FEATURE_KEYS, "inner")
        .groupBy("request_id", "range_key")
        .agg(F.sum("reliability").alias("votes"))
        .groupBy("request_id")
        .agg(F.max_by("range_key", F.struct("votes", "range_key")).alias("range_key"))
    )
