"""Predict the probability that a request's first answer is a denial."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.domain.facts import ANSWER_JOIN_KEYS, get_principal_diagnoses
from claimtide.functions.columns import all_not_null, alias_columns
from claimtide.models.examples import CUTOFF, get_first_answers, is_new, is_settled
from claimtide.operators.joins import skew_join
from claimtide.runtime import materialize, new_scratch_folder, small_frame
from claimtide.sources.tables import Source, Tables, open_tables

_CATEGORICAL_FEATURES = (
    "channel",
    "payer_licence",
    "provider_licence",
    "request_type",
    "chapter",
)
_NUMERIC_FEATURES = ("log_amount", "log_lines", "service_share")

# Feature hashing keeps the model size fixed regardless of payer and provider cardinality, and
# handles unseen and missing codes without special cases.
_HASH_BUCKETS = 2**14
# L2 penalty, divided by the example count so that regularization weakens as the data grows.
_PRIOR_STRENGTH = 8.0


def denial_risk_model(
    spark: SparkSession,
    source: Source,
    model_path: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Predict denial risk for requests since ``cutoff``, training on those settled before it.

    The model is saved to the new folder ``model_path`` (a scratch folder if None) and reloaded
    for scoring. ``denied`` is the actual outcome, or null for unanswered requests.
    """
    tables = open_tables(spark, source)
    model_path = model_path or new_scratch_folder(spark, "denial-risk-model")
    outcomes = get_first_answers(tables).select(
        *ANSWER_JOIN_KEYS, "answered_on", all_not_null("denial_code").alias("denied")
    )
    examples = materialize(
        skew_join(build_request_features(tables), outcomes, ANSWER_JOIN_KEYS),
        "examples",
    )
    train(examples.where(is_settled(cutoff)), model_path)
    return score(examples.where(is_new(cutoff)), model_path).select(
        "request_id", "denied", "denial_risk"
    )


def build_request_features(tables: Tables) -> DataFrame:
    """Build per-request features from the data available at submission time."""
    amount = F.greatest(F.sum("requested_amt").cast("double"), F.lit(0.0))
    activity_features = tables.request_activities.groupBy("request_id").agg(
        *alias_columns(
            log_amount=F.log1p(amount),
            log_lines=F.log(F.count("*")),
            service_share=F.count_if(F.col("activity_type") != "Drug") / F.count("*"),
        )
    )
    diagnosis_features = (
        get_principal_diagnoses(tables)
        .groupBy("request_id")
        .agg(F.min(F.ascii("diagnosis_code")).alias("chapter"))
    )
    return (
        tables.requests.join(activity_features, "request_id", "left")
        .join(diagnosis_features, "request_id", "left")
        .select(
            "request_id",
            "auth_ref",
            "created_on",
            *_CATEGORICAL_FEATURES,
            *_NUMERIC_FEATURES,
        )
    )


def train(examples: DataFrame, model_path: str) -> None:
    """Fit and save a logistic regression of ``denied`` on ``build_request_features`` output."""
    # Add one featureless example per class so the fit is defined even if a class is missing.
    pseudo_examples = small_frame(
        examples.sparkSession, [(True,), (False,)], "denied boolean"
    )
    smoothed = examples.unionByName(
        pseudo_examples.coalesce(1), allowMissingColumns=True
    )
    regression = LogisticRegression(
        regParam=_PRIOR_STRENGTH / smoothed.count(),
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    labelled = _hash_features(smoothed).withColumn(
        "label", F.col("denied").cast("double")
    )
    regression.fit(labelled).save(model_path)


def score(requests: DataFrame, model_path: str) -> DataFrame:
    """Add ``denial_risk`` to ``build_request_features`` output using the saved model."""
    scored = LogisticRegressionModel.load(model_path).transform(
        _hash_features(requests)
    )
    return scored.select(
        *requests.columns, vector_to_array("probability")[1].alias("denial_risk")
    )


def _hash_features(requests: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=[*_CATEGORICAL_FEATURES, *_NUMERIC_FEATURES],
        categoricalCols=list(_CATEGORICAL_FEATURES),
        numFeatures=_HASH_BUCKETS,
        outputCol="features",
    )
    return hasher.transform(requests)
