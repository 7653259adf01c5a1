"""Tests for the models: holdout accuracy, data leakage and edge-case inputs."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from claimtide.functions.times import time_literal
from claimtide.models.anomalies import provider_anomaly_scores
from claimtide.models.demand import drug_demand_forecast
from claimtide.models.denial_risk import denial_risk_model
from claimtide.models.diagnosis_category import diagnosis_category_model
from claimtide.models.examples import CUTOFF, is_new
from claimtide.models.expected_payment import expected_payment_model, predict, train
from claimtide.models.segments import prescriber_segments
from claimtide.sources.tables import open_tables
from tests.comparison import assert_matches_sql, run_sql, collect_sorted_tuples
from tests.exchange import make_rows

OUTCOMES_SQL = """
    SELECT request_id, created_on, answered_on,
           if(auth_key IS NULL, NULL, denial_code IS NOT NULL) AS denied,
           if(auth_key IS NULL, NULL, coalesce(paid, 0)) AS actual_payment,
           (SELECT min(lookup_key) FROM request_diagnoses d, lookups
            WHERE d.request_id = r.request_id AND diagnosis_type = 'Principal'
              AND kind = 'diagnosis_range' AND diagnosis_code BETWEEN code AND code_end
           ) AS actual_range_key
    FROM requests r
    LEFT JOIN (FROM authorizations QUALIFY auth_key = min(auth_key) OVER (
        PARTITION BY channel, auth_ref)) USING (channel, auth_ref)
    LEFT JOIN (SELECT auth_key, sum(payment_amt) AS paid FROM authorization_activities GROUP BY 1)
        USING (auth_key)
"""
CHAPTER_LINES_SQL = """
    SELECT clinician_licence, diagnosis_code[1] AS chapter, count(*) AS lines
    FROM (SELECT DISTINCT * FROM report_lines)
    WHERE clinician_licence IS NOT NULL AND diagnosis_code[1] BETWEEN 'A' AND 'Z' GROUP BY ALL
"""
WEEKLY_LINES_SQL = """
    SELECT drug_code, date_trunc('week', line_date)::DATE AS week_start, count(*) AS lines
    FROM (SELECT DISTINCT * FROM report_lines) WHERE drug_code IS NOT NULL GROUP BY ALL
"""


@pytest.fixture(params=["awkward", "empty"])
def odd_tables(request):
    return request.getfixturevalue(request.param)


def new_requests_sql(label: str) -> str:
    return f"SELECT request_id, {label} FROM ({OUTCOMES_SQL}) WHERE created_on >= '{CUTOFF}'"


def test_denial_risk_meets_auc_threshold_and_is_calibrated(spark, large_sample):
    scored = denial_risk_model(spark, large_sample).dropna().toPandas()
    denied = scored.denied.astype(bool)
    u_stat = (
        scored.denial_risk.rank()[denied].sum() - denied.sum() * (denied.sum() + 1) / 2
    )
    assert u_stat / (denied.sum() * (~denied).sum()) >= 0.63
    assert scored.denial_risk.mean() == pytest.approx(denied.mean(), abs=0.08)


def test_expected_payment_beats_training_median_baseline(spark, large_sample):
    train_filter = f"created_on < '{CUTOFF}' AND answered_on < '{CUTOFF}'"
    median_sql = f"SELECT median(actual_payment)::DOUBLE AS m FROM ({OUTCOMES_SQL}) WHERE {train_filter}"
    predictions = expected_payment_model(spark, large_sample).dropna().toPandas()
    actual = predictions.actual_payment.astype(float)
    baseline_mae = (actual - run_sql(large_sample, median_sql)[0]["m"]).abs().mean()
    assert (actual - predictions.expected_payment).abs().mean() <= 0.9 * baseline_mae


def test_diagnosis_category_meets_accuracy_threshold(spark, large_sample):
    predictions = diagnosis_category_model(spark, large_sample).dropna().toPandas()
    assert (
        predictions.actual_range_key == predictions.suggested_range_key
    ).mean() >= 0.5


def test_demand_forecast_beats_naive_baseline(spark, large_sample):
    last_week = run_sql(
        large_sample, f"FROM ({WEEKLY_LINES_SQL}) WHERE week_start = '2021-05-24'"
    )
    forecast = drug_demand_forecast(spark, large_sample).toPandas()
    naive = forecast.drug_code.map(
        {row["drug_code"]: row["lines"] for row in last_week}
    ).fillna(0)
    error, baseline_error = (
        math.dist(forecast.actual_lines, x) for x in (forecast.forecast_lines, naive)
    )
    assert error <= 0.95 * baseline_error


def test_prescriber_segments_meet_explained_variance_threshold(spark, large_sample):
    lines = pd.DataFrame(run_sql(large_sample, CHAPTER_LINES_SQL))
    counts = lines.pivot(
        index="clinician_licence", columns="chapter", values="lines"
    ).fillna(0)
    segments = (
        prescriber_segments(spark, large_sample)
        .toPandas()
        .set_index("clinician_licence")
    )
    shares = counts.div(counts.sum(axis=1), axis=0).loc[segments.index]
    residuals = shares - shares.groupby(segments.segment).transform("mean")
    assert np.sum(residuals.values**2) <= 0.65 * np.sum(
        (shares - shares.mean()).values ** 2
    )


def test_overcharging_provider_gets_highest_price_score(spark, large_sample):
    tables = open_tables(spark, large_sample)
    scores = provider_anomaly_scores(spark, tables).toPandas()
    peer_counts = scores.groupby(
        ["authority_key", "facility_category"]
    ).provider_key.transform("size")
    candidates = scores[
        (peer_counts == peer_counts.max()) & ~scores.is_flagged
    ].nlargest(3, "request_count")
    licence = candidates.provider_licence.iloc[-1]

    provider_requests_df = tables.requests.where(F.col("provider_licence") == licence)
    factors_df = provider_requests_df.select("request_id", F.lit(5).alias("factor"))
    inflated_df = tables.request_activities.join(
        factors_df, "request_id", "left"
    ).withColumn(
        "requested_amt", F.col("requested_amt") * F.coalesce("factor", F.lit(1))
    )
    rescored_df = provider_anomaly_scores(
        spark, tables.replacing(request_activities=inflated_df)
    )
    top = rescored_df.orderBy(F.desc("price_z")).first()
    assert (top.provider_licence, top.top_signal, top.is_flagged) == (
        licence,
        "price",
        True,
    )
    assert scores.is_flagged.mean() < 0.1


@pytest.mark.parametrize(
    "model, label, is_valid",
    [
        (denial_risk_model, "denied", "denial_risk BETWEEN 0 AND 1"),
        (
            expected_payment_model,
            "actual_payment",
            "expected_payment BETWEEN 0 AND 1e300",
        ),
        (
            diagnosis_category_model,
            "actual_range_key",
            "suggested_range_key IS NOT NULL",
        ),
    ],
)
def test_every_new_request_is_labelled_and_predicted(
    spark, odd_tables, model, label, is_valid
):
    valid_df = model(spark, odd_tables).where(is_valid)
    assert_matches_sql(
        valid_df.select("request_id", label), odd_tables, new_requests_sql(label)
    )


@pytest.mark.parametrize(
    "model, prediction",
    [
        (denial_risk_model, 0.5),
        (expected_payment_model, 0.0),
        (diagnosis_category_model, None),
    ],
)
def test_model_without_training_data_predicts_default(
    spark, tables_of, model, prediction
):
    request = {"request_id": 1, "channel": "eRx", "created_on": datetime(2021, 6, 1)}
    assert collect_sorted_tuples(model(spark, tables_of(requests=[request]))) == [
        (1, None, prediction)
    ]


def without_later_denials(tables):
    masked_code = F.when(
        F.col("answered_on") < time_literal(CUTOFF), F.col("denial_code")
    )
    return tables.replacing(
        authorizations=tables.authorizations.withColumn("denial_code", masked_code)
    )


def without_later_payments(tables):
    post_cutoff_df = tables.authorizations.where(
        F.col("answered_on") >= time_literal(CUTOFF)
    )
    activities_df = tables.authorization_activities.join(
        post_cutoff_df, "auth_key", "anti"
    )
    return tables.replacing(authorization_activities=activities_df)


def without_later_diagnoses(tables):
    post_cutoff_df = tables.requests.where(is_new(CUTOFF))
    diagnoses_df = tables.request_diagnoses.join(post_cutoff_df, "request_id", "anti")
    return tables.replacing(request_diagnoses=diagnoses_df)


@pytest.mark.parametrize(
    "model, hide",
    [
        (denial_risk_model, without_later_denials),
        (expected_payment_model, without_later_payments),
        (diagnosis_category_model, without_later_diagnoses),
    ],
)
def test_predictions_have_no_target_leakage(spark, awkward, model, hide):
    tables = open_tables(spark, awkward)
    _, labels, predictions = zip(*collect_sorted_tuples(model(spark, tables)))
    _, masked_labels, masked_predictions = zip(
        *collect_sorted_tuples(model(spark, hide(tables)))
    )
    assert labels != masked_labels
    assert predictions == pytest.approx(masked_predictions)


def test_forecast_covers_every_known_drug_and_ignores_post_cutoff_lines(
    spark, odd_tables
):
    tables = open_tables(spark, odd_tables)
    forecast_df = drug_demand_forecast(spark, tables).where(
        "forecast_lines BETWEEN 0 AND 1e300"
    )
    expected_sql = f"""
        WITH weekly AS ({WEEKLY_LINES_SQL})
        SELECT drug_code, week_start, coalesce(lines, 0) AS actual_lines
        FROM (SELECT DISTINCT drug_code, DATE '2021-05-31' + unnest([0, 7, 14, 21]) AS week_start
              FROM weekly WHERE weekly.week_start < '2021-05-31')
        LEFT JOIN weekly USING (drug_code, week_start)
    """
    assert_matches_sql(forecast_df.drop("forecast_lines"), odd_tables, expected_sql)

    history_df = tables.report_lines.where(
        F.col("line_date") < time_literal(date(2021, 5, 31))
    )
    masked_forecast = collect_sorted_tuples(
        drug_demand_forecast(spark, tables.replacing(report_lines=history_df))
    )
    assert [row[3] for row in collect_sorted_tuples(forecast_df)] == pytest.approx(
        [row[3] for row in masked_forecast]
    )


def test_every_prescriber_with_enough_lines_gets_a_segment(spark, odd_tables):
    segmented_df = prescriber_segments(spark, odd_tables).where(
        "segment BETWEEN 0 AND 7"
    )
    expected_sql = f"""
        SELECT clinician_licence, sum(lines)::BIGINT AS line_count,
               first(chapter ORDER BY lines DESC, chapter) AS top_chapter
        FROM ({CHAPTER_LINES_SQL}) GROUP BY 1 HAVING line_count >= 10
    """
    assert_matches_sql(segmented_df.drop("segment"), odd_tables, expected_sql)


def test_anomaly_scores_are_finite(spark, odd_tables):
    scores = collect_sorted_tuples(
        provider_anomaly_scores(spark, odd_tables), "anomaly_score"
    )
    assert all(0 <= score < math.inf for (score,) in scores)


def test_demand_trend_matches_weighted_fit_over_full_history(spark, tables_of):
    demand = {-80: 40, -3: 5, -2: 6, -1: 9}
    monday = datetime(2021, 5, 31)
    lines = [
        ("D1", monday + timedelta(weeks=w), n) for w in demand for n in range(demand[w])
    ]
    tables = tables_of(report_lines=make_rows("drug_code line_date quantity", *lines))
    weeks = np.arange(-80, 0)
    _, intercept = np.polyfit(
        weeks, [demand.get(w, 0) for w in weeks], 1, w=2 ** (weeks / 20 / 2)
    )
    forecast = drug_demand_forecast(spark, tables, weeks=1).first().forecast_lines
    assert forecast == pytest.approx(intercept)


def test_expected_payment_shrinks_small_groups_towards_prior(frame):
    rows = [("usual", "eRx", 100, 100)] * 20 + [("mean", "eRx", 100, 0)] * 5
    schema = (
        "payer_licence string, channel string, requested_total int, actual_payment int"
    )
    train_df = frame(rows, schema)
    predictions_df = predict(train_df.distinct(), train(train_df), prior_examples=20)
    # Five zero payments with a prior weight of 20 cut 20% at both payer and payer-channel level.
    actual = collect_sorted_tuples(predictions_df, "payer_licence", "expected_payment")
    assert actual == [("mean", pytest.approx(64)), ("usual", pytest.approx(100))]
