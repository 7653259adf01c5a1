"""Forecast weekly demand per drug.

Individual drugs have too few lines to estimate a trend, while total exchange volume grows
steadily. The forecast is therefore top-down: a linear trend fitted to weekly totals, multiplied
by each drug's share of all lines. Both use the full history with exponentially decaying weights.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.functions.aggregates import coalesce_zero
from claimtide.functions.columns import all_not_null
from claimtide.runtime import materialize
from claimtide.sources.tables import Source, open_tables


def drug_demand_forecast(
    spark: SparkSession,
    source: Source,
    first_week: date = date(2021, 5, 31),
    weeks: int = 4,
    half_life_weeks: float = 20.0,
) -> DataFrame:
    """Return weekly forecast and actual line counts for each drug seen before ``first_week``.

    Demand is the number of distinct report lines across all sources. ``first_week`` is the start
    date of the forecast horizon, and only earlier lines are used for fitting. Weekly weights
    decay exponentially with a half-life of ``half_life_weeks``.
    """
    week = F.floor(F.datediff("line_date", F.lit(first_week)) / 7).alias("week")
    lines = open_tables(spark, source).report_lines.where(
        all_not_null("drug_code", "line_date")
    )
    demand = (
        lines.distinct().groupBy("drug_code", week).agg(F.count("*").alias("lines"))
    )
    demand = materialize(demand, "weekly-demand")

    is_past = F.col("week") < 0
    decay = 0.5 ** (1 / half_life_weeks)
    weighted_lines = F.when(is_past, F.col("lines") * F.pow(decay, -F.col("week")))
    total_weight, intercept, slope = _fit_trend(
        demand.where(is_past), weighted_lines, decay
    )
    actuals = [
        coalesce_zero(F.sum(F.when(F.col("week") == w, F.col("lines"))))
        for w in range(weeks)
    ]
    total_forecast = F.greatest(intercept + slope * F.col("ahead"), F.lit(0.0))
    return (
        demand.groupBy("drug_code")
        .agg(F.sum(weighted_lines).alias("weight"), F.array(*actuals).alias("actuals"))
        .where(all_not_null("weight"))
        .select(
            "drug_code",
            "weight",
            F.posexplode("actuals").alias("ahead", "actual_lines"),
        )
        .select(
            "drug_code",
            F.date_add(F.lit(first_week), F.col("ahead") * 7).alias("week_start"),
            "actual_lines",
            (total_forecast * F.col("weight") / total_weight).alias("forecast_lines"),
        )
    )


def _fit_trend(
    history: DataFrame, weighted_lines: Column, decay: float
) -> tuple[float, float, float]:
    """Fit a weighted least-squares trend and return the total weight, intercept and slope.

    The total weight covers all drugs. Missing weeks after the first observed week count as zero.
    """
    total_weight, first_moment, earliest_week = history.agg(
        F.sum(weighted_lines), F.sum(weighted_lines * F.col("week")), F.min("week")
    ).first()
    if not total_weight:
        return 1.0, 0.0, 0.0
    weeks = np.arange(earliest_week, 0)
    weights = decay**-weeks
    mean_week = np.average(weeks, weights=weights)
    slope = (
        (first_moment - mean_week * total_weight) / (weights @ (weeks - mean_week) ** 2)
        if len(weeks) > 1
        else 0
    )
    return (
        total_weight,
        float(total_weight / weights.sum() - slope * mean_week),
        float(slope),
    )
