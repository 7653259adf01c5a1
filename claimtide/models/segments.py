"""Segment clinicians by the diagnosis mix of their prescriptions."""

from __future__ import annotations

from functools import partial
from string import ascii_uppercase

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.functions.columns import all_not_null
from claimtide.runtime import materialize, run_concurrently
from claimtide.sources.tables import Source, open_tables

_NUM_RESTARTS = 3


def prescriber_segments(
    spark: SparkSession,
    source: Source,
    segments: int = 8,
    least_lines: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Cluster clinicians who prescribe for a similar mix of diagnoses.

    Licences with at least ``least_lines`` lines are clustered by k-means on their share of lines
    per chapter (the leading uppercase letter of the diagnosis code). ``top_chapter`` is the
    licence's most frequent chapter, with ties broken alphabetically.
    """
    profiles = materialize(
        _build_clinician_profiles(open_tables(spark, source).report_lines, least_lines),
        "mixes",
    )
    shares = F.transform("chapter_lines", lambda count: count / F.col("line_count"))
    features = profiles.withColumn("features", array_to_vector(shares))
    if profiles.isEmpty():
        segmented = features.withColumn("segment", F.lit(0))
    else:
        segmented = _fit_best_kmeans(features, segments, seed).transform(features)
    top_position = F.array_position("chapter_lines", F.array_max("chapter_lines"))
    top_chapter = F.substr(F.lit(ascii_uppercase), top_position, F.lit(1)).alias(
        "top_chapter"
    )
    return segmented.select("clinician_licence", "line_count", top_chapter, "segment")


def _fit_best_kmeans(features: DataFrame, segments: int, seed: int) -> KMeansModel:
    """Return the lowest-cost model of several restarts, as one may hit a poor local optimum."""
    kmeans = partial(KMeans, k=segments, solver="row", predictionCol="segment")
    fit_tasks = [
        partial(kmeans(seed=seed + restart).fit, features)
        for restart in range(_NUM_RESTARTS)
    ]
    return min(
        run_concurrently(features.sparkSession, fit_tasks),
        key=lambda m: m.summary.trainingCost,
    )


def _build_clinician_profiles(lines: DataFrame, least_lines: int) -> DataFrame:
    chapter = F.substring("diagnosis_code", 1, 1)
    return (
        lines.where(all_not_null("clinician_licence") & chapter.between("A", "Z"))
        .distinct()
        .groupBy("clinician_licence")
        .agg(
            F.count("*").alias("line_count"),
            F.array(*[F.count_if(chapter == c) for c in ascii_uppercase]).alias(
                "chapter_lines"
            ),
        )
        .where(F.col("line_count") >= least_lines)
    )
