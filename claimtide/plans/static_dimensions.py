"""Daily job that loads the seven dimensions used to enrich prescriptions."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.plans.layout import Layout
from claimtide.plans.load import LoadResult
from claimtide.plans.profiles import (
    CLINICIANS,
    PROVIDERS,
    Profile,
    mutable_table_profile,
    growing_list,
)
from claimtide.plans.run_report import build_run_report
from claimtide.runtime import run_concurrently
from claimtide.sources.tables import Tables
from claimtide.stores.parquet import StoredTable

JOB = "static_dimension_load"

TABLE_PROFILES = (CLINICIANS, PROVIDERS, mutable_table_profile("drugs", "drug_key"))
LOOKUP_PROFILES = tuple(
    map(growing_list, ("diagnosis", "diagnosis_range", "denial_reason", "payer"))
)


def load_static_dimensions(
    tables: Tables, layout: Layout, whole: bool = False
) -> list[LoadResult]:
    """Load the dimensions concurrently. Set ``whole`` for a full refresh that ignores watermarks."""
    tasks = [
        partial(p.refresh, tables, layout.profile(JOB, p.name), whole)
        for p in TABLE_PROFILES + LOOKUP_PROFILES
    ]
    return run_concurrently(tables.spark, tasks)


def get_dimension_table(
    spark: SparkSession, layout: Layout, profile: Profile
) -> StoredTable:
    """Return the target table of a dimension profile."""
    return profile.load.table(spark, layout.profile(JOB, profile.name))


def stored_dimension(
    spark: SparkSession, layout: Layout, profile: Profile
) -> DataFrame:
    """Read a dimension profile written by this job."""
    return get_dimension_table(spark, layout, profile).read()


def static_load_report(tables: Tables, layout: Layout, run_no: int) -> DataFrame:
    """Run the job and report each load's ingested and stored row counts and new watermark."""
    report = build_run_report(tables.spark, load_static_dimensions(tables, layout))
    return report.select(F.lit(run_no).alias("run_no"), "*")


def with_stored_dimensions(tables: Tables, layout: Layout) -> Tables:
    """Return ``tables`` with dimensions read from this job's profiles instead of the source.

    This avoids a full scan of the source master tables every five minutes. Rows that the job
    never ingested, such as those with a null ``updated_at``, are absent.
    """
    read_dimension = partial(stored_dimension, tables.spark, layout)
    lookups = reduce(DataFrame.unionByName, map(read_dimension, LOOKUP_PROFILES))
    return tables.replacing(
        lookups=lookups, **{p.name: read_dimension(p) for p in TABLE_PROFILES}
    )
