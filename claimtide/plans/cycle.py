"""The four scheduled jobs, in dependency order.

The library has no built-in scheduler. Use the platform's scheduler to run the two dimension jobs
daily and the two document jobs every five minutes.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.documents.prescriptions import run_erx_job
from claimtide.documents.prior_requests import run_prior_job
from claimtide.plans.layout import Layout
from claimtide.plans.load import LoadResult
from claimtide.plans.master_data import load_master_data
from claimtide.plans.run_report import get_stored_rows
from claimtide.plans.static_dimensions import (
    load_static_dimensions,
    with_stored_dimensions,
)
from claimtide.runtime import small_frame
from claimtide.sources.tables import Source, Tables, open_tables


def _run_prior_requests(tables: Tables, layout: Layout) -> list[LoadResult]:
    return [run_prior_job(tables, layout)]


def _run_prescriptions(tables: Tables, layout: Layout) -> list[LoadResult]:
    return [run_erx_job(with_stored_dimensions(tables, layout), layout)]


JOBS: dict[str, Callable[[Tables, Layout], list[LoadResult]]] = {
    "static_dimension_load": load_static_dimensions,
    "master_data_load": load_master_data,
    "prior_request_docs": _run_prior_requests,
    "erx_request_docs": _run_prescriptions,
}


def run_cycle(
    tables: Tables, layout: Layout, jobs: Collection[str] = tuple(JOBS)
) -> dict[str, list[LoadResult]]:
    """Run each named job once (all by default) and return the load results by job name."""
    if unknown := set(jobs) - JOBS.keys():
        raise ValueError(f"unknown jobs {sorted(unknown)}; choose from {list(JOBS)}")
    return {name: job(tables, layout) for name, job in JOBS.items() if name in jobs}


def scheduled_cycle(
    spark: SparkSession,
    source: Source,
    layout: Layout | None = None,
    cycle_no: int = 1,
    jobs: Collection[str] = tuple(JOBS),
) -> DataFrame:
    """Run the scheduled jobs once and report each job's total stored row count.

    Starts from empty state unless ``layout`` is given. Each cycle reopens the source and depends
    on earlier cycles only through their persisted state. ``cycle_no`` labels the report.
    """
    tables = open_tables(spark, source).reopened()
    layout = layout or Layout.scratch(spark)
    results_by_job = run_cycle(tables, layout, jobs)
    # Seed each job with a zero count so jobs with empty outputs still appear in the report.
    zero_counts_df = small_frame(
        spark, [(job, 0) for job in results_by_job], "job_name string, n int"
    )
    count_dfs = [
        get_stored_rows(results).select(F.lit(job), F.lit(1))
        for job, results in results_by_job.items()
    ]
    totals_df = (
        reduce(DataFrame.union, count_dfs, zero_counts_df)
        .groupBy("job_name")
        .agg(F.sum("n"))
    )
    return totals_df.select(F.lit(cycle_no), "*").toDF(
        "cycle_no", "job_name", "rows_stored"
    )
