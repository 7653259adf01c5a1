"""Daily job that loads geography, clinician, payer, policy and provider master data."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimtide.documents.masters import nest_clinicians, nest_payers, nest_providers
from claimtide.plans.layout import Layout
from claimtide.plans.load import LoadResult
from claimtide.plans.policy_details import POLICY_DETAILS
from claimtide.plans.profiles import (
    CLINICIANS,
    PROVIDERS,
    edited_list,
    growing_list,
    append_only_table_profile,
)
from claimtide.plans.run_report import build_run_report
from claimtide.runtime import run_concurrently
from claimtide.sources.tables import Source, Tables, open_tables
from claimtide.stores.parquet import StoredTable

JOB = "master_data_load"

FLAT_PROFILES = (
    *map(edited_list, ("country", "province", "city", "area", "authority")),
    CLINICIANS,
    *map(edited_list, ("language", "speciality", "category", "department")),
    *map(growing_list, ("payer", "payer_type", "benefit", "currency")),
    append_only_table_profile("policies", "policy_key"),
    PROVIDERS,
    *map(edited_list, ("provider_speciality", "provider_group")),
)

# Link tables have no tracking column, so the profiles that nest them are rebuilt on every run.
NESTED_PROFILES = {
    "clinician_profiles": nest_clinicians,
    "provider_profiles": nest_providers,
    "payer_profiles": nest_payers,
}


def load_master_data(
    tables: Tables, layout: Layout, whole: bool = False
) -> list[LoadResult]:
    """Load all master data profiles. Set ``whole`` for a full refresh that ignores watermarks.

    All tracking columns are validated against their source schemas before anything is written.
    """
    incremental_profiles = (POLICY_DETAILS, *FLAT_PROFILES)
    for profile in incremental_profiles:
        profile.load.check(profile.source(tables).schema)

    def rebuild_profile(name: str) -> LoadResult:
        table = StoredTable(tables.spark, layout.profile(JOB, name).data)
        table.replace(NESTED_PROFILES[name](tables))
        return LoadResult(name, table, table.version())

    rebuild_tasks = [partial(rebuild_profile, name) for name in NESTED_PROFILES]
    load_tasks = [
        partial(p.refresh, tables, layout.profile(JOB, p.name), whole)
        for p in incremental_profiles
    ]
    return run_concurrently(tables.spark, rebuild_tasks + load_tasks)


def master_data_load(
    spark: SparkSession, source: Source, layout: Layout | None = None
) -> DataFrame:
    """Load all master data and report each profile's row count and each flat profile's watermark.

    Starts from empty state unless ``layout`` is given.
    """
    results = load_master_data(
        open_tables(spark, source), layout or Layout.scratch(spark)
    )
    flat_names = {profile.name for profile in FLAT_PROFILES}
    report_results = [
        result if result.name in flat_names else replace(result, mark=None)
        for result in results
    ]
    return build_run_report(spark, report_results).drop("rows_taken")
