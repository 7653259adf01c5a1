"""Full refresh of profiles, with a row-level change report."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.functions.columns import first_matching_label, alias_columns
from claimtide.plans.layout import Layout
from claimtide.plans.load import LoadResult
from claimtide.plans.profiles import (
    PROVIDERS,
    Profile,
    mutable_table_profile,
    append_only_table_profile,
)
from claimtide.plans.run_report import watermark_columns
from claimtide.runtime import run_concurrently
from claimtide.sources.tables import Tables

JOB = "reference_tables"


@dataclass(frozen=True)
class ReferenceTable:
    """A profile and the columns that identify its rows in the change report."""

    profile: Profile
    key: str
    code: str
    name: str


REFERENCE_TABLES = (
    ReferenceTable(PROVIDERS, "provider_key", "provider_licence", "provider_name"),
    ReferenceTable(
        mutable_table_profile("drugs", "drug_key"),
        "drug_key",
        "drug_code",
        "trade_name",
    ),
    ReferenceTable(
        append_only_table_profile("lookups", "lookup_key"),
        "lookup_key",
        "code",
        "lookup_name",
    ),
)


def load_reference_tables(tables: Tables, layout: Layout) -> list[LoadResult]:
    """Incrementally load the provider, drug and lookup profiles."""
    profiles = [table.profile for table in REFERENCE_TABLES]
    tasks = [partial(p.refresh, tables, layout.profile(JOB, p.name)) for p in profiles]
    return run_concurrently(tables.spark, tasks)


def reload_reference_tables(tables: Tables, layout: Layout) -> DataFrame:
    """Fully refresh the three profiles and report every row present before or after the refresh.

    Only a full refresh captures deletes and updates that leave the tracking value unchanged.
    ``code``, ``name``, ``updated_at`` and the watermark columns hold post-refresh values.
    """
    tasks = [
        partial(_reload_table, table, tables, layout) for table in REFERENCE_TABLES
    ]
    return reduce(DataFrame.union, run_concurrently(tables.spark, tasks))


def diff_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Compare two snapshots by key, using null-safe equality for column values.

    Returns ``row_key``, ``change`` (inserted, deleted, updated or unchanged), ``changed_columns``
    in ascending order and the ``new`` row as a struct.
    """
    row_struct = F.struct(*after.columns)
    old_df = before.select(*alias_columns(row_key=key, old=row_struct))
    new_df = after.select(*alias_columns(row_key=key, new=row_struct))
    is_matched = F.col("old").isNotNull() & F.col("new").isNotNull()
    column_diffs = [
        F.when(
            is_matched & ~F.col("old")[column].eqNullSafe(F.col("new")[column]), column
        )
        for column in sorted(after.columns)
    ]
    change_conditions = {
        "inserted": F.col("old").isNull(),
        "deleted": F.col("new").isNull(),
        "updated": F.size("changed_columns") > 0,
    }
    return (
        old_df.join(new_df, "row_key", "full")
        .withColumn("changed_columns", F.array_compact(F.array(*column_diffs)))
        .withColumn("change", first_matching_label(change_conditions, "unchanged"))
        .select("row_key", "change", "changed_columns", "new")
    )


def _reload_table(table: ReferenceTable, tables: Tables, layout: Layout) -> DataFrame:
    profile = table.profile
    location = layout.profile(JOB, table.profile.name)
    target_table = profile.load.table(tables.spark, location)
    before = (
        target_table.read()
        if target_table.exists()
        else profile.source(tables).limit(0)
    )
    result = profile.refresh(tables, location, whole=True)
    report_cols = alias_columns(
        code=f"new.{table.code}", name=f"new.{table.name}", updated_at="new.updated_at"
    )
    return (
        diff_rows(before, result.stored(), table.key)
        .select(
            F.lit(profile.name).alias("profile_name"),
            "*",
            *report_cols,
            *watermark_columns(result.mark),
        )
        .drop("new")
    )
