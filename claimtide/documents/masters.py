"""Nested master profiles for payers, providers and clinicians.

Each child table is aggregated into a set before it is joined to the parent. Joining all children
first would fan out rows (e.g. a clinician's workplaces times their languages), only to
deduplicate them afterwards.

The ``nest_`` functions build a profile. The ``_profiles`` functions overwrite the Parquet table at
``path`` (a scratch folder if None) with that profile and return the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.domain.dimensions import get_current_clinicians, lookup_names, with_names
from claimtide.functions.aggregates import sorted_set
from claimtide.functions.columns import alias_columns
from claimtide.sources.tables import Source, Tables, open_tables
from claimtide.stores.parquet import overwrite_table


def payer_profiles(
    spark: SparkSession, source: Source, path: str | None = None
) -> DataFrame:
    """Rebuild the payer master table with each payer's type and benefits."""
    return overwrite_table(
        nest_payers(open_tables(spark, source)), path, "payer_profiles"
    )


def provider_profiles(
    spark: SparkSession, source: Source, path: str | None = None
) -> DataFrame:
    """Rebuild the provider master table with group-affiliated providers and their specialities."""
    return overwrite_table(
        nest_providers(open_tables(spark, source)), path, "provider_profiles"
    )


def clinician_profiles(
    spark: SparkSession, source: Source, path: str | None = None
) -> DataFrame:
    """Rebuild the clinician master table with each clinician's workplaces and languages."""
    return overwrite_table(
        nest_clinicians(open_tables(spark, source)), path, "clinician_profiles"
    )


def nest_payers(tables: Tables) -> DataFrame:
    """Return payers that have a type and at least one benefit, with their distinct benefits."""
    benefits = (
        lookup_names(tables, "benefit", benefit_code="code", payer_key="parent_key")
        .groupBy("payer_key")
        .agg(sorted_set(F.struct("benefit_key", "benefit_code")).alias("benefits"))
    )
    payers = tables.lookup("payer").select(
        *alias_columns(
            payer_key="lookup_key",
            payer_name="lookup_name",
            payer_type_key="parent_key",
        ),
        "email",
        "address",
        "website",
        "created_at",
        "updated_at",
    )
    return (
        with_names(payers, tables, "payer_type", how="inner")
        .join(benefits, "payer_key")
        .select(
            *payers.columns, F.col("payer_type_name").alias("payer_type"), "benefits"
        )
    )


def nest_providers(tables: Tables) -> DataFrame:
    """Return providers linked to a group and a speciality, with their distinct specialities."""
    speciality_lookup = lookup_names(
        tables, "provider_speciality", category_key="parent_key"
    )
    speciality_links = _links(
        tables, "provider_speciality", "provider_key", "provider_speciality_key"
    )
    speciality = F.struct(
        *alias_columns(
            speciality_name="provider_speciality_name",
            speciality_category="category_name",
        )
    )
    specialities = (
        with_names(
            speciality_links.join(speciality_lookup, "provider_speciality_key"),
            tables,
            "category",
        )
        .groupBy("provider_key")
        .agg(sorted_set(speciality).alias("specialities"))
    )
    memberships = _links(tables, "provider_group", "provider_key", "provider_group_key")
    valid_memberships = with_names(memberships, tables, "provider_group", how="inner")
    return (
        tables.providers.join(
            valid_memberships.select("provider_key").distinct(), "provider_key", "semi"
        )
        .join(specialities, "provider_key")
        .select(
            "provider_key",
            "provider_name",
            "provider_licence",
            "authority_key",
            "parent_group_key",
            "city_key",
            "phone",
            "email",
            "address",
            "website",
            "area_key",
            "created_at",
            "updated_at",
            "specialities",
        )
    )


def nest_clinicians(tables: Tables) -> DataFrame:
    """Return each clinician's current version, with their distinct workplaces and languages.

    Excludes clinicians whose speciality, category or department is unknown, and those
    without a known workplace or language.
    """
    workplaces = (
        _links(tables, "clinician_provider", "clinician_key", "provider_key")
        .join(tables.providers, "provider_key")
        .groupBy("clinician_key")
        .agg(
            sorted_set(F.struct("provider_name", "email", "address")).alias(
                "provider_details"
            )
        )
    )
    languages = (
        _links(tables, "clinician_language", "clinician_key", "language_key")
        .join(lookup_names(tables, "language", language_code="code"), "language_key")
        .groupBy("clinician_key")
        .agg(
            sorted_set(F.struct("language_name", "language_code")).alias(
                "language_details"
            )
        )
    )
    enriched_clinicians = with_names(
        get_current_clinicians(tables),
        tables,
        "speciality",
        "category",
        "department",
        how="inner",
    )
    return (
        enriched_clinicians.join(workplaces, "clinician_key")
        .join(languages, "clinician_key")
        .select(
            "clinician_key",
            "clinician_name",
            "clinician_licence",
            "created_at",
            "updated_at",
            "speciality_key",
            "speciality_name",
            "gender",
            "category_key",
            "category_name",
            "department_key",
            "department_name",
            "provider_details",
            "language_details",
        )
    )


def _links(
    tables: Tables, mapping_type: str, from_alias: str, to_alias: str
) -> DataFrame:
    return tables.mapping(mapping_type).select(
        *alias_columns(**{from_alias: "from_key", to_alias: "to_key"})
    )
