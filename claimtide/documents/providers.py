"""Build one searchable document per provider."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.domain.dimensions import lookup_names, with_names
from claimtide.functions.aggregates import or_empty, sorted_set
from claimtide.functions.columns import all_not_null
from claimtide.functions.times import month_label
from claimtide.operators.joins import skew_join
from claimtide.sources.tables import Source, Tables, open_tables
from claimtide.stores.parquet import overwrite_table


def provider_activity_docs(
    spark: SparkSession, source: Source, path: str | None = None
) -> DataFrame:
    """Build a document for each provider with its location, monthly volumes and ordered drugs.

    Volumes count the distinct report lines with the provider's licence across all sources.
    Overwrites the table at ``path`` (a scratch folder if None) with one document per
    ``provider_key`` and returns the stored documents.
    """
    tables = open_tables(spark, source)
    cities = lookup_names(tables, "city", province_key="parent_key")
    provinces = lookup_names(tables, "province", country_key="parent_key")
    provider_locations = tables.providers.join(cities, "city_key", "left").join(
        provinces, "province_key", "left"
    )
    documents = skew_join(
        with_names(provider_locations, tables, "area", "country"),
        _aggregate_volumes(tables),
        "provider_licence",
    ).select(
        "provider_key",
        F.coalesce("provider_name", "provider_licence").alias("display_name"),
        "area_name",
        "city_name",
        "province_name",
        "country_name",
        or_empty("months"),
        or_empty("drugs"),
    )
    return overwrite_table(documents, path, "provider_activity_docs")


def _aggregate_volumes(tables: Tables) -> DataFrame:
    """Return ``months`` and ``drugs`` per licence, pre-aggregating counts before collecting."""
    lines = tables.report_lines.where(all_not_null("provider_licence")).distinct()
    month_keys = ["provider_licence", "line_month"]
    drug_keys = ["provider_licence", "drug_code"]
    counts = (
        lines.withColumn("line_month", month_label("line_date"))
        .groupingSets(
            [[*month_keys, "clinician_licence"], drug_keys],
            *month_keys,
            "clinician_licence",
            "drug_code",
        )
        .count()
        .groupBy(*month_keys, "drug_code")
        .agg(
            F.sum("count").alias("line_count"),
            F.count("clinician_licence").alias("clinician_count"),
        )
    )
    monthly_volume = F.struct("line_month", "line_count", "clinician_count")
    return counts.groupBy("provider_licence").agg(
        sorted_set(monthly_volume, all_not_null("line_month")).alias("months"),
        sorted_set(
            F.struct("drug_code", "line_count"), all_not_null("drug_code")
        ).alias("drugs"),
    )
