"""Group providers by shared clinicians, owner or catchment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.domain.dimensions import provider_by_licence
from claimtide.functions.aggregates import coalesce_zero
from claimtide.functions.columns import (
    all_not_null,
    first_matching_label,
    alias_columns,
)
from claimtide.operators.components import connected_components
from claimtide.operators.hierarchy import find_roots
from claimtide.operators.joins import skew_join
from claimtide.sources.tables import Source, open_tables


def provider_networks(spark: SparkSession, source: Source) -> DataFrame:
    """Return each provider's network: its connected component in the shared-clinician graph.

    A network is identified by its minimum ``provider_key``. Linking a clinician's providers to the
    one with the lowest key, rather than pairwise, gives the same components with O(n) edges.
    """
    tables = open_tables(spark, source)
    providers = tables.providers.select("provider_key")
    affiliations = (
        tables.mapping("clinician_provider")
        .select(*alias_columns(clinician_key="from_key", provider_key="to_key"))
        .join(providers, "provider_key", "semi")
    )
    anchor_providers = affiliations.groupBy("clinician_key").agg(
        F.min("provider_key").alias("home_key")
    )
    edges = skew_join(affiliations, anchor_providers, "clinician_key", "inner").select(
        "provider_key", "home_key"
    )
    components = connected_components(providers, edges).toDF(
        "provider_key", "network_key"
    )

    clinician_counts = anchor_providers.groupBy(
        F.col("home_key").alias("provider_key")
    ).count()
    network_sizes = (
        components.join(clinician_counts, "provider_key", "left")
        .groupBy("network_key")
        .agg(
            *alias_columns(
                provider_count=F.count("*"),
                clinician_count=coalesce_zero(F.sum("count")),
            )
        )
    )
    return skew_join(components, network_sizes, "network_key").select(
        "provider_key", *network_sizes.columns
    )


def provider_group_owners(spark: SparkSession, source: Source) -> DataFrame:
    """Return each provider's root owner in the group hierarchy and that owner's request count.

    ``ownership`` is "independent" without a known group, "circular" if the ownership chain has a
    cycle, and "owned" otherwise. Licences are deduplicated per owner to avoid double counting.
    """
    tables = open_tables(spark, source)
    group_roots = find_roots(
        tables.lookup("provider_group").select("lookup_key", "parent_key")
    )
    provider_roots = tables.providers.join(
        group_roots, F.col("parent_group_key") == F.col("node"), "left"
    )
    licences = (
        provider_roots.where(all_not_null("root"))
        .select("root", "provider_licence")
        .distinct()
    )
    request_counts = tables.requests.groupBy("provider_licence").count()
    owner_totals = (
        licences.join(request_counts, "provider_licence", "left")
        .groupBy("root")
        .agg(coalesce_zero(F.sum("count")).alias("owner_requests"))
    )
    ownership = first_matching_label(
        {"independent": ~all_not_null("node"), "circular": ~all_not_null("root")},
        "owned",
    )
    return skew_join(provider_roots, owner_totals, "root").select(
        "provider_key",
        *alias_columns(
            ownership=ownership,
            top_group_key="root",
            group_depth=(F.col("steps") + 1).cast("int"),
        ),
        "owner_requests",
    )


def related_area_catchments(spark: SparkSession, source: Source) -> DataFrame:
    """Return area, provider and distinct report line counts per catchment.

    A catchment is a weakly connected component of related areas, keyed by its minimum area key.
    """
    tables = open_tables(spark, source)
    areas = tables.lookup("area")
    catchments = connected_components(
        areas.select("lookup_key"), _build_area_edges(areas)
    )

    line_counts = tables.report_lines.distinct().groupBy("provider_licence").count()
    area_line_counts = (
        line_counts.join(provider_by_licence(tables), "provider_licence")
        .groupBy("area_key")
        .agg(F.sum("count").alias("lines"))
    )
    area_provider_counts = tables.providers.groupBy("area_key").agg(
        F.count("*").alias("providers")
    )
    return (
        catchments.toDF("area_key", "catchment_key")
        .join(area_provider_counts, "area_key", "left")
        .join(area_line_counts, "area_key", "left")
        .groupBy("catchment_key")
        .agg(
            F.count("*").alias("area_count"),
            coalesce_zero(F.sum("providers")).alias("provider_count"),
            coalesce_zero(F.sum("lines")).alias("line_count"),
        )
    )


def _build_area_edges(areas: DataFrame) -> DataFrame:
    """Link areas that reference or have a related code to the lowest-keyed area with that code."""
    references = areas.select(F.explode("related_codes").alias("code"), "lookup_key")
    referenced_areas = areas.select("code", "lookup_key").join(
        references, "code", "semi"
    )
    anchor_areas = referenced_areas.groupBy("code").agg(
        F.min("lookup_key").alias("holder_key")
    )
    return references.union(referenced_areas).join(anchor_areas, "code").drop("code")
