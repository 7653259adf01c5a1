"""Referential integrity, uniqueness and collation checks for keys, licences and codes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.domain.dimensions import (
    get_current_clinicians,
    lookup_codes,
    with_diagnosis_ranges,
)
from claimtide.functions.aggregates import coalesce_zero, sorted_set
from claimtide.functions.columns import (
    all_not_null,
    first_matching_label,
    alias_columns,
)
from claimtide.functions.text import collation_key
from claimtide.operators.joins import skew_join, flag_matches
from claimtide.runtime import small_frame
from claimtide.sources.tables import Source, open_tables


def broken_references(spark: SparkSession, source: Source) -> DataFrame:
    """Count null and orphaned references for ten foreign keys.

    Rows are aggregated by key value first, so each value is checked once regardless of skew.
    """
    tables = open_tables(spark, source)
    parent_keys = {
        "request_activities.request_id": tables.requests.select("request_id"),
        "request_diagnoses.request_id": tables.requests.select("request_id"),
        "authorization_activities.auth_key": tables.authorizations.select("auth_key"),
        "requests.policy_key": tables.policies.select("policy_key"),
        "requests.client_key": tables.lookup("client").select("lookup_key"),
        "requests.provider_licence": tables.providers.select("provider_licence"),
        "requests.clinician_licence": tables.clinicians.select("clinician_licence"),
        "requests.payer_licence": tables.lookup("payer").select("code"),
        "authorizations.denial_code": tables.lookup("denial_reason").select("code"),
        "report_lines.drug_code": tables.drugs.select("drug_code"),
    }

    def tag_keys(keys_df: DataFrame, check_id: int, is_target: bool) -> DataFrame:
        value_col = "text" if keys_df.dtypes[0][1] == "string" else "number"
        tags = alias_columns(check=F.lit(check_id), is_target=F.lit(is_target))
        return keys_df.toDF(value_col).select(value_col, *tags)

    tagged_dfs = []
    for check_id, (check_name, parent_df) in enumerate(parent_keys.items()):
        table, column = check_name.split(".")
        tagged_dfs += [
            tag_keys(tables[table].select(column), check_id, False),
            tag_keys(parent_df, check_id, True),
        ]
    value_counts = (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs)
        .groupBy("check", "number", "text")
        .agg(
            F.count_if(~F.col("is_target")).alias("rows"),
            F.bool_or("is_target").alias("exists"),
        )
    )
    is_null = ~all_not_null("number") & ~all_not_null("text")
    is_orphan = ~is_null & ~F.col("exists")
    metrics = {
        "total_rows": F.sum("rows"),
        "null_rows": F.sum(F.when(is_null, F.col("rows"))),
        "broken_rows": F.sum(F.when(is_orphan, F.col("rows"))),
        "broken_values": F.count_if(is_orphan),
    }
    checks = small_frame(spark, enumerate(parent_keys), "check int, check_name string")
    return checks.join(
        value_counts.groupBy("check").agg(*alias_columns(**metrics)), "check", "left"
    ).select("check_name", *[coalesce_zero(metric).alias(metric) for metric in metrics])


def ambiguous_business_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate licences and codes in master data and count the report lines that use them.

    These lines fan out in the consumption report, appearing once per matching master row.
    """
    tables = open_tables(spark, source)
    diagnoses = tables.lookup("diagnosis").withColumnRenamed("code", "diagnosis_code")
    dimensions = {
        "provider": tables.providers.select("provider_licence", "provider_key"),
        "clinician": get_current_clinicians(tables).select(
            "clinician_licence", "clinician_key"
        ),
        "drug": tables.drugs.select("drug_code", "drug_key"),
        "diagnosis": diagnoses.select("diagnosis_code", "lookup_key"),
    }
    key_cols = ["dimension_name", "business_key"]
    tagged_dfs = [df.select(F.lit(name), "*") for name, df in dimensions.items()]
    duplicate_keys = (
        reduce(DataFrame.union, tagged_dfs)
        .toDF(*key_cols, "row_key")
        .where(all_not_null("business_key"))
        .groupBy(*key_cols)
        .agg(sorted_set("row_key").alias("row_keys"))
        .where(F.size("row_keys") > 1)
    )
    reference_cols = alias_columns(
        **{name: df.columns[0] for name, df in dimensions.items()}
    )
    line_counts = (
        tables.report_lines.unpivot([], reference_cols, *key_cols)
        .groupBy(*key_cols)
        .count()
    )
    return duplicate_keys.join(line_counts, key_cols, "left").select(
        *key_cols, "row_keys", coalesce_zero("count").alias("lines_affected")
    )


def diagnosis_range_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Find diagnosis codes in use that match no range (uncovered) or several (overlapping)."""
    tables = open_tables(spark, source)
    used_codes = (
        tables.request_diagnoses.where(all_not_null("diagnosis_code"))
        .groupBy("diagnosis_code")
        .agg(F.count_distinct("request_id").alias("request_count"))
    )
    coverage_issues = (
        with_diagnosis_ranges(used_codes, tables, "left")
        .groupBy(*used_codes.columns)
        .agg(sorted_set("range_key").alias("range_keys"))
        .where(F.size("range_keys") != 1)
    )
    known_codes = lookup_codes(tables, "diagnosis", "diagnosis_code")
    return flag_matches(coverage_issues, known_codes, "is_listed").select(
        "diagnosis_code",
        first_matching_label(
            {"uncovered": F.size("range_keys") == 0}, "overlapping"
        ).alias("finding"),
        "range_keys",
        "request_count",
        "is_listed",
    )


def provider_match_ignoring_case(spark: SparkSession, source: Source) -> DataFrame:
    """Match each request to a provider using a collation that ignores case and trailing spaces.

    ``match_kind`` is exact, loose or none. Loose matches are those that Spark's joins miss.
    """
    tables = open_tables(spark, source)
    normalized_licence = collation_key("provider_licence").alias("alike")
    licence_variants = (
        tables.providers.where(all_not_null("provider_licence"))
        .groupBy("provider_licence")
        .agg(F.min("provider_key").alias("lowest_key"), F.count("*").alias("holders"))
    )
    map_entry = F.struct("provider_licence", "lowest_key")
    candidates = licence_variants.groupBy(normalized_licence).agg(
        F.map_from_entries(F.collect_list(map_entry)).alias("keys"),
        F.min("lowest_key").alias("loose_key"),
        F.sum("holders").alias("candidates"),
    )
    exact_key = F.try_element_at("keys", F.col("provider_licence"))
    match_kind = first_matching_label(
        {"exact": exact_key.isNotNull(), "loose": all_not_null("loose_key")}, "none"
    )
    return skew_join(
        tables.requests.select("*", normalized_licence), candidates, "alike"
    ).select(
        "request_id",
        "provider_licence",
        F.coalesce(exact_key, "loose_key").alias("provider_key"),
        match_kind.alias("match_kind"),
        coalesce_zero("candidates").alias("candidates"),
    )
