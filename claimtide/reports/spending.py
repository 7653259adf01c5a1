"""Drug spending reports by line, month and region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimtide.domain.dimensions import drug_by_code, provider_by_licence, with_names
from claimtide.domain.facts import best_source_lines
from claimtide.functions.aggregates import coalesce_zero, total
from claimtide.functions.columns import all_not_null, first_matching_label
from claimtide.functions.pricing import VALUE_TYPE, line_value, quantity_in_packs
from claimtide.functions.times import month_label
from claimtide.operators.joins import skew_join
from claimtide.operators.portions import repartition_by_row_count
from claimtide.sources.tables import Source, Tables, open_tables


def line_units_and_value(spark: SparkSession, source: Source) -> DataFrame:
    """Return every report line, including duplicates, with its quantity in packs and its value."""
    tables = open_tables(spark, source)
    return _with_pricing(tables.report_lines, tables).select(
        "auth_ref",
        "line_source",
        "line_date",
        "provider_licence",
        "drug_code",
        "quantity",
        "authority_name",
        "units",
        "line_value",
    )


def monthly_drug_consumption(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each drug's monthly value, previous calendar month's value and running total."""
    tables = open_tables(spark, source)
    lines = best_source_lines(tables).where(all_not_null("line_date", "drug_code"))
    monthly = (
        _with_pricing(lines, tables)
        .groupBy("drug_code", F.trunc("line_date", "month").alias("month"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(~all_not_null("line_value")).alias("unpriced_lines"),
            total("line_value", VALUE_TYPE).alias("total_value"),
        )
    )
    # Each window partition has one row per month, regardless of the drug's line count.
    drug_window = Window.partitionBy("drug_code").orderBy(
        F.year("month") * 12 + F.month("month")
    )
    value = F.sum("total_value")
    return monthly.select(
        "drug_code",
        month_label("month").alias("line_month"),
        "line_count",
        "unpriced_lines",
        "total_value",
        coalesce_zero(value.over(drug_window.rangeBetween(-1, -1)), VALUE_TYPE).alias(
            "previous_value"
        ),
        value.over(drug_window).alias("running_value"),
    )


def consumption_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up spending per provider, with city and authority subtotals and a grand total.

    ``group_level`` distinguishes subtotals from groups with a null authority, city or provider.
    """
    tables = open_tables(spark, source)
    region_keys = ["authority_name", "city_name", "provider_licence"]
    rollup_levels = {
        "total": "authority_name",
        "authority": "city_name",
        "city": "provider_licence",
    }
    level = first_matching_label(
        {name: F.grouping(c) == 1 for name, c in rollup_levels.items()}, "provider"
    )
    priced = _with_pricing(best_source_lines(tables), tables)
    return (
        repartition_by_row_count(
            priced, ["provider_licence", "drug_code"], tables.report_lines.count()
        )
        .groupBy(*region_keys, "drug_code")
        .agg(F.count("*").alias("lines"), F.sum("line_value").alias("value"))
        .rollup(*region_keys)
        .agg(
            level.alias("group_level"),
            F.sum("lines").alias("line_count"),
            F.count_distinct("drug_code").alias("drug_count"),
            total("value", VALUE_TYPE).alias("total_value"),
        )
        .select("group_level", *region_keys, "line_count", "drug_count", "total_value")
    )


def _with_pricing(lines: DataFrame, tables: Tables) -> DataFrame:
    drugs = drug_by_code(tables).select("drug_code", "granular_unit", "unit_price")
    providers = provider_by_licence(tables).select(
        "provider_licence", "authority_key", "city_key"
    )
    joined = skew_join(
        skew_join(lines, providers, "provider_licence"), drugs, "drug_code"
    )
    return with_names(joined, tables, "authority", "city").withColumns(
        {"units": quantity_in_packs(), "line_value": line_value()}
    )
