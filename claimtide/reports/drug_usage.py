"""Drug usage reports by generic, brand, prescriber and diagnosis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimtide.domain.dimensions import clinician_by_licence, drug_by_code, lookup_names
from claimtide.domain.drug_classes import (
    get_generics,
    aggregate_max_classes,
    with_generics,
)
from claimtide.domain.facts import (
    best_source_lines,
    get_principal_diagnosis_ranges,
    get_requested_drugs,
)
from claimtide.functions.columns import all_not_null, alias_columns
from claimtide.functions.times import quarter_label
from claimtide.operators.joins import skew_join
from claimtide.operators.portions import repartition_by_row_count
from claimtide.operators.ranking import top_per_key
from claimtide.runtime import materialize
from claimtide.sources.tables import Source, Tables, open_tables


def generic_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Count lines, distinct drugs and distinct providers per generic and quarter.

    A line counts once for each generic its drug code maps to, even if several mappings link them.
    """
    tables = open_tables(spark, source)
    mappings = with_generics(tables.drugs, tables).where(all_not_null("generic_code"))
    drug_generics = materialize(
        mappings.select("drug_code", "generic_code").distinct(), "drug-generics"
    )
    counts = {
        "line_count": F.count("*"),
        "drug_count": F.count_distinct("drug_code"),
        "provider_count": F.count_distinct("provider_licence"),
    }
    return (
        _get_lines_with_quarter(tables)
        .join(drug_generics, "drug_code")
        .groupBy("generic_code", "line_quarter")
        .agg(*alias_columns(**counts))
        .join(get_generics(tables), "generic_code")
        .select("generic_code", "line_quarter", "generic_name", "atc_code", *counts)
    )


def brand_share_in_class(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each brand's share of lines and rank within its therapeutic class per quarter.

    A drug that maps to several classes is assigned to the one with the highest code.
    """
    tables = open_tables(spark, source)
    mappings = with_generics(drug_by_code(tables), tables)
    brands = aggregate_max_classes(mappings, ["drug_code", "trade_name"])
    counts = (
        _get_lines_with_quarter(tables)
        .groupBy("drug_code", "line_quarter")
        .agg(F.count("*").alias("lines"))
        .join(brands, "drug_code")
        .where(all_not_null("line_quarter", "atc_code", "trade_name"))
        .groupBy("line_quarter", "atc_code", "trade_name")
        .agg(F.sum("lines").alias("line_count"))
    )
    # Each window partition has one row per brand, so its size is bounded by the drug master.
    class_window = Window.partitionBy("line_quarter", "atc_code")
    return counts.select(
        "*",
        (F.col("line_count") / F.sum("line_count").over(class_window)).alias(
            "class_share"
        ),
        F.rank().over(class_window.orderBy(F.desc("line_count"))).alias("brand_rank"),
    )


def top_prescribers(spark: SparkSession, source: Source, places: int = 10) -> DataFrame:
    """Return each drug's top clinicians by line count, with their share of the drug's lines."""
    tables = open_tables(spark, source)
    group_keys = ["drug_code", "clinician_licence"]
    lines = best_source_lines(tables).where(all_not_null(*group_keys))
    # Key cardinality can approach the line count, so repartition for the count and initial ranking.
    counts = (
        repartition_by_row_count(lines, group_keys, tables.report_lines.count())
        .groupBy(group_keys)
        .agg(F.count("*").alias("line_count"))
    )
    totals = counts.groupBy("drug_code").agg(F.sum("line_count").alias("drug_lines"))
    top = top_per_key(
        counts, ["drug_code"], [F.desc("line_count"), "clinician_licence"], places
    )
    clinician_names = clinician_by_licence(tables).select(
        "clinician_licence", "clinician_name"
    )
    return skew_join(
        top.join(totals, "drug_code"), clinician_names, "clinician_licence"
    ).select(
        "drug_code",
        "place",
        "clinician_licence",
        "clinician_name",
        "line_count",
        (F.col("line_count") / F.col("drug_lines")).alias("drug_share"),
    )


def diagnosis_category_drug_mix(
    spark: SparkSession, source: Source, places: int = 5
) -> DataFrame:
    """Return the top drugs by request count for each principal diagnosis category.

    The ``request_share`` denominator is all requests in the category, with or without drugs.
    """
    tables = open_tables(spark, source)
    request_ranges = (
        get_principal_diagnosis_ranges(tables)
        .select("request_id", "range_key")
        .distinct()
    )
    totals = request_ranges.groupBy("range_key").agg(
        F.count("request_id").alias("range_requests")
    )
    counts = (
        request_ranges.join(get_requested_drugs(tables).distinct(), "request_id")
        .groupBy("range_key", "drug_code")
        .agg(F.count("*").alias("request_count"))
    )
    return (
        top_per_key(
            counts, ["range_key"], [F.desc("request_count"), "drug_code"], places
        )
        .join(totals, "range_key")
        .join(
            lookup_names(tables, "diagnosis_range").toDF("range_key", "range_name"),
            "range_key",
        )
        .select(
            "range_key",
            "place",
            "range_name",
            "drug_code",
            "request_count",
            (F.col("request_count") / F.col("range_requests")).alias("request_share"),
        )
    )


def _get_lines_with_quarter(tables: Tables) -> DataFrame:
    lines = best_source_lines(tables).where(all_not_null("drug_code"))
    return lines.withColumn("line_quarter", quarter_label("line_date"))
