"""Line-level drug consumption report."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.domain.dimensions import get_current_clinicians, lookup_codes, with_names
from claimtide.domain.drug_classes import aggregate_max_classes, with_generics
from claimtide.domain.facts import LINE_PRIORITY, best_source_lines
from claimtide.functions.columns import alias_columns
from claimtide.functions.pricing import line_value, quantity_in_packs
from claimtide.functions.times import time_literal
from claimtide.operators.joins import skew_join
from claimtide.sources.tables import Source, Tables, open_tables

# Default reporting period.
PERIOD_START = date(2020, 1, 1)
PERIOD_END = date(2021, 3, 31)

_CLINICIAN_COLUMNS = (
    "clinician_licence",
    "clinician_name",
    "gender",
    "facility_licence",
    "licence_status",
    "active_from",
    "active_to",
)
_PROVIDER_COLUMNS = ("provider_licence", "provider_name", "facility_category", "phone")
_DRUG_COLUMNS = ("drug_code", "trade_name", "dose_form")
_PACK_COLUMNS = ("granular_unit", "unit_price")
_OUTPUT_COLUMNS = (
    "line_source",
    "line_date",
    "sender_licence",
    "hospital_clinic",
    "city_name",
    "area_name",
    "receiver_licence",
    "client_name",
    *_CLINICIAN_COLUMNS,
    *_PROVIDER_COLUMNS,
    "diagnosis_code",
    "diagnosis_name",
    *_DRUG_COLUMNS,
    "quantity",
    "atc_code",
    "atc_name",
    "generic_name",
)


def source_priority_union(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct report lines from each authorization's highest-priority source.

    The priority order is prescription, prior request, then claim. Lines without an ``auth_ref``
    are always kept.
    """
    return best_source_lines(open_tables(spark, source))


def consumption_report(
    spark: SparkSession,
    source: Source,
    start: date | datetime = PERIOD_START,
    end: date | datetime = PERIOD_END,
    drug_codes: Sequence[str] | None = None,
) -> DataFrame:
    """Enrich and price the lines from the highest-priority source for the given drugs and period.

    Both bounds are inclusive, and dates are treated as midnight. ``drug_codes`` defaults to the
    ``report_drug`` list. A licence or code with several master records produces one row per
    distinct match; an unmatched one produces nulls. Rows that differ only in pack size, price or
    authority are not deduplicated, even if their output columns are identical.
    """
    tables = open_tables(spark, source)
    if drug_codes is None:
        # Only a few dozen codes are configured. Collect them as literals for predicate pushdown.
        code_rows = lookup_codes(tables, "report_drug", "drug_code").dropna().collect()
        drug_codes = [row.drug_code for row in code_rows]
    is_selected_drug = F.col("drug_code").isin(*drug_codes)
    in_period = F.col("line_date").between(time_literal(start), time_literal(end))
    lines = LINE_PRIORITY.unbeaten(
        tables.report_lines.where(in_period & is_selected_drug),
        rivals=tables.report_lines,
    )
    drugs = with_generics(tables.drugs.where(is_selected_drug), tables)
    drugs = aggregate_max_classes(drugs, [*_DRUG_COLUMNS, *_PACK_COLUMNS])
    # Deduplicate first; otherwise each duplicate fans out to every master record with its licence.
    priced = skew_join(lines.drop("auth_ref").distinct(), drugs, "drug_code")
    return (
        _join_dimensions(priced, tables)
        .select(*_OUTPUT_COLUMNS, *_PACK_COLUMNS, "authority_name")
        .distinct()
        .select(
            *_OUTPUT_COLUMNS,
            *alias_columns(
                units=quantity_in_packs(), line_value=line_value().cast("double")
            ),
        )
    )


def _join_dimensions(lines: DataFrame, tables: Tables) -> DataFrame:
    """Left join all matching clinicians, providers and diagnoses, and add their lookup names."""
    clinicians = get_current_clinicians(tables).select(*_CLINICIAN_COLUMNS)
    providers = tables.providers.select(
        *_PROVIDER_COLUMNS, "city_key", "area_key", "authority_key"
    )
    diagnoses = tables.lookup("diagnosis").select(
        *alias_columns(diagnosis_code="code", diagnosis_name="lookup_name")
    )
    key_aliases = {
        "clinician_licence": "quoted_clinician",
        "provider_licence": "quoted_provider",
    }
    joined = (
        lines.withColumnsRenamed(key_aliases)
        .join(
            clinicians, F.col("quoted_clinician") == F.col("clinician_licence"), "left"
        )
        .join(providers, F.col("quoted_provider") == F.col("provider_licence"), "left")
        .join(diagnoses, "diagnosis_code", "left")
        .withColumn("hospital_clinic", F.coalesce("provider_name", "sender_licence"))
    )
    return with_names(joined, tables, "client", "city", "area", "authority")
