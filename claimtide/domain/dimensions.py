"""Dimension tables, deduplicated so that joining them neither duplicates nor drops fact rows.

Licences and codes are not unique in the master tables. Where a fact needs exactly one match, the
row with the lowest key is selected for each licence or code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.functions.columns import alias_columns
from claimtide.operators.joins import text_range_join
from claimtide.operators.ranking import first_per_key, last_per_key
from claimtide.sources.tables import Tables

VERSION_ORDER = ("updated_at", "version_id")
"""Columns that order a clinician's versions from oldest to newest."""


def get_current_clinicians(tables: Tables) -> DataFrame:
    """Return the latest version of each clinician."""
    return last_per_key(tables.clinicians, ["clinician_key"], VERSION_ORDER)


def clinician_by_licence(tables: Tables) -> DataFrame:
    """Return one current clinician per licence."""
    return _deduplicate_by_business_key(
        get_current_clinicians(tables), "clinician_licence", "clinician_key"
    )


def provider_by_licence(tables: Tables) -> DataFrame:
    """Return one provider per licence."""
    return _deduplicate_by_business_key(
        tables.providers, "provider_licence", "provider_key"
    )


def drug_by_code(tables: Tables) -> DataFrame:
    """Return one drug per code."""
    return _deduplicate_by_business_key(tables.drugs, "drug_code", "drug_key")


def lookup_by_code(tables: Tables, kind: str) -> DataFrame:
    """Return one row per code from a lookup table."""
    return _deduplicate_by_business_key(tables.lookup(kind), "code", "lookup_key")


def lookup_codes(tables: Tables, kind: str, output_column: str) -> DataFrame:
    """Select only the codes of a lookup table as ``output_column``, keeping duplicates."""
    return tables.lookup(kind).select(F.col("code").alias(output_column))


def lookup_names(tables: Tables, kind: str, **extra_columns: str) -> DataFrame:
    """Return a lookup as ``<kind>_key`` and ``<kind>_name``, plus aliased ``extra_columns``."""
    columns = {
        f"{kind}_key": "lookup_key",
        f"{kind}_name": "lookup_name",
        **extra_columns,
    }
    return tables.lookup(kind).select(*alias_columns(**columns))


def with_names(
    df: DataFrame, tables: Tables, *kinds: str, how: str = "left"
) -> DataFrame:
    """Add ``<kind>_name`` for each given kind by joining its lookup table on ``<kind>_key``."""
    for kind in kinds:
        df = df.join(lookup_names(tables, kind), f"{kind}_key", how)
    return df


def with_diagnosis_ranges(
    df: DataFrame, tables: Tables, how: str = "inner"
) -> DataFrame:
    """Join each row to every category whose code range contains its ``diagnosis_code``.

    Adds ``range_key``, ``range_name``, ``range_start``, ``range_end`` and ``range_specialities``
    (the codes of the specialities that treat the category).
    """
    ranges = tables.lookup("diagnosis_range").select(
        *alias_columns(
            range_key="lookup_key",
            range_name="lookup_name",
            range_start="code",
            range_end="code_end",
            range_specialities="related_codes",
        )
    )
    return text_range_join(
        df, ranges, "diagnosis_code", "range_start", "range_end", how
    )


def _deduplicate_by_business_key(
    df: DataFrame, business_key: str, surrogate_key: str
) -> DataFrame:
    return first_per_key(
        df.where(F.col(business_key).isNotNull()), [business_key], [surrogate_key]
    )
