"""Clinician master history as a Type 2 slowly changing dimension (SCD)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.domain.dimensions import VERSION_ORDER
from claimtide.functions.columns import all_not_null
from claimtide.operators.ordered import OrderedGroups, next_row, previous_row
from claimtide.sources.tables import Source, open_tables
from claimtide.stores.parquet import overwrite_table

TRACKED_COLUMNS = (
    "clinician_licence",
    "speciality_key",
    "department_key",
    "facility_licence",
    "licence_status",
)


def clinician_history(
    spark: SparkSession, source: Source, path: str | None = None
) -> DataFrame:
    """Build the history of each clinician's licence, speciality, department, facility and status.

    A new validity period starts when any of the ``TRACKED_COLUMNS`` changes. Versions are ordered
    by ``updated_at`` regardless of arrival order; on ties, the last extracted version is kept.
    ``valid_to`` is exclusive and null for the current period. Overwrites the table at ``path``
    (a scratch folder if None) and returns the stored result.
    """
    dated_clinicians = open_tables(spark, source).clinicians.where(
        all_not_null("updated_at")
    )
    versions = dated_clinicians.select(
        "clinician_key", *VERSION_ORDER, *TRACKED_COLUMNS
    )
    period_starts = (
        OrderedGroups.of(versions, ["clinician_key"], VERSION_ORDER)
        .add(successor=next_row("updated_at"))
        .where(~F.col("successor.updated_at").eqNullSafe(F.col("updated_at")))
        .add(predecessor=previous_row(*TRACKED_COLUMNS))
        .where(~F.col("predecessor").eqNullSafe(F.struct(*TRACKED_COLUMNS)))
        .add(next_period=next_row("updated_at"))
    )
    periods = period_starts.rows.select(
        "clinician_key",
        F.col("updated_at").alias("valid_from"),
        F.col("next_period.updated_at").alias("valid_to"),
        F.col("next_period").isNull().alias("is_current"),
        *TRACKED_COLUMNS,
    )
    return overwrite_table(periods, path, "clinician_history")
