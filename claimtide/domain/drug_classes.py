"""Drug classification hierarchy: drug -> scientific name -> generic -> therapeutic (ATC) class.

Every relationship is many-to-many. Paths are resolved and aggregated on the small master tables
before joining to fact rows, so a drug with multiple paths is not double-counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.functions.columns import alias_columns
from claimtide.sources.tables import Tables


def get_generics(tables: Tables) -> DataFrame:
    """Return the maximum ``generic_name``, ``atc_code`` and ``atc_name`` per ``generic_code``."""
    generics = tables.lookup("generic").select(
        *alias_columns(generic_code="code", generic_name="lookup_name"),
        F.explode_outer("related_codes").alias("listed_code"),
    )
    atc_classes = tables.lookup("atc").select(
        *alias_columns(atc_code="code", atc_name="lookup_name")
    )
    joined_df = generics.join(
        atc_classes, F.col("listed_code") == F.col("atc_code"), "left"
    )
    return aggregate_max_classes(joined_df, ["generic_code"])


def with_generics(drugs: DataFrame, tables: Tables) -> DataFrame:
    """Return one row per drug and path to a generic, with the columns from ``get_generics``.

    These columns are null for paths with no matching generic and for drugs with no paths.
    """
    scientific_to_generic = tables.lookup("scientific").select(
        F.col("code").alias("scientific_code"),
        F.explode("related_codes").alias("listed_code"),
    )
    return (
        drugs.withColumn("scientific_code", F.explode_outer("scientific_codes"))
        .join(scientific_to_generic, "scientific_code", "left")
        .join(
            get_generics(tables), F.col("listed_code") == F.col("generic_code"), "left"
        )
        .drop("scientific_code", "listed_code")
    )


def aggregate_max_classes(df: DataFrame, keys: list[str]) -> DataFrame:
    """Group by ``keys`` and take the maximum of each of the three class columns independently."""
    columns = "atc_code", "atc_name", "generic_name"
    return df.groupBy(*keys).agg(*[F.max(column).alias(column) for column in columns])
