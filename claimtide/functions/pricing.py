"""Pack quantities and prices of drug lines under the rules of the provider's licensing authority.

The expressions read ``quantity``, ``granular_unit`` (doses per pack), ``unit_price`` (per pack)
and ``authority_name``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Both authorities bill whole packs. DHA providers report doses; HAAD providers report packs.
DOSE_AUTHORITY = "DHA"
PACK_AUTHORITY = "HAAD"

VALUE_TYPE = "decimal(38,4)"


def quantity_in_packs() -> Column:
    """Return the quantity in packs as a double, or null if converting with a pack size of 0."""
    authority = F.col("authority_name")
    quantity = _quantity_or_one().cast("double")
    return (
        F.when(authority == DOSE_AUTHORITY, _doses_to_packs(quantity))
        .when(authority == PACK_AUTHORITY, quantity)
        .otherwise(F.col("quantity").cast("double"))
    )


def line_value() -> Column:
    """Compute the exact line price. DHA and HAAD round partial packs up to whole packs."""
    authority = F.col("authority_name")
    quantity = _quantity_or_one()
    billed_quantity = (
        F.when(authority == DOSE_AUTHORITY, F.ceil(_doses_to_packs(quantity)))
        .when(authority == PACK_AUTHORITY, F.ceil(quantity))
        .otherwise(quantity)
    )
    return (F.col("unit_price") * billed_quantity).cast(VALUE_TYPE)


def _quantity_or_one() -> Column:
    return F.coalesce("quantity", F.lit(1))


def _doses_to_packs(doses: Column) -> Column:
    return F.try_divide(doses, F.coalesce("granular_unit", F.lit(1)))
