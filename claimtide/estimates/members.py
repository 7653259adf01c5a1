"""Approximate distinct patient counts per drug, from incrementally loaded monthly sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.domain.facts import get_requested_drugs
from claimtide.functions.columns import all_not_null
from claimtide.plans.load import Delta, Load, Location, LoadResult, run_load
from claimtide.runtime import new_scratch_folder
from claimtide.sources.tables import Source, Tables, open_tables
from claimtide.stores.marks import TrackingType

# HyperLogLog with 2**13 registers: at most 8 KiB per sketch and a standard error near 1.2%.
SKETCH_BITS = 13

LOAD = Load("member_sketches", "request_id", TrackingType.KEY, first_mark=-(2**63))


def approx_members_per_drug(
    spark: SparkSession, source: Source, location: Location | None = None
) -> DataFrame:
    """Return the exact activity count and approximate distinct patient count per drug and year.

    Requests above the saved watermark are first aggregated into the stored sketches, which start
    empty unless ``location`` is given. Results are computed from the sketches only.
    """
    location = location or Location.under(new_scratch_folder(spark, "member-sketches"))
    return estimate_yearly_members(
        append_member_sketches(open_tables(spark, source), location).stored()
    )


def append_member_sketches(tables: Tables, location: Location) -> LoadResult:
    """Append one sketch per drug and month for the requests added since the last load."""

    def build_sketches(delta: Delta) -> DataFrame:
        is_new = F.col("request_id").between(delta.mark_before, delta.mark_after)
        return (
            get_requested_drugs(tables)
            .where(is_new)
            .join(
                delta.rows.where(all_not_null("member_id", "created_on")), "request_id"
            )
            .groupBy("drug_code", F.trunc("created_on", "month").alias("month"))
            .agg(
                F.count("*").alias("activity_count"),
                F.hll_sketch_agg("member_id", SKETCH_BITS).alias("members"),
            )
        )

    requests = tables.requests.select("request_id", "member_id", "created_on")
    return run_load(LOAD, requests, location, build_sketches, tables.live)


def estimate_yearly_members(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches by drug and year. A patient seen in several months counts once."""
    return sketches.groupBy("drug_code", F.year("month").alias("request_year")).agg(
        F.sum("activity_count").alias("activity_count"),
        F.hll_sketch_estimate(F.hll_union_agg("members")).alias("approx_members"),
    )
