"""Denormalized profile of policies with their currency and benefits."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimtide.domain.dimensions import lookup_names
from claimtide.functions.columns import alias_columns
from claimtide.plans.load import Load, Location
from claimtide.plans.profiles import Profile
from claimtide.sources.tables import Tables
from claimtide.stores.marks import TrackingType


def policy_details(tables: Tables) -> DataFrame:
    """Return one row per policy-benefit link, excluding those with an unknown currency or benefit."""
    benefit_links = tables.mapping("policy_benefit").select(
        *alias_columns(policy_key="from_key", benefit_key="to_key"), "is_covered"
    )
    benefits = benefit_links.join(
        lookup_names(tables, "benefit", benefit_code="code"), "benefit_key"
    )
    currencies = lookup_names(tables, "currency", currency_code="code")
    return (
        tables.policies.join(currencies, "currency_key")
        .join(benefits, "policy_key")
        .select(
            "policy_key",
            "payer_key",
            "start_date",
            "end_date",
            "currency_key",
            "premium",
            "annual_limit",
            "policy_code",
            "policy_name",
            "currency_name",
            "currency_code",
            "benefit_key",
            "benefit_code",
            "benefit_name",
            "is_covered",
        )
    )


POLICY_DETAILS = Profile(
    Load("policy_details_load", "policy_key", TrackingType.KEY), policy_details
)


def load_policy_details(tables: Tables, location: Location) -> DataFrame:
    """Append rows for policies with a key above the watermark and return the stored profile."""
    return POLICY_DETAILS.refresh(tables, location).stored()
