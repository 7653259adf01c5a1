"""Time-based split into training and scoring sets for the request models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide.domain.facts import ANSWER_JOIN_KEYS
from claimtide.functions.columns import all_not_null
from claimtide.functions.times import time_literal
from claimtide.operators.ranking import first_per_key
from claimtide.sources.tables import Tables

CUTOFF = date(2021, 1, 1)
"""Default training cutoff date."""


def get_first_answers(tables: Tables) -> DataFrame:
    """Return the first answer received for each channel and ``auth_ref``."""
    return first_per_key(
        tables.authorizations.where(all_not_null("auth_ref")),
        ANSWER_JOIN_KEYS,
        ["auth_key"],
    )


def is_settled(cutoff: date) -> Column:
    """Return whether a request was both created and answered before the cutoff."""
    return ~is_new(cutoff) & (F.col("answered_on") < time_literal(cutoff))


def is_new(cutoff: date) -> Column:
    """Return whether a request was created on or after the cutoff; null without a timestamp."""
    return F.col("created_on") >= time_literal(cutoff)
