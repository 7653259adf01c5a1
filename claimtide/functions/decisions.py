"""Expressions that derive the approval status of a requested line from the payer's decision.

The expressions read the columns of ``authorization_activities``. They are never null: a line
without a decision, or with a missing amount, counts as neither approved nor fully approved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimtide.functions.columns import is_true


def is_approved() -> Column:
    """Check whether the payment amount is positive."""
    return is_true(F.col("payment_amt") > 0)


def is_fully_approved() -> Column:
    """Check whether the payment plus the patient share exactly equals the net amount."""
    return is_true(F.col("net_amt") == F.col("payment_amt") + F.col("patient_share"))


def decision_flags() -> list[Column]:
    """Build the ``drug_status`` (Approved/Rejected) and ``fully_approved`` (Yes/No) columns."""
    return [
        F.when(is_approved(), "Approved").otherwise("Rejected").alias("drug_status"),
        F.when(is_fully_approved(), "Yes").otherwise("No").alias("fully_approved"),
    ]
