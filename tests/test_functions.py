"""Tests for business rules and timestamp formatting, using hand-computed examples."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimtide.functions.aggregates import sorted_contains
from claimtide.functions.decisions import decision_flags
from claimtide.functions.pricing import line_value, quantity_in_packs
from claimtide.functions.text import collation_key
from claimtide.functions.times import format_document_time, hour_start, quarter_label
from tests.comparison import collect_sorted_tuples


def to_decimals(*values):
    return tuple(value and Decimal(value) for value in values)


@pytest.mark.parametrize(
    "authority, quantity, doses_per_pack, packs, value",
    [
        ("DHA", "45", 30, 1.5, "20"),
        ("DHA", "-45", 30, -1.5, "-10"),
        ("DHA", None, None, 1.0, "10"),
        ("DHA", "45", 0, None, None),
        ("HAAD", "2.5", 30, 2.5, "30"),
        ("dha", "2.5", 30, 2.5, "25"),
        (None, None, 30, None, "10"),
    ],
)
def test_computes_pack_quantity_and_line_value(
    frame, authority, quantity, doses_per_pack, packs, value
):
    line_df = frame(
        [(authority, doses_per_pack, *to_decimals(quantity, "10"))],
        "authority_name string, granular_unit int, quantity dec(12,2), unit_price dec(12,2)",
    )
    assert collect_sorted_tuples(line_df.select(quantity_in_packs(), line_value())) == [
        (packs, *to_decimals(value))
    ]


@pytest.mark.parametrize(
    "net, payment, share, flags",
    [
        ("0.30", "0.10", "0.20", ("Approved", "Yes")),
        ("0.31", "0.10", "0.20", ("Approved", "No")),
        ("5", "5", None, ("Approved", "No")),
        ("5", "0", "5", ("Rejected", "Yes")),
        (None, None, None, ("Rejected", "No")),
    ],
)
def test_decision_flags(frame, net, payment, share, flags):
    schema = "net_amt dec(12,2), payment_amt dec(12,2), patient_share dec(12,2)"
    decision_df = frame([to_decimals(net, payment, share)], schema)
    assert collect_sorted_tuples(decision_df.select(*decision_flags())) == [flags]


def test_timestamp_in_session_dst_gap_is_formatted_without_shift(frame):
    df = frame(
        [(datetime(2020, 3, 8, 2, 30, 59, 999_999),), (None,)], "t timestamp_ntz"
    )
    actual = collect_sorted_tuples(
        df.select(format_document_time("t"), hour_start("t"), quarter_label("t"))
    )
    assert actual == [
        (None,) * 3,
        ("2020/03/08 02:30:59", datetime(2020, 3, 8, 2), "2020-Q1"),
    ]


def test_collation_key_normalizes_only_ascii_case_and_trailing_spaces(frame):
    df = frame([(" ab  ",), ("é\t",)], "text string")
    assert collect_sorted_tuples(df.select(collation_key("text"))) == [
        (" AB",),
        ("é\t",),
    ]


def test_binary_search_matches_membership_across_array_lengths(frame):
    cases = [
        ([*range(0, 2 * size, 2)], n)
        for size in range(19)
        for n in range(-1, 2 * size + 1)
    ]
    df = frame(cases, "evens array<int>, n int")
    actual = df.withColumn("found", sorted_contains("evens", F.col("n"))).collect()
    assert [row.found for row in actual] == [row.n in row.evens for row in actual]
