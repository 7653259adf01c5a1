"""Tests for single-table loads and master data jobs, using hand-computed expected rows."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from claimtide.documents.masters import (
    clinician_profiles,
    payer_profiles,
    provider_profiles,
)
from claimtide.plans import extracts
from claimtide.plans.layout import Layout
from claimtide.plans.load import Location
from claimtide.plans.master_data import master_data_load
from claimtide.plans.policy_details import load_policy_details
from claimtide.plans.static_dimensions import static_load_report
from claimtide.plans.whole_reload import load_reference_tables, reload_reference_tables
from claimtide.stores.marks import INITIAL_TIME_WATERMARK
from tests.comparison import collect_sorted_tuples
from tests.exchange import START, make_clinician, make_rows

DAY = timedelta(days=1)
LOOKUP_COLUMNS = "lookup_key kind code lookup_name parent_key"
MAPPING_COLUMNS = "from_key kind to_key is_covered"


@pytest.fixture
def location(tmp_path):
    return Location.under(str(tmp_path))


def test_appends_decisions_with_64_bit_ids_and_run_metadata(tables_of, location):
    rows = make_rows(
        "auth_activity_id payment_amt", (0, None), (5, Decimal("1.25")), (2**31, None)
    )
    for run_no, snapshot in enumerate([rows[:2], rows, rows], start=1):
        decisions_df = tables_of(
            authorization_activities=snapshot
        ).authorization_activities
        stored_df = extracts.append_decisions(decisions_df, location, run_no)
    actual = collect_sorted_tuples(
        stored_df, "auth_activity_id", "payment_amt", "run_no", "mark_after"
    )
    assert actual == [(5, 1.25, 1, 5), (2**31, None, 2, 2**31)]


def test_provider_extract_contains_only_latest_changes(tables_of, location):
    rows = make_rows(
        "provider_key updated_at", (1, START), (2, START), (3, START + DAY), (4, None)
    )
    for snapshot in (rows[:1], rows):
        stored_df = extracts.publish_provider_changes(
            tables_of(providers=snapshot).providers, location
        )
    assert collect_sorted_tuples(
        stored_df, "provider_key", "mark_before", "mark_after"
    ) == [(3, START, START + DAY)]


def test_clinician_merge_keeps_latest_version_after_late_and_replayed_batches(
    tables_of, tmp_path
):
    tied = make_clinician(5, 1, "tied") | {"version_id": 6}
    undated = make_clinician(9, 2, "undated") | {"updated_at": None}
    first_batch = [make_clinician(5, 1, "new"), undated]
    for batch in (
        first_batch,
        [make_clinician(1, 1, "old"), make_clinician(2, 2, "dated")],
        [tied],
        first_batch,
    ):
        versions_df = tables_of(clinicians=batch).clinicians
        stored_df = extracts.merge_clinician_versions(versions_df, str(tmp_path))
    assert collect_sorted_tuples(stored_df, "clinician_key", "clinician_licence") == [
        (1, "tied"),
        (2, "dated"),
    ]


def test_lookback_window_loads_late_requests_and_older_ones_are_reported_missing(
    tables_of, location
):
    timestamps = START, START - 2 * DAY, START - 3 * DAY, START + DAY
    rows = make_rows("request_id created_on", *enumerate(timestamps, start=1))
    for run_no, snapshot in enumerate([rows[:1], rows], start=1):
        requests_df = tables_of(requests=snapshot).requests
        stored_df = extracts.reload_requests(requests_df, location, run_no)
    actual = collect_sorted_tuples(
        extracts.get_reload_coverage(requests_df, stored_df).drop("created_on")
    )
    assert actual == [(1, 1, False), (2, 2, True), (3, None, False), (4, 2, False)]


def test_payer_profile_requires_type_and_benefit(spark, tables_of):
    lookups = make_rows(
        LOOKUP_COLUMNS,
        (1, "payer_type", None, "Insurer", None),
        (2, "payer", "Y1", "Complete", 1),
        (3, "payer", "Y2", "No benefit", 1),
        (4, "payer", "Y3", "Parent of another kind", 2),
        (6, "benefit", "DENTAL", None, 2),
        (5, "benefit", None, None, 2),
        (7, "benefit", "DENTAL", None, 4),
    )
    profiles_df = payer_profiles(spark, tables_of(lookups=lookups))
    actual = collect_sorted_tuples(profiles_df, "payer_name", "payer_type", "benefits")
    assert actual == [("Complete", "Insurer", [(5, None), (6, "DENTAL")])]


def test_provider_profile_requires_group_and_deduplicates_specialities(
    spark, tables_of
):
    speciality = "provider_speciality"
    group = "provider_group"
    tables = tables_of(
        providers=make_rows(
            "provider_key parent_group_key", (1, None), (2, 30), (3, None)
        ),
        lookups=make_rows(
            LOOKUP_COLUMNS,
            (10, "category", None, "Surgical"),
            (20, speciality, None, "Heart", 10),
            (21, speciality, None, "Eyes", 30),
            (30, group),
            (31, group),
        ),
        mappings=make_rows(
            MAPPING_COLUMNS,
            *[(1, speciality, 20), (1, speciality, 20), (1, speciality, 21)],
            *[
                (1, group, 30),
                (1, group, 31),
                (2, speciality, 20),
                (2, group, 20),
                (3, group, 30),
            ],
        ),
    )
    actual = collect_sorted_tuples(
        provider_profiles(spark, tables), "provider_key", "specialities"
    )
    assert actual == [(1, [("Eyes", None), ("Heart", "Surgical")])]


def test_clinician_profile_uses_only_current_version(spark, tables_of):
    lookup_keys = {"speciality_key": 1, "category_key": 2, "department_key": 3}
    lookups = [(1, "speciality", None, "Heart"), (2, "category"), (3, "department")]
    mappings = [
        ("clinician_language", 5),
        ("clinician_language", 4),
        ("clinician_provider", 7),
    ]
    tables = tables_of(
        clinicians=[
            make_clinician(1, 1, "C1", "Former name") | lookup_keys,
            make_clinician(2, 1, "C1", "Ada") | lookup_keys,
            make_clinician(3, 2, "C2") | lookup_keys,
            make_clinician(4, 2, "C2", "Left the department"),
        ],
        providers=make_rows("provider_key provider_name", (7, "North")),
        lookups=make_rows(
            LOOKUP_COLUMNS,
            *lookups,
            (4, "language", "ur", "Urdu"),
            (5, "language", "xx"),
        ),
        mappings=make_rows(
            MAPPING_COLUMNS,
            *[(key, *mapping) for key in (1, 1, 2) for mapping in mappings],
        ),
    )
    columns = (
        "clinician_name",
        "speciality_name",
        "provider_details",
        "language_details",
    )
    assert collect_sorted_tuples(clinician_profiles(spark, tables), *columns) == [
        ("Ada", "Heart", [("North", None, None)], [(None, "xx"), ("Urdu", "ur")])
    ]


def test_policy_details_keep_duplicate_benefits_and_require_currency(
    tables_of, location
):
    benefit = "policy_benefit"
    policies = make_rows("policy_key currency_key", (1, 8), (2, 9), (3, 8))
    lookups = make_rows(
        LOOKUP_COLUMNS, (8, "currency", "AED"), (9, "benefit", "DENTAL")
    )
    mappings = [(1, benefit, 9, True)] * 2 + [
        (2, benefit, 9),
        (3, benefit, 9),
        (3, benefit, 8),
    ]
    for snapshot in (policies[:1], policies):
        tables = tables_of(
            policies=snapshot,
            lookups=lookups,
            mappings=make_rows(MAPPING_COLUMNS, *mappings),
        )
        stored_df = load_policy_details(tables, location)
    actual = collect_sorted_tuples(
        stored_df, "policy_key", "currency_code", "benefit_code", "is_covered"
    )
    assert actual == [(1, "AED", "DENTAL", True)] * 2 + [(3, "AED", "DENTAL", None)]


@pytest.fixture
def masters(tables_of):
    lookups = (1, "city", START), (2, "city"), (7, "payer")
    return tables_of(
        clinicians=[make_clinician(1, 1, "C1"), make_clinician(2, 1, "C1")],
        providers=make_rows(
            "provider_key updated_at", (1, None), (2, datetime(1900, 1, 1))
        ),
        lookups=make_rows("lookup_key kind updated_at", *lookups),
    )


def test_master_data_load_report_is_unchanged_on_rerun(spark, masters, tmp_path):
    layout = Layout.under(str(tmp_path))
    first_report, second_report = (
        collect_sorted_tuples(master_data_load(spark, masters, layout))
        for _ in range(2)
    )
    assert first_report == second_report and len(first_report) == 22
    assert ("providers", 0, INITIAL_TIME_WATERMARK, None) in first_report
    assert [row for row in first_report if row[1]] == [
        ("city", 1, START, None),
        ("clinicians", 1, START + 2 * DAY, None),
        ("payer", 1, None, 7),
    ]


def test_static_load_reports_extracted_and_stored_row_counts(masters, tmp_path):
    report_df = static_load_report(masters, Layout.under(str(tmp_path)), 1).where(
        "rows_taken > 0"
    )
    actual = collect_sorted_tuples(report_df, "load_name", "rows_taken", "rows_stored")
    assert actual == [("clinicians", 2, 1), ("payer", 1, 1)]


def test_full_reload_inserts_undated_rows_and_can_lower_watermark(masters, tmp_path):
    layout = Layout.under(str(tmp_path))
    load_reference_tables(masters, layout)
    updated_tables = masters.replacing(lookups=masters.lookups.where("lookup_key = 1"))
    changes_df = reload_reference_tables(updated_tables, layout)
    assert collect_sorted_tuples(
        changes_df, "profile_name", "row_key", "change", "mark_time", "mark_key"
    ) == [
        ("lookups", 1, "unchanged", None, 1),
        ("lookups", 2, "deleted", None, 1),
        ("lookups", 7, "deleted", None, 1),
        ("providers", 1, "inserted", datetime(1900, 1, 1), None),
        ("providers", 2, "inserted", datetime(1900, 1, 1), None),
    ]
