"""Tests for views, checks and networks on small synthetic datasets with hand-computed results."""

from datetime import date, timedelta

import pytest

from claimtide.catalog import CATALOG
from tests.comparison import collect_sorted_tuples
from tests.exchange import START, make_clinician, make_exchange_tables, make_rows

DAY = timedelta(days=1)
DIAGNOSIS_COLUMNS = "request_id diagnosis_code diagnosis_type"
ACTIVITY_COLUMNS = "request_id activity_type activity_code requested_amt"
RANGES = make_rows(
    "lookup_key kind code code_end related_codes",
    (1, "diagnosis_range", "A00", "A09", ["heart"]),
    (2, "diagnosis_range", "A09", "B99"),
    (3, "diagnosis_range", "Z99", "A00"),
)


@pytest.fixture
def result_of(spark, tables_of):
    """``result_of(job, rows, *columns)`` runs a catalog job and returns its sorted output rows."""
    return lambda job, rows, *columns: collect_sorted_tuples(
        CATALOG[job](spark, tables_of(**rows)), *columns
    )


def test_prior_activities_are_decided_undecided_or_unanswered(result_of):
    rows = make_exchange_tables("Prior", 3)
    rows["authorizations"].pop()
    payment = {"net_amt": 10, "payment_amt": 8, "patient_share": 2}
    rows["authorization_activities"] = [rows["authorization_activities"][0] | payment]
    assert result_of(
        "prior_activity_status", rows, "stage", "drug_status", "fully_approved"
    ) == [
        ("decided", "Approved", "Yes"),
        ("unanswered", "Rejected", "No"),
        ("undecided", "Rejected", "No"),
    ]


def test_erx_drop_reasons_enriched_lines_and_broken_references(result_of):
    rows = make_exchange_tables("eRx", 4)
    del rows["clinicians"][1], rows["authorizations"][2], rows["request_diagnoses"][3]
    expected_reasons = [(2, "unknown_clinician"), (3, "no_answer"), (4, "no_diagnosis")]
    assert result_of("erx_dropped_requests", rows) == expected_reasons
    lines = result_of("erx_enriched_lines", rows, "request_id", "clinician_name")
    assert lines == [(1, "Ada"), (2, None), (4, "Ada")]
    assert [
        check for check in result_of("broken_references", rows) if any(check[2:])
    ] == [
        ("authorization_activities.auth_key", 4, 0, 1, 1),
        ("requests.clinician_licence", 4, 0, 1, 1),
        ("requests.policy_key", 4, 4, 0, 0),
    ]


def test_diagnoses_match_ranges_in_code_point_order(result_of):
    diagnoses = [
        (1, "A09", "Principal"),
        (2, "A09.9", "Principal"),
        (2, "a05", "principal"),
    ]
    drugs = [(1, "Drug", "D1"), (1, "Drug", "D1"), (2, "Drug", "D1"), (2, "Drug", "D2")]
    rows = {
        "requests": make_rows(
            "request_id clinician_licence", (1, "C1"), (2, "C1"), (3, "C1")
        ),
        "request_diagnoses": make_rows(DIAGNOSIS_COLUMNS, *diagnoses),
        "request_activities": make_rows(ACTIVITY_COLUMNS, *drugs),
        "clinicians": [make_clinician(1, 1, "C1") | {"speciality_key": 9}],
        "lookups": [*RANGES, {"lookup_key": 9, "kind": "speciality", "code": "heart"}],
    }
    matches = result_of("diagnosis_range_match", rows, "diagnosis_code", "range_key")
    assert matches == [("A09", 1), ("A09", 2), ("A09.9", 2)]
    assert result_of("diagnosis_range_coverage", rows) == [
        ("A09", "overlapping", [1, 2], 1, False),
        ("a05", "uncovered", [], 1, False),
    ]
    expected_sets = [(1, ["A09"], [], []), (2, ["A09.9"], [], ["a05"]), (3, [], [], [])]
    assert result_of("request_diagnosis_sets", rows) == expected_sets
    assert result_of("speciality_mismatch", rows) == [(1, "heart", 2, 1, 0.5)]
    drug_mix = result_of(
        "diagnosis_category_drug_mix", rows, "range_key", "drug_code", "request_share"
    )
    assert drug_mix == [(1, "D1", 1.0), (2, "D1", 1.0), (2, "D2", 0.5)]


def test_licences_match_case_insensitively_and_are_validated_as_of_request_time(
    result_of,
):
    submissions = [(1, "p1 ", 0), (2, "p1", 1), (3, " P1", 9)]
    requests = [
        (n, licence, "C1", START + days * DAY) for n, licence, days in submissions
    ]
    rows = {
        "requests": make_rows(
            "request_id provider_licence clinician_licence created_on", *requests
        ),
        "providers": make_rows(
            "provider_key provider_licence", (1, "P1"), (2, "p1"), (3, "P1")
        ),
        "report_lines": [{"provider_licence": "P1"}] * 2,
        "clinicians": [
            make_clinician(1, 1, "C1")
            | {"licence_status": "ACTIVE", "active_to": date(2021, 1, 2)},
            make_clinician(20, 1, "C1") | {"licence_status": "Suspended"},
        ],
    }
    expected_matches = [
        (1, "p1 ", 1, "loose", 3),
        (2, "p1", 2, "exact", 3),
        (3, " P1", None, "none", 0),
    ]
    assert result_of("provider_match_ignoring_case", rows) == expected_matches
    assert result_of("ambiguous_business_keys", rows) == [("provider", "P1", [1, 3], 2)]
    expected_findings = [(1, "C1", None, "not_on_file"), (3, "C1", 1, "expired")]
    assert result_of("inactive_clinician_requests", rows) == expected_findings


def test_lines_are_priced_and_rolled_up_by_region_and_drug_class(result_of):
    sales = [("P1", "D1", 3), ("P1", "D2", 1), ("unknown", "D1", 3)]
    rows = {
        "report_lines": make_rows(
            "line_source line_date provider_licence drug_code quantity",
            *[("eRx", START, *line) for line in sales],
        ),
        "providers": make_rows(
            "provider_key provider_licence authority_key city_key", (1, "P1", 1, 2)
        ),
        "drugs": make_rows(
            "drug_key drug_code trade_name granular_unit unit_price scientific_codes",
            (1, "D1", "Brand", 2, 10, ["s", "s"]),
            (2, "D2", "Rival", 0, 10, ["s"]),
        ),
        "lookups": make_rows(
            "lookup_key kind code lookup_name related_codes",
            (1, "authority", None, "DHA"),
            (2, "city", None, "Harbour"),
            (3, "scientific", "s", None, ["g"]),
            (4, "generic", "g", "Generic", ["A1"]),
            (5, "atc", "A1"),
        ),
    }
    priced_lines = result_of("line_units_and_value", rows, "units", "line_value")
    assert priced_lines == [(None, None), (1.5, 20), (3.0, 30)]
    regions = result_of("consumption_by_region", rows)
    assert len(regions) == 7 and regions[-1] == ("total", None, None, None, 3, 2, 50)
    assert ("city", "DHA", "Harbour", None, 2, 2, 20) in regions
    assert result_of("generic_usage", rows) == [
        ("g", "2021-Q1", "Generic", "A1", 3, 2, 2)
    ]
    shares = result_of(
        "brand_share_in_class", rows, "trade_name", "class_share", "brand_rank"
    )
    assert shares == [("Brand", 2 / 3, 1), ("Rival", 1 / 3, 2)]
    assert result_of("provider_activity_docs", rows) == [
        (
            1,
            "P1",
            None,
            "Harbour",
            None,
            None,
            [("2021-01", 2, 0)],
            [("D1", 1), ("D2", 1)],
        )
    ]


def test_outliers_use_three_iqr_threshold_and_itemsets_need_support_of_five(result_of):
    amounts = [
        (n, "Lab", "L1", amount) for n, amount in enumerate([*range(1, 19), 45, 46])
    ]
    baskets = [(n, "Drug", code) for n in range(5) for code in ("D3", "D1", "D2")][:-1]
    rows = {"request_activities": make_rows(ACTIVITY_COLUMNS, *amounts, *baskets)}
    columns = "requested_amt", "lower_quartile", "upper_quartile"
    assert result_of("requested_amount_outliers", rows, *columns) == [(46, 5, 15)]
    assert result_of("frequent_drug_sets", rows) == [(["D1", "D3"], 2, 5)]


def test_episode_ends_after_gap_of_more_than_thirty_days(result_of):
    first_ts = START
    second_ts = START + 30 * DAY
    third_ts = START + 61 * DAY
    visits = [
        (n, 7, ts) for n, ts in enumerate([first_ts, second_ts, third_ts], start=1)
    ]
    rows = {
        "requests": make_rows("request_id member_id transaction_date", *visits),
        "request_diagnoses": make_rows(
            DIAGNOSIS_COLUMNS, (1, "B1", "Principal"), (1, "A1", "Principal")
        ),
        "request_activities": make_rows(
            ACTIVITY_COLUMNS, (1, "Lab", "L1", 5), (2, "Lab", "L1", 6)
        ),
    }
    expected_episodes = [
        (first_ts, second_ts, [1, 2], ["A1", "B1"], 11),
        (third_ts, third_ts, [3], [], 0),
    ]
    assert result_of("member_episode_docs", rows) == [(7, expected_episodes)]


def test_providers_are_connected_by_shared_clinicians_owners_and_areas(result_of):
    affiliations = [
        ("clinician_provider", *edge)
        for edge in [(1, 1), (1, 2), (2, 2), (2, 3), (3, 9)]
    ]
    ownership_edges = [
        ("provider_group", *edge) for edge in [(10, 11), (11, None), (12, 13), (13, 12)]
    ]
    areas = [(20, "a", None), (21, "b", ["a", "b"]), (22, "c", ["unknown"])]
    rows = {
        "providers": make_rows(
            "provider_key provider_licence parent_group_key area_key",
            *[(1, "P1", 10, 20), (2, "P2", 11, 21), (3, "P3", 12, 22), (4, "P4", 20)],
        ),
        "mappings": make_rows("kind from_key to_key", *affiliations),
        "lookups": make_rows(
            "kind lookup_key parent_key code related_codes",
            *ownership_edges,
            *[("area", key, None, code, related) for key, code, related in areas],
        ),
        "requests": make_rows(
            "request_id provider_licence", (1, "P1"), (2, "P2"), (3, "P3")
        ),
        "report_lines": [{"provider_licence": "P2"}] * 2,
    }
    expected_networks = [(1, 1, 3, 2), (2, 1, 3, 2), (3, 1, 3, 2), (4, 4, 1, 0)]
    assert result_of("provider_networks", rows) == expected_networks
    assert result_of("provider_group_owners", rows) == [
        (1, "owned", 11, 2, 2),
        (2, "owned", 11, 1, 2),
        (3, "circular", None, None, None),
        (4, "independent", None, None, None),
    ]
    assert result_of("related_area_catchments", rows) == [(20, 2, 2, 1), (22, 1, 1, 0)]
