"""Tests for reports and audits on small synthetic datasets with hand-computed results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from claimtide.documents.history import clinician_history
from claimtide.documents.requests import latest_answer_per_request
from claimtide.quality import marks
from claimtide.quality.timing import duplicate_submissions
from claimtide.reports import answers, claims, exposure
from claimtide.reports.consumption import consumption_report
from claimtide.reports.drug_usage import top_prescribers
from claimtide.reports.prescribing import early_refills
from claimtide.reports.regimens import co_prescribed_drugs
from claimtide.reports.sheets import consumption_report_sheets
from claimtide.reports.spending import monthly_drug_consumption
from tests.comparison import collect_sorted_tuples
from tests.exchange import START, make_clinician, make_exchange_tables, make_rows

DAY = timedelta(days=1)
MINUTE = timedelta(minutes=1)
SECOND = timedelta(seconds=1)
LINE_COLUMNS = (
    "auth_ref line_source line_date drug_code quantity provider_licence sender_licence"
)
ANSWER_COLUMNS = "auth_key channel auth_ref answered_on"
PAYMENT_COLUMNS = "auth_key payment_amt net_amt patient_share line_denial_code"


def test_consumption_uses_highest_priority_source_and_prices_by_authority(
    spark, tables_of
):
    period_end = datetime(2021, 3, 31)
    tables = tables_of(
        report_lines=make_rows(
            LINE_COLUMNS,
            *[("A", "eRx", START, "D1", 25, "doses")] * 2,
            ("A", "Claim", START, "D1", 99, "doses"),
            ("B", "Prior", period_end, "D1", Decimal("2.5"), "packs"),
            (None, "Claim", START, "D1", Decimal("1.5"), "unknown", "S9"),
            # This claim is superseded by a line that the report's date and drug filters exclude.
            ("C", "Claim", START, "D1", 7, "doses"),
            ("C", "Prior", datetime(2019, 1, 1), "D2", 1, "doses"),
            ("D", "eRx", period_end + SECOND, "D1", 1, "doses"),
        ),
        providers=make_rows(
            "provider_licence provider_name authority_key",
            ("doses", "North", 1),
            ("packs", "Sea", 2),
        ),
        drugs=make_rows(
            "drug_code granular_unit unit_price scientific_codes", ("D1", 10, 4, ["s"])
        ),
        lookups=make_rows(
            "lookup_key kind code lookup_name related_codes",
            (1, "authority", None, "DHA"),
            (2, "authority", None, "HAAD"),
            (3, "report_drug", "D1"),
            (4, "scientific", "s", None, ["g"]),
            (5, "generic", "g", "Generic", ["A1", "B2"]),
            (6, "atc", "A1", "Zeta"),
            (7, "atc", "B2", "Alpha"),
        ),
    )
    columns = (
        "line_source",
        "hospital_clinic",
        "units",
        "line_value",
        "atc_code",
        "atc_name",
    )
    assert collect_sorted_tuples(consumption_report(spark, tables), *columns) == [
        ("Claim", "S9", 1.5, 6.0, "B2", "Zeta"),
        ("Prior", "Sea", 2.5, 12.0, "B2", "Zeta"),
        ("eRx", "North", 2.5, 12.0, "B2", "Zeta"),
    ]


def test_csv_sheets_distinguish_null_from_any_string(spark, tables_of, tmp_path):
    senders = [None, "", " padded ", '"', "\\N", "a,b\nc"]
    lines = make_rows(
        LINE_COLUMNS,
        *[(None, "eRx", START, "D1", 1, None, sender) for sender in senders],
    )
    tables = tables_of(report_lines=lines)
    path = tmp_path / "sheets"
    sheets_df = consumption_report_sheets(spark, tables, str(path), drug_codes=["D1"])
    assert collect_sorted_tuples(sheets_df, "Sender Licence") == [
        (sender,) for sender in senders
    ]
    assert ",,," in "".join(file.read_text() for file in path.glob("*.csv"))


def test_missed_answers_count_only_requests_that_have_a_document(spark, tables_of):
    rows = make_exchange_tables("Prior", 4)
    rows["request_diagnoses"].pop()
    delays = [(1, 0 * MINUTE), (2, MINUTE), (3, 0 * MINUTE), (3, DAY), (4, DAY)]
    answer_rows = [
        (i, "Prior", f"R{n}", START + n * DAY + delay)
        for i, (n, delay) in enumerate(delays)
    ]
    rows["authorizations"] = make_rows(ANSWER_COLUMNS, *answer_rows)
    actual = collect_sorted_tuples(marks.missed_prior_answers(spark, tables_of(**rows)))
    assert actual == [("Y1", "2021-01", 3, 1, 1)]


def test_overlap_sizing_uses_watermark_shared_by_both_channels(spark, tables_of):
    arrivals = [
        ("eRx", START),
        ("Prior", START - MINUTE),
        ("Prior", START),
        ("eRx", START + DAY),
    ]
    requests = make_rows(
        "request_id channel created_on", *[(n, *r) for n, r in enumerate(arrivals)]
    )
    actual = collect_sorted_tuples(
        marks.request_overlap_sizing(spark, tables_of(requests=requests))
    )
    assert actual == [("Prior", 2, 1, 61, 61)]


def test_counts_null_placeholder_and_duplicate_tracking_timestamps(spark, tables_of):
    timestamps = [
        None,
        datetime(1900, 1, 1),
        datetime(1900, 1, 1),
        START,
        START,
        START,
        START + DAY,
    ]
    tables = tables_of(drugs=make_rows("drug_key updated_at", *enumerate(timestamps)))
    actual = collect_sorted_tuples(marks.tracking_time_fitness(spark, tables))
    assert actual == [("drugs", "updated_at", 7, 1, 2, 3, 3)]


def test_approval_rates_and_denial_reasons(spark, tables_of):
    tables = tables_of(
        authorizations=make_rows(
            f"{ANSWER_COLUMNS} auth_sender auth_receiver denial_code",
            (1, "eRx", "A", START, "Y", "P", "N1"),
        ),
        authorization_activities=make_rows(
            PAYMENT_COLUMNS,
            (1, 8, 10, 2),
            (1, 5, 10, None),
            (1, 0, 30, 0),
            (1, None, 40, 0, "N2"),
            (9, 1),
        ),
    )
    rates_df = answers.payer_approval_rates(spark, tables)
    assert collect_sorted_tuples(rates_df) == [
        ("Y", "eRx", "2021-01", 4, 2, 1, 0.5, 0.25, 90, 13)
    ]
    reasons_df = answers.denial_reason_ranking(spark, tables)
    assert collect_sorted_tuples(reasons_df) == [
        ("P", 1, "N2", None, 1, 40),
        ("P", 2, "N1", None, 1, 30),
    ]


def test_turnaround_revisions_latest_answers_and_pending_requests(spark, tables_of):
    requests = [
        (n, "eRx", ref, START) for n, ref in enumerate(["A", "B", None], start=1)
    ]
    delays = [(1, "A", -5), (2, "A", 10), (3, "A", 90), (4, "B", 30), (5, None, 1)]
    tables = tables_of(
        requests=make_rows("request_id channel auth_ref created_on", *requests),
        authorizations=make_rows(
            ANSWER_COLUMNS, *[(n, "eRx", r, START + s * SECOND) for n, r, s in delays]
        ),
        authorization_activities=make_rows(PAYMENT_COLUMNS, (1, 0), (3, 4), (3, 3)),
    )
    assert collect_sorted_tuples(answers.answer_turnaround(spark, tables)) == [
        (None, "eRx", 3, 2, 10, 30, 30)
    ]
    revised_df = answers.revised_answer_outcomes(spark, tables)
    assert collect_sorted_tuples(revised_df) == [("eRx", "A", 3, 1, 0, 7, "overturned")]
    latest_df = latest_answer_per_request(spark, tables)
    actual = collect_sorted_tuples(
        latest_df, "request_id", "answer_count", "auth_key", "payment_total"
    )
    assert actual == [(1, 3, 3, 7), (2, 1, 4, None), (3, 0, None, None)]
    pending_df = exposure.pending_request_aging(spark, tables)
    assert collect_sorted_tuples(pending_df) == [(None, "eRx", "90+", 1, 0, START)]


def test_policy_limit_breach_persists_and_authorization_bounds_are_inclusive(
    spark, tables_of
):
    requests = [(n, "eRx", f"R{n}", START + n * DAY, 1, 1) for n in (1, 2, 3)]
    periods = [
        (n, "eRx", f"R{n}", START + n * DAY, START + (n + 1) * DAY) for n in (1, 2, 3)
    ]
    tables = tables_of(
        requests=make_rows(
            "request_id channel auth_ref created_on member_id policy_key", *requests
        ),
        authorizations=make_rows(
            "auth_key channel auth_ref valid_from valid_to", *periods
        ),
        authorization_activities=make_rows(PAYMENT_COLUMNS, (1, 100), (2, 1), (3, -50)),
        policies=make_rows("policy_key annual_limit", (1, 100)),
    )
    assert collect_sorted_tuples(exposure.policy_limit_usage(spark, tables)) == [
        (1, 1, 2021, 51, 100, 2)
    ]
    assert collect_sorted_tuples(exposure.open_authorizations_daily(spark, tables)) == [
        (None, date(2021, 1, 2), 1, 100),
        (None, date(2021, 1, 3), 2, 101),
        (None, date(2021, 1, 4), 1, 1),
    ]


def test_claims_are_reconciled_against_requests(spark, tables_of):
    lines = [("A", "eRx", "D1", 2), ("A", "Prior", "D1", 9), ("A", "Prior", "D2", None)]
    lines += [("A", "Claim", "D1", 3)] * 2 + [("A", "Claim", "D3", 1)]
    lines += [
        ("B", "Claim", "D1", 1),
        ("B", "Claim", "D2", 1),
        (None, "Claim", "D1", 1),
    ]
    tables = tables_of(
        report_lines=make_rows("auth_ref line_source drug_code quantity", *lines)
    )
    assert collect_sorted_tuples(claims.unauthorized_claims(spark, tables)) == [
        (None, None, 5, 1, 2, 1)
    ]
    assert collect_sorted_tuples(claims.source_reconciliation(spark, tables)) == [
        ("A", "D1", 2, 9, 3, "over"),
        ("A", "D2", None, 1, None, "not_claimed"),
        ("A", "D3", None, None, 1, "not_requested"),
    ]


def test_monthly_consumption_skips_empty_months_and_prescribers_are_ranked(
    spark, tables_of
):
    sales = [(1, 2, "C2"), (2, 3, "C1"), (2, None, "C1"), (4, 1, "C3")]
    lines = [("eRx", "D1", datetime(2021, month, 1), *rest) for month, *rest in sales]
    tables = tables_of(
        report_lines=make_rows(
            "line_source drug_code line_date quantity clinician_licence", *lines
        ),
        drugs=make_rows("drug_key drug_code unit_price", (2, "D1", 99), (1, "D1", 10)),
        clinicians=[make_clinician(1, 1, "C1")],
    )
    assert collect_sorted_tuples(monthly_drug_consumption(spark, tables)) == [
        ("D1", "2021-01", 1, 0, 20, 0, 20),
        ("D1", "2021-02", 2, 0, 40, 20, 60),
        ("D1", "2021-04", 1, 0, 10, 0, 70),
    ]
    assert collect_sorted_tuples(top_prescribers(spark, tables)) == [
        ("D1", 1, "C1", "Ada", 2, 0.5),
        ("D1", 2, "C2", None, 1, 0.25),
        ("D1", 3, "C3", None, 1, 0.25),
    ]


def test_early_refills_duplicate_submissions_and_co_prescribed_drugs(spark, tables_of):
    visits = [
        (1, "A", 0, "P1"),
        (2, "A", 1, "P1"),
        (3, "B", 7, "P2"),
        (4, "C", 15, "P2"),
    ]
    requests = [
        (n, "eRx", 1, ref, provider, *[START + d * DAY] * 2)
        for n, ref, d, provider in visits
    ]
    drugs = [(n, "Drug", code) for n in (1, 2, 3) for code in ("D1", "D2")] + [
        (4, "Drug", "D1")
    ]
    columns = "request_id channel member_id auth_ref provider_licence transaction_date created_on"
    tables = tables_of(
        requests=make_rows(columns, *requests),
        request_activities=make_rows("request_id activity_type activity_code", *drugs),
    )
    expected_refills = [(3, code, 1, 1, 7, True) for code in ("D1", "D2")]
    assert collect_sorted_tuples(early_refills(spark, tables)) == expected_refills
    assert collect_sorted_tuples(duplicate_submissions(spark, tables)) == [
        (2, 1, 86_400, True)
    ]
    assert collect_sorted_tuples(co_prescribed_drugs(spark, tables)) == [
        ("D1", "D2", 3, 4, 3, 1.0)
    ]


def test_reverting_to_earlier_licence_starts_new_validity_period(spark, tables_of):
    versions = [(4, 1, "C1"), (1, 1, "C1"), (2, 1, "C1", "Renamed"), (3, 1, "C2")]
    tables = tables_of(clinicians=[make_clinician(*version) for version in versions])
    history_df = clinician_history(spark, tables)
    assert collect_sorted_tuples(
        history_df, "valid_from", "valid_to", "clinician_licence"
    ) == [
        (START + DAY, START + 3 * DAY, "C1"),
        (START + 3 * DAY, START + 4 * DAY, "C2"),
        (START + 4 * DAY, None, "C1"),
    ]
