"""Tests for incremental runs of the document jobs and for the JSON export."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from claimtide.documents import current_prior_requests
from claimtide.documents.current_prescriptions import (
    current_erx_store,
    update_erx_documents,
)
from claimtide.documents.current_prior_requests import (
    current_prior_store,
    update_prior_documents,
)
from claimtide.documents.export import flatten_requests, read_exported_requests
from claimtide.documents.flat import upsert_decided_prescriptions
from claimtide.documents.prescription_builder import build_erx_documents
from claimtide.documents.prescriptions import refresh_clinicians, run_erx_job
from claimtide.documents.prior_requests import build_prior_documents, run_prior_job
from claimtide.documents.reference_links import UNSETTLED_ROWS_SETTING, ReferenceLinks
from claimtide.operators import subsets
from claimtide.plans.layout import Layout
from claimtide.sources.tables import open_tables
from claimtide.stores.marks import Watermark
from claimtide.stores.parquet import StoredTable
from tests.comparison import assert_same_rows, collect_sorted_tuples
from tests.exchange import START, make_clinician, make_decision, make_exchange_tables
from tests.failures import killed_at


@pytest.fixture
def layout(tmp_path):
    return Layout.under(str(tmp_path))


def test_late_decision_fully_rebuilds_only_affected_document(
    tables_of, layout, configure
):
    configure({UNSETTLED_ROWS_SETTING: 1})
    rows = make_exchange_tables("eRx", 2)
    run_erx_job(tables_of(**rows), layout, run_no=1)
    rows["authorization_activities"].append(make_decision(2**33, request=1))
    second_run = run_erx_job(tables_of(**rows), layout, run_no=2)
    actual = collect_sorted_tuples(
        second_run.stored(), "request_id", "activities.auth_activity_id", "last_run"
    )
    assert actual == [(1, [1, 2**33], 2), (2, [2], 1)]
    assert second_run.mark == 2**33


@pytest.mark.parametrize("late_table", ["authorizations", "requests"])
def test_latest_decision_is_deferred_until_late_parent_arrives(
    tables_of, layout, late_table
):
    rows = make_exchange_tables("eRx", 2)
    assert (
        run_erx_job(tables_of(**rows | {late_table: rows[late_table][:1]}), layout).mark
        == 1
    )
    assert collect_sorted_tuples(
        run_erx_job(tables_of(**rows), layout).stored(), "request_id"
    ) == [(1,), (2,)]


def test_latest_request_is_deferred_until_late_diagnosis_arrives(tables_of, layout):
    rows = make_exchange_tables("Prior", 2)
    run_prior_job(
        tables_of(**rows | {"request_diagnoses": rows["request_diagnoses"][:1]}), layout
    )
    assert run_prior_job(tables_of(**rows), layout).stored().count() == 2


def test_future_dated_outlier_does_not_advance_watermark(tables_of, layout):
    outlier = {"request_id": 99, "channel": "Prior", "created_on": datetime(2030, 1, 1)}
    for request_count in (1, 2):
        rows = make_exchange_tables("Prior", request_count)
        run = run_prior_job(
            tables_of(**rows | {"requests": [*rows["requests"], outlier]}), layout
        )
    assert (run.stored().count(), run.mark) == (2, datetime(2021, 1, 3))


@pytest.mark.parametrize(
    "channel, job", [("eRx", run_erx_job), ("Prior", run_prior_job)]
)
def test_rerun_is_noop_with_pending_rows(tables_of, layout, channel, job):
    rows = make_exchange_tables(channel, 2)
    tables = tables_of(**rows | {"request_diagnoses": rows["request_diagnoses"][:1]})
    first_run = job(tables, layout)
    second_run = job(tables, layout)
    assert (second_run.rows_taken, second_run.mark, second_run.version) == (
        0,
        first_run.mark,
        first_run.version,
    )


def test_links_resolve_old_reference_and_prune_unrelated_history(
    spark, tables_of, layout, configure
):
    configure({UNSETTLED_ROWS_SETTING: 100})
    auth_ref = F.md5((F.col("id") % 20_000).cast("string"))
    history_df = spark.range(-5, 30_000).select("id", F.lit("eRx"), auth_ref)
    tables = tables_of().replacing(
        requests=history_df.toDF("request_id", "channel", "auth_ref")
    )
    links = ReferenceLinks(spark, layout.links("test"), "eRx", "requests")
    for upper_bound in (15_000, 30_000, 30_000):
        links.extend(
            tables.replacing(
                requests=tables.requests.where(f"request_id < {upper_bound}")
            )
        )

    pruned_df = links.narrow(
        tables, tables.requests.where("request_id IN (-5, 7000)")
    ).requests
    assert collect_sorted_tuples(pruned_df, "request_id") == [
        (n,) for n in (-5, 7_000, 27_000, *range(29_900, 30_000))
    ]
    assert links.version() == 2


def test_outlier_id_does_not_advance_links_watermark(
    spark, tables_of, layout, configure
):
    configure({UNSETTLED_ROWS_SETTING: 10})
    ids = *range(1, 100), 10**9
    requests = [{"request_id": n, "channel": "eRx", "auth_ref": f"R{n}"} for n in ids]
    links = ReferenceLinks(spark, layout.links("test"), "eRx", "requests")
    links.extend(tables_of(requests=requests))
    assert links.note() == {"requests": 90}


def test_builds_document_for_late_request_in_linked_id_range(
    tables_of, layout, configure
):
    configure({UNSETTLED_ROWS_SETTING: 1})
    rows = make_exchange_tables("eRx", 4)
    initial_rows = {
        name: rows[name][1:] for name in ("requests", "authorization_activities")
    }
    run_erx_job(tables_of(**rows | initial_rows), layout)
    rows["authorization_activities"][0] = make_decision(2**33, request=1)
    stored_df = run_erx_job(tables_of(**rows), layout).stored()
    assert collect_sorted_tuples(stored_df, "request_id") == [(1,), (2,), (3,), (4,)]


def test_late_authorization_replaces_only_unanswered_document(spark, tables_of, layout):
    rows = make_exchange_tables("Prior", 2)
    for authorization in rows["authorizations"]:
        authorization["auth_sender"] = "Y1"
    initial_tables = tables_of(**rows | {"authorizations": rows["authorizations"][1:]})
    columns = "auth_sender", "decisions.activity_code", "last_run"
    stored_df = update_prior_documents(initial_tables, layout, run_no=1)
    assert collect_sorted_tuples(stored_df, *columns) == [
        (None, [None], 1),
        ("Y1", ["D1"], 1),
    ]

    stored_df = update_prior_documents(tables_of(**rows), layout, run_no=2)
    assert collect_sorted_tuples(stored_df, *columns) == [
        ("Y1", ["D1"], 1),
        ("Y1", ["D1"], 2),
    ]
    version = current_prior_store(spark, layout).version()
    update_prior_documents(tables_of(**rows), layout, run_no=3)
    assert current_prior_store(spark, layout).version() == version


def test_late_decision_does_not_rebuild_requests_with_adjacent_ids(
    tables_of, layout, monkeypatch
):
    rows = make_exchange_tables("Prior", 3)
    rebuilt_ids = []
    update_prior_documents(tables_of(**rows), layout, run_no=1)

    def record_and_build(requests, tables):
        rebuilt_ids.extend(collect_sorted_tuples(requests, "request_id"))
        return build_prior_documents(requests, tables)

    monkeypatch.setattr(
        current_prior_requests, "build_prior_documents", record_and_build
    )
    rows["authorization_activities"] += [
        make_decision(activity_id, request=2) | {"line_denial_code": "N1"}
        for activity_id in (-7, 4)
    ]
    stored_df = update_prior_documents(tables_of(**rows), layout, run_no=2)
    assert rebuilt_ids == [(2,)]
    assert collect_sorted_tuples(
        stored_df.where("last_run = 2"), "decisions.line_denial_code"
    ) == [([None, "N1"],)]


def test_incremental_update_matches_full_build_after_out_of_order_arrivals(
    spark, awkward, layout
):
    tables = open_tables(spark, awkward)
    fact_table_names = (
        "requests",
        "request_diagnoses",
        "authorizations",
        "authorization_activities",
    )
    sampled_tables = {
        name: tables[name].where(F.hash("*") % 3 != 0) for name in fact_table_names
    }
    update_prior_documents(tables.replacing(**sampled_tables), layout)
    stored_df = update_prior_documents(tables, layout).drop("last_run")
    assert_same_rows(
        stored_df.collect(), build_prior_documents(tables.requests, tables).collect()
    )


@pytest.mark.parametrize(
    "late_table", ["authorizations", "requests", "request_diagnoses"]
)
def test_prescription_is_inserted_when_older_row_arrives_late(
    spark, tables_of, layout, late_table
):
    rows = make_exchange_tables("eRx", 2)
    initial_tables = tables_of(**rows | {late_table: rows[late_table][1:]})
    assert collect_sorted_tuples(
        update_erx_documents(initial_tables, layout, run_no=1), "request_id"
    ) == [(2,)]

    stored_df = update_erx_documents(tables_of(**rows), layout, run_no=2)
    assert collect_sorted_tuples(stored_df, "request_id", "last_run") == [
        (1, 2),
        (2, 1),
    ]
    version = current_erx_store(spark, layout).version()
    update_erx_documents(tables_of(**rows), layout, run_no=3)
    assert current_erx_store(spark, layout).version() == version


def test_initial_run_builds_prescriptions_without_selecting_affected_requests(
    tables_of, layout, inputs_of
):
    materialized_dfs = inputs_of(subsets, "materialize")
    stored_df = update_erx_documents(
        tables_of(**make_exchange_tables("eRx", 2)), layout, run_no=1
    )
    assert collect_sorted_tuples(stored_df, "request_id", "last_run") == [
        (1, 1),
        (2, 1),
    ]
    assert ["request_id", "auth_ref"] not in [df.columns for df in materialized_dfs]


def test_incremental_run_pushes_down_decision_id_filter_and_diffs_only_stored_documents(
    tables_of, layout, monkeypatch, capsys
):
    update_erx_documents(tables_of(**make_exchange_tables("eRx", 3)), layout, run_no=1)
    rows = make_exchange_tables("eRx", 4)
    original_write = DataFrameWriter.parquet
    rows["authorization_activities"].append(make_decision(9, request=1))
    rows["request_diagnoses"] *= 2
    del rows["clinicians"][2]

    def explain_and_write(writer, path):
        writer._df.explain("formatted")
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    stored_df = update_erx_documents(tables_of(**rows), layout, run_no=2)
    actual = collect_sorted_tuples(
        stored_df, "request_id", "activities.auth_activity_id", "last_run"
    )
    assert actual == [(1, [1, 9], 2), (2, [2], 1), (4, [4], 2)]
    query_plans = capsys.readouterr().out
    assert "GreaterThanOrEqual(auth_activity_id,4)" in query_plans
    anti_join_pattern = (
        r"BroadcastHashJoin\nLeft keys \[1\]: \[key#.*\n.*\nJoin type: LeftAnti"
    )
    assert re.search(anti_join_pattern, query_plans)
    assert not re.search(r"hashpartitioning\(.*offset#", query_plans)


def test_master_data_change_updates_deletes_and_inserts_documents(tables_of, layout):
    rows = make_exchange_tables("eRx", 4)
    rows["clinicians"].pop()
    initial_tables = tables_of(**rows)
    rows["clinicians"] += [
        make_clinician(10, 1, "C1", "Renamed"),
        make_clinician(11, 2, "C4"),
    ]
    updated_tables = tables_of(**rows)

    store = run_erx_job(initial_tables, layout).table
    changes_df = refresh_clinicians(store, initial_tables, updated_tables)
    assert collect_sorted_tuples(changes_df, "request_id", "action") == [
        (1, "update"),
        (2, "delete"),
        (4, "insert"),
    ]
    assert_same_rows(
        store.read().collect(), build_erx_documents(updated_tables).collect()
    )


def test_flat_document_keeps_latest_decision(tables_of, layout):
    rows = make_exchange_tables("eRx", 2)
    location = layout.document_store("flat")
    upsert_decided_prescriptions(tables_of(**rows), location)
    rows["authorization_activities"] += [
        make_decision(9, request=1),
        make_decision(8, request=1),
    ]
    stored_df = upsert_decided_prescriptions(tables_of(**rows), location).stored()
    assert collect_sorted_tuples(stored_df, "request_id", "auth_activity_id") == [
        (1, 9),
        (2, 2),
    ]


def test_prior_job_recovers_from_crash_before_data_or_watermark_write(
    tables_of, layout
):
    run_prior_job(tables_of(**make_exchange_tables("Prior", 1)), layout, run_no=1)
    for failure_point in ((StoredTable, "append"), (Watermark, "save")):
        with killed_at(*failure_point):
            run_prior_job(
                tables_of(**make_exchange_tables("Prior", 2)), layout, run_no=2
            )
    stored_df = run_prior_job(
        tables_of(**make_exchange_tables("Prior", 3)), layout, run_no=3
    ).stored()
    expected = [(run_no, f"2021/01/0{run_no + 1} 00:00:00") for run_no in (1, 2, 3)]
    assert collect_sorted_tuples(stored_df, "run_no", "created_on") == expected


def test_requests_in_same_second_share_document_including_unanswered_lines(
    tables_of, layout
):
    rows = make_exchange_tables("Prior", 2)
    for request, micros in zip(rows["requests"], (0, 999_999), strict=True):
        request["created_on"] = START.replace(microsecond=micros)
    rows["authorizations"].pop()
    stored_df = run_prior_job(tables_of(**rows), layout).stored()
    actual = collect_sorted_tuples(
        stored_df, "decisions.activity_code", "decisions.drug_status"
    )
    assert actual == [([None, "D1"], ["Rejected", "Rejected"])]


# Synthetic documents that are deliberately malformed.
@pytest.mark.parametrize(
    "line",
    [
        '{"request_id": 1, "activities": [',
        '{"request_id": "one"}',
        '{"request_id": 1, "activities": [{"requested_amt": "much"}]}',
        '{"remarks": "no id"}',
    ],
)
def test_reading_export_fails_on_malformed_document(spark, tmp_path, line):
    (tmp_path / "part.json").write_text(line)
    with pytest.raises(
        Exception, match="MALFORMED_RECORD|FAILED_READ_FILE|no request_id"
    ):
        flatten_requests(read_exported_requests(spark, str(tmp_path))).collect()
