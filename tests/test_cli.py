"""End-to-end tests for the CLI."""

import json
from datetime import date, datetime

import pytest

from claimtide.catalog import CATALOG
from claimtide.cli import main
from claimtide.documents.current_prior_requests import current_prior_store
from claimtide.documents.prescriptions import erx_store
from claimtide.documents.prior_requests import prior_store
from claimtide.plans.layout import Layout
from claimtide.quality.marks import profile_drift
from claimtide.reports.consumption import consumption_report
from claimtide.stores.parquet import KeyedTable, StoredTable
from claimtide.stores.search_index import BulkFolder
from tests.awkward_tables import write_tables
from tests.comparison import assert_same_rows, collect_sorted_tuples
from tests.exchange import make_clinician, make_exchange_tables

STATIC_JOB = "--job", "static_dimension_load"
ERX_JOB = "--job", "erx_request_docs"


@pytest.fixture
def state(tmp_path):
    return f"{tmp_path}/state"


@pytest.fixture
def source_of(spark, tmp_path_factory):
    def write_source(rows):
        source_dir = tmp_path_factory.mktemp("source")
        write_tables(source_dir, rows)
        return str(source_dir)

    return write_source


def make_load_entry(name: str, **overrides) -> dict:
    defaults = {"source": "requests", "tracking_column": "request_id", "kind": "key"}
    return {
        "name": name,
        "data": f"{name}/data",
        "mark": f"{name}/mark",
        **defaults,
        **overrides,
    }


def test_list_prints_all_jobs(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        CATALOG
    )


def test_documents_are_built_published_and_compacted(
    spark, source_of, state, tmp_path, capsys
):
    source = source_of(make_exchange_tables("eRx", 2))
    job_args = ["--job", "erx_request_docs", "--job", "static_dimension_load"]
    assert main(["cycle", "--source", source, "--state", state, *job_args]) == 0
    assert collect_sorted_tuples(
        erx_store(spark, Layout.under(state)).read(), "request_id"
    ) == [(1,), (2,)]
    assert not prior_store(spark, Layout.under(state)).exists()

    assert main(["publish", "--state", state, "--bulk-folder", f"{tmp_path}/bulk"]) == 0
    assert spark.read.text(f"{tmp_path}/bulk/*").count() == 4

    assert main(["compact", "--state", state]) == 0
    assert capsys.readouterr().out.endswith("erx_requests/batch_no=1\n")
    assert erx_store(spark, Layout.under(state)).read().count() == 2


def test_reload_repairs_drift_missed_by_watermarks(spark, source_of, state, tmp_path):
    rows = make_exchange_tables("eRx", 2)
    assert (
        main(["cycle", "--source", source_of(rows), "--state", state, *STATIC_JOB]) == 0
    )
    assert (
        collect_sorted_tuples(
            profile_drift(spark, source_of(rows), Layout.under(state))
        )
        == []
    )

    rows["clinicians"].pop()
    rows["lookups"][0]["lookup_name"] = "renamed"
    rows["drugs"].append({"drug_key": 2, "updated_at": None})
    source = source_of(rows)
    path_args = [
        "--source",
        source,
        "--output",
        f"{tmp_path}/drift",
        "--set",
        f"layout={state}",
    ]
    assert main(["report", "profile_drift", *path_args]) == 0
    drift = collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/drift"))
    assert drift == [
        ("clinicians", 2, "deleted"),
        ("drugs", 2, "missing"),
        ("payer", 1, "stale"),
    ]

    assert main(["reload", "--source", source, "--state", state]) == 0
    assert (
        collect_sorted_tuples(profile_drift(spark, source, Layout.under(state))) == []
    )


def test_failed_loads_are_reported_without_blocking_others(
    spark, source_of, tmp_path, capsys
):
    entries = [
        make_load_entry(
            "loaded", where="request_id > 1", mode="upsert", key=["channel"]
        ),
        make_load_entry("unknown_source", source="request"),
        make_load_entry("bad_filter", where="colour = 'red'"),
        make_load_entry("unknown_column", mode="merge", key=["colour"]),
        make_load_entry("wrong_type", kind="timestamp"),
    ]
    config_path = tmp_path / "loads.json"
    state_dir = tmp_path / "state"
    config_path.write_text(json.dumps({"loads": entries}))
    source = source_of(make_exchange_tables("eRx", 3))
    assert (
        main(
            [
                "load",
                str(config_path),
                "--source",
                source,
                "--state",
                str(state_dir),
                "--report",
            ]
        )
        == 1
    )

    report = capsys.readouterr().out.replace(" ", "")
    assert all(f"|{entry['name']}|{entry['name']}|" in report for entry in entries)
    assert [load_dir.name for load_dir in state_dir.iterdir()] == ["loaded"]
    stored_df = KeyedTable(spark, f"{state_dir}/loaded/data", ["channel"]).read()
    assert collect_sorted_tuples(stored_df, "request_id") == [(3,)]


@pytest.mark.parametrize(
    "second, message",
    [
        (make_load_entry("second", colour="red"), "unknown settings"),
        (make_load_entry("second", mark="first/mark"), "must not share"),
        (make_load_entry("second", query="SELECT 1"), "either a source or a query"),
        (make_load_entry("second", index="things"), "needs the mode upsert"),
    ],
)
def test_invalid_config_fails_before_any_load_runs(awkward, tmp_path, second, message):
    config_path = tmp_path / "loads.json"
    state_dir = tmp_path / "state"
    config_path.write_text(json.dumps({"loads": [make_load_entry("first"), second]}))
    with pytest.raises(ValueError, match=message):
        main(
            [
                "load",
                str(config_path),
                "--source",
                str(awkward),
                "--state",
                str(state_dir),
            ]
        )
    assert not state_dir.exists()


def test_report_applies_and_validates_parameters(spark, awkward, tmp_path):
    output_path = f"{tmp_path}/report"
    path_args = ["--source", str(awkward), "--output", output_path]
    parameters = ["--set", "start=2020-07-01", "--set", "drug_codes=D1,D3"]
    assert main(["report", "consumption_report", *path_args, *parameters]) == 0

    actual_df = spark.read.parquet(output_path)
    assert set(collect_sorted_tuples(actual_df, "drug_code")) == {("D1",), ("D3",)}
    assert collect_sorted_tuples(actual_df, "line_date")[0][0].date() == date(
        2020, 7, 1
    )
    expected_df = consumption_report(
        spark, awkward, date(2020, 7, 1), drug_codes=["D1", "D3"]
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())
    with pytest.raises(SystemExit, match="no parameter colour"):
        main(["report", "consumption_report", *path_args, "--set", "colour=red"])


def test_stream_processes_available_files_and_stops(spark, source_of, state, tmp_path):
    source = source_of(make_exchange_tables("Prior", 2))
    landing_dir = f"{tmp_path}/landing"
    spark.read.parquet(f"{source}/requests.parquet").write.parquet(landing_dir)
    assert (
        main(
            ["follow", "prior_docs", landing_dir, "--source", source, "--state", state]
        )
        == 0
    )
    assert collect_sorted_tuples(
        StoredTable(spark, f"{state}/data").read(), "request_id"
    ) == [(1,), (2,)]


def test_closing_answer_match_stream_flushes_pending_requests(
    spark, source_of, state, tmp_path
):
    source = source_of(make_exchange_tables("eRx", 2))
    landing_dirs = []
    for table in ("requests", "authorizations"):
        landing_dirs.append(f"{tmp_path}/{table}")
        spark.read.parquet(f"{source}/{table}.parquet").write.parquet(landing_dirs[-1])
    assert (
        main(["follow", "answer_match", *landing_dirs, "--state", state, "--close"])
        == 0
    )
    assert collect_sorted_tuples(
        StoredTable(spark, f"{state}/data").read(), "request_id"
    ) == [(1,), (2,)]


def test_sketches_are_stored_at_configured_location(source_of, state, tmp_path):
    path_args = [
        "--source",
        source_of(make_exchange_tables("eRx", 1)),
        "--output",
        f"{tmp_path}/members",
    ]
    assert (
        main(
            [
                "report",
                "approx_members_per_drug",
                *path_args,
                "--set",
                f"location={state}",
            ]
        )
        == 0
    )
    assert (tmp_path / "state" / "data").is_dir()


def test_clinician_rename_propagates_to_stored_documents(spark, source_of, state):
    rows = make_exchange_tables("eRx", 2)
    main(
        ["cycle", "--source", source_of(rows), "--state", state, *STATIC_JOB, *ERX_JOB]
    )
    rows["clinicians"].append(make_clinician(9, 1, "C1", "Renamed"))
    path_args = ["--source", source_of(rows), "--state", state]
    main(["cycle", *path_args, *STATIC_JOB])
    assert main(["refresh-clinicians", *path_args]) == 0
    stored_df = erx_store(spark, Layout.under(state)).read()
    assert collect_sorted_tuples(stored_df, "request_id", "clinician.name") == [
        (1, "Renamed"),
        (2, "Ada"),
    ]


def test_current_prior_documents_are_updated(spark, source_of, state):
    path_args = [
        "--source",
        source_of(make_exchange_tables("Prior", 2)),
        "--state",
        state,
    ]
    assert main(["update-prior-docs", *path_args]) == 0
    assert current_prior_store(spark, Layout.under(state)).read().count() == 2


@pytest.mark.parametrize(
    "channel, command, withdrawn",
    [("eRx", "update-erx-docs", 0), ("Prior", "update-prior-docs", 1)],
)
def test_late_authorization_is_published_to_index(
    spark, source_of, state, tmp_path, channel, command, withdrawn
):
    def update_and_publish(rows, bulk_dir):
        assert main([command, "--source", source_of(rows), "--state", state]) == 0
        assert (
            main(["publish", "--current", "--state", state, "--bulk-folder", bulk_dir])
            == 0
        )
        return collect_sorted_tuples(
            BulkFolder(bulk_dir).delivered(spark), "action", "document_id"
        )

    rows = make_exchange_tables(channel, 2)
    for authorization in rows["authorizations"]:
        authorization["auth_sender"] = "Y1"
    initial_actions = update_and_publish(
        rows | {"authorizations": rows["authorizations"][1:]}, f"{tmp_path}/first"
    )
    *deleted, added = sorted(update_and_publish(rows, f"{tmp_path}/second"))
    assert (
        added[0] == "index"
        and added not in initial_actions
        and len(deleted) == withdrawn
    )
    assert all(
        action == "delete" and ("index", document_id) in initial_actions
        for action, document_id in deleted
    )


def test_account_command_lists_rows_changed_by_reload(
    spark, source_of, state, tmp_path
):
    def reload_and_get_changes(output_name, *drugs):
        path_args = ["--source", source_of({"drugs": drugs}), "--state", state]
        assert (
            main(["account", *path_args, "--output", f"{tmp_path}/{output_name}"]) == 0
        )
        changes_df = spark.read.parquet(f"{tmp_path}/{output_name}")
        return collect_sorted_tuples(
            changes_df, "row_key", "change", "changed_columns", "name"
        )

    unchanged = {"drug_key": 1}
    with_codes = {"drug_key": 2, "scientific_codes": ["a", "b"]}
    reload_and_get_changes(
        "first",
        unchanged,
        with_codes,
        {"drug_key": 3, "trade_name": "gone"},
        {"drug_key": 4},
    )
    with_reordered_codes = {
        "drug_key": 2,
        "scientific_codes": ["b", "a"],
        "trade_name": "x",
    }
    with_empty_codes = {"drug_key": 4, "scientific_codes": []}
    assert reload_and_get_changes(
        "second", unchanged, with_reordered_codes, with_empty_codes, {"drug_key": 5}
    ) == [
        (2, "updated", ["scientific_codes", "trade_name"], "x"),
        (3, "deleted", [], None),
        (4, "updated", ["scientific_codes"], None),
        (5, "inserted", [], None),
    ]


def test_archive_overwrites_month_partition_from_another_database(
    spark, tables_of, state
):
    def run_archive(auth_ref, *month_args):
        rows = [
            {"auth_ref": auth_ref, "line_date": datetime(2021, month, 1)}
            for month in (1, 2)
        ]
        tables_of(report_lines=rows).report_lines.createOrReplaceGlobalTempView("lines")
        source_args = [
            "--namespace",
            "default",
            "--table",
            "report_lines=global_temp.lines",
        ]
        assert main(["archive", state, *source_args, *month_args]) == 0

    run_archive("old")
    run_archive("new", "--month", "2021-02")
    archived = collect_sorted_tuples(
        spark.read.parquet(state), "line_month", "auth_ref"
    )
    assert archived == [("2021-01", "old"), ("2021-02", "new")]
