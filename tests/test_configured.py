"""Tests for config-driven loads that specify their own database, query and search index."""

import json
from uuid import uuid4

import pytest

from claimtide.cli import main
from claimtide.plans.configured import read_configuration, run_configured_loads
from claimtide.stores.parquet import StoredTable
from claimtide.stores.search_index import BulkFolder
from tests.awkward_tables import write_tables
from tests.comparison import collect_sorted_tuples
from tests.exchange import make_exchange_tables
from tests.failures import killed_at


@pytest.fixture
def configuration(spark, tmp_path):
    """``configuration(name={...}, ...)`` writes and parses a config file of key-based loads."""

    def write_and_read_config(**loads):
        entries = [
            {
                "name": name,
                "kind": "key",
                "data": f"{name}/data",
                "mark": f"{name}/mark",
                **overrides,
            }
            for name, overrides in loads.items()
        ]
        (tmp_path / "loads.json").write_text(json.dumps({"loads": entries}))
        return read_configuration(spark, f"{tmp_path}/loads.json", f"{tmp_path}/state")

    return write_and_read_config


@pytest.fixture
def registry_url(frame):
    """Create an in-memory Derby database with a facilities table and return its JDBC URL."""
    url = f"jdbc:derby:memory:{uuid4().hex}"
    facilities_df = frame(
        [(1, "P1", "North"), (2, "P2", "South")], "id int, licence string, name string"
    )
    facilities_df.write.jdbc(f"{url};create=true", "facilities")
    return url


def test_new_rows_are_indexed_before_watermark_advances(
    spark, tables_of, configuration, tmp_path
):
    index_settings = {"index": "answers", "mode": "upsert", "key": ["auth_ref"]}
    entries = configuration(
        answers={
            "source": "authorizations",
            "tracking_column": "auth_key",
            **index_settings,
        }
    )
    auth_refs = ["a", "A ", None, "", "a", 'line\n{"index":']

    def run_load(row_count):
        rows = [
            {"auth_key": n + 1, "auth_ref": ref}
            for n, ref in enumerate(auth_refs[:row_count])
        ]
        index = BulkFolder(f"{tmp_path}/bulk-{uuid4().hex}")
        run_configured_loads(
            spark, {None: tables_of(authorizations=rows)}, entries, index
        )
        indexed_documents = collect_sorted_tuples(
            index.delivered(spark), "document_id", "document"
        )
        return [
            (document_id, json.loads(body)["auth_key"])
            for document_id, body in indexed_documents
        ]

    assert run_load(1) == [("a", 1)]
    with killed_at(BulkFolder, "send"):
        run_load(6)
    assert run_load(6) == [("A ", 2), ("a", 5), (auth_refs[-1], 6)]
    assert run_load(6) == []


def test_cli_accepts_database_connection_config(
    spark, configuration, registry_url, tmp_path
):
    query = "SELECT request_id, name FROM {requests} JOIN {registry.facilities} ON id = request_id"
    index_settings = {"index": "named", "mode": "upsert", "key": ["request_id"]}
    configuration(
        named={
            "database": "claims",
            "query": query,
            "tracking_column": "request_id",
            **index_settings,
        }
    )
    write_tables(tmp_path, make_exchange_tables("eRx", 1))
    connections = {
        "claims": {"folder": str(tmp_path)},
        "registry": {"url": registry_url},
    }
    (tmp_path / "databases.json").write_text(json.dumps(connections))
    path_args = [
        "--databases",
        f"{tmp_path}/databases.json",
        "--bulk-folder",
        f"{tmp_path}/bulk",
    ]
    assert (
        main(
            [
                "load",
                f"{tmp_path}/loads.json",
                "--state",
                f"{tmp_path}/state",
                *path_args,
            ]
        )
        == 0
    )
    assert collect_sorted_tuples(
        StoredTable(spark, f"{tmp_path}/state/named/data").read()
    ) == [(1, "North")]
    assert BulkFolder(f"{tmp_path}/bulk").delivered(spark).count() == 1
