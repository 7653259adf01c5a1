"""Tests for publishing documents to the search index, with the HTTP call stubbed out."""

import json
from dataclasses import dataclass
from pathlib import Path
from urllib.error import HTTPError

import pytest

from claimtide.documents.prescriptions import refresh_clinicians, run_erx_job
from claimtide.documents.publish import publish_documents, search_index_publish
from claimtide.plans.layout import Layout
from claimtide.stores.search_index import BulkEndpoint, BulkFolder, build_bulk_actions
from tests.comparison import collect_sorted_tuples
from tests.exchange import make_clinician, make_exchange_tables
from tests.failures import killed_at


@dataclass(frozen=True)
class ScriptedIndex:
    """Stub that returns statuses[n] for the first document of request n, and 201 otherwise.

    It runs inside a Spark task, so it logs each request's document IDs to a file.
    """

    log: Path
    statuses: tuple[int, ...] = ()

    def requests(self) -> list[list[str]]:
        lines = self.log.read_text().splitlines() if self.log.exists() else []
        return [json.loads(line) for line in lines]

    def __call__(self, url, headers, body, timeout):
        ids = [json.loads(line)["index"]["_id"] for line in body.splitlines()[::2]]
        items = [{"_id": document_id, "status": 201} for document_id in ids]
        for status in self.statuses[len(self.requests()) :][:1]:
            items[0] |= {"status": status, "error": "scripted"}
        with self.log.open("a") as log:
            print(json.dumps(ids), file=log)
        return {"items": [{"index": item} for item in items]}


@pytest.fixture
def send(frame):
    actions = build_bulk_actions(
        frame([(1, "a"), (2, "b"), (3, "c")], "id int, text string"), "x", "id"
    )

    def send_actions(post, **settings):
        settings |= {
            "connections": 1,
            "attempts": 3,
            "first_pause_seconds": 0,
            "post": post,
        }
        return collect_sorted_tuples(
            BulkEndpoint("https://index.invalid", **settings).send(actions)
        )

    return send_actions


def test_publish_sends_each_change_and_catches_up_after_outage(
    spark, tables_of, tmp_path
):
    layout = Layout.under(f"{tmp_path}/state")
    index = BulkFolder(f"{tmp_path}/bulk")

    def publish():
        return collect_sorted_tuples(
            publish_documents(spark, layout, index), "document_id", "action"
        )

    rows = make_exchange_tables("eRx", 3)
    initial_tables = tables_of(**rows)
    store = run_erx_job(initial_tables, layout).table
    assert publish() == [("1", "index"), ("2", "index"), ("3", "index")]
    assert publish() == []

    rows["clinicians"] += [
        make_clinician(10, 1, "C1", "Renamed"),
        make_clinician(11, 2, "withdrawn"),
    ]
    refresh_clinicians(store, initial_tables, tables_of(**rows))
    with killed_at(BulkFolder, "send"):
        publish()
    assert publish() == [("1", "index"), ("2", "delete")]


def test_bulk_requests_are_split_at_size_limit(send, tmp_path):
    index = ScriptedIndex(tmp_path / "log")
    assert send(index, request_bytes=1) == [
        ("x", "index", document_id) for document_id in "123"
    ]
    assert sorted(index.requests()) == [["1"], ["2"], ["3"]]


def test_only_documents_with_transient_errors_are_retried(send, tmp_path):
    index = ScriptedIndex(tmp_path / "log", (429, 503))
    assert len(send(index)) == 3
    first, *retries = index.requests()
    assert retries == [first[:1], first[:1]]


@pytest.mark.parametrize(
    "statuses, message", [((400,), "rejected"), ((429,) * 3, "stayed busy")]
)
def test_rejected_document_or_exhausted_retries_fail_job(
    send, tmp_path, statuses, message
):
    with pytest.raises(Exception, match=message):
        send(ScriptedIndex(tmp_path / "log", statuses))


def test_authentication_errors_are_not_retried(send):
    def raise_unauthorized(url, headers, body, timeout):
        raise HTTPError(url, 401, "Unauthorized", {}, None)

    with pytest.raises(Exception, match="Unauthorized"):
        send(raise_unauthorized)
