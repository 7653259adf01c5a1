"""Streaming results match a batch run regardless of micro-batch splits, failures or replays."""

from datetime import datetime, timedelta
from functools import partial
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from claimtide.documents.prior_requests import DOCUMENT_KEY, build_prior_documents
from claimtide.reports.consumption import source_priority_union
from claimtide.sources.tables import open_tables
from claimtide.statements import get_sql_statement
from claimtide.stores.journal import Journal
from claimtide.stores.parquet import StoredTable
from claimtide.streaming import answer_match
from claimtide.streaming.aggregates import follow_clinicians, follow_hourly_requests
from claimtide.streaming.answer_match import close_answers, follow_answers
from claimtide.streaming.best_source import BestSourceStore, follow_report_lines
from claimtide.streaming.denial_streaks import follow_denials
from claimtide.streaming.documents import follow_prior_requests
from claimtide.streaming.runner import MicroBatch, Landing, StreamState
from tests.awkward_tables import write_tables
from tests.comparison import assert_matches_sql, assert_same_rows, collect_sorted_tuples
from tests.exchange import make_exchange_tables
from tests.failures import killed_at


@pytest.fixture
def tables(spark, awkward):
    return open_tables(spark, awkward)


@pytest.fixture
def deliver(tmp_path, monkeypatch):
    """Run a stream after each batch lands, failing the second after commit to force a replay."""
    landing = Landing(f"{tmp_path}/landing")
    state = StreamState(f"{tmp_path}/state")
    original_write = Journal.write

    def commit_then_fail(*args):
        original_write(*args)
        raise RuntimeError("killed")

    def run_batches(run_stream, batches):
        for batch_index, batch_df in enumerate(batches):
            batch_df.write.parquet(landing.folder, "append")
            if batch_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    Exception, match="killed"
                ):
                    patch.setattr(Journal, "write", commit_then_fail)
                    run_stream(landing, state)
            result_df = run_stream(landing, state)
        return result_df

    return run_batches


def hash_split_into_thirds(df):
    return [
        df.where(F.pmod(F.hash(*df.columns), F.lit(3)) == bucket) for bucket in range(3)
    ]


def test_prior_request_documents(tables, deliver):
    result_df = deliver(
        partial(follow_prior_requests, tables), hash_split_into_thirds(tables.requests)
    )
    expected_df = build_prior_documents(
        tables.requests, tables, ("request_id", *DOCUMENT_KEY)
    )
    assert_same_rows(result_df.collect(), expected_df.collect())


def test_micro_batch_picks_up_new_rows_in_joined_tables(spark, tmp_path):
    tables = open_tables(spark, tmp_path)
    landing = Landing(f"{tmp_path}/landing")
    state = StreamState(f"{tmp_path}/state")
    for latest_id in (1, 2):
        write_tables(tmp_path, make_exchange_tables("Prior", latest_id))
        request_df = tables.reopened().requests.where(F.col("request_id") == latest_id)
        request_df.write.parquet(landing.folder, "append")
        result_df = follow_prior_requests(tables, landing, state)
    assert collect_sorted_tuples(result_df, "request_id") == [(1,), (2,)]


def test_best_source_lines(spark, tables, awkward, deliver):
    batches = hash_split_into_thirds(tables.report_lines)
    result_df = deliver(partial(follow_report_lines, spark), [*batches, batches[0]])
    assert_matches_sql(result_df, awkward, get_sql_statement(source_priority_union))


def test_clinician_profile(spark, tables, awkward, deliver):
    batches = hash_split_into_thirds(tables.clinicians)
    result_df = deliver(partial(follow_clinicians, spark), [*batches, batches[0]])
    latest_version_sql = """
        SELECT clinician_key, * EXCLUDE clinician_key,
               count(*) OVER (PARTITION BY clinician_key) AS versions_seen
        FROM clinicians QUALIFY row_number() OVER (
            PARTITION BY clinician_key ORDER BY updated_at DESC NULLS LAST, version_id DESC) = 1
    """
    assert_matches_sql(result_df, awkward, latest_version_sql)


def test_hourly_request_counts(spark, tables, awkward, deliver):
    result_df = deliver(
        partial(follow_hourly_requests, spark), hash_split_into_thirds(tables.requests)
    )
    hourly_counts_sql = """
        SELECT date_trunc('hour', transaction_date) AS hour_start, channel, payer_licence,
               count(*) AS request_count,
               count(*) FILTER (created_on > transaction_date + INTERVAL 5 MINUTE) AS delayed_count
        FROM requests WHERE transaction_date IS NOT NULL GROUP BY ALL
    """
    assert_matches_sql(result_df, awkward, hourly_counts_sql)


def test_denial_streaks_continue_across_batches(spark, tables, deliver):
    answers_df = tables.authorizations
    history = collect_sorted_tuples(
        answers_df, "auth_receiver", "auth_key", "denial_code", "answered_on"
    )
    expected = []
    for (provider, is_denied), streak in groupby(
        history, lambda row: (row[0], row[2] is not None)
    ):
        _, keys, codes, timestamps = zip(*streak)
        if provider is not None and is_denied and len(keys) >= 3:
            expected.append((keys[2], provider, keys[0], timestamps[2], codes[:3]))

    key_ranges = [(-10, 99), (100, 104), (105, 199), (200, 999)]
    batches = [
        answers_df.where(F.col("auth_key").between(*bounds)) for bounds in key_ranges
    ]
    assert len(expected) > 10
    assert_same_rows(
        deliver(partial(follow_denials, spark), batches).collect(), expected
    )


def test_best_source_batch_avoids_store_scan_and_compaction_drops_superseded_lines(
    spark, tables_of, tmp_path, monkeypatch
):
    store = BestSourceStore(spark, str(tmp_path))
    for source in ("Claim", "eRx", "Prior", "eRx"):
        rows = [{"auth_ref": ref, "line_source": source} for ref in ("A", source)]
        with monkeypatch.context() as patch:
            patch.delattr(StoredTable, "_scan")
            store.add_and_withdraw(
                MicroBatch(tables_of(report_lines=rows).report_lines, {})
            )
    expected = [("A", "eRx"), ("Claim", "Claim"), ("Prior", "Prior"), ("eRx", "eRx")]
    assert (
        collect_sorted_tuples(store.standing_lines(), "auth_ref", "line_source")
        == expected
    )
    store.compact()
    assert (
        collect_sorted_tuples(
            store.read().where("NOT is_withdrawal"), "auth_ref", "line_source"
        )
        == expected
    )


START = datetime(2021, 1, 1)
DAY = timedelta(days=1)
HOUR = timedelta(hours=1)


@pytest.fixture
def feeds(spark, tables_of, tmp_path):
    """``feeds(requests, answers)`` lands (id, auth_ref, timestamp) rows and runs the matcher."""
    request_zone = Landing(f"{tmp_path}/requests")
    answer_zone = Landing(f"{tmp_path}/answers")

    def build_rows(events, id_column, time_column):
        return [
            {
                id_column: event_id,
                "channel": "eRx",
                "auth_ref": ref,
                time_column: event_time,
            }
            for event_id, ref, event_time in events
        ]

    def append_and_run(requests, answers, job=follow_answers):
        batch = tables_of(
            requests=build_rows(requests, "request_id", "created_on"),
            authorizations=build_rows(answers, "auth_key", "answered_on"),
        )
        batch.requests.write.parquet(request_zone.folder, "append")
        batch.authorizations.write.parquet(answer_zone.folder, "append")
        result_df = job(
            spark, request_zone, answer_zone, StreamState(f"{tmp_path}/state")
        )
        return collect_sorted_tuples(
            result_df, "request_id", "auth_key", "wait_seconds"
        )

    return append_and_run


def test_requests_are_matched_or_reported_overdue_once(feeds):
    epsilon = timedelta(microseconds=1)
    first_result = feeds(
        [(1, "A", START), (2, "B", START), (3, None, START), (4, "A", None)],
        [(10, "A", START), (11, "B", START - epsilon), (12, None, START)],
    )
    assert first_result == [(1, 10, 0)]
    second_result = feeds(
        [(5, "C", START + 3 * DAY)],
        [
            (13, "A", START + DAY),
            (14, "B", START + DAY + epsilon),
            (15, "Z", START + 3 * DAY),
        ],
    )
    assert second_result == [
        (1, 10, 0),
        (1, 13, 86_400),
        (2, None, None),
        (3, None, None),
    ]
    assert feeds([], [], close_answers) == [*second_result, (5, None, None)]
    with pytest.raises(RuntimeError, match="closed"):
        feeds([], [])


def test_rows_arriving_two_months_late_are_still_matched(feeds):
    now = START + 60 * DAY
    assert feeds([(1, "A", START), (2, "B", now)], [(10, "Z", now)]) == [
        (1, None, None)
    ]
    late_answers = [(11, "A", START + HOUR), (12, "C", START + HOUR)]
    with killed_at(answer_match, "covering_filter"):
        feeds([(3, "C", START), (4, "D", START)], late_answers)
    assert feeds([], []) == [(1, 11, 3_600), (3, 12, 3_600), (4, None, None)]
    # Closing the stream processes pending input before reporting requests as unanswered.
    assert (2, 13, 0) in feeds([], [(13, "B", now)], close_answers)


def test_requests_with_null_auth_ref_are_excluded_from_join(feeds, monkeypatch):
    null_key_counts = []
    original_pairs = answer_match._Matcher._pairs

    def spy_on_pairs(matcher, events_df):
        null_key_counts.append(events_df.where("auth_ref IS NULL").count())
        return original_pairs(matcher, events_df)

    monkeypatch.setattr(answer_match._Matcher, "_pairs", spy_on_pairs)
    outcomes = feeds(
        [(n, None, START) for n in range(2_000)], [(1, None, START)], close_answers
    )
    assert outcomes == [(n, None, None) for n in range(2_000)] and null_key_counts == [
        0,
        0,
    ]
