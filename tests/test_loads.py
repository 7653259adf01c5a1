"""Tests for incremental loads: watermarks, write modes, crash recovery and full reloads."""

from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from claimtide.plans.load import InvalidLoadError, Load, Location, WriteMode, run_load
from claimtide.stores.journal import Journal
from claimtide.stores.marks import INITIAL_TIME_WATERMARK, Watermark, TrackingType
from tests.comparison import collect_sorted_tuples
from tests.failures import killed_at

SCHEMA = "id bigint, edited timestamp_ntz, label string"
NOON = datetime(2021, 1, 1, 12)
TICK = timedelta(microseconds=1)
HOUR = timedelta(hours=1)

BY_KEY = Load("by_key", "id", TrackingType.KEY)
BY_TIME = Load("by_time", "edited", TrackingType.TIMESTAMP, WriteMode.UPSERT, ("id",))


@pytest.fixture
def location(tmp_path):
    return Location.under(str(tmp_path))


@pytest.fixture
def run(frame, location):
    return lambda load, rows, **options: run_load(
        load, frame(rows, SCHEMA), location, **options
    )


def test_first_run_loads_only_rows_strictly_after_initial_watermark(run):
    timestamps = [
        None,
        datetime(1900, 1, 1),
        INITIAL_TIME_WATERMARK,
        INITIAL_TIME_WATERMARK + TICK,
    ]
    first = run(BY_TIME, [(row_id, ts, "x") for row_id, ts in enumerate(timestamps)])
    assert collect_sorted_tuples(first.stored(), "id") == [(3,)]
    assert (first.rows_taken, first.mark) == (1, INITIAL_TIME_WATERMARK + TICK)


def test_key_watermark_preserves_64_bit_precision(run):
    rows = [(-1, None, "a"), (0, None, "b"), (2**62 + 1, None, "c")]
    assert run(BY_KEY, rows).mark == 2**62 + 1
    second = run(BY_KEY, [*rows, (2**62 + 2, None, "d")])
    assert collect_sorted_tuples(second.stored(), "label") == [("c",), ("d",)]


def test_run_without_new_rows_writes_nothing(run):
    first, second = (run(BY_TIME, [(1, NOON, "a")]) for _ in range(2))
    assert (second.rows_taken, second.mark, second.version) == (0, NOON, first.version)


def test_empty_output_is_readable_and_accepts_later_rows(run):
    empty_run = run(BY_TIME, [(1, None, "undated")])
    assert empty_run.stored().columns == ["id", "edited", "label"]
    assert (collect_sorted_tuples(empty_run.stored()), empty_run.mark) == (
        [],
        INITIAL_TIME_WATERMARK,
    )
    assert collect_sorted_tuples(run(BY_TIME, [(1, NOON, "a")]).stored()) == [
        (1, NOON, "a")
    ]


def test_upsert_fully_replaces_changed_rows_and_preserves_others(run):
    first = run(BY_TIME, [(1, NOON, "a"), (2, NOON, "b")])
    second = run(BY_TIME, [(1, NOON + HOUR, None), (1, NOON + TICK, "passed over")])
    assert collect_sorted_tuples(second.stored(), "id", "label") == [
        (1, None),
        (2, "b"),
    ]
    assert collect_sorted_tuples(first.stored(), "id", "label") == [(1, "a"), (2, "b")]


def test_merge_ignores_late_arriving_older_version(run):
    load = Load(
        "merged", "id", TrackingType.KEY, WriteMode.MERGE, ("label",), ("edited", "id")
    )
    run(load, [(1, NOON, "a"), (2, None, "b"), (3, NOON, None)])
    second = run(load, [(4, NOON - HOUR, "a"), (5, None, "b"), (6, None, None)])
    assert collect_sorted_tuples(second.stored(), "label", "id") == [
        (None, 3),
        ("a", 1),
        ("b", 5),
    ]


def test_replace_keeps_only_latest_delta_even_when_empty(run):
    load = Load("changes", "edited", TrackingType.TIMESTAMP, WriteMode.REPLACE)
    rows = [(1, NOON, "a"), (2, NOON, "tied with the mark"), (3, NOON + TICK, "c")]
    run(load, rows[:1])
    assert collect_sorted_tuples(run(load, rows).stored(), "id") == [(3,)]
    assert collect_sorted_tuples(run(load, rows).stored()) == []


def test_overlap_loads_late_rows_once_without_rewinding_watermark(run):
    load = replace(BY_TIME, overlap=HOUR)
    run(load, [(1, NOON, "a"), (2, NOON - TICK, "b")])
    rows = [
        (2, NOON - TICK, "b"),
        (3, NOON - HOUR + TICK, "late"),
        (4, NOON - HOUR, "too late"),
    ]
    second = run(load, rows)
    assert (collect_sorted_tuples(second.stored(), "id"), second.mark) == (
        [(1,), (2,), (3,)],
        NOON,
    )


@pytest.mark.parametrize(
    "step", [(Journal, "write"), (Watermark, "save")], ids=["commit", "mark"]
)
def test_restart_after_crash_does_not_lose_or_duplicate_rows(run, step):
    rows = [(row_id, None, "x") for row_id in (1, 2, 3)]
    run(BY_KEY, rows[:1])
    with killed_at(*step):
        run(BY_KEY, rows[:2])
    # Another source row arrives before the restart.
    assert collect_sorted_tuples(run(BY_KEY, rows).stored()) == rows


def test_interrupted_replace_is_replayed_on_restart(run):
    load = replace(BY_KEY, mode=WriteMode.REPLACE)
    rows = [(1, None, "a")]
    with killed_at(Watermark, "save"):
        run(load, rows)
    assert collect_sorted_tuples(run(load, rows).stored()) == rows


def test_full_reload_captures_deletes_untracked_updates_and_null_timestamps(run):
    run(BY_TIME, [(1, NOON - HOUR, "a"), (2, NOON, "deleted later")])
    rows = [(1, NOON - HOUR, "edited"), (3, None, "undated")]
    reloaded = run(BY_TIME, rows, whole=True)
    assert (collect_sorted_tuples(reloaded.stored()), reloaded.mark) == (
        rows,
        NOON - HOUR,
    )
    assert run(BY_TIME, rows[1:], whole=True).mark == NOON - HOUR


def test_live_source_rows_and_watermark_come_from_same_snapshot(spark, location):
    now_ms = F.reflect(F.lit("java.lang.System"), F.lit("currentTimeMillis")).cast(
        "bigint"
    )
    result = run_load(
        BY_KEY, spark.range(1).select(now_ms.alias("id")), location, live=True
    )
    assert collect_sorted_tuples(result.stored()) == [(result.mark,)]


def test_timezone_aware_timestamps_are_tracked_across_dst_fall_back(frame, location):
    rows = [(1, "2020-11-01 01:40:00-04:00"), (2, "2020-11-01 01:10:00-05:00")]
    load = Load("zoned", "edited", TrackingType.TIMESTAMP)
    for snapshot in (rows[:1], rows, rows):
        df = frame(snapshot, "id int, edited string").withColumn(
            "edited", F.to_timestamp("edited")
        )
        stored_df = run_load(load, df, location).stored()
    assert collect_sorted_tuples(stored_df, "id") == [(1,), (2,)]


def test_tracking_column_is_case_insensitive(run):
    assert run(replace(BY_KEY, tracking_column="ID"), [(7, None, "a")]).mark == 7


@pytest.mark.parametrize(
    "column, reason", [("idd", "unknown_column"), ("edited", "wrong_type")]
)
def test_invalid_tracking_column_raises_before_writing(run, tmp_path, column, reason):
    with pytest.raises(InvalidLoadError) as exc_info:
        run(replace(BY_KEY, tracking_column=column), [(1, NOON, "a")])
    assert exc_info.value.reason == reason
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "settings", [{"mode": WriteMode.UPSERT}, {"key": ("id",)}, {"overlap": HOUR}]
)
def test_conflicting_settings_are_rejected(settings):
    with pytest.raises(ValueError):
        replace(BY_KEY, **settings)
