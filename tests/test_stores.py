"""Tests for Parquet outputs: atomic writes, upserts, change feeds and the monthly archive."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from claimtide import files
from claimtide.plans.report_archive import ReportArchive
from claimtide.stores.journal import RECORDS_PER_SEGMENT, Journal
from claimtide.stores.parquet import MAX_BATCHES, KeyedTable, StoredTable
from tests.comparison import assert_same_rows, collect_sorted_tuples
from tests.failures import killed_at

ROW_SCHEMA = "id int, label string"
CHANGE_SCHEMA = f"{ROW_SCHEMA}, is_deleted boolean"


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "a name, with blanks"))


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), ["id"])


def test_read_before_first_write_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_failed_write_leaves_table_unchanged(table, frame):
    table.append(frame([(1, "a")], ROW_SCHEMA), {"step": 1})
    with pytest.raises(Exception, match="broken row"):
        table.replace(
            table.read().where(F.raise_error("broken row").isNull()), {"step": 2}
        )
    with killed_at(Journal, "write"):
        table.append(frame([(2, "never committed")], ROW_SCHEMA), {"step": 3})
    assert (collect_sorted_tuples(table.read()), table.note()) == (
        [(1, "a")],
        {"step": 1},
    )

    table.append(frame([(3, "c")], ROW_SCHEMA))
    assert collect_sorted_tuples(table.read()) == [(1, "a"), (3, "c")]
    assert table.obsolete_folders()


def test_table_can_be_overwritten_from_its_own_snapshot(table, frame):
    table.replace(frame([(1, "a")], ROW_SCHEMA))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("id", F.col("id") + 1))
    assert (
        collect_sorted_tuples(snapshot_df),
        collect_sorted_tuples(table.read()),
    ) == ([(1, "a")], [(2, "a")])


def test_append_allows_new_columns_but_rejects_missing_columns_and_type_changes(
    table, frame
):
    table.append(frame([(1,)], "id int"))
    table.append(frame([(2, "b")], ROW_SCHEMA))
    assert collect_sorted_tuples(table.read()) == [(1, None), (2, "b")]
    for incompatible_df in (
        frame([(3,)], "id int"),
        frame([(3, 4)], "id int, label int"),
    ):
        with pytest.raises(ValueError, match="label"):
            table.append(incompatible_df)


def test_upserts_and_deletes_match_dict_semantics_across_compaction(keyed, frame):
    rng, expected = random.Random(5), {}
    for batch in range(MAX_BATCHES + 3):
        keys = rng.sample([None, *range(6)], 4)
        changes = [(key, f"batch {batch}", rng.random() < 0.3) for key in keys]
        keyed.upsert(frame(changes, CHANGE_SCHEMA))
        for key, label, is_deleted in changes:
            expected[key] = label
            if is_deleted:
                del expected[key]
        assert_same_rows(collect_sorted_tuples(keyed.read()), list(expected.items()))
    assert len(keyed.obsolete_folders()) == MAX_BATCHES + 1


def test_small_upserts_are_compacted_without_rewriting_large_base_batch(
    spark, keyed, frame
):
    keyed.upsert(
        spark.range(50_000).selectExpr("int(id) AS id", "md5(string(id)) AS label")
    )
    for row_id in range(60):
        keyed.upsert(frame([(row_id, "changed", row_id % 2 == 0)], CHANGE_SCHEMA))
    folders = {path.split("/")[-2] for path in keyed.read().inputFiles()}
    assert len(folders) <= MAX_BATCHES and "batch_no=1" in folders
    assert collect_sorted_tuples(keyed.read().where("id < 60")) == [
        (n, "changed") for n in range(1, 60, 2)
    ]


def test_latest_record_is_found_without_listing_older_segments(
    spark, tmp_path, monkeypatch
):
    journal = Journal(spark, str(tmp_path))
    listed_paths = []
    list_names = files.list_names
    for number in (1, RECORDS_PER_SEGMENT, 2 * RECORDS_PER_SEGMENT + 5):
        journal.write(number, {"number": number})
    # Simulate a writer that crashed just after creating the next segment directory.
    (tmp_path / "000003").mkdir()
    monkeypatch.setattr(
        files,
        "list_names",
        lambda *args: listed_paths.append(args[1]) or list_names(*args),
    )
    assert Journal(spark, str(tmp_path)).latest() == {
        "number": 2 * RECORDS_PER_SEGMENT + 5
    }
    assert listed_paths == [str(tmp_path), f"{tmp_path}/000003", f"{tmp_path}/000002"]


def test_change_feed_returns_latest_state_per_key_and_ignores_compaction(keyed, frame):
    keyed.upsert(frame([(1, "a"), (2, "b"), (3, "c")], ROW_SCHEMA))
    start_version = keyed.version()
    keyed.upsert(frame([(1, "x", False), (2, "y", False)], CHANGE_SCHEMA))
    keyed.compact()
    keyed.upsert(frame([(2, None, True)], CHANGE_SCHEMA))
    assert collect_sorted_tuples(keyed.changes(start_version, keyed.version())) == [
        (1, "x", False),
        (2, None, True),
    ]


def test_second_writer_cannot_overwrite_journal_record(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    journal.write(1, {"writer": "first"})
    with pytest.raises(FileExistsError):
        journal.write(1, {"writer": "second"})
    assert journal.latest() == {"writer": "first"}


def test_backfill_overwrites_only_requested_month_partitions(
    spark, tables_of, tmp_path
):
    def make_lines(label, *dates):
        rows = [
            {"auth_ref": label, "line_source": "Claim", "line_date": date}
            for date in dates
        ]
        return tables_of(report_lines=rows).report_lines

    november = datetime(2020, 11, 1)
    december = datetime(2020, 12, 31, 23, 59, 59, 999999)
    january = datetime(2021, 1, 1)
    archive = ReportArchive(spark, str(tmp_path))
    archive.first_load(make_lines("old", None, november, december, january))
    initial_rows = collect_sorted_tuples(archive.read())

    backfill_args = make_lines("new", None, december, december, january), [
        "2020-11",
        "2020-12",
    ]
    with killed_at(Journal, "write"):
        archive.backfill(*backfill_args)
    assert collect_sorted_tuples(archive.read()) == initial_rows

    with killed_at(files, "move_folder"):
        archive.backfill(*backfill_args)
    archive.backfill(backfill_args[0], months=[])
    recovered_rows = collect_sorted_tuples(archive.read(), "line_month", "auth_ref")
    archive.backfill(*backfill_args)
    assert (
        collect_sorted_tuples(
            spark.read.parquet(str(tmp_path)), "line_month", "auth_ref"
        )
        == recovered_rows
    )
    assert len(archive.obsolete_folders()) == 2
    assert recovered_rows == [
        (None, "old"),
        ("2020-12", "new"),
        ("2020-12", "new"),
        ("2021-01", "old"),
    ]
    with pytest.raises(FileExistsError):
        archive.first_load(make_lines("again"))


def test_read_groups_reflects_latest_changes(spark, frame, tmp_path):
    store = KeyedTable(spark, str(tmp_path), ["id"])
    store.upsert(
        frame([(10, "old"), (11, "kept"), (12, "gone"), (20, "other")], ROW_SCHEMA)
    )
    store.upsert(
        frame(
            [(10, "new", False), (12, None, True), (13, "added", False)], CHANGE_SCHEMA
        )
    )
    result = store.read_groups(F.expr("id DIV 10"), frame([(1,), (7,)], "tens bigint"))
    assert collect_sorted_tuples(result) == [(10, "new"), (11, "kept"), (13, "added")]
