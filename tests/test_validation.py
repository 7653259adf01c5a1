"""Tests for the accepted and quarantine tables written by request validation."""

from claimtide.quality.validation import request_validation
from claimtide.sources.tables import open_tables
from claimtide.stores.parquet import StoredTable
from tests.comparison import assert_same_rows, collect_sorted_tuples


def test_every_request_is_written_unchanged_to_exactly_one_table(
    spark, awkward, tmp_path
):
    request_validation(spark, awkward, str(tmp_path))
    accepted_df = StoredTable(spark, f"{tmp_path}/accepted").read()
    quarantine_df = StoredTable(spark, f"{tmp_path}/quarantine").read()

    assert accepted_df.count() > 0
    assert all(
        reasons for (reasons,) in collect_sorted_tuples(quarantine_df, "reasons")
    )
    combined_df = accepted_df.union(quarantine_df.drop("reasons"))
    assert_same_rows(
        combined_df.collect(), open_tables(spark, awkward).requests.collect()
    )
