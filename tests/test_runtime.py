"""Tests for scratch tables, concurrent jobs and session defaults."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlsplit

import pytest

from claimtide.runtime import (
    apply_job_defaults,
    materialize,
    run_concurrently,
    new_scratch_folder,
    scratch_scope,
)


def get_input_folder(df) -> Path:
    return Path(urlsplit(df.inputFiles()[0]).path).parent


def test_scratch_tables_are_written_under_checkpoint_dir(spark):
    table_folder = get_input_folder(materialize(spark.range(3), "numbers"))
    assert table_folder.is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(mock_spark, "anything")


def test_scratch_scope_cleans_up_only_its_own_folders_across_threads(spark):
    def write():
        return get_input_folder(materialize(spark.range(3), "numbers"))

    outer_folder = write()
    with scratch_scope(spark):
        scoped_folders = [write(), *run_concurrently(spark, [write, write])]
        assert all(folder.exists() for folder in scoped_folders)
    assert outer_folder.exists() and not any(
        folder.exists() for folder in scoped_folders
    )


def test_failing_task_does_not_stop_other_tasks(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(4).count())]
        )
    assert results == [4]


def test_cluster_config_overrides_job_default(spark, configure):
    configure({"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"})
    apply_job_defaults(spark)
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "false"
