"""Shared pytest fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from functools import partial
from pathlib import Path

import pytest

from claimtide.documents.reference_links import UNSETTLED_ROWS_SETTING
from claimtide.operators.ordered import SLICE_ROWS_SETTING
from claimtide.runtime import build_session, changed_settings, small_frame
from claimtide.sources.tables import open_tables
from claimtide.statements import get_sql_statement
from tests.awkward_tables import write_edge_case_tables, write_tables
from tests.comparison import assert_matches_sql

# Thousands of tiny jobs run faster with the parallel GC and more memory for generated code.
_JAVA_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
    " -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m"
)
# Force large-scale code paths on tiny tables: shuffle joins, sliced groups and reference links.
_LARGE_SCALE_PLANS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    SLICE_ROWS_SETTING: 5,
    UNSETTLED_ROWS_SETTING: 5,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session_dir = tmp_path_factory.mktemp("session")
    settings = {
        "spark.master": "local[8]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"{_JAVA_OPTIONS} -Dderby.system.home={session_dir}",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
        "spark.checkpoint.dir": str(session_dir / "shared"),
        "spark.sql.warehouse.dir": str(session_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "3",
        # A time zone with DST exposes jobs whose timestamps depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_sample() -> Path:
    return Path(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def large_sample() -> Path:
    return Path(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> Path:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, seed=1)
    return data_dir


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> Path:
    data_dir = tmp_path_factory.mktemp("empty")
    write_tables(data_dir, {})
    return data_dir


@pytest.fixture
def frame(spark):
    """``frame(rows, schema)`` builds a DataFrame from tuples."""
    return partial(small_frame, spark)


@pytest.fixture
def tables_of(spark, tmp_path_factory):
    """``tables_of(requests=[...], ...)`` opens source tables containing only the given rows."""

    def build_tables(**rows_by_table):
        data_dir = tmp_path_factory.mktemp("tables")
        write_tables(data_dir, rows_by_table)
        return open_tables(spark, data_dir)

    return build_tables


@pytest.fixture
def configure(spark):
    """``configure(settings)`` overrides session settings until the end of the test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(changed_settings(spark, settings))


@pytest.fixture
def inputs_of(monkeypatch):
    """``inputs_of(module, name)`` spies on a function and records the DataFrames passed to it."""

    def install_spy(module, name):
        captured_dfs, original = [], getattr(module, name)

        def spy(df, *args):
            captured_dfs.append(df)
            return original(df, *args)

        monkeypatch.setattr(module, name, spy)
        return captured_dfs

    return install_spy


@pytest.fixture(scope="module", params=["small_sample", "awkward", "empty"])
def comparisons(request, spark):
    """Map each ``job`` in the module's selected tests to a future that checks it against its SQL.

    Query planning dominates the runtime on tiny tables, so the jobs run concurrently.
    """
    data_dir = request.getfixturevalue(request.param)
    is_edge_case = request.param == "awkward"
    tests = [test for test in request.session.items if test.module is request.module]
    jobs = {test.callspec.params["job"] for test in tests if "job" in test.fixturenames}

    def compare_with_sql(job):
        result = job(spark, str(data_dir))
        row_count = assert_matches_sql(result, data_dir, get_sql_statement(job))
        assert (
            row_count or not is_edge_case
        ), "the awkward tables should give every job some rows"
        return result

    settings = _LARGE_SCALE_PLANS if is_edge_case else {}
    with changed_settings(spark, settings), ThreadPoolExecutor(6) as pool:
        return {job: pool.submit(compare_with_sql, job) for job in jobs}
