"""Session settings, the shared scratch directory and helpers for running jobs."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from uuid import uuid4

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimtide import files

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CONCURRENT_JOBS = 8

# Defaults the jobs rely on at scale. Values set by the cluster take precedence.
JOB_DEFAULTS = {
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams that never drop late rows hold state for every key, so keep it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The state row count is only a metric, and tracking it costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one state store per partition of a stream-stream join instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# Settings for sessions created by this library.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Each cycle repeats on the order of a hundred distinct stages; cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_folders")


def build_session(
    app_name: str = "claimtide", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session; ``settings`` override the library defaults."""
    config = {**SESSION_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=config).getOrCreate()
    apply_job_defaults(spark)
    return spark


def apply_job_defaults(spark: SparkSession) -> None:
    """Apply each entry of ``JOB_DEFAULTS`` that is not already set on the session."""
    for name, value in JOB_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_application_folder(spark: SparkSession) -> str:
    """This application's part of the shared folder named by ``spark.checkpoint.dir``."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/claimtide/{spark.sparkContext.applicationId}"


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the application's shared directory."""
    name = re.sub(r"\W", "-", f"{label}-{uuid4().hex}")
    scratch_dir = f"{get_application_folder(spark)}/{name}"
    _scratch_folders.get([]).append(scratch_dir)
    return scratch_dir


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="claimtide-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read them back, so they are computed once.

    The table survives executor loss, truncates the lineage, and gives Spark accurate size
    statistics, so downstream joins broadcast it only if it is actually small.
    """
    spark = rows.sparkSession
    path = new_scratch_folder(spark, label)
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories created within this context.

    A job that runs every five minutes would otherwise fill the shared directory. DataFrames
    that depend on these directories must be written or collected before the context exits.
    """
    scratch_dirs: list[str] = []
    token = _scratch_folders.set(scratch_dirs)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for scratch_dir in scratch_dirs:
            fs, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
            fs.delete(hadoop_path, True)


def small_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a DataFrame from a few literal rows, such as a run report, without a Spark job."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in input order.

    Every task runs to completion even if another fails; the first failure is then raised.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
    return [future.result() for future in futures]
