"""A single interface to the source tables, independent of the storage backend."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.runtime import apply_job_defaults
from claimtide.sources.schemas import SCHEMAS

IncrementalReader = Callable[[str, str, datetime | int], DataFrame]


def _table(name: str) -> property:
    return property(lambda tables: tables[name], doc=f"The ``{name}`` table.")


class Tables:
    """The exchange's source tables, each loaded lazily by ``read`` on first access.

    ``live`` indicates that the data may change between reads, as in a database.
    Incremental loads then materialize their delta once and work from that copy.
    """

    requests = _table("requests")
    request_activities = _table("request_activities")
    request_diagnoses = _table("request_diagnoses")
    authorizations = _table("authorizations")
    authorization_activities = _table("authorization_activities")
    report_lines = _table("report_lines")
    clinicians = _table("clinicians")
    providers = _table("providers")
    policies = _table("policies")
    mappings = _table("mappings")
    drugs = _table("drugs")
    lookups = _table("lookups")

    def __init__(
        self,
        spark: SparkSession,
        read: Callable[[str], DataFrame],
        live: bool = False,
        incremental_reader: IncrementalReader | None = None,
    ):
        self.spark = spark
        self.live = live
        self._read = read
        self._read_above = incremental_reader
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._read(name)
        return self._opened[name]

    def above(self, name: str, column: str, watermark: datetime | int) -> DataFrame:
        """Return a superset of the rows with ``column > watermark``; callers must still filter.

        That filter is enough for file sources. A database read needs the bound up front so it
        can partition only the new rows, rather than the whole table, across its connections.
        """
        return (
            self._read_above(name, column, watermark)
            if self._read_above
            else self[name]
        )

    def lookup(self, kind: str) -> DataFrame:
        """Return the small reference table of the given ``kind`` from ``lookups``."""
        return self.lookups.where(F.col("kind") == kind)

    def mapping(self, kind: str) -> DataFrame:
        """Return the link table of the given ``kind`` from ``mappings``."""
        return self.mappings.where(F.col("kind") == kind)

    def replacing(self, **dfs: DataFrame) -> Tables:
        """Return a copy with the named tables overridden by the given DataFrames."""

        def read(name: str) -> DataFrame:
            return dfs[name] if name in dfs else self._read(name)

        def read_incremental(
            name: str, column: str, watermark: datetime | int
        ) -> DataFrame:
            return (
                dfs[name] if name in dfs else self._read_above(name, column, watermark)
            )

        tables = Tables(
            self.spark, read, self.live, read_incremental if self._read_above else None
        )
        tables._opened = self._opened | dfs
        return tables

    def reopened(self) -> Tables:
        """Return a refreshed instance, since loaded tables keep their original file listing."""
        return Tables(self.spark, self._read, self.live, self._read_above)


Source = str | os.PathLike | Tables
"""Job input: a directory with one ``<table>.parquet`` per table, or a ``Tables`` instance."""


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Apply the job defaults to the session and return ``source`` as ``Tables``."""
    apply_job_defaults(spark)
    if isinstance(source, Tables):
        return source

    def read(name: str) -> DataFrame:
        reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
        return reader.parquet(f"{os.fspath(source)}/{name}.parquet")

    return Tables(spark, read)


def catalog_tables(
    spark: SparkSession, namespace: str, name_overrides: Mapping[str, str] | None = None
) -> Tables:
    """Return ``Tables`` backed by the Spark catalog tables or views ``<namespace>.<table>``.

    ``name_overrides`` gives the qualified names of tables in another database or catalog.
    """
    names = name_overrides or {}
    return Tables(
        spark, lambda name: spark.table(names.get(name, f"{namespace}.{name}")), True
    )
