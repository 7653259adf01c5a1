"""Loads defined in a configuration file instead of in code.

The file is JSON, ``{"loads": [...]}``, with one object per load:

``name``, ``tracking_column``
    Required. Column names are case-insensitive.
``kind``
    Required: ``timestamp`` or ``key``.
``data``, ``mark``
    Required: the output and watermark folders. Relative paths resolve against the state folder.
``database``
    The name of the load's database; defaults to the job's source. The file contains only names.
    Addresses and credentials are supplied at run time.
``source`` or ``query``
    Exactly one is required: a table name, or a SELECT as a string or a list of lines. A query with
    ``{table}`` or ``{other_database.table}`` placeholders runs in Spark, may join databases of any
    kind, and may use ``:mark`` to filter out old rows early. Any other query is passed through to
    the load's JDBC database, with the read partitioned by ``split_column`` across ``connections``.
``where``
    A SQL predicate that selects the rows to load.
``mode``, ``key``, ``newest_by``, ``overlap_hours``
    See ``Load``; the default mode is ``append``.
``index``
    The search index into which the load's new rows are upserted as flat documents. The mode must
    be ``upsert``, with a single ``key`` column that serves as the document id.
"""

from __future__ import annotations

import json
import logging
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial, reduce
from urllib.parse import urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide import files
from claimtide.operators.ranking import last_per_key
from claimtide.plans.load import (
    Delta,
    InvalidLoadError,
    Load,
    Location,
    WriteMode,
    LoadResult,
    watermark_literal,
    run_load,
)
from claimtide.plans.run_report import watermark_columns, split_watermark
from claimtide.runtime import materialize, run_concurrently, small_frame
from claimtide.sources.jdbc import Above, DatabaseTables, SourceQuery
from claimtide.sources.tables import Tables
from claimtide.stores.marks import WatermarkValue, TrackingType
from claimtide.stores.search_index import SearchIndex, build_bulk_actions

log = logging.getLogger(__name__)

_REQUIRED_KEYS = {"name", "tracking_column", "kind", "data", "mark"}
_PARTITIONING_KEYS = {"split_column", "connections"}
_OPTIONAL_KEYS = {"database", "source", "query", "where", "index", *_PARTITIONING_KEYS}
_OPTIONAL_KEYS |= {"mode", "key", "newest_by", "overlap_hours"}
_TABLE_PLACEHOLDER_PATTERN = re.compile(r"\{((?:\w+\.)?[A-Za-z_]\w*)\}")
_REPORT_SCHEMA = """
    load_name string, status string, rows_stored bigint, rows_skipped bigint,
    mark_time timestamp_ntz, mark_key bigint
"""

Databases = Mapping[str | None, Tables]
"""Available databases by name. The None key holds the default database."""


@dataclass(frozen=True)
class ConfiguredLoad:
    """A parsed entry from the configuration file."""

    load: Load
    location: Location
    source: str | SourceQuery
    database: str | None = None
    where: str | None = None
    index: str | None = None


@dataclass(frozen=True)
class LoadOutcome:
    """The status and result of a configured load.

    ``status`` is ``loaded`` or a rejection reason: ``unknown_source``, ``bad_filter``,
    ``unknown_column`` or ``wrong_type``. ``run`` is None for rejected loads.
    """

    entry: ConfiguredLoad
    status: str
    run: LoadResult | None = None


def read_configuration(
    spark: SparkSession, path: str, state_folder: str
) -> list[ConfiguredLoad]:
    """Parse the file at ``path``. A malformed file raises ``ValueError`` before any load runs."""
    raw_entries = json.loads(files.read_text(spark, path))["loads"]
    entries = [_parse_entry(entry, state_folder) for entry in raw_entries]
    usage_counts = Counter(
        value
        for e in entries
        for value in (e.load.name, e.location.data, e.location.mark)
    )
    if duplicates := sorted(
        value for value, count in usage_counts.items() if count > 1
    ):
        raise ValueError(f"loads must not share names or folders: {duplicates}")
    return entries


def run_configured_loads(
    spark: SparkSession,
    databases: Databases,
    entries: Sequence[ConfiguredLoad],
    index: SearchIndex | None = None,
) -> list[LoadOutcome]:
    """Run every valid load. Rejected loads write nothing and do not block the others.

    Documents are sent to ``index`` before rows are committed and the watermark advances, so
    retrying an interrupted run resends them idempotently. Rows with a null or empty id are not sent.
    """
    if index is None and any(entry.index for entry in entries):
        raise ValueError(
            "some loads name a search index, but none was given to send to"
        )
    return run_concurrently(
        spark,
        [partial(_run_configured_load, spark, databases, e, index) for e in entries],
    )


def build_loads_report(
    spark: SparkSession, databases: Databases, outcomes: Sequence[LoadOutcome]
) -> DataFrame:
    """Report each load's status, watermark, ``rows_stored`` and source rows skipped in this run.

    Unlike the loads themselves, this runs a full count of every source and output.
    """

    def build_row(outcome: LoadOutcome) -> tuple:
        name = outcome.entry.load.name
        result = outcome.run
        if result is None:
            return name, outcome.status, None, None, None, None
        rows_skipped = (
            _read_validated_source(databases, outcome.entry, None).count()
            - result.rows_taken
        )
        return (
            name,
            outcome.status,
            result.stored().count(),
            rows_skipped,
            *split_watermark(result.mark),
        )

    return small_frame(
        spark,
        run_concurrently(spark, [partial(build_row, o) for o in outcomes]),
        _REPORT_SCHEMA,
    )


def union_loaded_rows(outcomes: Sequence[LoadOutcome]) -> DataFrame:
    """Union the loads' stored rows by column name, adding ``load_name`` and the watermark."""
    stored_dfs = [
        result.stored().select(
            F.lit(result.name).alias("load_name"), "*", *watermark_columns(result.mark)
        )
        for result in (outcome.run for outcome in outcomes if outcome.run)
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), stored_dfs
    )


def _parse_entry(entry: dict, state_folder: str) -> ConfiguredLoad:
    missing = _REQUIRED_KEYS - entry.keys()
    unknown = entry.keys() - _REQUIRED_KEYS - _OPTIONAL_KEYS
    if missing or unknown:
        raise ValueError(
            f"load {entry.get('name')}: missing settings {sorted(missing)}, "
            f"unknown settings {sorted(unknown)}"
        )

    def resolve_path(path: str) -> str:
        is_absolute = path.startswith("/") or urlsplit(path).scheme
        return path if is_absolute else f"{state_folder}/{path}"

    load = Load(
        name=entry["name"],
        tracking_column=entry["tracking_column"],
        tracking=TrackingType(entry["kind"]),
        mode=WriteMode(entry.get("mode", WriteMode.APPEND)),
        key=tuple(entry.get("key", ())),
        newest_by=tuple(entry.get("newest_by", ())),
        overlap=timedelta(hours=entry.get("overlap_hours", 0)),
    )
    if ("source" in entry) == ("query" in entry):
        raise ValueError(f"load {load.name}: give either a source or a query")
    if "index" in entry and (load.mode is not WriteMode.UPSERT or len(load.key) != 1):
        raise ValueError(
            f"load {load.name}: an index needs the mode upsert and one key column"
        )
    source = entry.get("source")
    if query := entry.get("query"):
        sql = query if isinstance(query, str) else "\n".join(query)
        source = SourceQuery(
            sql, **{name: entry[name] for name in _PARTITIONING_KEYS & entry.keys()}
        )
    location = Location(resolve_path(entry["data"]), resolve_path(entry["mark"]))
    return ConfiguredLoad(
        load, location, source, *map(entry.get, ("database", "where", "index"))
    )


def _run_configured_load(
    spark: SparkSession,
    databases: Databases,
    entry: ConfiguredLoad,
    index: SearchIndex | None,
) -> LoadOutcome:
    load = entry.load

    def publish_documents(delta: Delta) -> DataFrame:
        documents_df = materialize(
            last_per_key(delta.rows, load.key, load.version_order), load.name
        )
        indexable_df = documents_df.where(F.col(load.key[0]).cast("string") != "")
        if not indexable_df.isEmpty():
            index.send(build_bulk_actions(indexable_df, entry.index, load.key[0]))
        return documents_df

    try:
        source_df = _read_validated_source(
            databases, entry, load.next_start(spark, entry.location)
        )
    except InvalidLoadError as error:
        log.warning("rejected %s", error)
        return LoadOutcome(entry, error.reason)
    # Queries are expensive to re-run, so materialize their delta as for a live table.
    should_materialize = databases[entry.database].live or isinstance(
        entry.source, SourceQuery
    )
    result = run_load(
        load,
        source_df,
        entry.location,
        publish_documents if entry.index else None,
        should_materialize,
    )
    return LoadOutcome(entry, "loaded", result)


def _read_validated_source(
    databases: Databases, entry: ConfiguredLoad, start: WatermarkValue | None
) -> DataFrame:
    """Read at least the rows after ``start`` and validate the load's settings against the schema."""
    load = entry.load
    try:
        df = _read_source(databases, entry, start)
    except (AnalysisException, Py4JJavaError, LookupError) as error:
        raise InvalidLoadError("unknown_source", f"{load.name}: {error}") from error
    try:
        df = df.where(entry.where) if entry.where else df
    except AnalysisException as error:
        raise InvalidLoadError("bad_filter", f"{load.name}: {error}") from error
    load.check(df.schema)
    columns = {column.lower() for column in df.columns}
    if missing := [
        name for name in load.key + load.newest_by if name.lower() not in columns
    ]:
        raise InvalidLoadError("unknown_column", f"{load.name}: no columns {missing}")
    return df


def _read_source(
    databases: Databases, entry: ConfiguredLoad, start: WatermarkValue | None
) -> DataFrame:
    tables = databases[entry.database]
    source = entry.source
    tracking_column = entry.load.tracking_column
    if isinstance(source, str):
        return (
            tables[source]
            if start is None
            else tables.above(source, tracking_column, start)
        )

    parts = _TABLE_PLACEHOLDER_PATTERN.split(source.sql)
    if len(parts) == 1:
        if not isinstance(tables, DatabaseTables):
            raise LookupError(
                "the query names no {table}, and its database is not a JDBC one"
            )
        watermark_filter = None if start is None else Above(tracking_column, start)
        return tables.database.read(tables.spark, source, watermark_filter)
    table_dfs = {}
    for i, name in enumerate(parts[1::2]):
        database, _, table = name.rpartition(".")
        table_dfs[f"table_{i}"] = databases[database or entry.database][table]
    parts[0::2] = [re.sub("[{}]", r"\g<0>\g<0>", text) for text in parts[0::2]]
    parts[1::2] = [f"{{{name}}}" for name in table_dfs]
    watermark = entry.load.tracking.first_mark if start is None else start
    return tables.spark.sql(
        "".join(parts), {"mark": watermark_literal(watermark)}, **table_dfs
    )
