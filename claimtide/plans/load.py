"""Incremental loading: read rows above a watermark, write them, then advance the watermark."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from claimtide.functions.times import to_utc_ntz
from claimtide.operators.ranking import last_per_key
from claimtide.runtime import materialize, scratch_scope
from claimtide.sources.tables import Tables
from claimtide.stores.marks import Watermark, WatermarkValue, TrackingType
from claimtide.stores.merge import filter_newer_than_stored
from claimtide.stores.parquet import KeyedTable, StoredTable

log = logging.getLogger(__name__)


class WriteMode(Enum):
    """How a run writes its delta to the target table."""

    APPEND = "append"
    """Append the delta to the existing rows."""
    UPSERT = "upsert"
    """Deduplicate to the latest row per key, then insert it or overwrite the stored row."""
    MERGE = "merge"
    """Like ``UPSERT``, but overwrite a stored row only if the incoming row is newer."""
    REPLACE = "replace"
    """Overwrite the entire table, even if the delta is empty."""


class InvalidLoadError(ValueError):
    """Raised when a load is incompatible with its source. ``reason`` is a stable error code."""

    def __init__(self, reason: str, message: str):
        super().__init__(message)
        self.reason = reason


@dataclass(frozen=True)
class Location:
    """The data and watermark directories of a load."""

    data: str
    mark: str

    @classmethod
    def under(cls, base_path: str) -> Location:
        """Return a location with both directories directly under ``base_path``."""
        return cls(f"{base_path}/data", f"{base_path}/mark")


@dataclass(frozen=True)
class Load:
    """Configuration for incrementally loading one source.

    In upsert and merge modes, ``key`` is the primary key and ``newest_by`` (default: the tracking
    column) orders the versions of a row. ``overlap`` is a lookback window before the watermark
    that catches rows committed late or sharing the watermark's timestamp. ``first_mark``
    overrides the initial watermark.
    """

    name: str
    tracking_column: str
    tracking: TrackingType
    mode: WriteMode = WriteMode.APPEND
    key: tuple[str, ...] = ()
    newest_by: tuple[str, ...] = ()
    overlap: timedelta | None = None
    first_mark: WatermarkValue | None = None

    def __post_init__(self):
        if self.is_keyed != bool(self.key):
            raise ValueError(
                f"{self.name}: upsert and merge need a key, other modes take none"
            )
        if self.overlap and not (
            self.is_keyed and self.tracking is TrackingType.TIMESTAMP
        ):
            raise ValueError(
                f"{self.name}: an overlap needs a timestamp mark and a keyed mode"
            )

    @property
    def is_keyed(self) -> bool:
        """Whether the target table holds one row per key."""
        return self.mode in (WriteMode.UPSERT, WriteMode.MERGE)

    @property
    def version_order(self) -> tuple[str, ...]:
        """The ordering columns that determine the latest row for a key."""
        return self.newest_by or (self.tracking_column,)

    def start(self, watermark: WatermarkValue) -> WatermarkValue:
        """Return the exclusive lower bound for a run: ``watermark`` minus any overlap."""
        return watermark - self.overlap if self.overlap else watermark

    def next_start(self, spark: SparkSession, location: Location) -> WatermarkValue:
        """Return the exclusive lower bound for the next run."""
        return self.start(
            _recover_watermark(
                self, self.mark(spark, location), self.table(spark, location)
            )
        )

    def pending(self, tables: Tables, table_name: str, location: Location) -> DataFrame:
        """Return a superset of the source rows that the next run will ingest."""
        if not tables.live:
            return tables[table_name]
        return tables.above(
            table_name, self.tracking_column, self.next_start(tables.spark, location)
        )

    def table(self, spark: SparkSession, location: Location) -> StoredTable:
        """Return the target table at ``location``."""
        if self.is_keyed:
            return KeyedTable(spark, location.data, self.key)
        return StoredTable(spark, location.data)

    def mark(self, spark: SparkSession, location: Location) -> Watermark:
        """Return the watermark store at ``location``."""
        return Watermark(spark, location.mark, self.tracking, self.first_mark)

    def check(self, schema: StructType) -> StructField:
        """Find the tracking field in ``schema`` case-insensitively, validate its type and return it."""
        fields = {field.name.lower(): field for field in schema}
        field = fields.get(self.tracking_column.lower())
        if field is None:
            raise InvalidLoadError(
                "unknown_column", f"{self.name}: no column {self.tracking_column}"
            )
        if not self.tracking.accepts(field.dataType):
            actual_type = field.dataType.simpleString()
            raise InvalidLoadError(
                "wrong_type",
                f"{self.name}: {field.name} is {actual_type}, not a {self.tracking.value}",
            )
        return field


@dataclass(frozen=True)
class Delta:
    """The rows ingested by one run, with the watermarks before and after it."""

    rows: DataFrame
    row_count: int
    mark_before: WatermarkValue
    mark_after: WatermarkValue


DeltaTransform = Callable[[Delta], DataFrame]
"""Transforms a delta into the rows to write; at most one per key in upsert and merge modes."""


@dataclass(frozen=True)
class LoadResult:
    """The result of one run. ``rows_taken`` and ``mark`` are None for non-incremental rebuilds."""

    name: str
    table: StoredTable
    version: int
    rows_taken: int | None = None
    mark: WatermarkValue | None = None

    def stored(self) -> DataFrame:
        """Read the table snapshot as of this run, ignoring later writes."""
        return self.table.read(self.version)


def run_load(
    load: Load,
    source: DataFrame,
    location: Location,
    transform: DeltaTransform | None = None,
    live: bool = False,
    whole: bool = False,
    qualify: DeltaTransform | None = None,
) -> LoadResult:
    """Run ``load`` once over ``source``.

    Rows are ingested if their tracking value is strictly above the watermark, which excludes nulls.
    The watermark is saved only after the data commit, whose metadata records the old and new
    watermarks. Retrying after a failure at any point therefore neither loses nor duplicates rows.

    Set ``live`` if the source may change during the read. The delta is then materialized once,
    and both the written rows and the new watermark come from that snapshot.

    Set ``whole`` for a full refresh that overwrites the target. This captures what a watermark
    misses: deletes, updates that leave the tracking value unchanged, and null tracking values. The
    watermark is reset to the maximum value found, even if that moves it backwards.

    Pass ``qualify`` if rows are eligible only once they join to other tables. It maps the delta to
    the eligible rows, including their tracking column, and these determine the watermark. The
    newest rows are then deferred until late-arriving matches exist, and an orphan row cannot
    advance the watermark.
    """
    tracking_field = load.check(source.schema)
    spark = source.sparkSession
    table = load.table(spark, location)
    watermark_store = load.mark(spark, location)

    with scratch_scope(spark):
        watermark = _recover_watermark(load, watermark_store, table)
        df = (
            source
            if whole
            else source.where(
                _is_above_watermark(tracking_field, load.start(watermark))
            )
        )
        delta = _build_delta(
            materialize(df, load.name) if live else df, tracking_field, watermark, whole
        )
        if qualify and (delta.row_count or not table.exists()):
            delta = _build_delta(
                materialize(qualify(delta), load.name), tracking_field, watermark, whole
            )
        commit_metadata = {
            "after": str(delta.mark_before),
            "through": str(delta.mark_after),
        }
        if whole or load.mode is WriteMode.REPLACE:
            table.replace(_transform_delta(load, delta, transform), commit_metadata)
        elif delta.row_count:
            _add(load, table, _transform_delta(load, delta, transform), commit_metadata)
        elif not table.exists():
            table.create(_transform_delta(load, delta, transform).schema)
    if delta.mark_after != delta.mark_before:
        watermark_store.save(delta.mark_after)
    log.info(
        "%s took %d rows; its mark is %s", load.name, delta.row_count, delta.mark_after
    )
    return LoadResult(
        load.name, table, table.version(), delta.row_count, delta.mark_after
    )


def watermark_literal(value: WatermarkValue) -> Column:
    """Convert a watermark value to a literal column."""
    return F.expr(
        f"TIMESTAMP_NTZ '{value}'" if isinstance(value, datetime) else f"{value}L"
    )


def _is_timezone_aware(field: StructField) -> bool:
    """Check for a timezone-aware timestamp, whose watermark is stored in UTC to avoid DST ambiguity."""
    return isinstance(field.dataType, TimestampType)


def _recover_watermark(
    load: Load, watermark_store: Watermark, table: StoredTable
) -> WatermarkValue:
    """Return the watermark, first recovering it if the last run committed data but did not save it.

    ``REPLACE`` loads are rerun instead; advancing their watermark would overwrite unconsumed rows.
    """
    watermark = watermark_store.read()
    metadata = table.note()
    if (
        load.mode is not WriteMode.REPLACE
        and metadata.get("after") == str(watermark) != metadata["through"]
    ):
        watermark = load.tracking.parse(metadata["through"])
        watermark_store.save(watermark)
    return watermark


def _is_above_watermark(field: StructField, value: WatermarkValue) -> Column:
    # Match the column's timestamp type to allow predicate pushdown.
    bound = (
        F.lit(f"{value}Z").cast("timestamp")
        if _is_timezone_aware(field)
        else watermark_literal(value)
    )
    return F.col(f"`{field.name}`") > bound


def _build_delta(
    df: DataFrame, field: StructField, watermark: WatermarkValue, whole: bool
) -> Delta:
    max_expr = F.max(f"`{field.name}`")
    row_count, max_value = df.agg(
        F.count("*"), to_utc_ntz(max_expr) if _is_timezone_aware(field) else max_expr
    ).first()
    should_update = max_value is not None and (whole or max_value > watermark)
    return Delta(df, row_count, watermark, max_value if should_update else watermark)


def _transform_delta(
    load: Load, delta: Delta, transform: DeltaTransform | None
) -> DataFrame:
    if transform:
        return transform(delta)
    return (
        last_per_key(delta.rows, load.key, load.version_order)
        if load.is_keyed
        else delta.rows
    )


def _add(load: Load, table: StoredTable, df: DataFrame, commit_metadata: dict) -> None:
    match load.mode:
        case WriteMode.APPEND:
            table.append(df, commit_metadata)
        case WriteMode.UPSERT:
            table.upsert(df, commit_metadata)
        case WriteMode.MERGE:
            table.upsert(
                filter_newer_than_stored(table, df, load.version_order), commit_metadata
            )
