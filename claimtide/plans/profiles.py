"""Flat profiles: incrementally loaded copies of master tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from claimtide.domain.dimensions import VERSION_ORDER
from claimtide.plans.load import Load, Location, WriteMode, LoadResult, run_load
from claimtide.sources.tables import Tables
from claimtide.stores.marks import TrackingType


@dataclass(frozen=True)
class Profile:
    """A load and its source query. ``table`` is set when the source is a single unfiltered table."""

    load: Load
    source: Callable[[Tables], DataFrame]
    table: str | None = None

    @property
    def name(self) -> str:
        """The load name, also used for its directories."""
        return self.load.name

    def refresh(
        self, tables: Tables, location: Location, whole: bool = False
    ) -> LoadResult:
        """Refresh the stored profile incrementally, or fully if ``whole`` is set."""
        if self.table and not whole:
            source_df = self.load.pending(tables, self.table, location)
        else:
            source_df = self.source(tables)
        return run_load(self.load, source_df, location, live=tables.live, whole=whole)


def mutable_table_profile(
    name: str, key: str, version_order: tuple[str, ...] = ()
) -> Profile:
    """Build a profile that watermarks on ``updated_at`` and upserts the latest row per key."""
    load = Load(
        name,
        "updated_at",
        TrackingType.TIMESTAMP,
        WriteMode.UPSERT,
        (key,),
        version_order,
    )
    return Profile(load, lambda tables: tables[name], name)


def append_only_table_profile(name: str, key: str) -> Profile:
    """Build an append-only profile that watermarks on a unique key. Updates are not captured."""
    return Profile(Load(name, key, TrackingType.KEY), lambda tables: tables[name], name)


def edited_list(kind: str) -> Profile:
    """Build a ``mutable_table_profile`` for one lookup kind in ``lookups``."""
    return Profile(
        mutable_table_profile(kind, "lookup_key").load,
        lambda tables: tables.lookup(kind),
    )


def growing_list(kind: str) -> Profile:
    """Build an ``append_only_table_profile`` for one lookup kind in ``lookups``."""
    return Profile(
        append_only_table_profile(kind, "lookup_key").load,
        lambda tables: tables.lookup(kind),
    )


CLINICIANS = mutable_table_profile("clinicians", "clinician_key", VERSION_ORDER)
PROVIDERS = mutable_table_profile("providers", "provider_key")
