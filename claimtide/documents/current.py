"""Incremental document store updates that handle late and out-of-order source rows.

Watermark-based jobs miss rows that arrive below the watermark. These jobs make no assumption about
arrival order. They persist a checksum and per-id row counts for each block of fact table ids,
search the changed blocks for ids with new rows, rebuild the affected documents, and write those
that differ. Each run scans the id columns and the stored documents, but rebuilds and writes only
what changed. Fact tables are assumed to be append-only. Master data changes are reflected the next
time a document is rebuilt.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.domain.facts import filter_by_channel, filter_by_auth_ref
from claimtide.functions.aggregates import or_empty
from claimtide.functions.columns import alias_columns
from claimtide.operators.portions import repartition_by_row_count
from claimtide.operators.subsets import Subset
from claimtide.plans.layout import Layout
from claimtide.runtime import materialize, scratch_scope
from claimtide.sources.tables import Tables
from claimtide.stores.parquet import DELETED_COLUMN, KeyedTable

_TRACKED_ID_COLUMNS = {
    "requests": "request_id",
    "request_activities": "request_id",
    "request_diagnoses": "request_id",
    "authorizations": "auth_key",
    "authorization_activities": "auth_activity_id",
}
_BLOCK_BITS = 12
_MAX_BLOCK_OFFSET = 2**_BLOCK_BITS - 1
_BLOCK_KEY = ["id_column", "block"]


class RebuildResult(NamedTuple):
    """Rebuilt ``documents`` that replace the stored documents whose ``group`` is in ``groups``."""

    documents: DataFrame
    group: Column
    groups: DataFrame


@dataclass(frozen=True)
class DocumentSpec:
    """Specification of a document type.

    ``build`` performs a full build. ``rebuild`` performs an incremental one, given the source
    tables and the channel's affected requests.
    """

    name: str
    channel: str
    key: Sequence[str]
    build: Callable[[Tables], DataFrame]
    rebuild: Callable[[Tables, DataFrame], RebuildResult]

    def store(self, spark: SparkSession, layout: Layout) -> KeyedTable:
        """Return the target table for this document type."""
        return KeyedTable(spark, layout.document_store(self.name).data, self.key)

    def update(
        self, tables: Tables, layout: Layout, run_no: int | None = None
    ) -> DataFrame:
        """Sync the store with the fact rows in ``tables`` and return its contents.

        ``last_run`` is the ``run_no`` that last changed a document. Checksums are saved last, so
        an interrupted run is safe to retry.
        """
        spark = tables.spark
        store = self.store(spark, layout)
        checksum_table = KeyedTable(
            spark, f"{layout.document_store(self.name).mark}/blocks", _BLOCK_KEY
        )
        last_run = F.lit(run_no).cast("int")
        with scratch_scope(spark):
            current_blocks = _compute_block_checksums(tables)
            checksum_table.create(
                current_blocks.withColumn(
                    "tallies", F.lit(None).cast("array<bigint>")
                ).schema
            )
            previous_blocks = checksum_table.read()
            changed_blocks = materialize(
                current_blocks.join(previous_blocks, current_blocks.columns, "anti"),
                "changed-blocks",
            )
            if not (store.exists() and changed_blocks.isEmpty()):
                block_counts = _with_id_counts(changed_blocks, tables)
                if store.exists():
                    block_counts = materialize(block_counts, "tallies")
                    changed_ids = _find_ids_with_new_rows(
                        block_counts,
                        previous_blocks.join(changed_blocks, _BLOCK_KEY, "semi"),
                    )
                    rebuild_result = self.rebuild(
                        tables,
                        _find_affected_requests(tables, self.channel, changed_ids),
                    )
                    self._write_differences(store, rebuild_result, last_run)
                else:
                    store.upsert(self.build(tables).withColumn("last_run", last_run))
                checksum_table.upsert(block_counts)
        return store.read()

    def _write_differences(
        self, store: KeyedTable, rebuild_result: RebuildResult, run_no: Column
    ) -> None:
        """Write inserts, updates and deletes. Inserts are found by key and skip the comparison."""
        rebuilt_docs = materialize(rebuild_result.documents, "rebuilt")
        stored_docs = materialize(
            store.read_groups(rebuild_result.group, rebuild_result.groups), "replaced"
        )
        value_columns = [
            column for column in rebuilt_docs.columns if column not in self.key
        ]
        key = F.struct(*self.key)
        content = F.struct(*value_columns)
        new_df = rebuilt_docs.select(*alias_columns(key=key, new=content))
        old_df = stored_docs.select(*alias_columns(key=key, old=content))
        existing_keys = materialize(old_df.select("key"), "held-keys")
        comparison_df = new_df.join(existing_keys, "key", "semi").join(
            old_df, "key", "right"
        )
        updates_and_deletes = comparison_df.where(
            ~F.col("new").eqNullSafe(F.col("old"))
        )
        inserts = new_df.join(existing_keys, "key", "anti")
        if inserts.isEmpty() and updates_and_deletes.isEmpty():
            return
        changes = updates_and_deletes.unionByName(inserts, allowMissingColumns=True)
        changes = changes.withColumn("content", F.coalesce("new", "old")).select(
            "key.*",
            "content.*",
            run_no.alias("last_run"),
            F.col("new").isNull().alias(DELETED_COLUMN),
        )
        store.upsert(changes.select(*rebuilt_docs.columns, "last_run", DELETED_COLUMN))


def _get_tracked_rows(tables: Tables) -> DataFrame:
    def select_block_columns(table_name: str, id_column: str) -> DataFrame:
        block_columns = alias_columns(
            id_column=F.lit(id_column),
            block=F.shiftright(id_column, _BLOCK_BITS),
            offset=F.col(id_column).bitwiseAND(_MAX_BLOCK_OFFSET),
            hash=F.hash(id_column, F.lit(table_name)),
        )
        return tables[table_name].select(*block_columns)

    return reduce(
        DataFrame.union,
        (select_block_columns(*entry) for entry in _TRACKED_ID_COLUMNS.items()),
    )


def _compute_block_checksums(tables: Tables) -> DataFrame:
    aggregations = alias_columns(row_count=F.count("*"), checksum=F.sum("hash"))
    return _get_tracked_rows(tables).groupBy(_BLOCK_KEY).agg(*aggregations)


def _with_id_counts(blocks: DataFrame, tables: Tables) -> DataFrame:
    """Add ``tallies``: one integer per id, packing its row count (high bits) and block offset."""
    packed_count = F.shiftleft("count", _BLOCK_BITS) + F.col("offset")
    block_rows = _get_tracked_rows(tables).join(blocks, _BLOCK_KEY, "semi")
    row_count = blocks.agg(F.sum("row_count")).first()[0] or 0
    # Partition by block so both aggregations share one shuffle, where adjacent ids compress well.
    id_counts = (
        repartition_by_row_count(block_rows, _BLOCK_KEY, row_count)
        .groupBy(*_BLOCK_KEY, "offset")
        .count()
    )
    return blocks.join(
        id_counts.groupBy(_BLOCK_KEY).agg(
            F.collect_list(packed_count).alias("tallies")
        ),
        _BLOCK_KEY,
    )


def _find_ids_with_new_rows(
    changed_blocks: DataFrame, previous_blocks: DataFrame
) -> DataFrame:
    """Return ``id_column`` and ``id`` for ids that are new or whose row count has increased."""
    previous_counts = previous_blocks.select(
        *_BLOCK_KEY, F.col("tallies").alias("known")
    )
    changed_counts = changed_blocks.join(previous_counts, _BLOCK_KEY, "left").select(
        *_BLOCK_KEY,
        F.explode(F.array_except("tallies", or_empty("known"))).alias("tally"),
    )
    decoded_id = F.shiftleft("block", _BLOCK_BITS) + F.col("tally").bitwiseAND(
        _MAX_BLOCK_OFFSET
    )
    return changed_counts.select("id_column", decoded_id.alias("id"))


def _find_affected_requests(
    tables: Tables, channel: str, changed_ids: DataFrame
) -> DataFrame:
    """Return requests with a new row, authorization or decision. May contain duplicates."""

    def filter_by_changed_ids(df: DataFrame, id_column: str) -> DataFrame:
        ids = changed_ids.where(F.col("id_column") == id_column).select(
            F.col("id").alias(id_column)
        )
        return Subset(ids, id_column).children(df)

    decisions = filter_by_changed_ids(
        tables.authorization_activities, "auth_activity_id"
    )
    decided_auth_keys = Subset(decisions.select("auth_key").distinct(), "auth_key")
    authorizations = filter_by_channel(tables.authorizations, channel)
    affected_auth_dfs = filter_by_changed_ids(
        authorizations, "auth_key"
    ), decided_auth_keys.children(authorizations)
    auth_refs = reduce(
        DataFrame.union, (df.select("auth_ref") for df in affected_auth_dfs)
    )

    requests = filter_by_channel(tables.requests, channel)
    matched_requests = filter_by_auth_ref(
        requests, materialize(auth_refs, "references")
    )
    return filter_by_changed_ids(requests, "request_id").unionByName(matched_requests)
