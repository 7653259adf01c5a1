"""Publish stored documents to a search index."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.documents.current_prescriptions import current_erx_store
from claimtide.documents.current_prior_requests import current_prior_store
from claimtide.documents.prescriptions import erx_store, run_erx_job
from claimtide.documents.prior_requests import prior_store, run_prior_job
from claimtide.plans.layout import Layout
from claimtide.runtime import run_concurrently, new_scratch_folder, small_frame
from claimtide.sources.tables import Source, open_tables
from claimtide.stores.marks import Watermark, TrackingType
from claimtide.stores.parquet import StoredTable
from claimtide.stores.search_index import (
    JSON_OPTIONS,
    RECEIPT_SCHEMA,
    BulkFolder,
    SearchIndex,
    build_bulk_actions,
)

PRIOR_INDEX = "prior_requests"
ERX_INDEX = "erx_requests"


def search_index_publish(
    spark: SparkSession,
    source: Source,
    layout: Layout | None = None,
    index: SearchIndex | None = None,
) -> DataFrame:
    """Run both document jobs, publish their changes, and return one receipt per document.

    By default, starts from empty state and writes bulk files to a scratch folder.
    """
    tables, layout = open_tables(spark, source), layout or Layout.scratch(spark)
    run_concurrently(
        spark, [partial(job, tables, layout) for job in (run_prior_job, run_erx_job)]
    )
    return publish_documents(
        spark, layout, index or BulkFolder(new_scratch_folder(spark, "bulk"))
    )


def publish_documents(
    spark: SparkSession,
    layout: Layout,
    index: SearchIndex,
    prior_index: str = PRIOR_INDEX,
    erx_index: str = ERX_INDEX,
) -> DataFrame:
    """Publish both stores' changes since the last call and return the receipts.

    Prescriptions are upserted by request id. Prior requests are append-only and use a content
    hash as their id, so redelivery does not create duplicates.
    """

    def publish(
        store: StoredTable, index_name: str, id_column: str | None = None
    ) -> DataFrame:
        return publish_store(
            store,
            f"{layout.marks}/published/{index_name}",
            index,
            index_name,
            id_column,
        )

    receipts = publish(prior_store(spark, layout), prior_index)
    return receipts.unionByName(
        publish(erx_store(spark, layout), erx_index, "request_id")
    )


def publish_current_documents(
    spark: SparkSession, layout: Layout, index: SearchIndex
) -> DataFrame:
    """Publish changes from the two current-state stores, each to its own index.

    A prior request's id is a hash of its document key, so late-arriving rows replace or delete it.
    """

    def publish(
        store: StoredTable, index_name: str, id_column: Column | str
    ) -> DataFrame:
        return publish_store(
            store,
            f"{layout.marks}/published/{index_name}",
            index,
            index_name,
            id_column,
        )

    prior_table = current_prior_store(spark, layout)
    erx_table = current_erx_store(spark, layout)
    prior_id = F.sha2(F.to_json(F.struct(*prior_table.key), JSON_OPTIONS), 256)
    receipts = publish(prior_table, f"current_{PRIOR_INDEX}", prior_id)
    return receipts.unionByName(
        publish(erx_table, f"current_{ERX_INDEX}", "request_id")
    )


def publish_store(
    store: StoredTable,
    watermark_path: str,
    index: SearchIndex,
    index_name: str,
    id_column: Column | str | None = None,
) -> DataFrame:
    """Publish a store's changes since the last call to ``index_name`` and return the receipts.

    Publishing tracks its own watermark, so the store's job can keep running during an index
    outage and the index catches up afterwards.
    """
    watermark = Watermark(store.spark, watermark_path, TrackingType.KEY)
    published_version = watermark.read()
    current_version = store.version()
    if published_version == current_version:
        return small_frame(store.spark, [], RECEIPT_SCHEMA)
    receipts = index.send(
        build_bulk_actions(
            store.changes(published_version, current_version), index_name, id_column
        )
    )
    watermark.save(current_version)
    return receipts
