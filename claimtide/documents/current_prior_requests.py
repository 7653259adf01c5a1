"""Incremental prior-authorization document updates that handle out-of-order source rows.

The append-only job writes each request's documents once and uses a timestamp watermark, so it
misses late-arriving requests and authorizations. This job detects them as described in
``documents.current``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.documents.current import DocumentSpec, RebuildResult
from claimtide.documents.prior_requests import DOCUMENT_KEY, build_prior_documents
from claimtide.domain.facts import PRIOR
from claimtide.functions.times import format_document_time
from claimtide.operators.joins import skew_join
from claimtide.plans.layout import Layout
from claimtide.runtime import materialize
from claimtide.sources.tables import Tables
from claimtide.stores.parquet import KeyedTable


def current_prior_store(spark: SparkSession, layout: Layout) -> KeyedTable:
    """Return the table of current prior-request documents."""
    return _DOCUMENT_SPEC.store(spark, layout)


def update_prior_documents(
    tables: Tables, layout: Layout, run_no: int | None = None
) -> DataFrame:
    """Update the store to match a full rebuild from ``tables`` and return its contents.

    Late-arriving decisions update a document, and an additional authorization may insert one.
    A document showing a request as unanswered is deleted once a response arrives. ``last_run``
    is the ``run_no`` that last changed a document.
    """
    return _DOCUMENT_SPEC.update(tables, layout, run_no)


def _upload_key(formatted_time: Column) -> Column:
    """Hash the provider licence and submission time into a grouping key.

    Requests can share a document only if the same provider submitted them in the same second.
    """
    return F.xxhash64("provider_licence", formatted_time)


def _build_documents(tables: Tables) -> DataFrame:
    return build_prior_documents(tables.requests, tables)


def _rebuild_documents(tables: Tables, touched: DataFrame) -> RebuildResult:
    upload_key = _upload_key(format_document_time("created_on"))
    affected_uploads = materialize(
        touched.select(upload_key.alias("upload")).distinct(), "uploads"
    )
    requests = skew_join(
        tables.requests, affected_uploads, upload_key == F.col("upload"), "semi"
    )
    return RebuildResult(
        build_prior_documents(requests, tables),
        _upload_key(F.col("created_on")),
        affected_uploads,
    )


_DOCUMENT_SPEC = DocumentSpec(
    "current_prior_requests", PRIOR, DOCUMENT_KEY, _build_documents, _rebuild_documents
)
