"""Incremental prescription document updates that handle out-of-order source rows.

The job that uses decision ids as its watermark misses a decision whose request or authorization
arrives after later decisions have advanced the watermark. This job detects those rows as described
in ``documents.current``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.documents.current import DocumentSpec, RebuildResult
from claimtide.documents.prescription_builder import build_erx_documents
from claimtide.domain.facts import ERX, filter_by_auth_ref
from claimtide.operators.subsets import Subset
from claimtide.plans.layout import Layout
from claimtide.sources.tables import Tables
from claimtide.stores.parquet import KeyedTable


def current_erx_store(spark: SparkSession, layout: Layout) -> KeyedTable:
    """Return the table of current prescription documents."""
    return _DOCUMENT_SPEC.store(spark, layout)


def update_erx_documents(
    tables: Tables, layout: Layout, run_no: int | None = None
) -> DataFrame:
    """Update the store to match a full rebuild from ``tables`` and return its contents.

    A document is created once all its required rows (request, diagnosis, authorization and
    decision) have arrived, in any order. ``last_run`` is the ``run_no`` that last changed it.
    """
    return _DOCUMENT_SPEC.update(tables, layout, run_no)


def _rebuild_documents(tables: Tables, touched: DataFrame) -> RebuildResult:
    affected = Subset(touched.select("request_id", "auth_ref").distinct(), "request_id")
    requests = affected.children(tables.requests)
    authorizations = filter_by_auth_ref(tables.authorizations, affected.rows)
    rebuilt_docs = build_erx_documents(
        tables.replacing(requests=requests, authorizations=authorizations)
    )
    return RebuildResult(
        rebuilt_docs, F.col("request_id"), affected.rows.select("request_id")
    )


_DOCUMENT_SPEC = DocumentSpec(
    "current_erx_requests",
    ERX,
    ("request_id",),
    build_erx_documents,
    _rebuild_documents,
)
