"""Streaming versions of both document jobs, driven by file arrival instead of a five-minute poll."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.documents.prescription_builder import (
    DOCUMENT_COLUMNS,
    get_answers_with_decisions,
    build_erx_documents,
)
from claimtide.documents.prior_requests import DOCUMENT_KEY, build_prior_documents
from claimtide.documents.reference_links import ReferenceLinks
from claimtide.domain.facts import ERX, PRIOR
from claimtide.functions.aggregates import or_empty, sorted_distinct
from claimtide.operators.subsets import Subset
from claimtide.runtime import materialize
from claimtide.sources.tables import Tables
from claimtide.stores.parquet import KeyedTable, StoredTable
from claimtide.streaming.runner import MicroBatch, Landing, StreamState


def follow_decisions(
    tables: Tables, decisions: Landing, state: StreamState
) -> DataFrame:
    """Upsert prescription documents from a stream of decisions, and return all documents.

    Each micro-batch builds documents for its decisions and merges in the activities of the
    stored documents. Set union is commutative and idempotent, so decisions may arrive out of
    order, arbitrarily late, or more than once.
    """
    spark = tables.spark
    store = KeyedTable(spark, state.data, ["request_id"])
    links = ReferenceLinks(spark, f"{state.folder}/links", ERX, "requests")

    def build_documents(decisions_df: DataFrame) -> DataFrame:
        current_tables = tables.reopened().replacing(
            authorization_activities=decisions_df
        )
        answers = materialize(
            get_answers_with_decisions(current_tables, decisions_df), "answers"
        )
        return build_erx_documents(
            links.narrow(current_tables, answers).replacing(authorizations=answers)
        )

    def upsert_batch(batch: MicroBatch) -> None:
        updates_df = build_documents(batch.rows)
        store.upsert(
            (
                _with_stored_activities(updates_df, store)
                if store.exists()
                else updates_df
            ),
            batch.note,
        )
        links.extend(tables.reopened())

    stream = decisions.stream(spark, "authorization_activities")
    state.run(stream, store, upsert_batch)
    if not store.exists():
        store.create(build_documents(spark.createDataFrame([], stream.schema)).schema)
    return store.read()


def follow_prior_requests(
    tables: Tables, requests: Landing, state: StreamState
) -> DataFrame:
    """Append a document per prior request and answer from a stream, and return all documents.

    ``request_id`` is part of the key here, so a document never spans two micro-batches. New
    requests are detected by arrival rather than ``created_on``, so late data is never missed.
    """
    spark = tables.spark
    store = StoredTable(spark, state.data)
    links = ReferenceLinks(spark, f"{state.folder}/links", PRIOR, "authorizations")

    def build_documents(requests_df: DataFrame) -> DataFrame:
        current_tables = links.narrow(tables.reopened(), requests_df)
        return build_prior_documents(
            requests_df, current_tables, ("request_id", *DOCUMENT_KEY)
        )

    def append_batch(batch: MicroBatch) -> None:
        store.append(build_documents(batch.rows), batch.note)
        links.extend(tables.reopened())

    stream = requests.stream(spark, "requests").drop("remarks")
    state.run(stream, store, append_batch)
    if not store.exists():
        store.create(build_documents(spark.createDataFrame([], stream.schema)).schema)
    return store.read()


def _with_stored_activities(updates_df: DataFrame, store: KeyedTable) -> DataFrame:
    subset = Subset(updates_df, "request_id")
    stored_df = subset.children(store.read()).select(
        "request_id", F.col("activities").alias("earlier")
    )
    all_activities = F.sort_array(F.concat("activities", or_empty("earlier")))
    merged_df = subset.rows.join(stored_df, "request_id", "left").withColumn(
        "both", all_activities
    )
    return merged_df.withColumn("activities", sorted_distinct("both")).select(
        *DOCUMENT_COLUMNS
    )
