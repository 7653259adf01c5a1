"""Append-only prior-approval documents: requests with their activities, decisions and diagnoses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.documents.reference_links import ReferenceLinks
from claimtide.domain.dimensions import lookup_names, with_names
from claimtide.domain.facts import (
    PRINCIPAL,
    PRIOR,
    SECONDARY,
    filter_by_channel,
    filter_by_auth_ref,
)
from claimtide.functions.aggregates import or_empty, sorted_contains, sorted_distinct
from claimtide.functions.columns import as_double, all_not_null, alias_columns
from claimtide.functions.decisions import decision_flags
from claimtide.functions.times import format_document_time, time_literal
from claimtide.operators.subsets import Subset
from claimtide.plans.layout import Layout
from claimtide.plans.load import Delta, Load, LoadResult, run_load
from claimtide.runtime import materialize
from claimtide.sources.tables import Source, Tables, open_tables
from claimtide.stores.marks import INITIAL_TIME_WATERMARK, TrackingType
from claimtide.stores.parquet import StoredTable

LOAD = Load("prior_requests", "created_on", TrackingType.TIMESTAMP)

DOCUMENT_KEY = (
    "provider_licence",
    "receiver_licence",
    "created_on",
    "auth_sender",
    "auth_receiver",
    "valid_to",
    "client_name",
    "client_type_name",
)
"""Key timestamps are truncated to seconds, so requests uploaded together may share a document."""

_HEADER_COLUMNS = (
    "request_id",
    "auth_ref",
    "provider_licence",
    "receiver_licence",
    "payer_licence",
    "created_on",
)

# Composite key that matches a decision to its requested activity.
_LINE_KEY = "activity_code", "activity_reference"
_NULL_DECISION_SQL = """struct(
    null AS activity_code, null AS list_amt, null AS payment_amt, null AS activity_reference,
    null AS patient_share, null AS line_denial_code, 'Rejected' AS drug_status,
    'No' AS fully_approved
)"""


def prior_request_docs(
    spark: SparkSession, source: Source, layout: Layout | None = None
) -> DataFrame:
    """Append searchable documents for new prior-approval requests and return all stored documents.

    Starts from empty state unless ``layout`` is given. Reruns on the same input are idempotent.
    """
    return run_prior_job(
        open_tables(spark, source), layout or Layout.scratch(spark)
    ).stored()


def prior_store(spark: SparkSession, layout: Layout) -> StoredTable:
    """Return the target table that the job appends to."""
    return LOAD.table(spark, layout.document_store(LOAD.name))


def run_prior_job(
    tables: Tables, layout: Layout, run_no: int | None = None
) -> LoadResult:
    """Append documents for requests created after the watermark, then advance the watermark.

    The watermark is the latest request that produced a document, so later requests still missing a
    client, activity or diagnosis are retried. If given, ``run_no`` (the scheduler's run number) is
    stored with each document.
    """
    location = layout.document_store(LOAD.name)
    links = ReferenceLinks(
        tables.spark, layout.links(LOAD.name), PRIOR, "authorizations"
    )

    def filter_complete(delta: Delta) -> DataFrame:
        return get_complete_requests(delta.rows, tables)

    def build_documents(delta: Delta) -> DataFrame:
        documents = _aggregate_documents(
            delta.rows, links.narrow(tables, delta.rows), DOCUMENT_KEY
        )
        return (
            documents
            if run_no is None
            else documents.withColumn("run_no", F.lit(run_no))
        )

    # Spark cannot skip Parquet pages on TIMESTAMP_NTZ, so even file sources are read only once.
    requests = filter_by_channel(LOAD.pending(tables, "requests", location), PRIOR)
    requests = requests.select(*_HEADER_COLUMNS, "channel", "client_key")
    result = run_load(
        LOAD, requests, location, build_documents, live=True, qualify=filter_complete
    )
    if result.rows_taken:
        links.extend(tables)
    return result


def build_prior_documents(
    requests: DataFrame, tables: Tables, key: Sequence[str] = DOCUMENT_KEY
) -> DataFrame:
    """Build one document per ``key`` from the ``requests`` selected by ``get_complete_requests``.

    An authorization is optional. An activity with no decision or no authorization appears as a
    placeholder decision with null fields, marked as Rejected and not fully approved.
    """
    return _aggregate_documents(
        materialize(get_complete_requests(requests, tables), "requests"), tables, key
    )


def get_complete_requests(requests: DataFrame, tables: Tables) -> DataFrame:
    """Return prior requests eligible for a document, with their ``activities`` and ``diagnoses``.

    Eligible requests were created after the initial watermark and have a known client and client
    type, an activity and a diagnosis. Each child table is read once and aggregated in one shuffle.
    """
    headers = Subset(_get_request_headers(requests, tables), "request_id")
    activity = F.struct(
        "activity_code",
        as_double("requested_amt"),
        "activity_reference",
        "activity_type",
    )
    diagnosis = F.struct("diagnosis_type", "diagnosis_code")

    def collect_per_request(
        child_df: DataFrame, element: Column, output_column: str
    ) -> DataFrame:
        grouped = headers.children(child_df).groupBy("request_id")
        return grouped.agg(F.collect_set(element).alias(output_column))

    activities = collect_per_request(tables.request_activities, activity, "activities")
    diagnoses = collect_per_request(tables.request_diagnoses, diagnosis, "diagnoses")
    return headers.rows.join(activities, "request_id").join(diagnoses, "request_id")


def _aggregate_documents(
    requests: DataFrame, tables: Tables, key: Sequence[str]
) -> DataFrame:
    """Join complete requests to their authorizations once and collect the sets for each ``key``.

    Activities, diagnoses and decisions stay in arrays, with one row per request and authorization.
    """
    joined_df = requests.withColumn(
        "created_on", format_document_time("created_on")
    ).join(_collect_answer_decisions(requests, tables), "auth_ref", "left")
    array_columns = "activities", "decisions", "diagnoses"

    def deduplicate_array(name: str) -> Column:
        return F.when(F.size("parts") > 1, sorted_distinct(name)).otherwise(F.col(name))

    def filter_diagnoses(diagnosis_type: str) -> Column:
        return F.filter(
            "diagnoses", lambda diagnosis: diagnosis["diagnosis_type"] == diagnosis_type
        )

    diagnosis_columns = alias_columns(
        secondary_diagnoses=filter_diagnoses(SECONDARY),
        principal_diagnoses=filter_diagnoses(PRINCIPAL),
    )
    # Spark sorts the rows to collect sets. Grouping by a hash first avoids comparing the long key.
    return (
        _with_matching_decisions(joined_df)
        .groupBy(F.xxhash64(*key).alias("key_hash"), *key)
        .agg(F.collect_set(F.struct(*array_columns)).alias("parts"))
        .withColumns(
            {name: F.sort_array(F.flatten(f"parts.{name}")) for name in array_columns}
        )
        .withColumns({name: deduplicate_array(name) for name in array_columns})
        .select(*key, "activities", "decisions", *diagnosis_columns)
    )


def _collect_answer_decisions(requests: DataFrame, tables: Tables) -> DataFrame:
    """Return authorizations for ``requests`` with their ``decisions``, excluding null line keys."""
    authorizations = Subset(_get_request_answers(requests, tables), "auth_key")
    decision = F.struct(
        "activity_code",
        as_double("list_amt"),
        as_double("payment_amt"),
        "activity_reference",
        as_double("patient_share"),
        "line_denial_code",
        *decision_flags(),
    )
    decision_sets = (
        authorizations.children(
            tables.authorization_activities.where(all_not_null(*_LINE_KEY))
        )
        .groupBy("auth_key")
        .agg(F.collect_set(decision).alias("decisions"))
    )
    return authorizations.rows.join(decision_sets, "auth_key", "left")


def _with_matching_decisions(joined_df: DataFrame) -> DataFrame:
    """Keep ``decisions`` that match ``activities``; add a placeholder if any activity has none."""

    def get_line_key(element: Column) -> Column:
        return F.struct(*[element[name].alias(name) for name in _LINE_KEY])

    def get_sorted_keys(array_column: str) -> Column:
        return F.sort_array(
            F.arrays_zip(*[F.col(array_column)[name].alias(name) for name in _LINE_KEY])
        )

    matched_decisions = F.filter(
        "decisions", lambda decision: sorted_contains("asked", get_line_key(decision))
    )
    all_decided = F.forall(
        "asked", lambda line_key: sorted_contains("decided", line_key)
    )
    placeholders = F.array_repeat(
        F.expr(_NULL_DECISION_SQL), (~all_decided).cast("int")
    )
    # Fast path: skip the search when the requested and decided line keys are identical.
    when_exact_match = F.when(F.col("asked") == F.col("decided"), F.col("decisions"))
    return (
        joined_df.withColumn("decisions", or_empty("decisions"))
        .withColumns(
            {
                "asked": get_sorted_keys("activities"),
                "decided": get_sorted_keys("decisions"),
            }
        )
        .withColumn(
            "decisions",
            when_exact_match.otherwise(F.concat(matched_decisions, placeholders)),
        )
    )


def _get_request_headers(requests: DataFrame, tables: Tables) -> DataFrame:
    is_after_initial_watermark = F.col("created_on") > time_literal(
        INITIAL_TIME_WATERMARK
    )
    clients = lookup_names(tables, "client", client_type_key="parent_key")
    prior_requests = (
        filter_by_channel(requests, PRIOR)
        .where(is_after_initial_watermark)
        .join(clients, "client_key")
    )
    enriched_requests = with_names(prior_requests, tables, "client_type", how="inner")
    return enriched_requests.select(*_HEADER_COLUMNS, "client_name", "client_type_name")


def _get_request_answers(requests: DataFrame, tables: Tables) -> DataFrame:
    return filter_by_auth_ref(
        filter_by_channel(tables.authorizations, PRIOR), requests
    ).select(
        "auth_key",
        "auth_ref",
        "auth_sender",
        "auth_receiver",
        format_document_time("valid_to").alias("valid_to"),
    )
