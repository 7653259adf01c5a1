"""Export request documents as JSON for bulk indexing, and read them back as flat rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.functions.aggregates import or_empty
from claimtide.functions.columns import as_double
from claimtide.functions.times import format_document_time, parse_document_time
from claimtide.runtime import new_scratch_folder
from claimtide.sources.tables import Source, Tables, open_tables

DOCUMENT_SCHEMA = """
    request_id bigint, created_on string, remarks string,
    activities array<struct<activity_id: bigint, activity_code: string, requested_amt: double>>
"""


def document_export_readback(
    spark: SparkSession, source: Source, path: str | None = None
) -> DataFrame:
    """Export every request as a JSON document, and read the files back as flat rows.

    ``path`` must be a new folder. A scratch folder is used if it is None.
    """
    path = path or new_scratch_folder(spark, "request-export")
    export_requests(open_tables(spark, source), path)
    return flatten_requests(read_exported_requests(spark, path))


def export_requests(tables: Tables, path: str) -> None:
    """Write one JSON line per request, with nested activities, to the new folder ``path``."""
    activity = F.struct("activity_id", "activity_code", as_double("requested_amt"))
    activities = tables.request_activities.groupBy("request_id").agg(
        F.sort_array(F.collect_list(activity)).alias("activities")
    )
    documents = tables.requests.join(activities, "request_id", "left").select(
        "request_id",
        format_document_time("created_on").alias("created_on"),
        "remarks",
        or_empty("activities"),
    )
    documents.write.json(path, ignoreNullFields=False)


def read_exported_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read documents from ``path``, failing on malformed JSON, type mismatches or missing ids."""
    documents = spark.read.schema(DOCUMENT_SCHEMA).json(path, mode="FAILFAST")
    missing_id_error = F.raise_error(F.lit(f"a document in {path} has no request_id"))
    return documents.withColumn(
        "request_id", F.coalesce("request_id", missing_id_error)
    )


def flatten_requests(documents: DataFrame) -> DataFrame:
    """Flatten to one row per request activity, keeping one row for requests with no activities."""
    return documents.select(
        "request_id",
        parse_document_time("created_on").alias("created_on"),
        F.length("remarks").alias("remarks_length"),
        F.inline_outer("activities"),
    ).select(
        "request_id",
        "activity_id",
        "created_on",
        "remarks_length",
        "activity_code",
        "requested_amt",
    )
