"""Shared helpers for keying documents and joining operator results back to the input rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.runtime import apply_job_defaults, changed_settings, materialize

# Composite key that identifies a document and defines its sort order. Both columns are non-null.
KEY = ["doc_key", "text_key"]
KEY_SCHEMA = "doc_key bigint, text_key bigint"

_MAX_DOC_ID = 2**63 - 1
_REPEAT_BLOCK_SIZE = 1 << 16
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Matches only runs of ASCII whitespace that are not already a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D\x20](?:[\x09-\x0D\x20]+|(?<!\x20))"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus folder."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with null replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace into a single space."""
    return F.regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def select_with_key(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """Select each document's ``KEY`` columns, followed by ``columns``."""
    doc_key = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_DOC_ID))
    return documents.select(
        doc_key.alias("doc_key"),
        F.xxhash64(text_or_empty()).alias("text_key"),
        *columns,
    )


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Select the ``KEY`` and nest the input columns in a ``row`` struct to avoid name clashes."""
    return select_with_key(documents, F.struct("*").alias("row"))


def select_distinct_by_keys(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``KEY`` appears in ``keys``, deduplicated by that key."""
    matched = to_keyed_rows(documents).join(
        checkpoint(keys.select(KEY), "kept"), KEY, "left_semi"
    )
    return matched.dropDuplicates(KEY).select("row.*")


def repeat_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row ``num_copies`` times, exploding in blocks so large counts fit in memory."""
    blocks = F.sequence(num_copies, F.lit(1), F.lit(-_REPEAT_BLOCK_SIZE))
    exploded = df.where(num_copies > 0).select(
        F.struct("*").alias("row"), F.explode(blocks)
    )
    copy_indices = F.sequence(F.lit(1), F.least("col", F.lit(_REPEAT_BLOCK_SIZE)))
    return exploded.select("row", F.explode(copy_indices)).select("row.*")


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``document`` and ``label`` structs for up to ``max_rows`` distinct rows of ``labels``.

    Sampling is hash-based, so it is deterministic across runs. The sample is broadcast to avoid
    shuffling the documents, and ``max_rows`` bounds the broadcast size.
    """
    distinct_labels = labels.dropna().distinct()
    sampled_labels = distinct_labels.orderBy(
        F.xxhash64(*labels.columns), *labels.columns
    ).limit(max_rows)
    broadcast_labels = F.broadcast(
        sampled_labels.select("doc_id", F.struct("*").alias("label"))
    )
    return documents.select("doc_id", F.struct("*").alias("document")).join(
        broadcast_labels, "doc_id"
    )


def checkpoint(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared folder and clean up its upstream shuffle files."""
    apply_job_defaults(df.sparkSession)
    with changed_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, label)


def mark_first_per_group(members: DataFrame, group_col: str) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` (true for one row of a group's first document).

    ``members`` must be materialized, with ``doc_id``, the ``KEY`` and a unique ``row_number``.
    Groups are aggregated before the shuffle and joined back, so Spark can split a skewed group.
    """
    first_row = F.min(F.struct(*KEY, "row_number", "doc_id")).alias("first")
    groups = members.groupBy(group_col).agg(first_row, F.count("*").alias("group_size"))
    return members.join(checkpoint(groups, "groups"), group_col).select(
        *members.columns,
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row_number") == F.col("first.row_number")).alias("kept"),
    )
