"""Streaming aggregations by key, backed by Spark's state store.

No watermark is set because late rows must not be dropped. Each micro-batch emits the full
updated row for every changed key, which is then upserted into the target table.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.domain.dimensions import VERSION_ORDER
from claimtide.functions.columns import all_not_null
from claimtide.functions.times import hour_start, interval
from claimtide.stores.parquet import KeyedTable
from claimtide.streaming.runner import Landing, StreamState


def follow_clinicians(
    spark: SparkSession, versions: Landing, state: StreamState
) -> DataFrame:
    """Maintain and return the latest version and the version count for each clinician.

    Versions may arrive out of order and are deduplicated by ``version_id``.
    """
    stream_df = versions.stream(spark, "clinicians").dropDuplicates(["version_id"])
    version = F.struct(*stream_df.drop("clinician_key").columns)
    profiles_df = (
        stream_df.groupBy("clinician_key")
        .agg(
            F.max_by(version, F.struct(*VERSION_ORDER)).alias("newest"),
            F.count("*").alias("versions_seen"),
        )
        .select("clinician_key", "newest.*", "versions_seen")
    )
    return _persist_aggregate(profiles_df, ["clinician_key"], state)


def follow_hourly_requests(
    spark: SparkSession,
    requests: Landing,
    state: StreamState,
    allowed_delay: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Maintain and return request counts by event hour (sender's clock), channel and payer.

    ``delayed_count`` counts requests recorded more than ``allowed_delay`` after they were sent.
    """
    is_delayed = F.col("created_on") - F.col("transaction_date") > interval(
        allowed_delay
    )
    key_cols = ["hour_start", "channel", "payer_licence"]
    counts_df = (
        requests.stream(spark, "requests")
        .where(all_not_null("transaction_date"))
        .withColumn("hour_start", hour_start("transaction_date"))
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("request_count"),
            F.count_if(is_delayed).alias("delayed_count"),
        )
    )
    return _persist_aggregate(counts_df, key_cols, state)


def _persist_aggregate(
    agg_df: DataFrame, key_cols: list[str], state: StreamState
) -> DataFrame:
    table = KeyedTable(agg_df.sparkSession, state.data, key_cols)
    table.create(agg_df.schema)
    state.run(
        agg_df, table, lambda batch: table.upsert(batch.rows, batch.note), "update"
    )
    return table.read()
