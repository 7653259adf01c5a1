"""One document per patient, with their requests grouped into episodes of care."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.domain.facts import get_principal_diagnoses, with_requested_total
from claimtide.functions.aggregates import sorted_set, total
from claimtide.functions.columns import all_not_null, is_true
from claimtide.functions.times import interval
from claimtide.operators.ordered import OrderedGroups, last_non_null, previous_row
from claimtide.sources.tables import Source, open_tables
from claimtide.stores.parquet import overwrite_table


def member_episode_docs(
    spark: SparkSession,
    source: Source,
    path: str | None = None,
    longest_gap: timedelta = timedelta(days=30),
) -> DataFrame:
    """Sessionize each member's requests into chronological episodes of care.

    A gap longer than ``longest_gap`` starts a new episode. Each episode lists its requests, their
    principal diagnoses and the total requested amount. Overwrites the table at ``path`` (a scratch
    folder if None) with one document per ``member_id`` and returns the stored result.
    """
    tables = open_tables(spark, source)
    diagnosis_codes = (
        get_principal_diagnoses(tables)
        .groupBy("request_id")
        .agg(sorted_set("diagnosis_code").alias("codes"))
    )
    visits = with_requested_total(
        _with_episode_start(tables.requests, longest_gap), tables
    )
    episodes = (
        visits.join(diagnosis_codes, "request_id", "left")
        .groupBy("member_id", "started")
        .agg(
            F.max("transaction_date").alias("ended"),
            F.sort_array(F.collect_list("request_id")).alias("request_ids"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("codes")))).alias(
                "principal_codes"
            ),
            total("requested_total").alias("requested_total"),
        )
    )
    episode = F.struct(
        "started", "ended", "request_ids", "principal_codes", "requested_total"
    )
    documents = episodes.groupBy("member_id").agg(
        F.sort_array(F.collect_list(episode)).alias("episodes")
    )
    return overwrite_table(documents, path, "member_episode_docs")


def _with_episode_start(requests: DataFrame, longest_gap: timedelta) -> DataFrame:
    columns = ["member_id", "transaction_date", "request_id"]
    visits = requests.where(all_not_null(*columns)).select(*columns)
    event_time = F.col("transaction_date")
    is_episode_start = ~is_true(
        event_time - F.col("before.transaction_date") <= interval(longest_gap)
    )
    return (
        OrderedGroups.of(visits, columns[:1], columns[1:])
        .add(before=previous_row("transaction_date"))
        .add(started=last_non_null(F.when(is_episode_start, event_time)))
        .rows.drop("before")
    )
