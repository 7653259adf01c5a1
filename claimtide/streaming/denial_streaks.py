"""Streaming alerts for providers that receive consecutive denials."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.functions.columns import all_not_null, alias_columns
from claimtide.operators.ordered import OrderedGroups, last_non_null
from claimtide.operators.ranking import top_per_key
from claimtide.runtime import materialize
from claimtide.stores.parquet import KeyedTable, StoredTable
from claimtide.streaming.runner import MicroBatch, Landing, StreamState

_ANSWER_COLUMNS = ("auth_key", "denial_code", "answered_on")


def follow_denials(
    spark: SparkSession, answers: Landing, state: StreamState, length: int = 3
) -> DataFrame:
    """Append one alert per streak of ``length`` or more denials, and return all alerts.

    Answers must arrive in ``auth_key`` order. A state table holds each provider's last ``length``
    answers between micro-batches. A per-key stateful operator would instead route all answers
    for a high-volume provider through a single task.
    """
    stream = answers.stream(spark, "authorizations").where(
        all_not_null("auth_receiver")
    )
    stream = stream.select("auth_receiver", *_ANSWER_COLUMNS)
    alerts = StoredTable(spark, state.data)
    recent_answers = KeyedTable(
        spark, f"{state.folder}/recent_answers", ["auth_receiver"]
    )

    def process_batch(batch: MicroBatch) -> None:
        answers_df = batch.rows.withColumn("is_new", F.lit(True))
        if recent_answers.exists():
            history_df = recent_answers.read().join(
                answers_df.select("auth_receiver").distinct(), "auth_receiver"
            )
            history_df = history_df.select(
                "auth_receiver", F.inline("answers"), F.lit(False)
            )
            answers_df = answers_df.union(materialize(history_df, "earlier-answers"))
        # Write alerts first: after a failure between the two writes, only the upsert is retried.
        if alerts.note() != batch.note:
            alerts.append(build_streak_alerts(answers_df, length), batch.note)
        latest_df = top_per_key(
            answers_df, ["auth_receiver"], [F.desc("auth_key")], length
        )
        sorted_answers = F.sort_array(F.collect_list(F.struct(*_ANSWER_COLUMNS))).alias(
            "answers"
        )
        recent_answers.upsert(
            latest_df.groupBy("auth_receiver").agg(sorted_answers), batch.note
        )

    state.run(stream, recent_answers, process_batch)
    if not alerts.exists():
        empty_df = spark.createDataFrame([], stream.schema).withColumn(
            "is_new", F.lit(True)
        )
        alerts.create(build_streak_alerts(empty_df, length).schema)
    return alerts.read()


def build_streak_alerts(answers: DataFrame, length: int) -> DataFrame:
    """Return one row per streak that reaches ``length`` denials on an answer flagged ``is_new``."""
    is_denial = all_not_null("denial_code")
    streak_keys = ["auth_receiver", "last_approval"]
    denials = (
        OrderedGroups.of(answers, ["auth_receiver"], ["auth_key"])
        .add(last_approval=last_non_null(F.when(~is_denial, F.col("auth_key"))))
        .where(is_denial)
    )
    first_denials = F.col("opening")
    triggering_denial = F.get(first_denials, length - 1)
    return (
        top_per_key(denials.rows, streak_keys, ["auth_key"], length)
        .groupBy(*streak_keys)
        .agg(
            F.sort_array(F.collect_list(F.struct(*_ANSWER_COLUMNS, "is_new"))).alias(
                "opening"
            )
        )
        .where(triggering_denial["is_new"])
        .select(
            *alias_columns(
                alert_auth_key=triggering_denial["auth_key"],
                auth_receiver="auth_receiver",
                first_auth_key=first_denials[0]["auth_key"],
                answered_on=triggering_denial["answered_on"],
                denial_codes="opening.denial_code",
            )
        )
    )
