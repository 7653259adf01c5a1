"""Join the request and answer streams, allowing arbitrarily late data on either side.

A stream-stream join would drop rows that arrive behind its watermark, and some requests arrive
two months late. Instead, both streams are appended to a narrow event log. Each micro-batch reads
the hourly buckets of that log within one deadline of its own rows and runs a batch join, so that
Spark can split skewed join keys.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimtide.domain.facts import ANSWER_JOIN_KEYS
from claimtide.functions.columns import all_not_null, alias_columns
from claimtide.functions.times import MICROS_PER_SECOND, micros_between, time_literal
from claimtide.operators.joins import skew_join
from claimtide.operators.subsets import covering_filter
from claimtide.runtime import materialize, scratch_scope
from claimtide.stores.parquet import StoredTable
from claimtide.streaming.runner import MicroBatch, Landing, StreamState

_OUTCOME_SCHEMA = """
    request_id bigint, auth_key bigint, created_on timestamp_ntz, auth_result string,
    wait_seconds bigint, corrects boolean
"""
# Event times are microseconds since year 1; these sentinels bound all valid values.
_BEFORE_ALL, _AFTER_ALL = -1, 2**62
_MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def follow_answers(
    spark: SparkSession,
    requests: Landing,
    answers: Landing,
    state: StreamState,
    deadline: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Append an outcome for each answer within ``deadline`` and for each overdue request.

    An overdue request is emitted with null answer columns once the event time of both streams
    has passed its deadline. If an on-time answer arrives later, the match supersedes that row.
    Rows with a null event time are dropped.
    """
    matcher = _Matcher(spark, state, deadline)
    if matcher.is_closed():
        raise RuntimeError(
            f"{state.folder} was closed; every new request would count as overdue"
        )

    def read_events(
        source: Landing, table: str, time_column: str, *columns: str
    ) -> DataFrame:
        event_time = micros_between(time_literal(date.min), F.col(time_column)).alias(
            "moment"
        )
        return (
            source.stream(spark, table)
            .where(all_not_null(time_column))
            .select(*ANSWER_JOIN_KEYS, *columns, event_time)
        )

    request_events = read_events(
        requests, "requests", "created_on", "request_id", "created_on"
    )
    answer_events = read_events(
        answers, "authorizations", "answered_on", "auth_key", "auth_result"
    )
    events = request_events.unionByName(answer_events, allowMissingColumns=True)
    state.run(
        events.withColumn("hour", _time_bucket(_MICROS_PER_HOUR)),
        matcher.outcomes,
        matcher.take,
    )
    return matcher.standing_outcomes()


def close_answers(
    spark: SparkSession,
    requests: Landing,
    answers: Landing,
    state: StreamState,
    deadline: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Process the remaining files and flush pending requests after both streams have ended.

    Without further input, event time would never advance past the last requests' deadlines.
    """
    matcher = _Matcher(spark, state, deadline)
    if not matcher.is_closed():
        available_now_state = StreamState(state.folder, partitions=state.partitions)
        follow_answers(spark, requests, answers, available_now_state, deadline)
        with scratch_scope(spark):
            matcher.close()
    return matcher.standing_outcomes()


class _Matcher:
    """Maintains the event log and outcomes; commit metadata holds each stream's max event time."""

    def __init__(self, spark: SparkSession, state: StreamState, deadline: timedelta):
        self.outcomes = StoredTable(spark, state.data)
        self.outcomes.create(StructType.fromDDL(_OUTCOME_SCHEMA))
        self._log = StoredTable(spark, f"{state.folder}/events")
        self._wait = deadline // timedelta(microseconds=1)

    def is_closed(self) -> bool:
        return min(self._clocks()) == _AFTER_ALL

    def standing_outcomes(self) -> DataFrame:
        outcomes = self.outcomes.read()
        corrected_ids = outcomes.where("corrects").select(
            F.col("request_id").alias("corrected")
        )
        is_superseded = (F.col("request_id") == F.col("corrected")) & F.col(
            "auth_key"
        ).isNull()
        return outcomes.join(corrected_ids, is_superseded, "anti").drop("corrects")

    def take(self, batch: MicroBatch) -> None:
        batch_id = F.lit(batch.number).cast("bigint")
        if not batch.is_stored_in(self._log):
            self._log.append(batch.rows.withColumn("delivery", batch_id), batch.note)
        is_new = F.col("delivery") == batch_id
        max_event_times = [
            F.greatest(
                F.max(F.when(all_not_null(id_column), F.col("moment"))),
                F.lit(previous_max),
            )
            for id_column, previous_max in zip(
                ("request_id", "auth_key"), self._clocks(), strict=True
            )
        ]
        self._advance(
            is_new,
            list(self._log.read().where(is_new).agg(*max_event_times).first()),
            batch.note,
        )

    def close(self) -> None:
        if self._log.exists():
            self._advance(F.lit(False), [_AFTER_ALL] * 2, {})

    def _clocks(self) -> list[int]:
        return self.outcomes.note().get("clocks", [_BEFORE_ALL] * 2)

    def _advance(self, is_new: Column, clocks: list[int], note: dict) -> None:
        """Append matches that involve a new row, along with newly overdue requests."""
        was_due = F.col("moment") < min(self._clocks()) - self._wait
        is_due = F.col("moment") < min(clocks) - self._wait
        is_newly_due = all_not_null("request_id") & is_due & (is_new | ~was_due)
        flags = {
            "is_new": is_new,
            "falls_due": is_newly_due,
            "was_judged": was_due & ~is_new,
        }
        events = self._log.read().withColumns(flags)
        active_events = materialize(
            events.where(is_new | is_newly_due), "active-events"
        )

        deadline_hours = -(-self._wait // _MICROS_PER_HOUR)
        hour_range = F.explode(
            F.sequence(F.col("hour") - deadline_hours, F.col("hour") + deadline_hours)
        ).alias("hour")
        hours_to_scan = active_events.select("hour").distinct().select(hour_range)
        candidates = events.where(covering_filter(hours_to_scan, "hour"))
        related_events = skew_join(
            candidates,
            active_events.select(ANSWER_JOIN_KEYS).distinct(),
            ANSWER_JOIN_KEYS,
            "semi",
        )
        # Requests with a null auth_ref can never match an answer, so they bypass the join.
        null_key_events = active_events.where(~all_not_null("auth_ref")).select(
            "request_id", "created_on", *flags
        )
        pairs = self._pairs(materialize(related_events, "related-events"))

        is_match = all_not_null("auth_key")
        is_new_match = F.when(is_match, F.col("is_new") | F.col("is_new_answer"))
        outcomes = (
            pairs.unionByName(null_key_events, allowMissingColumns=True)
            .where(is_new_match.otherwise(F.col("falls_due")))
            .withColumn("corrects", is_match & F.col("was_judged"))
            .select(StructType.fromDDL(_OUTCOME_SCHEMA).names)
        )
        self.outcomes.append(outcomes, {**note, "clocks": clocks})

    def _pairs(self, events: DataFrame) -> DataFrame:
        """Left-join each request to the answers within its deadline.

        Adding a time bucket to the join key spreads a skewed reference across partitions. Each
        answer is replicated to match requests in its own bucket and in the previous one.
        """
        bucket = _time_bucket(max(self._wait, 1))
        request_events = events.where(all_not_null("request_id")).drop(
            "auth_key", "auth_result"
        )
        answer_events = events.where(all_not_null("auth_key")).select(
            F.struct(*ANSWER_JOIN_KEYS).alias("link"),
            F.explode(F.array(bucket - 1, bucket)).alias("period"),
            *alias_columns(answered="moment", is_new_answer="is_new"),
            "auth_key",
            "auth_result",
        )
        is_on_time = (F.col("answered") - F.col("moment")).between(0, self._wait)
        join_conditions = [
            F.struct(*ANSWER_JOIN_KEYS) == F.col("link"),
            bucket == F.col("period"),
            is_on_time,
        ]
        wait_seconds = F.expr(f"(answered - moment) div {MICROS_PER_SECOND}")
        return request_events.join(answer_events, join_conditions, "left").withColumn(
            "wait_seconds", wait_seconds
        )


def _time_bucket(width_micros: int) -> Column:
    return F.expr(f"moment div {width_micros}")
