"""Checks that find data missed by watermark-based loads and help tune those loads."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.documents.prior_requests import get_complete_requests
from claimtide.domain.facts import PRIOR, filter_by_channel
from claimtide.functions.aggregates import coalesce_zero
from claimtide.functions.columns import (
    all_not_null,
    first_matching_label,
    is_true,
    alias_columns,
)
from claimtide.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    month_label,
    time_literal,
)
from claimtide.operators.joins import skew_join
from claimtide.operators.quantiles import exact_percentiles
from claimtide.operators.ranking import last_per_key
from claimtide.plans.layout import Layout
from claimtide.plans.profiles import Profile
from claimtide.plans.static_dimensions import (
    LOOKUP_PROFILES,
    TABLE_PROFILES,
    get_dimension_table,
)
from claimtide.quality.timing import find_late_requests
from claimtide.sources.tables import Source, open_tables
from claimtide.stores.marks import INITIAL_TIME_WATERMARK

TRACKING_TIME_COLUMNS = {
    "requests": "created_on",
    "authorizations": "answered_on",
    "clinicians": "updated_at",
    "providers": "updated_at",
    "drugs": "updated_at",
    "lookups": "updated_at",
}


def tracking_time_fitness(spark: SparkSession, source: Source) -> DataFrame:
    """Assess each non-empty table's tracking timestamp as a watermark column.

    ``undated_rows`` and ``placeholder_rows`` are never loaded. ``tied_rows`` share a timestamp and
    can be missed if a run falls between their commits; ``largest_tie`` is the worst case.
    """
    tables = open_tables(spark, source)
    timestamp_dfs = [
        tables[table].select(F.lit(table), F.lit(c), c)
        for table, c in TRACKING_TIME_COLUMNS.items()
    ]
    is_loadable = F.col("time") > time_literal(INITIAL_TIME_WATERMARK)
    row_count = F.col("count")
    metrics = {
        "total_rows": F.sum(row_count),
        "undated_rows": F.sum(F.when(~all_not_null("time"), row_count)),
        "placeholder_rows": F.sum(F.when(~is_loadable, row_count)),
        "tied_rows": F.sum(F.when(is_loadable & (row_count > 1), row_count)),
        "largest_tie": F.max(F.when(is_loadable, row_count)),
    }
    return (
        reduce(DataFrame.union, timestamp_dfs)
        .toDF("table_name", "column_name", "time")
        .groupBy("table_name", "column_name", "time")
        .count()
        .groupBy("table_name", "column_name")
        .agg(*[coalesce_zero(metric).alias(name) for name, metric in metrics.items()])
    )


def request_overlap_sizing(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the overlap in seconds that captures 50%, 99% and all late requests per channel.

    Lateness is measured against the watermark that ``reload_requests`` shares across both channels.
    One second is added because the lower bound (watermark minus overlap) is exclusive.
    """
    required_overlap = F.expr(f"behind_micros div {MICROS_PER_SECOND}") + 1
    late_df = find_late_requests(
        open_tables(spark, source).requests, F.lit(0)
    ).withColumn("needed", required_overlap)
    percentiles = {
        "overlap_for_half": 50,
        "overlap_for_99_percent": 99,
        "overlap_for_all": 100,
    }
    overlap_stats = exact_percentiles(late_df, ["channel"], "needed", percentiles)
    return overlap_stats.select(
        "channel", F.col("row_count").alias("late_requests"), *percentiles
    )


def missed_prior_answers(
    spark: SparkSession, source: Source, every: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Count prior requests answered after their document was written, per payer and month.

    The job runs on multiples of ``every`` and appends a request's documents once, so late-arriving
    answers are never applied. ``shown_unanswered`` documents miss all of their request's answers
    and appear as Rejected; ``shown_outdated`` documents miss a revision. Requests that produce no
    document and answers with a null timestamp are excluded.
    """
    tables = open_tables(spark, source)
    answers = (
        filter_by_channel(tables.authorizations, PRIOR)
        .groupBy("auth_ref")
        .agg(
            *alias_columns(
                first_answer=F.min("answered_on"), last_answer=F.max("answered_on")
            )
        )
    )
    interval_micros = every // timedelta(microseconds=1)
    created_at, first_answer_at, last_answer_at = map(
        epoch_micros, ("created_on", "first_answer", "last_answer")
    )
    next_run_at = created_at + F.pmod(-created_at, F.lit(interval_micros))
    requests = get_complete_requests(tables.requests, tables)
    return (
        skew_join(requests, answers, "auth_ref")
        .groupBy("payer_licence", month_label("created_on").alias("request_month"))
        .agg(
            F.count("*").alias("request_count"),
            F.count_if(first_answer_at > next_run_at).alias("shown_unanswered"),
            F.count_if(
                (first_answer_at <= next_run_at) & (last_answer_at > next_run_at)
            ).alias("shown_outdated"),
        )
    )


def profile_drift(
    spark: SparkSession, source: Source, layout: Layout | None = None
) -> DataFrame:
    """Reconcile the stored dimension profiles against the source and return the rows that differ.

    ``finding`` is missing (not loaded), stale (updated since loading) or deleted (not in the source).
    Immediately after the static dimension job, these are the changes its watermarks miss, which a
    full refresh fixes. This check is read-only. Without a ``layout``, every row is missing.
    """
    tables, layout = open_tables(spark, source), layout or Layout.scratch(spark)

    def compute_row_hashes(profile: Profile) -> DataFrame:
        load = profile.load
        source_df = profile.source(tables)
        current_df = (
            last_per_key(source_df, load.key, load.version_order)
            if load.is_keyed
            else source_df
        )
        key_cols = F.lit(profile.name), F.col(
            load.key[0] if load.is_keyed else load.tracking_column
        )
        row_hash = F.md5(F.to_json(F.struct(*source_df.columns)))
        null_col = F.lit(None)
        table = get_dimension_table(spark, layout, profile)
        stored_df = table.read() if table.exists() else source_df.limit(0)
        return current_df.select(*key_cols, row_hash, null_col).union(
            stored_df.select(*key_cols, null_col, row_hash)
        )

    drift_conditions = {
        "missing": ~all_not_null("stored"),
        "deleted": ~all_not_null("current"),
    }
    return (
        reduce(
            DataFrame.union, map(compute_row_hashes, TABLE_PROFILES + LOOKUP_PROFILES)
        )
        .toDF("load_name", "row_key", "current", "stored")
        .groupBy("load_name", "row_key")
        .agg(*alias_columns(current=F.max("current"), stored=F.max("stored")))
        .where(~is_true(F.col("current") == F.col("stored")))
        .select(
            "load_name",
            "row_key",
            first_matching_label(drift_conditions, "stale").alias("finding"),
        )
    )
