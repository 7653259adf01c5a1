"""Analyse patient flow between providers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimtide.functions.aggregates import coalesce_zero
from claimtide.functions.columns import all_not_null
from claimtide.operators.ordered import OrderedGroups, previous_row
from claimtide.operators.pagerank import page_rank
from claimtide.runtime import materialize
from claimtide.sources.tables import Source, open_tables


def patient_flow_rank(
    spark: SparkSession, source: Source, iterations: int = 20
) -> DataFrame:
    """Return each provider licence's patient flow PageRank and inbound and outbound move counts.

    A move is two consecutive requests for the same patient at different licences.
    """
    order_by = ["transaction_date", "request_id"]
    columns = ["member_id", "provider_licence", *order_by]
    visits = (
        open_tables(spark, source)
        .requests.where(all_not_null(*columns))
        .select(*columns)
    )
    origin = F.nullif(F.col("before.provider_licence"), F.col("provider_licence"))
    # Keep visits that are not moves (null origin) so isolated providers stay in the graph.
    visit_counts = materialize(
        OrderedGroups.of(visits, ["member_id"], order_by)
        .add(before=previous_row("provider_licence"))
        .rows.groupBy(origin.alias("origin"), "provider_licence")
        .count(),
        "arrivals",
    )
    edges = visit_counts.where(all_not_null("origin"))
    inbound_count = F.sum(F.when(all_not_null("origin"), F.col("count")))
    providers = materialize(
        visit_counts.groupBy("provider_licence").agg(
            coalesce_zero(inbound_count).alias("moves_in")
        ),
        "providers",
    )
    outbound_counts = edges.groupBy(F.col("origin").alias("provider_licence")).agg(
        F.sum("count").alias("moves_out")
    )
    ranks = page_rank(providers.select("provider_licence"), edges, iterations)
    return (
        providers.join(outbound_counts, "provider_licence", "left")
        .join(ranks.toDF("provider_licence", "flow_rank"), "provider_licence")
        .fillna({"moves_out": 0})
    )
