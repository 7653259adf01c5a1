"""Tests comparing sketches, samples and patient-flow PageRank with exact reference results."""

import math
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from claimtide.estimates.members import approx_members_per_drug
from claimtide.estimates.summaries import approx_payment_quantiles, payer_audit_sample
from claimtide.networks.patient_flow import patient_flow_rank
from claimtide.plans.load import Location
from claimtide.sources.tables import open_tables
from tests.comparison import assert_same_rows, run_sql, collect_sorted_tuples
from tests.exchange import START


@pytest.fixture(params=["large_sample", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


def values(source_dir, sql):
    return [tuple(row.values()) for row in run_sql(source_dir, sql)]


def test_member_sketches_stay_within_tolerance_after_incremental_load(
    spark, folder, tmp_path
):
    tables = open_tables(spark, folder)
    location = Location.under(str(tmp_path))
    cutoff_id = tables.requests.agg(F.avg("request_id")).first()[0]
    initial_tables = tables.replacing(
        requests=tables.requests.where(F.col("request_id") <= F.lit(cutoff_id))
    )
    approx_members_per_drug(spark, initial_tables, location)
    estimates = collect_sorted_tuples(approx_members_per_drug(spark, tables, location))

    exact_counts_sql = """
        SELECT activity_code, year(created_on), count(*), count(DISTINCT member_id)
        FROM requests JOIN request_activities USING (request_id)
        WHERE activity_type = 'Drug' AND activity_code IS NOT NULL
          AND member_id IS NOT NULL AND created_on IS NOT NULL
        GROUP BY ALL ORDER BY ALL
    """
    for estimate, expected in zip(
        estimates, values(folder, exact_counts_sql), strict=True
    ):
        assert estimate[:3] == expected[:3]
        assert estimate[3] == pytest.approx(expected[3], rel=0.05)


def test_payment_quantile_rank_error_is_within_half_percent(spark, folder):
    payments_sql = """
        SELECT auth_sender, list(payment_amt::DOUBLE) FROM authorizations
        JOIN authorization_activities USING (auth_key) WHERE payment_amt > 0 GROUP BY 1
    """
    payments_by_payer = dict(values(folder, payments_sql))
    for payer, count, *estimates in approx_payment_quantiles(spark, folder).collect():
        amounts = payments_by_payer.pop(payer)
        assert count == len(amounts)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert (
                sum(amount < estimate for amount in amounts)
                <= (quantile + 0.005) * count + 1
            )
            assert (
                sum(amount <= estimate for amount in amounts)
                >= (quantile - 0.005) * count - 1
            )
    assert not payments_by_payer


def test_audit_samples_two_percent_stratified_by_payer_and_channel(spark, folder):
    requests = values(folder, "SELECT request_id, payer_licence, channel FROM requests")
    sample = collect_sorted_tuples(
        payer_audit_sample(spark, folder), "request_id", "payer_licence", "channel"
    )
    stratum_sizes = Counter(request[1:] for request in requests)
    assert Counter(row[1:] for row in sample) == {
        key: math.ceil(n / 50) for key, n in stratum_sizes.items()
    }
    assert len(set(sample) & set(requests)) == len(sample)


def reference_page_rank(visits: list[tuple], iterations: int) -> list[tuple]:
    """Run PageRank power iteration on (member, licence) visits sorted by member and time."""
    edge_weights = Counter(
        (a, b) for (m, a), (n, b) in pairwise(visits) if m == n and a != b
    )
    out_degree, in_degree = (
        Counter(edge[endpoint] for edge in edge_weights.elements())
        for endpoint in (0, 1)
    )
    nodes = {licence for _, licence in visits}
    ranks = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(
            rank for node, rank in ranks.items() if not out_degree[node]
        )
        inflow = {node: dangling_mass / len(nodes) for node in nodes}
        for (source, target), weight in edge_weights.items():
            inflow[target] += ranks[source] * weight / out_degree[source]
        ranks = {node: 0.15 / len(nodes) + 0.85 * inflow[node] for node in nodes}
    return [(node, in_degree[node], out_degree[node], ranks[node]) for node in nodes]


def test_patient_flow_rank_matches_reference_page_rank(spark, folder):
    visits_sql = """
        SELECT member_id, provider_licence FROM requests
        WHERE member_id IS NOT NULL AND provider_licence IS NOT NULL
          AND transaction_date IS NOT NULL
        ORDER BY member_id, transaction_date, request_id
    """
    expected = reference_page_rank(values(folder, visits_sql), 20)
    assert_same_rows(patient_flow_rank(spark, folder).collect(), expected)


def test_dangling_and_isolated_nodes_redistribute_rank_uniformly(spark, tables_of):
    visits = [
        (1, "A"),
        (1, "B"),
        (1, "A"),
        (1, "end"),
        (2, "A"),
        (2, "B"),
        (3, "alone"),
    ]
    requests = [
        {"request_id": request_id, "member_id": member_id, "provider_licence": licence}
        for request_id, (member_id, licence) in enumerate(visits)
    ]
    tables = tables_of(requests=[row | {"transaction_date": START} for row in requests])
    assert_same_rows(
        patient_flow_rank(spark, tables, 7).collect(), reference_page_rank(visits, 7)
    )
