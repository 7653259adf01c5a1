"""Tests for query plan properties that matter at scale: predicate pushdown, pruning and skew."""

import re
from collections import Counter
from itertools import chain

import pytest
from pyspark.sql import functions as F

from claimtide.documents import prior_requests
from claimtide.documents.prescription_builder import build_erx_documents
from claimtide.domain.dimensions import get_current_clinicians
from claimtide.operators import priority, subsets
from claimtide.operators.joins import skew_join
from claimtide.operators.ordered import SLICE_ROWS_SETTING, OrderedGroups, running_sum
from claimtide.operators.portions import PARTITION_ROWS_SETTING
from claimtide.operators.subsets import Subset
from claimtide.plans.load import Load, Location, run_load
from claimtide.reports.consumption import consumption_report
from claimtide.reports.drug_usage import top_prescribers
from claimtide.reports.spending import consumption_by_region
from claimtide.runtime import materialize
from claimtide.sources.tables import open_tables
from claimtide.stores.marks import TrackingType


@pytest.fixture
def tables(spark, small_sample):
    return open_tables(spark, small_sample)


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def hot_rows(spark, configure):
    """Return 60,000 rows, half sharing one key, and scale the Spark settings down to match."""
    configure(
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            SLICE_ROWS_SETTING: 100,
        }
    )
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    return spark.range(0, 60_000, numPartitions=12).withColumn("key", key)


def largest_task_share(df) -> float:
    partition_ids = df.select(F.spark_partition_id().alias("task"), "*").toPandas().task
    return partition_ids.value_counts(normalize=True).max()


def extract_pushed_filters(plan: str) -> str:
    return " ".join(re.findall(r"PushedFilters: .*", plan))


def test_watermark_filter_is_pushed_down(tables, plan_of, tmp_path):
    plans = []

    def record_plan(delta):
        plans.append(plan_of(delta.rows))
        return delta.rows

    load = Load("requests", "created_on", TrackingType.TIMESTAMP)
    run_load(load, tables.requests, Location.under(str(tmp_path)), record_plan)
    assert "GreaterThan(created_on" in extract_pushed_filters(*plans)


def test_parent_id_ranges_are_pushed_down_to_child_scan(tables, plan_of):
    parents = Subset(tables.requests.select("request_id"), "request_id")
    filters = extract_pushed_filters(
        plan_of(parents.children(tables.request_activities))
    )
    assert (
        "GreaterThanOrEqual(request_id" in filters
        and "LessThanOrEqual(request_id" in filters
    )


def test_ranges_cover_large_sparse_id_set(spark):
    ids_df = spark.range(5_000).select(F.xxhash64("id").alias("id"))
    assert Subset(ids_df, "id").nearby(ids_df).count() == 5_000


def test_default_consumption_report_scans_lines_twice_with_pushdown(
    spark, tables, plan_of, inputs_of
):
    materialized = inputs_of(priority, "materialize")
    report_plan, (lines_plan,) = plan_of(consumption_report(spark, tables)), map(
        plan_of, materialized
    )
    assert "GreaterThanOrEqual(line_date" in extract_pushed_filters(lines_plan)
    assert "In(drug_code" in extract_pushed_filters(lines_plan)
    assert len(re.findall(r"Location: .*report_lines", lines_plan + report_plan)) == 2
    # Source priority is aggregated directly after the semi join, with no shuffle in between.
    assert re.search(
        r"HashAggregate.*\n(.*Project.*\n)?.*BroadcastHashJoin LeftSemi", report_plan
    )


def test_prior_documents_scan_each_child_table_once(tables, plan_of, inputs_of):
    materialized = [
        inputs_of(module, "materialize") for module in (prior_requests, subsets)
    ]
    documents_df = prior_requests.build_prior_documents(tables.requests, tables)
    plans = "".join(plan_of(df) for df in chain(*materialized, [documents_df]))
    scans = Counter(
        re.findall(r"Location: .*/(request\w*|authorization\w*)\.parquet", plans)
    )
    assert len(scans) == 5 and set(scans.values()) == {1}


def test_clinician_versions_are_partially_deduplicated_before_shuffle(tables, plan_of):
    assert "row_number(), 1, Partial" in plan_of(get_current_clinicians(tables))


def test_report_lines_are_deduplicated_before_dimension_joins(spark, tables, plan_of):
    plan = plan_of(consumption_report(spark, tables))
    assert any(
        "provider_name" not in keys for keys in re.findall(r"Keys .*line_date.*", plan)
    )


def test_skew_join_splits_hot_key_when_other_side_is_aggregated(hot_rows):
    counts_df = hot_rows.groupBy("key").count()
    assert largest_task_share(hot_rows.join(counts_df, "key", "left")) >= 0.5
    assert largest_task_share(skew_join(hot_rows, counts_df, "key")) < 0.15


def test_running_sum_splits_skewed_group_across_partitions(hot_rows):
    summed = OrderedGroups.of(hot_rows, ["key"], ["id"]).add(
        total=running_sum(F.col("id"))
    )
    assert largest_task_share(summed.rows) < 0.15


def test_sliced_plan_window_count_is_constant_as_columns_are_added(hot_rows, plan_of):
    groups = OrderedGroups.of(hot_rows, ["key"], ["id"])
    window_counts = []
    for name in ("first", "second", "third"):
        groups = groups.add(**{name: running_sum(F.col("id"))})
        window_counts.append(plan_of(groups.rows).count("- Window"))
    assert window_counts == [2, 2, 2]


def test_deduplication_uses_configured_partition_size(hot_rows, configure):
    configure({PARTITION_ROWS_SETTING: 1_000})
    lines_df = materialize(hot_rows.withColumn("source", F.lit("best")), "lines")
    union_df = priority.SourcePriority("source", ("best", "worst"), "key").union(
        lines_df
    )
    assert largest_task_share(union_df) < 1_200 / 60_000


@pytest.mark.parametrize(("beaten_key", "kept"), [(0, 30_001), (1, 60_000)])
def test_priority_union_balances_partitions_despite_hot_key(
    hot_rows, frame, configure, beaten_key, kept
):
    configure({PARTITION_ROWS_SETTING: 500})
    low_priority_df = hot_rows.withColumn("source", F.lit("worst"))
    high_priority_df = frame(
        [(-1, beaten_key, "best")], "id bigint, key bigint, source string"
    )
    lines_df = materialize(
        low_priority_df.union(low_priority_df).union(high_priority_df), "lines"
    )
    union_df = priority.SourcePriority("source", ("best", "worst"), "key").union(
        lines_df
    )
    assert union_df.count() == kept
    assert largest_task_share(union_df) < 0.03


def test_top_prescribers_uses_configured_partition_size(
    spark, tables_of, plan_of, configure
):
    configure({PARTITION_ROWS_SETTING: 2})
    line = {"line_source": "eRx", "drug_code": "D1"}
    tables = tables_of(
        report_lines=[line | {"clinician_licence": f"C{n}"} for n in range(40)]
    )
    plan = plan_of(top_prescribers(spark, tables))
    partition_counts = re.findall(
        r"hashpartitioning\(drug_code#\d+, clinician_licence#\d+, (\d+)\)", plan
    )
    assert set(partition_counts) == {"21"}


def test_consumption_by_region_uses_configured_partition_size(
    spark, tables, plan_of, configure
):
    configure({PARTITION_ROWS_SETTING: 10})
    plan = plan_of(consumption_by_region(spark, tables))
    partition_counts = re.findall(
        r"hashpartitioning\(provider_licence#\d+, drug_code#\d+, (\d+)\)", plan
    )
    assert partition_counts == [str(tables.report_lines.count() // 10 + 1)]


def test_prior_request_lines_are_not_exploded(tables, plan_of):
    assert "Generate" not in plan_of(
        prior_requests.build_prior_documents(tables.requests, tables)
    )


def test_top_prescribers_shuffles_quantity_only_in_explicit_repartitions(
    spark, tables, plan_of
):
    plan = plan_of(top_prescribers(spark, tables))
    shuffles = re.findall(r"\) Exchange\nInput .*quantity.*\nArguments: (.*)", plan)
    assert shuffles and all("REPARTITION_BY_NUM" in shuffle for shuffle in shuffles)


def test_erx_child_rows_are_filtered_by_semi_join_on_parent_ids(tables, plan_of):
    plan = plan_of(build_erx_documents(tables))
    join_keys = re.findall(r"Right keys \[1\]: \[(\w+)#.*\nJoin type: LeftSemi", plan)
    assert (join_keys.count("request_id"), join_keys.count("auth_key")) == (2, 1)
