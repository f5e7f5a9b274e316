"""Test the physical plan properties that determine whether jobs scale to much larger inputs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.catalog import discover_queries
from adtally.dimensions.jobs import plan_in
from adtally.dimensions.queries import LINEITEM_MERGE
from adtally.mart.build import build_mart_rows, union_facts, read_facts
from adtally.operators.joins import join_summary
from adtally.schedules import HOURLY_RUNS, ONE_DAY
from adtally.sources.datasets import open_tables
from adtally.tables import LINEITEMS, UNITS
from tests.support import settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}
RISKY_OPERATOR_PATTERN = "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|BroadcastExchange|SinglePartition"
READ_ONLY_QUERIES = [
    "approx_audience_overlap",
    "approx_heavy_keys",
    "audit_log_health",
    "click_attribution",
    "duplicate_fact_impact",
    "fact_mart_reconciliation",
    "hourly_ad_metrics",
    "lineitem_type_history",
    "mart_point_in_time",
    "mart_row_diff",
    "mart_type_subtotals",
    "orphan_facts",
    "repeat_click_filter",
    "top_lineitems_per_unit_type",
    "unit_traffic_anomalies",
    "upstream_readiness",
    "user_ad_sessions",
]


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df: DataFrame) -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_query_requires_no_broadcast_single_partition_or_python_udf(
    spark, small_dir, plan_of, name
):
    with settings(spark, NO_BROADCAST_CONF):
        assert not re.findall(
            RISKY_OPERATOR_PATTERN, plan_of(discover_queries()[name](spark, small_dir))
        )


def test_daily_mart_shuffles_once_with_predicate_pushdown_and_column_pruning(
    spark, small_dir, plan_of
):
    tables = open_tables(spark, small_dir)
    facts_df = read_facts(tables, ONE_DAY.as_run().period)
    plan = plan_of(
        build_mart_rows(facts_df, tables.read(LINEITEMS), tables.read(UNITS))
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("GreaterThanOrEqual(created_at,2022-09-05T15:00)") == 2
    assert "user_id" not in plan


def test_batched_merges_scan_once_and_apply_window_group_limit_before_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(
        plan_in(open_tables(spark, small_dir), LINEITEM_MERGE, HOURLY_RUNS).winners()
    )
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_join_summary_uses_skew_join_for_hot_key(spark, plan_of):
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1000).alias("k")
    df = spark.range(0, 100_000, numPartitions=8).select(
        key, F.xxhash64("id").alias("v")
    )
    with settings(spark, NO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF):
        joined_df = join_summary(df, df.groupBy("k").count(), "k")
        assert len(joined_df.collect()) == 100_000
        assert "skew=true" in plan_of(joined_df)


def test_mart_uses_skew_joins_for_hot_lineitem_and_unit(spark, plan_of):
    facts_df = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id % 4001) AS lineitem_id",
        "if(id % 2 = 1, 0, id % 4003) AS unit_id",
        "CAST(hash(id) AS DECIMAL(27, 9)) AS revenue",
        "TIMESTAMP_NTZ '2022-09-01 00:00:00' + INTERVAL 1 MINUTE * id AS created_at",
    )
    dimension_df = spark.range(4003).selectExpr(
        "id", "'cpm' AS revenue_type", "'video' AS unit_type"
    )
    with settings(
        spark,
        NO_BROADCAST_CONF
        | LOW_SKEW_THRESHOLD_CONF
        | {"spark.sql.shuffle.partitions": "16"},
    ):
        mart_df = build_mart_rows(
            union_facts(facts_df, facts_df.where("false")), dimension_df, dimension_df
        )
        assert mart_df.toArrow().num_rows == 200_000
        assert plan_of(mart_df).count("skew=true") == 2
