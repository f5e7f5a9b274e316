"""Aggregate impressions and clicks into mart rows.

Both logs are unioned and aggregated in a single pass before being joined to the dimensions.
The joins have no broadcast hints because the dimensions grow with the business. Spark broadcasts
them while they are small enough, and otherwise shuffles and splits the skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.measures import money_sum
from adtally.functions.time import hour_start
from adtally.intervals import ALL_TIME, Period
from adtally.operators.constraints import not_null
from adtally.operators.stacking import union_with_source
from adtally.sources.warehouse import Snapshot
from adtally.tables import (
    BIGINT,
    CLICKS,
    IMPRESSIONS,
    LINEITEM,
    MART,
    UNIT,
    Dimension,
    make_schema,
)

MART_KEY = ["data_at", "lineitem_id", "unit_id"]
MEASURES = ["impression_count", "click_count", "revenue_sum"]
TOTALS_SCHEMA = make_schema(
    **{name: MART.types[name] for name in (*MART_KEY, *MEASURES)}
)

# Mart columns populated by a load. `created_at` and `updated_at` are left null.
LOADED_COLUMNS = [
    name for name in MART.columns if name not in ("created_at", "updated_at")
]


def union_facts(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Union impressions and clicks, adding a `source` column and row-level `MEASURES`."""
    return union_with_source(
        "source", {"impression": impressions, "click": clicks}
    ).withColumns(
        {
            "impression_count": (F.col("source") == "impression").cast(BIGINT),
            "click_count": (F.col("source") == "click").cast(BIGINT),
            "revenue_sum": F.col("revenue"),
        }
    )


def read_facts(snapshot: Snapshot, period: Period = ALL_TIME) -> DataFrame:
    """Read and union the impressions and clicks for `period`."""
    return union_facts(
        snapshot.read(IMPRESSIONS, period), snapshot.read(CLICKS, period)
    )


def sum_measures() -> list[Column]:
    """Return expressions that sum the `MEASURES` over unioned facts or pre-aggregated totals."""
    return [
        F.sum("impression_count").alias("impression_count"),
        F.sum("click_count").alias("click_count"),
        money_sum("revenue_sum").alias("revenue_sum"),
    ]


def aggregate_hourly(facts: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum the measures by hour, line item, unit and any `extra_keys`. Null keys are retained."""
    facts_with_hour = facts.withColumn("data_at", hour_start("created_at"))
    return facts_with_hour.groupBy(*MART_KEY, *extra_keys).agg(*sum_measures())


def aggregate_hourly_by_source(facts: DataFrame) -> DataFrame:
    """Aggregate like `aggregate_hourly`, adding separate impression and click revenue columns."""
    impression_count, click_count, revenue_sum = sum_measures()
    revenue_by_source = [
        money_sum(F.when(F.col("source") == source, F.col("revenue"))).alias(
            f"{source}_revenue"
        )
        for source in ("impression", "click")
    ]
    facts_with_hour = facts.withColumn("data_at", hour_start("created_at"))
    return facts_with_hour.groupBy(MART_KEY).agg(
        impression_count, click_count, *revenue_by_source, revenue_sum
    )


def select_dimension_labels(dimension: Dimension, dimension_df: DataFrame) -> DataFrame:
    """Select a dimension's id, aliased to the fact table's foreign key, and its label."""
    return dimension_df.select(F.col("id").alias(dimension.fact_key), dimension.label)


def join_labels(df: DataFrame, lineitems: DataFrame, units: DataFrame) -> DataFrame:
    """Inner join the line item and unit dimensions to add `revenue_type` and `unit_type`."""
    with_revenue_type = df.join(
        select_dimension_labels(LINEITEM, lineitems), LINEITEM.fact_key
    )
    return with_revenue_type.join(select_dimension_labels(UNIT, units), UNIT.fact_key)


def left_join_labels(
    df: DataFrame, lineitems: DataFrame, units: DataFrame
) -> DataFrame:
    """Left join the line item and unit labels, flagging rows that match both as `is_known`."""
    joined_df = df
    for dimension, dimension_df in ((LINEITEM, lineitems), (UNIT, units)):
        labels = select_dimension_labels(dimension, dimension_df).withColumn(
            f"has_{dimension.label}", F.lit(True)
        )
        joined_df = joined_df.join(labels, dimension.fact_key, "left")
    is_known = not_null("has_revenue_type", "has_unit_type").alias("is_known")
    return joined_df.select(*df.columns, "revenue_type", "unit_type", is_known)


def build_mart_rows(
    facts: DataFrame, lineitems: DataFrame, units: DataFrame
) -> DataFrame:
    """Build one mart row per hour, line item and unit, dropping unmatched dimension keys."""
    totals = aggregate_hourly(facts.where(not_null("created_at")))
    return join_labels(totals, lineitems, units).select(LOADED_COLUMNS)


def build_mart_rows_by_source(
    facts: DataFrame, lineitems: DataFrame, units: DataFrame
) -> DataFrame:
    """Like `build_mart_rows`, but with separate impression and click rows (up to two per key)."""
    totals = aggregate_hourly(facts.where(not_null("created_at")), "source")
    return join_labels(totals, lineitems, units).select(LOADED_COLUMNS)
