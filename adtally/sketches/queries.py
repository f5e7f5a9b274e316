"""Predefined approximate queries over the tables in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.mart.build import select_dimension_labels, read_facts
from adtally.operators.skew import find_heavy_hitters, salted_joins
from adtally.operators.stacking import union_with_source
from adtally.sketches import profiles, reach
from adtally.sketches.quantiles import estimate_paid_quantiles
from adtally.sources.datasets import open_tables, create_working_copy
from adtally.tables import (
    CLICKS,
    DIMENSIONS,
    IMPRESSIONS,
    LINEITEM_STAGING,
    UNIT_STAGING,
    UNITS,
)


def approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct users reached per line item and day."""
    return reach.estimate_daily_reach(
        open_tables(spark, data_dir).read(IMPRESSIONS), "lineitem_id"
    )


def approx_trailing_reach(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Estimate each unit's reach over the trailing `days`, using only stored daily sketches."""
    warehouse = create_working_copy(spark, data_dir, IMPRESSIONS)
    reach.summarize_unit_audiences(warehouse)
    return reach.estimate_trailing_reach(
        warehouse.read(reach.UNIT_AUDIENCES), "unit_id", days
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate shared users per pair of unit types, to show which formats add incremental reach."""
    tables = open_tables(spark, data_dir)
    return reach.estimate_audience_overlap(tables.read(IMPRESSIONS), tables.read(UNITS))


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue quantiles of paid impressions and clicks, per revenue type and unit type."""
    tables = open_tables(spark, data_dir)
    labels = [
        (select_dimension_labels(d, tables.read(d.table)), [d.fact_key])
        for d in DIMENSIONS
    ]
    return estimate_paid_quantiles(
        read_facts(tables),
        with_keys=lambda facts: salted_joins(facts, labels),
        keys=["source", "revenue_type", "unit_type"],
        amount="revenue",
        levels={"p50": 0.5, "p90": 0.9, "p99": 0.99},
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find heavy hitters among users, line items and units by their share of all impressions."""
    keys = [
        F.col(name).cast("string") for name in ("user_id", "lineitem_id", "unit_id")
    ]
    return find_heavy_hitters(
        open_tables(spark, data_dir).read(IMPRESSIONS).select(keys), share
    )


def approx_input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null and distinct counts for every column of the fact and staging tables."""
    tables = open_tables(spark, data_dir)
    input_tables = (IMPRESSIONS, CLICKS, LINEITEM_STAGING, UNIT_STAGING)
    profiles_by_table = {
        table.name: profiles.profile_columns(tables.read(table))
        for table in input_tables
    }
    return union_with_source("table_name", profiles_by_table)
