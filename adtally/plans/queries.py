"""Predefined queries that run the bundled jobs and the daily refresh, each on a working copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.functions.time import DAY
from adtally.intervals import Interval, Runs
from adtally.mart.build import LOADED_COLUMNS
from adtally.operators.stacking import union_with_source
from adtally.plans.refresh import refresh_warehouse
from adtally.schedules import DAILY_RUNS, FORTNIGHT
from adtally.sources.datasets import create_working_copy
from adtally.sources.maintenance import compact
from adtally.tables import (
    CLICKS,
    DIMENSIONS,
    IMPRESSIONS,
    LINEITEM_STAGING,
    LINEITEMS,
    MART,
    UNIT_STAGING,
    UNITS,
)

_MERGE_TABLES = (LINEITEMS, LINEITEM_STAGING, UNITS, UNIT_STAGING)


def warehouse_daily_refresh(
    spark: SparkSession, data_dir: str, days: Runs = DAILY_RUNS
) -> DataFrame:
    """Build a new mart, loading each day against the dimensions as of that day's merge."""
    warehouse = create_working_copy(
        spark, data_dir, IMPRESSIONS, CLICKS, *_MERGE_TABLES
    )
    refresh_warehouse(warehouse, days, start_date=days.starts[0])
    return warehouse.read(MART).select(LOADED_COLUMNS)
