"""Predefined streaming queries that process the tables in `data_dir` as a backlog.

Each query writes to a working copy and returns its output once the backlog has been processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.dimensions.merge import Merge
from adtally.mart.build import LOADED_COLUMNS
from adtally.sources.datasets import create_working_copy
from adtally.streaming import dimensions, facts, lateness, mart
from adtally.streaming.runtime import LandingZone
from adtally.tables import IMPRESSIONS, LINEITEM_STAGING, LINEITEMS, MART, UNITS


def stream_lineitem_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert line items from a stream that may contain late, out-of-order or duplicate changes."""
    warehouse = create_working_copy(spark, data_dir, LINEITEMS)
    job = Merge(LINEITEMS, LINEITEM_STAGING)
    dimensions.follow_changes(
        warehouse, LandingZone(spark, data_dir), job
    ).awaitTermination()
    return warehouse.read(LINEITEMS)


def stream_staging_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows and ids per hour. An hour with null ids would fail its merge."""
    warehouse = create_working_copy(spark, data_dir)
    dimensions.count_staged_changes(
        warehouse, LandingZone(spark, data_dir)
    ).awaitTermination()
    return warehouse.read(dimensions.STAGING_COUNTS)


def stream_hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate facts by hour, publishing each hour once after one hour of allowed lateness."""
    warehouse = create_working_copy(spark, data_dir)
    facts.publish_closed_hours(
        warehouse, LandingZone(spark, data_dir)
    ).awaitTermination()
    return warehouse.read(facts.CLOSED_HOURS)


def stream_late_fact_report(
    spark: SparkSession,
    data_dir: str,
    waits_seconds: tuple[int, ...] = lateness.WAITS_SECONDS,
) -> DataFrame:
    """Report facts that arrive after their hour is published, per hour and lateness threshold."""
    warehouse = create_working_copy(spark, data_dir)
    landing = LandingZone(spark, data_dir)
    lateness.report_late_facts(warehouse, landing, waits_seconds).awaitTermination()
    return warehouse.read(lateness.LATE_FACTS)


def stream_click_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each streamed click to impressions of the same ad in the preceding ten minutes."""
    warehouse = create_working_copy(spark, data_dir)
    facts.match_clicks(warehouse, LandingZone(spark, data_dir)).awaitTermination()
    return warehouse.read(facts.CLICK_MATCHES)


def stream_impression_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load impressions into the fact table, deduplicating rows delivered more than once."""
    warehouse = create_working_copy(spark, data_dir)
    facts.land_once(
        warehouse, LandingZone(spark, data_dir), IMPRESSIONS
    ).awaitTermination()
    return warehouse.read(IMPRESSIONS)


def stream_mart_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new mart incrementally from the fact streams, updating past hours with late rows."""
    warehouse = create_working_copy(spark, data_dir, LINEITEMS, UNITS)
    mart.maintain_mart(warehouse, LandingZone(spark, data_dir)).awaitTermination()
    return warehouse.read(MART).select(LOADED_COLUMNS)


def stream_mart_with_changing_dimensions(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Build a new mart from fact and change streams, retaining facts with late-arriving dimensions."""
    warehouse = create_working_copy(spark, data_dir, LINEITEMS, UNITS)
    mart.maintain_warehouse(warehouse, LandingZone(spark, data_dir)).awaitTermination()
    return mart.read_live_mart(warehouse.snapshot())
