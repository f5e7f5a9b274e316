"""Predefined reports over the tables in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.mart.build import read_facts
from adtally.reports import audience, clicks, delivery
from adtally.sources.datasets import open_tables
from adtally.tables import CLICKS, IMPRESSIONS, MART


def lineitem_daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily delivery, click-through rate, yield and cumulative revenue per line item."""
    return delivery.compute_daily_performance(open_tables(spark, data_dir).read(MART))


def mart_type_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the mart by day, revenue type and unit type, with subtotals and a grand total."""
    return delivery.compute_type_subtotals(open_tables(spark, data_dir).read(MART))


def top_lineitems_per_unit_type(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top line items by revenue per day and unit type, with their revenue share."""
    return delivery.get_top_lineitems(open_tables(spark, data_dir).read(MART), count)


def unit_trailing_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trailing 24-hour metrics per unit and hour, with a week-over-week comparison."""
    return delivery.compute_trailing_metrics(open_tables(spark, data_dir).read(MART))


def reach_and_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users reached and users who clicked, per line item and impression frequency."""
    return audience.compute_frequency_distribution(
        read_facts(open_tables(spark, data_dir))
    )


def user_ad_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's impressions and clicks, with ad load and revenue per session."""
    return audience.build_user_sessions(read_facts(open_tables(spark, data_dir)))


def click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each click to the latest eligible impression, if there is one."""
    tables = open_tables(spark, data_dir)
    return clicks.attribute_clicks(tables.read(CLICKS), tables.read(IMPRESSIONS))


def repeat_click_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clicks and revenue per day and line item, before and after removing repeat clicks."""
    return clicks.compute_gross_and_net_clicks(
        open_tables(spark, data_dir).read(CLICKS)
    )


def click_ring_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of users and units connected by click bursts, to check for invalid revenue."""
    return clicks.find_click_rings(
        clicks.find_burst_edges(open_tables(spark, data_dir).read(CLICKS))
    )
