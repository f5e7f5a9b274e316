"""Rollups of the hourly mart. Rows are not deduplicated, and null measures count as 0.

All windows run over daily or hourly totals, so the date range bounds partition size for any key.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from adtally.functions.measures import money_total, ratio, total
from adtally.functions.time import DAY, MICROSECOND, day_start, to_micros
from adtally.operators.constraints import not_null
from adtally.operators.dedup import get_top_n_per_key
from adtally.tables import MONEY


def _with_day_start(mart: DataFrame, *required: str) -> DataFrame:
    return mart.where(not_null("data_at", *required)).withColumn(
        "day_start", day_start("data_at")
    )


def _delivery_aggregates() -> list[Column]:
    return [
        total("impression_count").alias("impressions"),
        total("click_count").alias("clicks"),
        money_total("revenue_sum").alias("revenue"),
    ]


def compute_daily_performance(mart: DataFrame) -> DataFrame:
    """Compute delivery, click-through rate, yield and cumulative revenue per day and line item."""
    daily_totals = (
        _with_day_start(mart, "lineitem_id")
        .groupBy("day_start", "lineitem_id")
        .agg(*_delivery_aggregates(), F.count_distinct("unit_id").alias("unit_count"))
    )
    cumulative_window = Window.partitionBy("lineitem_id").orderBy("day_start")
    return daily_totals.withColumns(
        {
            "click_rate": ratio("clicks", "impressions"),
            "revenue_per_thousand": 1000 * ratio("revenue", "impressions"),
            "revenue_per_click": ratio("revenue", "clicks"),
            "revenue_to_date": F.sum("revenue").over(cumulative_window).cast(MONEY),
        }
    )


def compute_type_subtotals(mart: DataFrame) -> DataFrame:
    """Compute delivery and distinct line items over a cube of day, revenue type and unit type.

    `total_level` is the grouping id: it adds 4, 2 and 1 respectively for each rolled-up column,
    which distinguishes a subtotal from a null type. Rows are pre-aggregated per line item because
    the cube expands each row 8 times.
    """
    cube_columns = ["day_start", "revenue_type", "unit_type"]
    measures = {
        "impressions": total("impressions"),
        "clicks": total("clicks"),
        "revenue": money_total("revenue"),
        "lineitem_count": F.count_distinct("lineitem_id"),
    }
    cube = (
        _with_day_start(mart)
        .groupBy(*cube_columns, "lineitem_id")
        .agg(*_delivery_aggregates())
        .cube(*cube_columns)
    )
    return cube.agg(
        F.grouping_id().cast("int").alias("total_level"),
        *(expr.alias(name) for name, expr in measures.items()),
    ).select("total_level", *cube_columns, *measures)


def get_top_lineitems(mart: DataFrame, count: int) -> DataFrame:
    """Return the top `count` line items by revenue per day and unit type, with revenue share."""
    lineitem_revenue = (
        _with_day_start(mart, "lineitem_id")
        .groupBy("day_start", "unit_type", "lineitem_id")
        .agg(money_total("revenue_sum").alias("revenue"))
        # A struct join key is null-safe, so rows with a null unit type still match.
        .select(
            F.struct("day_start", "unit_type").alias("market"), "lineitem_id", "revenue"
        )
    )
    order = [F.desc("revenue"), F.asc("lineitem_id")]
    top_lineitems = get_top_n_per_key(
        lineitem_revenue, ["market"], order, count, "revenue_rank"
    )
    market_totals = lineitem_revenue.groupBy("market").agg(
        F.sum("revenue").alias("market_revenue")
    )
    share = ratio("revenue", "market_revenue").alias("revenue_share")
    return top_lineitems.join(market_totals, "market").select(
        "market.*", "revenue_rank", "lineitem_id", "revenue", share
    )


def compute_trailing_metrics(mart: DataFrame) -> DataFrame:
    """Compute trailing 24-hour delivery per unit and hour, and 24-hour revenue a week earlier."""

    def trailing_24h_window(offset: timedelta) -> WindowSpec:
        window = Window.partitionBy("unit_id").orderBy("position")
        return window.rangeBetween(
            1 - (offset + DAY) // MICROSECOND, -(offset // MICROSECOND)
        )

    hourly_totals = (
        mart.where(not_null("unit_id", "data_at"))
        .groupBy("unit_id", "data_at")
        .agg(*_delivery_aggregates())
        .withColumn("position", to_micros("data_at"))
    )
    current_window = trailing_24h_window(timedelta(0))
    prior_week_window = trailing_24h_window(7 * DAY)
    prior_week_revenue = F.coalesce(F.sum("revenue").over(prior_week_window), F.lit(0))
    return hourly_totals.select(
        "unit_id",
        "data_at",
        F.sum("impressions").over(current_window).alias("impressions_24h"),
        F.sum("clicks").over(current_window).alias("clicks_24h"),
        F.sum("revenue").over(current_window).cast(MONEY).alias("revenue_24h"),
        prior_week_revenue.cast(MONEY).alias("revenue_24h_week_before"),
    )
