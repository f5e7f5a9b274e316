"""Predefined model queries over the tables in `data_dir`."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from adtally.intervals import Period
from adtally.mart.build import read_facts
from adtally.models import traffic
from adtally.models.click_probability import score_later_impressions
from adtally.models.factors import compute_click_factors
from adtally.models.recommendations import PerformanceHistory, recommend_units
from adtally.sources.datasets import open_tables
from adtally.tables import CLICKS, IMPRESSIONS, LINEITEMS, UNITS

SCORING_START = datetime(2022, 9, 12, 15)
FORECAST_DAY = datetime(2022, 9, 14, 15)


def click_rate_factors(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Estimate line item and unit effects on the click rate, each controlling for the other."""
    return compute_click_factors(
        read_facts(open_tables(spark, data_dir)), iterations
    ).as_rows()


def click_probability_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = SCORING_START
) -> DataFrame:
    """Label and score impressions from `cutoff` onwards, using a model trained on earlier data."""
    tables = open_tables(spark, data_dir)
    inputs = (tables.read(table) for table in (IMPRESSIONS, CLICKS, LINEITEMS, UNITS))
    return score_later_impressions(*inputs, cutoff)


def lineitem_unit_recommendations(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Recommend each line item's top `count` unused units by expected revenue."""
    tables = open_tables(spark, data_dir)
    lineitems = tables.read(LINEITEMS)
    units = tables.read(UNITS)
    history = PerformanceHistory.of(
        tables.read(IMPRESSIONS), tables.read(CLICKS), lineitems, units
    )
    return recommend_units(history, lineitems, units, count)


def unit_traffic_forecast(
    spark: SparkSession, data_dir: str, day: datetime = FORECAST_DAY
) -> DataFrame:
    """Forecast hourly impressions per unit for a mart day from two weeks of data, with actuals."""
    input_period = Period.of([traffic.get_forecast_input_interval(day)])
    return traffic.forecast_day(
        open_tables(spark, data_dir).read(IMPRESSIONS, input_period), day
    )


def unit_daypart_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4, min_impressions: int = 100
) -> DataFrame:
    """Cluster units with at least `min_impressions` by their hour-of-day traffic distribution."""
    impressions = open_tables(spark, data_dir).read(IMPRESSIONS)
    profiles = traffic.build_daypart_profiles(impressions, min_impressions)
    return traffic.cluster_profiles(profiles, clusters)
