"""Reach, frequency and session reports. User ids are compared exactly as logged."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.mart.build import sum_measures
from adtally.operators.constraints import not_null
from adtally.operators.sessions import aggregate_sessions
from adtally.operators.skew import has_hot_key

SESSION_GAP = timedelta(minutes=30)


def compute_frequency_distribution(facts: DataFrame) -> DataFrame:
    """Per line item and frequency, count users with exactly and at least that many impressions.
    `clicking_users` counts the users at that exact frequency who clicked."""
    viewers = (
        facts.where(not_null("user_id", "lineitem_id"))
        .groupBy("lineitem_id", "user_id")
        .agg(
            F.sum("impression_count").alias("frequency"),
            F.max("click_count").alias("clicked"),
        )
        .where(F.col("frequency") > 0)
    )
    histogram = viewers.groupBy("lineitem_id", "frequency").agg(
        F.count("*").alias("user_count"), F.sum("clicked").alias("clicking_users")
    )
    # n impressions yield at most sqrt(2n) distinct frequencies, so window partitions stay small.
    frequency_window = Window.partitionBy("lineitem_id").orderBy(F.desc("frequency"))
    cumulative_users = (
        F.sum("user_count").over(frequency_window).alias("users_at_least")
    )
    return histogram.select(
        "lineitem_id", "frequency", "user_count", cumulative_users, "clicking_users"
    )


def build_user_sessions(facts: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Aggregate ad load and revenue per user session. Inactivity over `gap` ends a session."""
    keys = ["user_id"]
    distinct_counts = {"unit_count": "unit_id"}
    is_skewed = has_hot_key(facts.where(not_null(*keys)), keys)
    return aggregate_sessions(
        facts, keys, "created_at", gap, sum_measures(), distinct_counts, is_skewed
    )
