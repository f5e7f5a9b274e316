"""Detect hourly impression anomalies per unit, which may indicate traffic floods or lost logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.measures import total
from adtally.functions.time import (
    DAY,
    HOUR,
    hour_start,
    timestamp_ntz_lit,
    time_bucket_index,
)
from adtally.intervals import Interval
from adtally.operators.constraints import not_null

# An hour is a spike if count >= factor * baseline + margin, and a drop with the two swapped.
ANOMALY_FACTOR = 3
ANOMALY_MARGIN = 10
HISTORY_DAYS = 7


def build_hourly_series(impressions: DataFrame, days: Interval) -> DataFrame:
    """Build an array of impression `counts`, one per day, for each unit and zero-based `hour_no`.

    The array covers every day in `days`, so empty hours are filled without a calendar join.
    """
    hour_offset = time_bucket_index("data_at", HOUR, days.start)
    daily_counts = [
        total(F.when(F.col("day_no") == day_no, F.col("count")))
        for day_no in range(len(days.every(DAY)))
    ]
    return (
        impressions.where(not_null("unit_id") & days.contains("created_at"))
        .groupBy("unit_id", hour_start("created_at").alias("data_at"))
        .count()
        .withColumns(
            {"day_no": F.floor(hour_offset / 24), "hour_no": F.pmod(hour_offset, 24)}
        )
        .groupBy("unit_id", "hour_no")
        .agg(F.array(daily_counts).alias("counts"))
    )


def array_median(counts: Column) -> Column:
    """Return the median of an array, using the upper median if its length is even."""
    return F.sort_array(counts)[F.floor(F.size(counts) / 2)]


def spike_threshold(baseline: Column) -> Column:
    """Return the minimum count that qualifies as a spike over `baseline`."""
    return ANOMALY_FACTOR * baseline + ANOMALY_MARGIN


def extend_with_history(interval: Interval) -> Interval:
    """Extend `interval` with the lookback period that `detect_traffic_anomalies` needs."""
    return Interval(interval.start - HISTORY_DAYS * DAY, interval.end)


def detect_traffic_anomalies(impressions: DataFrame, interval: Interval) -> DataFrame:
    """Find hourly impression spikes and drops per unit in an `interval` of whole days.

    The baseline is the median of the same hour over the previous seven days.
    """
    extended_interval = extend_with_history(interval)
    day_no = F.col("day_no")
    lookback_counts = F.slice("counts", day_no - HISTORY_DAYS + 1, HISTORY_DAYS)
    hourly_counts = (
        build_hourly_series(impressions, extended_interval)
        .where(F.array_max("counts") >= ANOMALY_MARGIN)
        .select("*", F.posexplode("counts").alias("day_no", "impressions"))
        .select(
            "unit_id",
            (
                timestamp_ntz_lit(extended_interval.start)
                + F.lit(HOUR) * (day_no * 24 + F.col("hour_no"))
            ).alias("data_at"),
            "impressions",
            F.when(day_no >= HISTORY_DAYS, array_median(lookback_counts)).alias(
                "usual_impressions"
            ),
        )
    )
    actual = F.col("impressions")
    baseline = F.col("usual_impressions")
    anomaly = F.when(actual >= spike_threshold(baseline), "spike").when(
        baseline >= spike_threshold(actual), "drop"
    )
    return hourly_counts.withColumn("anomaly", anomaly).where(not_null("anomaly"))
