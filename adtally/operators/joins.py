"""Joins for large DataFrames whose join keys may be skewed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.time import DAY, time_bucket_index


def join_summary(
    df: DataFrame, summary: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a `summary` that was just grouped or windowed by the join key.

    Adaptive query execution (AQE) broadcasts the summary if it is small at runtime, and otherwise
    splits the skewed partitions of `df`. Skew handling requires a dedicated shuffle on both sides
    of the join, which a summary already partitioned by the key would not get. Repartitioning by a
    different hash of the key forces one and, unlike round robin, is deterministic on recomputation.
    """
    join_keys = [on] if isinstance(on, str) else on
    return df.join(summary.repartition(F.xxhash64(*join_keys)), join_keys, how)


def filter_in_intervals(
    df: DataFrame, time_col: str, intervals: DataFrame
) -> DataFrame:
    """Return the rows whose `time_col` is in [started_at, end_at) for any row of `intervals`."""
    return _join_intervals(df, time_col, intervals, "left_semi")


def filter_outside_intervals(
    df: DataFrame, time_col: str, intervals: DataFrame
) -> DataFrame:
    """Return the rows that `filter_in_intervals` drops, including those with a null `time_col`."""
    return _join_intervals(df, time_col, intervals, "left_anti")


def _join_intervals(
    df: DataFrame, time_col: str, intervals: DataFrame, how: str
) -> DataFrame:
    """Run a range join as an equi-join by exploding each interval into daily buckets."""
    day_buckets = F.sequence(
        time_bucket_index("started_at", DAY), time_bucket_index("end_at", DAY)
    )
    bucketed_intervals = (
        intervals.where(F.col("started_at") < F.col("end_at"))
        .select(
            F.explode(day_buckets).alias("_date"),
            F.col("started_at").alias("_from"),
            F.col("end_at").alias("_until"),
        )
        .distinct()
    )
    join_condition = (
        (time_bucket_index(time_col, DAY) == F.col("_date"))
        & (F.col(time_col) >= F.col("_from"))
        & (F.col(time_col) < F.col("_until"))
    )
    return df.join(bucketed_intervals, join_condition, how)
