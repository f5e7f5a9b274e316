"""Helpers for querying a job's run history from its audit log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.intervals import Interval, Period, Runs


def counts_match(log_df: DataFrame) -> Column:
    """Return a predicate that is true when an audit row's two counts are equal and non-null."""
    left_col, right_col = (name for name in log_df.columns if name.endswith("_count"))
    return F.col(left_col) == F.col(right_col)


def filter_by_interval_length(log_df: DataFrame, runs: Runs) -> DataFrame:
    """Return the audit rows whose interval length matches that of `runs`.

    An hourly and a daily job may share a log, so a row's start alone doesn't identify its run.
    """
    return log_df.where(F.col("end_at") == runs.end_of("started_at"))


def logged_runs(log_df: DataFrame, runs: Runs) -> Runs:
    """Return the runs that have an audit row with the same bounds, regardless of its counts."""
    return runs.found_in(filter_by_interval_length(log_df, runs))


def clean_runs(log_df: DataFrame, runs: Runs) -> Runs:
    """Return the runs that have an audit row with the same bounds and matching counts."""
    return logged_runs(log_df.where(counts_match(log_df)), runs)


def mismatched_intervals(log_df: DataFrame) -> list[Interval]:
    """Return the logged intervals that have no audit row with matching counts.

    Collects one row per mismatched interval to the driver.
    """
    by_interval = log_df.where(F.col("started_at") < F.col("end_at")).groupBy(
        "started_at", "end_at"
    )
    mismatched_df = by_interval.agg(
        F.count_if(counts_match(log_df)).alias("clean")
    ).where("clean = 0")
    return sorted(Interval(start, end) for start, end, _ in mismatched_df.collect())


def logged_span(log_df: DataFrame) -> Period:
    """Return the period from the earliest logged start to the latest logged end, including gaps."""
    intervals_df = log_df.where(F.col("started_at") < F.col("end_at"))
    start, end = intervals_df.agg(F.min("started_at"), F.max("end_at")).first()
    return Period.of([Interval(start, end)] if start else [])
