"""Sessionize events by key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.time import time_bucket_index
from adtally.operators.constraints import not_null
from adtally.operators.stacking import union_by_name

_START, _END = "session_start", "session_end"


def aggregate_sessions(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    aggs: Sequence[Column],
    count_distinct: Mapping[str, str],
    is_hot_key: Column | bool = True,
) -> DataFrame:
    """Return one row per session: keys, `session_start`, `session_end`, distinct counts and `aggs`.

    Inactivity longer than `gap` ends a session; events with a null key or timestamp are dropped.
    `aggs` must support re-aggregation of their own output. `count_distinct` maps each output name
    to the column whose distinct values are counted.

    A key's events in one time bucket of length `gap` share a session, so they are pre-aggregated
    before sorting. For keys matching `is_hot_key`, only one row per bucket is sorted: a few dozen
    a day, regardless of the number of events and distinct values.
    """
    bucket_keys = [*keys, "_slot"]
    start = F.min(_START).alias(_START)
    end = F.max(_END).alias(_END)
    partials = (
        events.where(not_null(*keys, time_col))
        .withColumns({_START: F.col(time_col), _END: F.col(time_col)})
        .withColumn("_slot", time_bucket_index(time_col, gap))
        .groupBy(*bucket_keys, *count_distinct.values())
        .agg(start, end, *aggs)
    )
    hot_partials = partials.where(F.lit(is_hot_key))
    hot_buckets = _merge_session_spans(
        hot_partials.groupBy(bucket_keys).agg(start, end), keys, gap
    ).drop(_END)
    sessionized = (
        _merge_session_spans(partials.where(~F.lit(is_hot_key)), keys, gap),
        hot_partials.drop(_START).join(hot_buckets, bucket_keys),
    )

    # Aggregate the branches separately so non-hot keys reuse their partitioning from the sort.
    counts = [
        F.count_distinct(column).alias(name) for name, column in count_distinct.items()
    ]
    return union_by_name(
        *(df.groupBy(*keys, _START).agg(end, *counts, *aggs) for df in sessionized)
    )


def _merge_session_spans(
    spans: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Set each span's `session_start` to the start of the first span in its session."""
    window = Window.partitionBy(*keys).orderBy(_START)
    preceding, running = (
        window.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0)
    )
    idle_time = F.col(_START) - F.max(_END).over(preceding)
    new_session_start = F.when(
        F.coalesce(idle_time > F.lit(gap), F.lit(True)), F.col(_START)
    )
    return spans.withColumn("_opening", new_session_start).withColumn(
        _START, F.max("_opening").over(running)
    )
