"""As-of joins and validity periods, which process each key's rows in time order.

A non-hot key is sorted in one task. A hot key is split into short time slices that are sorted
independently. Context from other slices comes from a summary with one row per slice, so its size
per key is bounded by the time range.

`busy` is a hot key predicate on the key columns, as returned by `skew.has_hot_key`. By default
every key is treated as hot, which is safe but shuffles more data.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.time import time_bucket_index
from adtally.operators.constraints import not_null
from adtally.operators.stacking import union_by_name

TIME_SLICE = timedelta(minutes=5)


def _slice_number(time: str, time_slice: timedelta, busy: Column | bool) -> Column:
    return F.when(F.lit(busy), time_bucket_index(time, time_slice)).otherwise(-1)


def asof_join(
    rows: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time: str,
    into: str,
    time_slice: timedelta = TIME_SLICE,
    busy: Column | bool = True,
    among: DataFrame | None = None,
) -> DataFrame:
    """Join each row to the latest version of its key at or before the row's `time`.

    Both sides must have the `keys` and `time` columns, and `versions` must be unique on them. A
    version with a null time is treated as the oldest. The output column `into` is a struct of the
    version's time and value columns, or null if no version matches or the row's key or time is null.

    Rows and versions are sorted together and the latest version is forward-filled, which avoids a
    range join. Rows with the same key and time go to one task, so pre-aggregate heavy duplicates.

    Finding the slices of hot keys takes a second pass over `rows`. If `rows` is expensive to
    compute, pass a cheaper DataFrame as `among`; it must contain every key and time in `rows`.
    """
    value_cols = [name for name in versions.columns if name not in (*keys, time)]
    slice_index = _slice_number(time, time_slice, busy).alias("_slice")
    is_probe = F.lit(True).alias("_is_probe")
    probes = rows.select("*", slice_index, is_probe)
    probed_slices = (rows if among is None else among).select(
        *keys, slice_index, is_probe
    )
    changes = versions.where(not_null(*keys)).select(
        *keys, time, slice_index, F.struct(time, *value_cols).alias(into)
    )

    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_versions = (
        union_by_name(probed_slices, changes)
        .where(F.lit(busy))
        .groupBy(*keys, "_slice")
        .agg(F.max(into).alias(into), F.max("_is_probe").alias("_is_probe"))
        .withColumn(into, F.last(into, ignorenulls=True).over(preceding_window))
        .where(F.col("_is_probe") & F.col(into).isNotNull())
        .drop("_is_probe")
    )

    # Nulls sort first, so a slice starts with its initial version and changes precede tied probes.
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(time, "_is_probe")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest_version = F.when(
        F.col(time).isNotNull(), F.last(into, ignorenulls=True).over(running_window)
    )
    return (
        union_by_name(probes, changes, initial_versions)
        .withColumn(into, latest_version)
        .where("_is_probe")
        .select(*rows.columns, into)
    )


def build_validity_periods(
    states: DataFrame,
    keys: Sequence[str],
    time: str,
    value_col: str,
    time_slice: timedelta = TIME_SLICE,
    busy: Column | bool = True,
) -> DataFrame:
    """Build an SCD Type 2 history with one row per period in which a key's value is unchanged.

    `states` must have one row per key and non-null `time`. Value comparison is null-safe. The
    result has the keys, `version_no` starting at 1, `value_col`, `valid_from`, and `valid_to`,
    which is null for a key's last period.
    """
    slice_keys = [*keys, "_slice"]
    slice_window = Window.partitionBy(slice_keys).orderBy(time)
    state = F.struct(value_col)
    candidates = (
        states.withColumn("_slice", _slice_number(time, time_slice, busy))
        .withColumn("_before", F.lag(state).over(slice_window))
        .where(~state.eqNullSafe(F.col("_before")))
        .select(
            *slice_keys,
            time,
            value_col,
            F.row_number().over(slice_window).alias("_place"),
            F.lead(time).over(slice_window).alias("_next_in_slice"),
        )
    )
    return (
        candidates.join(
            _compute_slice_context(candidates, keys, time, value_col), slice_keys
        )
        .where(F.col("_place") > F.col("_continued"))
        .select(
            *keys,
            (F.col("_earlier") + F.col("_place") - F.col("_continued")).alias(
                "version_no"
            ),
            value_col,
            F.col(time).alias("valid_from"),
            F.coalesce("_next_in_slice", "_next_after_slice").alias("valid_to"),
        )
    )


def _compute_slice_context(
    candidates: DataFrame, keys: Sequence[str], time: str, value_col: str
) -> DataFrame:
    """For each slice, compute whether its first state continues the previous period (1 or 0), the
    number of periods started in earlier slices, and the first period start in later slices.
    """
    is_first = F.col("_place") == 1
    is_last = F.col("_next_in_slice").isNull()
    slice_stats = candidates.groupBy(*keys, "_slice").agg(
        F.count("*").alias("_candidates"),
        F.min(time).alias("_first_time"),
        F.max(F.when(is_first, F.col("_next_in_slice"))).alias("_second_time"),
        F.max(F.when(is_first, F.struct(value_col))).alias("_first_state"),
        F.max(F.when(is_last, F.struct(value_col))).alias("_last_state"),
    )
    asc_window = Window.partitionBy(*keys).orderBy("_slice")
    desc_window = Window.partitionBy(*keys).orderBy(F.desc("_slice"))
    preceding = (Window.unboundedPreceding, -1)

    is_continuation = F.col("_first_state").eqNullSafe(
        F.lag("_last_state").over(asc_window)
    )
    num_new_periods = F.col("_candidates") - F.col("_continued")
    first_start = F.when(F.col("_continued") == 0, F.col("_first_time")).otherwise(
        F.col("_second_time")
    )
    return slice_stats.withColumn("_continued", is_continuation.cast("int")).select(
        *keys,
        "_slice",
        "_continued",
        F.coalesce(
            F.sum(num_new_periods).over(asc_window.rowsBetween(*preceding)), F.lit(0)
        ).alias("_earlier"),
        F.min(first_start)
        .over(desc_window.rowsBetween(*preceding))
        .alias("_next_after_slice"),
    )
