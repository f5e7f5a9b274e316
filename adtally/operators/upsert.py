"""Upsert changed rows into a target DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exclude_changed_keys(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target rows whose key is not in `changes`. Keys containing a null never match."""
    return target.join(changes.select(*keys), list(keys), "left_anti").select(
        target.columns
    )


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert new rows and fully replace matching ones. `changes` must have one row per key."""
    return exclude_changed_keys(target, changes, keys).unionByName(
        changes.select(target.columns)
    )


def filter_newer_changes(
    changes: DataFrame, target: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Return the changes whose key is new or whose target `time_col` is null or strictly older."""
    target_times = target.select(*keys, F.col(time_col).alias("_stored_time"))
    is_newer = F.col("_stored_time").isNull() | (
        F.col("_stored_time") < F.col(time_col)
    )
    return (
        changes.join(target_times, list(keys), "left")
        .where(is_newer)
        .select(changes.columns)
    )
