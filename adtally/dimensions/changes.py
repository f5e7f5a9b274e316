"""Read-only views of a dimension's change log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.dimensions.merge import CHANGE_TIME, MergePlan
from adtally.functions.time import to_micros, time_bucket_index
from adtally.operators.compare import flatten_change_pairs, join_old_and_new
from adtally.operators.constraints import not_null
from adtally.operators.skew import has_hot_key
from adtally.operators.timelines import build_validity_periods


def preview_changes(plan: MergePlan) -> DataFrame:
    """Return each changed key's existing row (`old_*`), row to upsert (`new_*`) and `change_kind`.

    `change_kind` is the first of 'insert', 'unchanged', 'overwrites_newer' or 'update' that applies.
    """
    pairs_df = join_old_and_new(plan.stored, plan.winners(), plan.job.keys, "right")
    change_kind = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("old") == F.col("new"), "unchanged")
        .when(
            F.col(f"old.{CHANGE_TIME}") > F.col(f"new.{CHANGE_TIME}"),
            "overwrites_newer",
        )
        .otherwise("update")
    )
    return flatten_change_pairs(pairs_df, plan.job.keys, change_kind)


def key_conflicts(staged_df: DataFrame, key: str = "id") -> DataFrame:
    """Report null and duplicate staged keys with their total and distinct row counts.

    `tied_times` counts the timestamps shared by multiple distinct rows, which can't be deduplicated
    by time alone.
    """
    distinct_df = staged_df.groupBy(staged_df.columns).agg(F.count("*").alias("copies"))
    timestamp_stats_df = distinct_df.groupBy(key, CHANGE_TIME).agg(
        F.sum("copies").alias("copies"), F.count("*").alias("variants")
    )
    key_stats_df = timestamp_stats_df.groupBy(key).agg(
        F.sum("copies").alias("row_count"),
        F.sum("variants").alias("distinct_rows"),
        F.count_if(not_null(CHANGE_TIME) & (F.col("variants") > 1)).alias("tied_times"),
        F.min(CHANGE_TIME).alias("first_updated_at"),
        F.max(CHANGE_TIME).alias("last_updated_at"),
    )
    return key_stats_df.where(F.col(key).isNull() | (F.col("row_count") > 1))


def source_drift(staged_df: DataFrame, label_col: str, step: timedelta) -> DataFrame:
    """Return the ids whose label drifts from the source under a keep-earliest merge every `step`.

    The source holds an id's latest change, while the merge keeps its earliest change from the same
    interval.
    """

    def first_change_by(*order_by: Column) -> Column:
        sort_key = F.struct(*order_by, F.col(label_col).isNull(), label_col)
        return F.min_by(F.struct(label_col, CHANGE_TIME), sort_key)

    comparison_df = (
        staged_df.where(not_null("id", CHANGE_TIME))
        .groupBy("id")
        .agg(
            first_change_by(
                -time_bucket_index(CHANGE_TIME, step), F.col(CHANGE_TIME)
            ).alias("merged"),
            first_change_by(-to_micros(CHANGE_TIME)).alias("source"),
        )
    )
    flattened_cols = [
        F.col(f"{side}.{name}").alias(f"{side}_{name}")
        for side in ("merged", "source")
        for name in (label_col, CHANGE_TIME)
    ]
    labels_match = F.col(f"merged.{label_col}").eqNullSafe(F.col(f"source.{label_col}"))
    return comparison_df.where(~labels_match).select("id", *flattened_cols)


def label_versions(
    target_df: DataFrame, staged_df: DataFrame, label_col: str
) -> DataFrame:
    """Return one label per id and `updated_at`, breaking ties by the smallest non-null label."""
    versions_df = target_df.unionByName(staged_df).where(not_null("id"))
    return versions_df.groupBy("id", CHANGE_TIME).agg(F.min(label_col).alias(label_col))


def label_history(
    target_df: DataFrame, staged_df: DataFrame, label_col: str
) -> DataFrame:
    """Build the SCD Type 2 history of each id's label, which merges don't retain."""
    versions_df = label_versions(target_df, staged_df, label_col).where(
        not_null(CHANGE_TIME)
    )
    history_df = build_validity_periods(
        versions_df, ["id"], CHANGE_TIME, label_col, busy=has_hot_key(staged_df, ["id"])
    )
    return history_df.withColumn("is_current", F.col("valid_to").isNull())
