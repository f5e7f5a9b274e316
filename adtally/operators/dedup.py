"""Deduplication and top-N selection by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.operators.constraints import not_null
from adtally.operators.skew import salted_join
from adtally.operators.stacking import union_by_name


def get_top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key by `order_by`, numbered from 1 in `rank_col`.

    Spark applies the limit in every task before the shuffle, so even a heavily skewed key shuffles
    at most `n` rows per task. Null is treated as a regular key value.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key by `order_by`."""
    return get_top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def get_max_rows_per_key(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return all rows with their key's maximum `value_col`, with the tie count as `tied_rows`.

    Rows with a null in a key or in `value_col` are ignored. Ties are counted first and then joined
    back to the rows, so a large group of ties is never shuffled to a single task.
    """
    join_keys = [*keys, value_col]
    value_counts = (
        df.where(not_null(*join_keys))
        .groupBy(join_keys)
        .agg(F.count("*").alias("tied_rows"))
    )
    max_values = get_first_per_key(value_counts, keys, [F.desc(value_col)])
    return salted_join(df, max_values, join_keys).select(*df.columns, "tied_rows")


def filter_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key contains no nulls and occurs exactly once."""
    return (
        df.where(not_null(*keys))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("_copies"), F.first(F.struct(*df.columns)).alias("_row")
        )
        .where(F.col("_copies") == 1)
        .select("_row.*")
    )


def get_new_rows(df: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Return the distinct rows of `df` that are not in `existing`, using null-safe comparison.

    Unlike `subtract`, this deduplicates before the shuffle. Existing rows are prefiltered by row
    hash, so when `df` is small, non-matching rows are scanned but not shuffled. Computing the
    hashes takes a second pass over `df`; pass None instead of an empty `existing` to skip it.
    """
    if existing is None:
        return df.distinct()
    row_hash = F.xxhash64(*df.columns).alias("_hash")
    hash_matches = existing.select("*", row_hash).join(
        df.select(row_hash).distinct(), "_hash", "semi"
    )
    combined = union_by_name(df, hash_matches.withColumn("_is_known", F.lit(True)))
    deduplicated = combined.groupBy(df.columns).agg(
        F.max("_is_known").alias("_is_known")
    )
    return deduplicated.where(F.isnull("_is_known")).drop("_is_known")
