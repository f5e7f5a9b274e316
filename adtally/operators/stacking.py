"""Union helpers for processing several DataFrames in one pass."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(source_col: str, dfs: dict[str, DataFrame]) -> DataFrame:
    """Union `dfs`, prepending a `source_col` column with the name of each row's DataFrame."""
    return union_by_name(
        *(df.select(F.lit(name).alias(source_col), "*") for name, df in dfs.items())
    )


def count_rows_per_group(groups: DataFrame, **dfs: DataFrame) -> DataFrame:
    """For each row of `groups`, count the matching rows in each of `dfs` (0 if none).

    Rows match on all columns of `groups`. This uses one aggregation and no joins, regardless of
    the number of DataFrames.
    """
    keys = groups.columns
    combined = union_with_source(
        "_frame", {name: df.select(keys) for name, df in dfs.items()}
    )
    counts = [F.count_if(F.col("_frame") == name).alias(name) for name in dfs]
    return (
        union_by_name(groups, combined)
        .groupBy(keys)
        .agg(F.bool_or(F.col("_frame").isNull()).alias("_is_wanted"), *counts)
        .where("_is_wanted")
        .drop("_is_wanted")
    )
