"""Distributed row numbering for large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.session import materialize


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a per-key `row_number` ordered by `order_by`, without sending each key to a single task.

    The rows are globally sorted and materialized, giving each a stable, increasing id. A row's
    number is its position within its key and partition plus the key's count in earlier partitions.
    """
    id_cols = {
        "_partition": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*keys, *order_by).withColumns(id_cols), "sorted")
    sorted_df = sorted_df.withColumn("_key", F.struct(*keys))

    partition_stats = sorted_df.groupBy("_key", "_partition").agg(
        F.count("*").alias("_rows"), F.max("_serial").alias("_last_serial")
    )
    running_count = F.sum("_rows").over(
        Window.partitionBy("_key").orderBy("_partition")
    )
    offsets = partition_stats.withColumn(
        "_shift", running_count - F.col("_last_serial")
    )
    joined = sorted_df.join(offsets, ["_key", "_partition"])
    return joined.select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(output_col)
    )
