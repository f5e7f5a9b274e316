"""Mergeable, bounded-size sketches for approximate aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers give a standard error of 0.8% in at most 16 kB. Low-cardinality sets use less
# space and are effectively exact.
SKETCH_BITS = 14

_TASKS_PER_MERGE = 1000


def distinct_sketch(column: str, precision: int = SKETCH_BITS) -> Column:
    """Aggregate the non-null values of a column of any type into a HyperLogLog sketch.

    Values are hashed first because the sketch supports few types and ignores empty strings.
    """
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), precision
    )


def task_group() -> Column:
    """Return a partition-based salt key for two-stage aggregations with few groups.

    Every scan task emits a partial sketch per group. Merging by this key first, then across it,
    prevents a single reducer from receiving the sketches of all scan tasks.
    """
    return F.floor(F.spark_partition_id() / _TASKS_PER_MERGE)
