"""Hot key detection and salted joins for skewed data.

Classifying a key as hot affects only how work is distributed across tasks, never the result.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.sketches import task_group
from adtally.operators.constraints import not_null
from adtally.sources.folders import Folder

# The minimum supported share, which caps heavy hitters at about 10,000 per column.
MIN_SHARE = 0.0001

# Sketch counters per possible heavy hitter; keeps the estimation error below 1/7 of the share.
_COUNTERS_PER_VALUE = 20

# A single task easily handles a key with fewer rows than this, regardless of its share.
HOT_KEY_MIN_ROWS = 10_000

_ROWS_PER_SALT = 2_000

# `xxhash64` skips nulls, so an all-null key hashes to the seed.
_NULL_HASH = 42


@dataclass(frozen=True)
class HotKeys:
    """Hashes and estimated row counts of the `keys` values with too many rows for one task."""

    keys: Sequence[str]
    row_counts: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.row_counts)

    def without_null(self) -> HotKeys:
        """Return a copy without the all-null key."""
        counts = {
            key_hash: n
            for key_hash, n in self.row_counts.items()
            if key_hash != _NULL_HASH
        }
        return HotKeys(self.keys, counts)

    def matches(self) -> Column:
        """Return a non-nullable predicate that matches rows with one of these hot keys."""
        if not self:
            return F.lit(False)
        # A SQL string sends thousands of literals to the JVM in one call instead of one call each.
        columns = ", ".join(f"`{key}`" for key in self.keys)
        return F.expr(
            f"xxhash64({columns}) IN ({', '.join(map(str, self.row_counts))})"
        )


def find_heavy_hitters(rows: DataFrame, min_share: float) -> DataFrame:
    """Return each column's non-null values that account for at least `min_share` of all rows.

    The columns must be all strings or all integers. The result has `key_column`, `key_value` and
    `estimated_rows`. The input is scanned once and only fixed-size sketches are shuffled. The
    sketches never underestimate, so there are no false negatives.
    """
    if not MIN_SHARE <= min_share <= 1:
        raise ValueError(f"a share of {min_share} is beyond what the counters can tell")
    column_structs = [
        F.struct(F.lit(name).alias("key_column"), F.col(name).alias("key_value"))
        for name in rows.columns
    ]
    max_hitters = math.ceil(1 / min_share)
    sketch_size = F.lit(_COUNTERS_PER_VALUE * max_hitters)
    sketches = (
        rows.select(F.inline(F.array(column_structs)))
        .groupBy("key_column", task_group())
        .agg(
            F.count("*").alias("rows"),
            F.call_function("approx_top_k_accumulate", "key_value", sketch_size).alias(
                "counters"
            ),
        )
        .groupBy("key_column")
        .agg(
            F.sum("rows").alias("rows"),
            F.call_function("approx_top_k_combine", "counters", sketch_size).alias(
                "counters"
            ),
        )
    )
    top_k = F.call_function("approx_top_k_estimate", "counters", F.lit(2 * max_hitters))
    return (
        sketches.select("*", F.inline(top_k).alias("key_value", "estimated_rows"))
        .where(
            not_null("key_value")
            & (F.col("estimated_rows") / F.col("rows") >= min_share)
        )
        .select("key_column", "key_value", "estimated_rows")
    )


def find_hot_keys(
    rows: DataFrame,
    key_lists: Sequence[Sequence[str]],
    hot_rows: int = HOT_KEY_MIN_ROWS,
) -> list[HotKeys]:
    """For each list of key columns, find the values that would each fill half a shuffle partition.

    All lists share one scan of the key columns, and `MIN_SHARE` bounds what the driver collects.
    """
    min_share = max(0.5 / _get_shuffle_partitions(rows), MIN_SHARE)
    hashes = rows.select(
        [F.xxhash64(*keys).alias(str(i)) for i, keys in enumerate(key_lists)]
    )
    heavy_hitters = (
        find_heavy_hitters(hashes, min_share)
        .where(F.col("estimated_rows") >= hot_rows)
        .collect()
    )
    return [
        HotKeys(
            keys,
            {key_hash: n for column, key_hash, n in heavy_hitters if column == str(i)},
        )
        for i, keys in enumerate(key_lists)
    ]


def has_hot_key(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Detect the hot values of `keys` in `rows` and return a predicate that matches them."""
    (hot,) = find_hot_keys(rows, [keys])
    return hot.matches()


def salted_joins(
    rows: DataFrame,
    lookups: Sequence[tuple[DataFrame, Sequence[str]]],
    how: str = "inner",
    hot_rows: int = HOT_KEY_MIN_ROWS,
) -> DataFrame:
    """Join unaggregated `rows` to each (DataFrame, join keys) pair in `lookups`, in order.

    Adaptive query execution measures skew in compressed bytes, so it misses large groups of
    identical rows, which compress to almost nothing. Unless all lookups can be broadcast, hot keys
    are therefore salted, and only their lookup rows are replicated. `how` must be "inner" or a left
    join type, and key types must match on both sides. The result is the same as without salting.
    """
    if all(_fits_broadcast(other) for other, _ in lookups):
        hot_keys = [HotKeys(keys, {}) for _, keys in lookups]
    else:
        hot_keys = find_hot_keys(rows, [keys for _, keys in lookups], hot_rows)
    for (other, keys), hot in zip(lookups, hot_keys):
        rows = (
            _join_with_salt(rows, other, hot, how)
            if hot
            else rows.join(other, list(keys), how)
        )
    return rows


def salted_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a single lookup using `salted_joins`."""
    return salted_joins(rows, [(other, keys)], how)


def hint_shuffle_hash_if_large(other: DataFrame) -> DataFrame:
    """Hint `other` as the build side of a shuffle hash join unless it can be broadcast.

    `other` must have no hot keys. The probe side is streamed unsorted, so its hot keys need no
    extra memory.
    """
    return other if _fits_broadcast(other) else other.hint("shuffle_hash")


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _fits_broadcast(rows: DataFrame) -> bool:
    """Return whether `rows` has input files whose total size is within the broadcast threshold."""
    spark = rows.sparkSession
    files = rows.inputFiles()
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    threshold = int(amount) * 1024 ** "_kmgtp".index(unit)
    sizes = (Folder(spark, unquote(file)).size() for file in files)
    return bool(files) and all(
        total_bytes <= threshold for total_bytes in accumulate(sizes)
    )


def _join_with_salt(
    rows: DataFrame, other: DataFrame, hot: HotKeys, how: str
) -> DataFrame:
    num_salts = (
        min(
            max(hot.row_counts.values()) // _ROWS_PER_SALT,
            _get_shuffle_partitions(rows),
        )
        + 2
    )
    # Salt by partition id because, unlike a random number, it is stable across task retries.
    row_salt = F.when(
        hot.matches(), F.pmod(F.spark_partition_id(), num_salts)
    ).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(hot.matches(), num_salts - 1).otherwise(0))
    )
    return (
        rows.withColumn("_salt", row_salt)
        .join(other.withColumn("_salt", all_salts), [*hot.keys, "_salt"], how)
        .drop("_salt")
    )
