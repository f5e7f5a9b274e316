"""Reach (distinct user) estimates based on HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from adtally.errors import IntervalError
from adtally.functions.sketches import distinct_sketch, task_group
from adtally.functions.time import DAY, day_start, is_day_start, time_bucket_index
from adtally.intervals import ALL_TIME, Period
from adtally.mart.build import select_dimension_labels
from adtally.operators.constraints import not_null
from adtally.sources.warehouse import Warehouse
from adtally.tables import BIGINT, IMPRESSIONS, TIME, UNIT, Table, make_schema

UNIT_AUDIENCES = Table(
    "unit_daily_audience",
    make_schema(unit_id=BIGINT, day_start=TIME, impressions=BIGINT, users=BinaryType()),
    time_column="day_start",
)

# Overlap is derived from three estimates, so it uses higher precision: 0.4% error at 64 kB.
_OVERLAP_BITS = 16
_PAIR_BLOCKS = 8


def build_daily_audience_sketches(impressions: DataFrame, key: str) -> DataFrame:
    """Count `impressions` and build an HLL sketch of `users` per `key` and mart day."""
    return (
        impressions.where(not_null("user_id", key, "created_at"))
        .groupBy(key, day_start("created_at").alias("day_start"))
        .agg(
            F.count("*").alias("impressions"), distinct_sketch("user_id").alias("users")
        )
    )


def estimate_daily_reach(impressions: DataFrame, key: str) -> DataFrame:
    """Count impressions and estimate distinct users per mart day and `key`."""
    reach = F.hll_sketch_estimate("users").alias("reach")
    return build_daily_audience_sketches(impressions, key).select(
        "day_start", key, "impressions", reach
    )


def summarize_unit_audiences(warehouse: Warehouse, days: Period = ALL_TIME) -> None:
    """Overwrite the stored sketches for whole mart days, reading only those days' facts."""
    bounds = [
        bound for interval in days.intervals for bound in (interval.start, interval.end)
    ]
    if days != ALL_TIME and not all(map(is_day_start, bounds)):
        raise IntervalError("audiences are summarized for whole mart days only")
    with warehouse.transaction() as tx:
        tx.replace(
            UNIT_AUDIENCES,
            days,
            build_daily_audience_sketches(tx.read(IMPRESSIONS, days), "unit_id"),
        )


def estimate_trailing_reach(
    daily_sketches: DataFrame, key: str, days: int
) -> DataFrame:
    """Compute impressions and estimated reach over the trailing `days` ending at each input row.

    `daily_sketches` is the output of `build_daily_audience_sketches`.
    """
    day_window = Window.partitionBy(key).orderBy(time_bucket_index("day_start", DAY))
    trailing_window = day_window.rangeBetween(1 - days, 0)
    return daily_sketches.select(
        key,
        "day_start",
        F.sum("impressions").over(trailing_window).alias(f"impressions_{days}d"),
        F.hll_sketch_estimate(F.hll_union_agg("users").over(trailing_window)).alias(
            f"reach_{days}d"
        ),
    )


def estimate_audience_overlap(impressions: DataFrame, units: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of unit types.

    To avoid a user-level join, each unit's audience is reduced to a sketch, the sketches are
    merged per unit type, and only the merged sketches are compared.
    """
    merged_sketch = F.hll_union_agg("users").alias("users")
    type_sketches = (
        impressions.where(not_null("user_id"))
        .groupBy("unit_id")
        .agg(distinct_sketch("user_id", _OVERLAP_BITS).alias("users"))
        .join(
            select_dimension_labels(UNIT, units).where(not_null("unit_type")), "unit_id"
        )
        .groupBy("unit_type", task_group())
        .agg(merged_sketch)
        .groupBy("unit_type")
        .agg(merged_sketch)
    )
    size_a = F.hll_sketch_estimate("users_a")
    size_b = F.hll_sketch_estimate("users_b")
    union_size = F.greatest(
        F.hll_sketch_estimate(F.hll_union("users_a", "users_b")), size_a, size_b
    )
    return _build_type_pairs(type_sketches).select(
        "unit_type_a",
        "unit_type_b",
        union_size.alias("either_users"),
        F.greatest(size_a + size_b - union_size, F.lit(0)).alias("shared_users"),
    )


def _build_type_pairs(type_sketches: DataFrame) -> DataFrame:
    """Build all unordered unit type pairs with a self-join spread over a grid of hash blocks."""
    hash_block = F.pmod(F.hash("unit_type"), _PAIR_BLOCKS)
    all_blocks = F.explode(F.lit(list(range(_PAIR_BLOCKS))))

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return type_sketches.select("unit_type", "users", hash_block, all_blocks).toDF(
            f"unit_type_{suffix}",
            f"users_{suffix}",
            f"block_{suffix}",
            f"block_{other_suffix}",
        )

    pairs = build_join_side("a", "b").join(
        build_join_side("b", "a"), ["block_a", "block_b"]
    )
    return pairs.where(F.col("unit_type_a") < F.col("unit_type_b"))
