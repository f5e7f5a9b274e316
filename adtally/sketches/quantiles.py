"""Approximate quantiles of monetary amounts. Every result is a value present in the input.

Spark's quantile summary uses doubles, which preserve nine decimal places for amounts below one
million, so estimates in that range cast back losslessly. For larger estimates, a second pass over
only the large amounts finds the matching decimal values and selects one by exact rank.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.session import materialize
from adtally.tables import MONEY

# A quantile's rank error is at most the group size divided by this value.
_ACCURACY = 10_000
_EXACT_AS_DOUBLE_BELOW = 1_000_000


def estimate_paid_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    amount: str,
    levels: Mapping[str, float],
    with_keys: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Estimate quantiles of the positive `amount` values per group, and count them as `paid_rows`.

    `levels` maps output columns to probabilities, such as {"median": 0.5}. `with_keys` adds any
    `keys` missing from `df`; it is applied only to the rows that each pass needs.
    """

    def select_amounts(condition: Column) -> DataFrame:
        # A struct join key is null-safe, so groups with a null key still match.
        keyed = with_keys(df.where(condition))
        return keyed.select(
            F.struct(*keys).alias("group"), F.col(amount).alias("amount")
        )

    paid_amounts = select_amounts(F.col(amount) > 0)
    estimates = F.percentile_approx(
        F.col("amount").cast("double"), list(levels.values()), _ACCURACY
    )
    group_stats = paid_amounts.groupBy("group").agg(
        F.count("*").alias("paid_rows"), estimates.alias("estimates")
    )
    group_stats = materialize(group_stats, "quantiles")

    exact_amounts = _recover_exact_amounts(
        select_amounts(F.col(amount) >= _EXACT_AS_DOUBLE_BELOW), group_stats, levels
    )
    quantiles = [
        F.coalesce(name, F.col("estimates")[index].cast(MONEY)).alias(name)
        for index, name in enumerate(levels)
    ]
    return group_stats.join(exact_amounts, "group", "left").select(
        "group.*", "paid_rows", *quantiles
    )


def _recover_exact_amounts(
    large_amounts: DataFrame, group_stats: DataFrame, levels: Mapping[str, float]
) -> DataFrame:
    """Per group and level, select by rank among the amounts that equal the estimate as doubles."""
    amount_double = F.col("amount").cast("double")
    estimates = [F.col("estimates")[index] for index in range(len(levels))]

    # All amounts between two estimates share one bucket, so each group has only a few buckets.
    band = sum(F.signum(amount_double - estimate) for estimate in estimates)
    candidate = F.when(F.array_contains("estimates", amount_double), F.col("amount"))
    buckets = (
        large_amounts.join(group_stats, "group")
        .groupBy(*group_stats.columns, band.alias("band"), candidate.alias("amount"))
        .count()
    )
    descending_window = Window.partitionBy("group").orderBy(
        F.desc("band"), F.desc("amount")
    )
    rows_above = F.sum("count").over(descending_window) - F.col("count")
    ranked = buckets.withColumn("rank", F.col("paid_rows") - rows_above)

    quantiles = []
    for (name, level), estimate in zip(levels.items(), estimates):
        match = F.when(amount_double == estimate, F.col("amount"))
        qualifying_match = F.when(F.col("rank") >= level * F.col("paid_rows"), match)
        quantiles.append(F.coalesce(F.min(qualifying_match), F.max(match)).alias(name))
    return ranked.groupBy("group").agg(*quantiles)
