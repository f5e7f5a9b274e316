"""Reconcile the stored mart against the facts and against its earlier snapshots.

A load's audit row only compares a query with its result, so it can't detect facts dropped by the
joins or rows that were loaded twice. These checks recompute the totals from the facts.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.measures import money_total, total
from adtally.functions.time import day_start, hour_start
from adtally.mart.build import MART_KEY, MEASURES, sum_measures, left_join_labels
from adtally.operators.constraints import not_null
from adtally.operators.stacking import union_with_source
from adtally.tables import MONEY

_TOTALS = ("impressions", "clicks", "revenue")


def reconcile_days(
    facts: DataFrame, lineitems: DataFrame, units: DataFrame, mart: DataFrame
) -> DataFrame:
    """Return totals per mart day for all facts, orphan facts (no dimension row) and the mart.

    A day `is_consistent` if orphan plus mart totals equal the fact totals for all three measures.
    """
    grouped_facts = facts.groupBy(
        day_start("created_at").alias("day_start"), "lineitem_id", "unit_id"
    )
    sides = {
        "fact": left_join_labels(grouped_facts.agg(*sum_measures()), lineitems, units),
        "mart": mart.select(day_start("data_at").alias("day_start"), *MEASURES),
    }
    is_fact = F.col("side") == "fact"
    daily_totals = (
        union_with_source("side", sides)
        .groupBy("day_start")
        .agg(
            *_sum_measures_where("fact", is_fact),
            *_sum_measures_where("orphan", is_fact & ~F.col("is_known")),
            *_sum_measures_where("mart", ~is_fact),
        )
    )
    checks = (
        F.col(f"fact_{t}") == F.col(f"orphan_{t}") + F.col(f"mart_{t}") for t in _TOTALS
    )
    return daily_totals.withColumn("is_consistent", reduce(operator.and_, checks))


def find_mart_mismatches(
    facts: DataFrame, lineitems: DataFrame, units: DataFrame, mart: DataFrame
) -> DataFrame:
    """Return the keys for which the stored mart differs from a fresh load of the facts.

    `status` is the first that applies of 'missing', 'extra', 'repeated' and 'different'. Facts and
    mart rows are aggregated together, which also makes the id comparison null-safe.
    """
    sides = {
        "fact": facts.withColumn("data_at", hour_start("created_at")).select(
            *MART_KEY, *MEASURES
        ),
        "mart": mart.select(*MART_KEY, *MEASURES),
    }
    is_fact = F.col("side") == "fact"
    key_totals = (
        union_with_source("side", sides)
        .groupBy(MART_KEY)
        .agg(
            F.count_if(~is_fact).alias("stored_rows"),
            *_sum_measures_where("stored", ~is_fact),
            *_sum_measures_where("expected", is_fact),
        )
    )
    stored_cols, expected_cols = (
        [f"{side}_{t}" for t in _TOTALS] for side in ("stored", "expected")
    )
    non_orphan_totals = {
        name: F.when(F.col("is_known"), F.col(name)).otherwise(0)
        for name in expected_cols
    }
    status = (
        F.when(F.col("stored_rows") == 0, "missing")
        .when(F.col("expected_impressions") + F.col("expected_clicks") == 0, "extra")
        .when(F.col("stored_rows") > 1, "repeated")
        .when(F.array(stored_cols) != F.array(expected_cols), "different")
    )
    return (
        left_join_labels(key_totals, lineitems, units)
        .where(F.col("is_known") | (F.col("stored_rows") > 0))
        .withColumns(non_orphan_totals)
        .select(
            *MART_KEY,
            status.alias("status"),
            "stored_rows",
            *stored_cols,
            *expected_cols,
        )
        .where(not_null("status"))
    )


def find_restatements(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the days and line items whose totals differ between two mart snapshots.

    A reload silently changes figures that may have been invoiced; `revenue_change` is the amount
    to correct.
    """
    is_old = F.col("side") == "old"
    totals = (
        union_with_source("side", {"old": old, "new": new})
        .groupBy(day_start("data_at").alias("day_start"), "lineitem_id")
        .agg(*_sum_measures_where("old", is_old), *_sum_measures_where("new", ~is_old))
    )
    old_totals, new_totals = (
        F.array([f"{side}_{t}" for t in _TOTALS]) for side in ("old", "new")
    )
    revenue_change = (F.col("new_revenue") - F.col("old_revenue")).cast(MONEY)
    return totals.where(old_totals != new_totals).withColumn(
        "revenue_change", revenue_change
    )


def _sum_measures_where(prefix: str, condition: Column) -> list[Column]:
    """Sum impressions, clicks and revenue over the rows matching `condition` (0 if none)."""
    impressions, clicks, revenue = (F.when(condition, F.col(name)) for name in MEASURES)
    sums = (total(impressions), total(clicks), money_total(revenue))
    return [agg.alias(f"{prefix}_{name}") for agg, name in zip(sums, _TOTALS)]
