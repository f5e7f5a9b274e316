"""Decomposition of click rates into a line item effect and a unit effect.

Clicks per (line item, unit) pair are modelled as `expected` clicks times one factor for each id.
The factors are fitted alternately, each as observed over expected clicks with the other held fixed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.operators.constraints import not_null
from adtally.operators.joins import join_summary
from adtally.operators.stacking import union_with_source
from adtally.session import materialize

PAIR = ["lineitem_id", "unit_id"]

# Pseudo-count added to both observed and expected clicks, which shrinks factors with sparse data
# towards 1.
PRIOR_CLICKS = 5

# Iterations in one query plan reuse the shuffled pairs; periodic materialization keeps plans small.
_ITERATIONS_PER_PLAN = 2


@dataclass(frozen=True)
class Factors:
    """The `impressions`, `clicks` and fitted `factor` for each `lineitem_id` and each `unit_id`."""

    lineitems: DataFrame
    units: DataFrame

    def as_rows(self) -> DataFrame:
        """Union the line item and unit factors, with a `kind` column identifying the source."""
        factors_by_kind = {
            "lineitem": self.lineitems.withColumnRenamed("lineitem_id", "id"),
            "unit": self.units.withColumnRenamed("unit_id", "id"),
        }
        return union_with_source("kind", factors_by_kind)


def smoothed_click_ratio(expected: Column) -> Column:
    """Return the aggregate ratio of observed to `expected` clicks, shrunk towards 1 by a prior."""
    return (PRIOR_CLICKS + F.sum("clicks")) / (PRIOR_CLICKS + F.sum(expected))


def aggregate_by_pair(facts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate `impressions`, `clicks` and any `extra_aggs` by line item and unit."""
    counts = [
        F.sum("impression_count").alias("impressions"),
        F.sum("click_count").alias("clicks"),
    ]
    return facts.where(not_null(*PAIR)).groupBy(PAIR).agg(*counts, *extra_aggs)


def get_overall_counts(pairs: DataFrame) -> tuple[int, int]:
    """Return total clicks and impressions across all pairs."""
    clicks, impressions = pairs.agg(F.sum("clicks"), F.sum("impressions")).first()
    return clicks or 0, impressions or 0


def compute_click_factors(facts: DataFrame, iterations: int) -> Factors:
    """Compute line item and unit factors relative to the overall click rate.

    Clicks on pairs with no impressions are ignored.
    """
    pairs = materialize(
        aggregate_by_pair(facts).where(F.col("impressions") > 0), "pairs"
    )
    clicks, impressions = get_overall_counts(pairs)
    expected = F.col("impressions") * (clicks / max(impressions, 1))
    return fit_factors(pairs.withColumn("expected", expected), iterations)


def fit_factors(pairs: DataFrame, iterations: int) -> Factors:
    """Alternately fit line item and unit factors for `iterations` rounds, starting from 1.

    `pairs` must contain both ids, `impressions`, `clicks` and `expected`. It is scanned repeatedly,
    so it should be materialized.
    """
    if iterations < 1:
        raise ValueError("factors need at least one iteration")
    unit_factors = None
    for iteration in range(1, iterations + 1):
        lineitem_factors = _refit(pairs, "lineitem_id", unit_factors)
        if iteration % _ITERATIONS_PER_PLAN == 0 or iteration == iterations:
            lineitem_factors = materialize(lineitem_factors, "factors")
        unit_factors = _refit(pairs, "unit_id", lineitem_factors)
    return Factors(lineitem_factors, materialize(unit_factors, "factors"))


def _refit(pairs: DataFrame, key: str, fixed_factors: DataFrame | None) -> DataFrame:
    expected = F.col("expected")
    if fixed_factors is not None:
        (join_key,) = set(PAIR) - {key}
        pairs = join_summary(pairs, fixed_factors.select(join_key, "factor"), join_key)
        expected *= F.col("factor")
    return pairs.groupBy(key).agg(
        F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        smoothed_click_ratio(expected).alias("factor"),
    )
