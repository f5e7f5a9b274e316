"""Recommendations of new units for each line item.

Click odds come from the click model, adjusted for the line item's past performance on the unit
type. Expected revenue is the line item's revenue per impression on that type, plus the click
probability times its revenue per click. Line items with no history fall back to the estimates for
their revenue type.

Within a unit type, both metrics increase monotonically with the unit factor for every line item.
The exact top units can therefore be found from one shared ranking per type by skipping those
already used, which avoids a cross join of line items and units.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.measures import total
from adtally.mart.build import union_facts
from adtally.models.click_probability import (
    ClickRateModel,
    chance,
    count_examples,
    build_labelled_examples,
    join_types,
)
from adtally.models.factors import PRIOR_CLICKS, aggregate_by_pair, smoothed_click_ratio
from adtally.operators.dedup import get_top_n_per_key
from adtally.operators.joins import join_summary
from adtally.operators.ranking import with_row_number
from adtally.operators.skew import has_hot_key, salted_join
from adtally.operators.stacking import union_by_name
from adtally.reports.clicks import EXPOSURE_KEY
from adtally.session import materialize

# Prior weight, in impressions, for smoothing revenue per impression towards the next coarser grain.
PRIOR_IMPRESSIONS = 50

_PLACEMENT = ["lineitem_id", "format"]
_EARNINGS = ("impression_revenue", "impressions", "click_revenue", "clicks")


@dataclass(frozen=True)
class PerformanceHistory:
    """History per line item and unit: `earnings` from all facts, and `outcomes` to train `model`.

    Outcomes count whether each impression was clicked, so repeat clicks and clicks with no matching
    impression are ignored.
    """

    earnings: DataFrame
    outcomes: DataFrame
    model: ClickRateModel

    @classmethod
    def of(
        cls,
        impressions: DataFrame,
        clicks: DataFrame,
        lineitems: DataFrame,
        units: DataFrame,
    ) -> PerformanceHistory:
        examples = build_labelled_examples(
            impressions, clicks, has_hot_key(impressions, EXPOSURE_KEY)
        )
        earnings, outcomes = (
            materialize(join_types(pairs, lineitems, units), "pairs")
            for pairs in (
                _aggregate_pair_earnings(union_facts(impressions, clicks)),
                count_examples(examples),
            )
        )
        return cls(earnings, outcomes, ClickRateModel.fit(outcomes))


def recommend_units(
    history: PerformanceHistory, lineitems: DataFrame, units: DataFrame, top_n: int
) -> DataFrame:
    """Return the `top_n` unused `units` for each row of `lineitems`, across all unit types.

    Units are ranked by expected revenue, then by click rate, which breaks ties for line items that
    are billed externally.
    """
    ranking = materialize(rank_units(units, history.model), "ranking")
    placements = materialize(
        build_candidate_formats(history, lineitems, ranking, top_n), "prospects"
    )
    used_units = history.earnings.select("lineitem_id", "unit_id").join(
        ranking, "unit_id"
    )
    top_units = materialize(ranking.where(F.col("position") <= top_n), "tops")
    overlapping = materialize(
        history.earnings.join(top_units, "unit_id").select(_PLACEMENT).distinct(),
        "used",
    )

    # Most placements only need the small table of top units per format. Search further down the
    # ranking only for those that have already used a top unit.
    unused_positions = materialize(
        _find_unused_positions(overlapping, used_units, top_n), "detours"
    )
    candidates = union_by_name(
        salted_join(
            placements.join(overlapping, _PLACEMENT, "left_anti"), top_units, ["format"]
        ),
        salted_join(unused_positions, ranking, ["format", "position"]).join(
            placements, _PLACEMENT
        ),
    )
    order = [
        *map(F.desc, ("expected_revenue_per_thousand", "expected_click_rate")),
        "unit_id",
    ]
    recommended = get_top_n_per_key(
        score_candidates(candidates), ["lineitem_id"], order, top_n, "unit_rank"
    )
    return recommended.select(
        "lineitem_id",
        "unit_rank",
        "unit_id",
        "format.unit_type",
        "expected_click_rate",
        "expected_revenue_per_thousand",
    )


def rank_units(units: DataFrame, model: ClickRateModel) -> DataFrame:
    """Assign each unit a `position` by descending factor within its `format` (unit type struct)."""
    unit_formats = units.select(F.col("id").alias("unit_id"), _format_key("unit_type"))
    scored = unit_formats.join(model.factors.units, "unit_id", "left").select(
        "unit_id", "format", F.coalesce("factor", F.lit(1.0)).alias("unit_factor")
    )
    return with_row_number(
        scored, ["format"], [F.desc("unit_factor"), F.asc("unit_id")], "position"
    )


def build_candidate_formats(
    history: PerformanceHistory, lineitems: DataFrame, ranking: DataFrame, top_n: int
) -> DataFrame:
    """Estimate `base_odds` (click odds at unit factor 1) and revenue per impression and per click
    for each line item and each `format` that could contain one of its `top_n` units."""
    billing_keys = lineitems.select(
        F.col("id").alias("lineitem_id"), _billing_key("revenue_type")
    )
    totals = history.earnings.groupBy("lineitem_id").agg(
        *(F.sum(name).alias(name) for name in _EARNINGS)
    )
    factors = history.model.factors.lineitems.select("lineitem_id", "factor")
    lineitem_stats = billing_keys.join(totals, "lineitem_id", "left").join(
        factors, "lineitem_id", "left"
    )

    placement_key = ["lineitem_id", _format_key("types.unit_type")]
    affinity = smoothed_click_ratio(F.col("odds") * F.col("misses")).alias("affinity")
    affinities = (
        history.model.with_odds(history.outcomes).groupBy(placement_key).agg(affinity)
    )
    placement_totals = history.earnings.groupBy(placement_key).agg(
        F.sum("impression_revenue").alias("earned"), F.sum("impressions").alias("shown")
    )
    impression_prior = _smoothed_mean(
        F.col("type_pay"), "impression_revenue", "impressions", PRIOR_IMPRESSIONS
    )
    revenue_per_click = _smoothed_mean(
        F.col("type_click_pay"), "click_revenue", "clicks", PRIOR_CLICKS
    )
    type_metrics = materialize(
        _estimate_type_metrics(history, billing_keys, ranking, top_n), "types"
    )
    return (
        salted_join(lineitem_stats, type_metrics, ["billing"])
        .join(affinities, _PLACEMENT, "left")
        .join(placement_totals, _PLACEMENT, "left")
        .fillna({"factor": 1.0, "affinity": 1.0})
        .select(
            *_PLACEMENT,
            (F.col("odds") * F.col("factor") * F.col("affinity")).alias("base_odds"),
            _smoothed_mean(
                impression_prior, "earned", "shown", PRIOR_IMPRESSIONS
            ).alias("impression_pay"),
            revenue_per_click.alias("click_pay"),
        )
    )


def score_candidates(candidates: DataFrame) -> DataFrame:
    """Add the expected click rate and revenue to candidate placements joined with ranked units."""
    click_rate = chance(F.col("base_odds") * F.col("unit_factor"))
    revenue = F.col("impression_pay") + click_rate * F.col("click_pay")
    return candidates.withColumns(
        {
            "expected_click_rate": click_rate,
            "expected_revenue_per_thousand": 1000 * revenue,
        }
    )


def _aggregate_pair_earnings(facts: DataFrame) -> DataFrame:
    """Sum counts and revenue per pair, ignoring refunds as they do not reflect unit performance."""
    revenue = F.greatest("revenue", F.lit(0))
    revenue_aggs = [
        total(F.when(F.col("source") == source, revenue))
        .cast("double")
        .alias(f"{source}_revenue")
        for source in ("impression", "click")
    ]
    return aggregate_by_pair(facts, *revenue_aggs)


def _format_key(unit_type: str) -> Column:
    return F.struct(unit_type).alias("format")


def _billing_key(revenue_type: str) -> Column:
    return F.struct(revenue_type).alias("billing")


def _smoothed_mean(
    prior_mean: Column, sum_col: str, count_col: str, prior_count: int
) -> Column:
    """Return the mean per event, smoothed by `prior_count` pseudo-observations of `prior_mean`."""
    return (F.zeroifnull(sum_col) + prior_count * prior_mean) / (
        F.zeroifnull(count_col) + prior_count
    )


def _estimate_type_metrics(
    history: PerformanceHistory, billing_keys: DataFrame, ranking: DataFrame, top_n: int
) -> DataFrame:
    """Estimate click `odds` per `billing` and `format`, with each billing type's revenue per event.

    Formats with no history for a billing type all default to the overall odds. Of those, only the
    `top_n` with the best top units can be recommended, which avoids a cross join with all formats.
    """
    billing = _billing_key("types.revenue_type")
    observed_odds = history.model.type_odds.select(
        billing, _format_key("types.unit_type"), "odds"
    )
    order = [F.desc("unit_factor"), F.asc("unit_id")]
    ranked_formats = with_row_number(
        ranking.where("position = 1"), ["position"], order, "place"
    )
    ranks = F.sequence(F.lit(1).cast("bigint"), F.count("odds") + top_n)
    top_formats = (
        union_by_name(billing_keys.select("billing"), observed_odds)
        .groupBy("billing")
        .agg(F.explode(ranks).alias("place"))
        .join(ranked_formats, "place")
    )
    odds = F.coalesce(F.max("odds"), F.lit(history.model.overall_odds)).alias("odds")
    candidates = (
        union_by_name(observed_odds, top_formats).groupBy("billing", "format").agg(odds)
    )

    sums = [total(name).alias(name) for name in _EARNINGS]
    impression_revenue, impressions, click_revenue, clicks = history.earnings.agg(
        *sums
    ).first()
    impression_prior = F.lit(impression_revenue / max(impressions, 1))
    click_prior = F.lit(click_revenue / max(clicks, 1))
    return candidates.join(
        history.earnings.groupBy(billing).agg(*sums), "billing", "left"
    ).select(
        *candidates.columns,
        _smoothed_mean(impression_prior, "impression_revenue", "impressions", 1).alias(
            "type_pay"
        ),
        _smoothed_mean(click_prior, "click_revenue", "clicks", 1).alias(
            "type_click_pay"
        ),
    )


def _find_unused_positions(
    placements: DataFrame, used_units: DataFrame, top_n: int
) -> DataFrame:
    """Return the first `top_n` ranking positions that each placement has not used.

    Each is at most `top_n` positions after a used position or the start of the ranking.
    """
    starts = union_by_name(
        placements.withColumn("position", F.lit(0)),
        join_summary(used_units, placements, _PLACEMENT),
    )
    search_range = F.posexplode(F.sequence("position", F.col("position") + top_n))
    unused = (
        starts.select(*_PLACEMENT, search_range.alias("distance", "position"))
        .groupBy(*_PLACEMENT, "position")
        .agg(F.min("distance").alias("distance"))
        .where(F.col("distance") > 0)
    )
    top_unused = get_top_n_per_key(
        unused, _PLACEMENT, [F.asc("position")], top_n, "place"
    )
    return top_unused.select(*_PLACEMENT, "position")
