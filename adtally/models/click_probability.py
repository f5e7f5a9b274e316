"""Click probability model for impressions.

The model is logistic: the odds for each combination of revenue type and unit type are multiplied
by a line item factor and a unit factor, so every probability lies between 0 and 1. Ids unseen in
training default to a factor of 1 and are scored by their type.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.time import timestamp_ntz_lit, time_bucket_index
from adtally.mart.build import left_join_labels
from adtally.models.factors import (
    PAIR,
    Factors,
    fit_factors,
    get_overall_counts,
    smoothed_click_ratio,
)
from adtally.operators.constraints import not_null
from adtally.operators.joins import join_summary
from adtally.operators.skew import has_hot_key
from adtally.operators.stacking import union_by_name
from adtally.reports.clicks import EVENT_KEY, EXPOSURE_KEY
from adtally.session import materialize

CLICK_WINDOW = timedelta(minutes=10)

_ITERATIONS = 2


@dataclass(frozen=True)
class ClickRateModel:
    """Fitted parameters: `overall_odds`, `odds` per `types` struct, and per-id factors."""

    overall_odds: float
    type_odds: DataFrame
    factors: Factors

    @classmethod
    def fit(cls, pairs: DataFrame) -> ClickRateModel:
        """Fit the model on materialized `count_examples` output with a `types` column.

        Odds are clicks per miss (unclicked impression), so expected clicks are `odds * misses`.
        """
        clicks, impressions = get_overall_counts(pairs)
        overall_odds = (clicks + 1) / (impressions - clicks + 1)
        odds = overall_odds * smoothed_click_ratio(overall_odds * F.col("misses"))
        type_odds = materialize(pairs.groupBy("types").agg(odds.alias("odds")), "odds")
        expected = F.col("odds") * F.col("misses")
        pairs = pairs.join(type_odds, "types").withColumn("expected", expected)
        return cls(overall_odds, type_odds, fit_factors(pairs, _ITERATIONS))

    def with_odds(self, df: DataFrame) -> DataFrame:
        """Add the predicted click `odds`. Requires `lineitem_id`, `unit_id` and `types` columns."""
        scored = df.join(self.type_odds, "types", "left")
        odds = F.coalesce("odds", F.lit(self.overall_odds))
        for key, factors in zip(PAIR, (self.factors.lineitems, self.factors.units)):
            factor_col = f"{key}_factor"
            scored = join_summary(
                scored,
                factors.select(key, F.col("factor").alias(factor_col)),
                key,
                "left",
            )
            odds *= F.coalesce(factor_col, F.lit(1.0))
        return scored.select(*df.columns, odds.alias("odds"))


def chance(odds: Column) -> Column:
    return odds / (1 + odds)


def count_examples(examples: DataFrame) -> DataFrame:
    """Count labelled `impressions` per line item and unit, split into `clicks` and `misses`."""
    return examples.groupBy(PAIR).agg(
        F.count("*").alias("impressions"),
        F.count_if("clicked").alias("clicks"),
        F.count_if(~F.col("clicked")).alias("misses"),
    )


def join_types(df: DataFrame, lineitems: DataFrame, units: DataFrame) -> DataFrame:
    """Add revenue type and unit type as a `types` struct, which serves as a null-safe join key."""
    labelled = left_join_labels(df, lineitems, units)
    return labelled.select(
        *df.columns, F.struct("revenue_type", "unit_type").alias("types")
    )


def build_labelled_examples(
    impressions: DataFrame, clicks: DataFrame, is_hot: Column
) -> DataFrame:
    """Label distinct impressions with non-null keys by whether they were `clicked` in the window.

    Time buckets are one `CLICK_WINDOW` wide, so an impression is clicked if the last click in its
    bucket is at or after it, or the first click in the next bucket falls within the window. This
    avoids a many-to-many join between impressions and clicks.

    Deduplication and the join share one shuffle. Only hot user and ad keys (`is_hot`) take two, so
    that large numbers of duplicates are combined map-side before being shuffled.
    """
    ts = F.col("created_at")
    bucket = time_bucket_index("created_at", CLICK_WINDOW)
    click_buckets = (
        clicks.where(not_null(*EVENT_KEY))
        .select(
            *EVENT_KEY,
            F.posexplode(F.array(bucket, bucket - 1)).alias("slots_ahead", "slot"),
        )
        .groupBy(*EXPOSURE_KEY, "slot")
        .agg(
            F.max(F.when(F.col("slots_ahead") == 0, ts)).alias("last_in_slot"),
            F.min(F.when(F.col("slots_ahead") == 1, ts)).alias("first_in_next"),
        )
    )
    join_keys = [*EXPOSURE_KEY, "slot"]
    bucketed = impressions.where(not_null(*EVENT_KEY)).select(
        *EVENT_KEY, bucket.alias("slot")
    )
    joined = union_by_name(
        bucketed.where(~is_hot)
        .repartition(*join_keys)
        .distinct()
        .join(click_buckets, join_keys, "left"),
        join_summary(
            bucketed.where(is_hot).distinct(), click_buckets, join_keys, "left"
        ),
    )
    clicked = (F.col("last_in_slot") >= ts) | (
        F.col("first_in_next") - ts <= CLICK_WINDOW
    )
    return joined.select(*EVENT_KEY, F.coalesce(clicked, F.lit(False)).alias("clicked"))


def score_later_impressions(
    impressions: DataFrame,
    clicks: DataFrame,
    lineitems: DataFrame,
    units: DataFrame,
    cutoff: datetime,
) -> DataFrame:
    """Train on facts before `cutoff` and predict `click_probability` for examples at or after it.

    Impressions whose click window was still open at the cutoff are excluded from training, because
    their labels were not yet known.
    """
    ts = F.col("created_at")
    is_hot = has_hot_key(impressions, EXPOSURE_KEY)
    train_df = impressions.where(ts < timestamp_ntz_lit(cutoff - CLICK_WINDOW))
    train_examples = build_labelled_examples(
        train_df, clicks.where(ts < timestamp_ntz_lit(cutoff)), is_hot
    )
    train_pairs = count_examples(train_examples)
    model = ClickRateModel.fit(
        materialize(join_types(train_pairs, lineitems, units), "pairs")
    )

    is_test = ts >= timestamp_ntz_lit(cutoff)
    test_examples = build_labelled_examples(
        impressions.where(is_test), clicks.where(is_test), is_hot
    )
    test_pairs = impressions.where(is_test).select(PAIR).distinct()
    scored = join_summary(
        test_examples, model.with_odds(join_types(test_pairs, lineitems, units)), PAIR
    )
    return scored.select(
        *test_examples.columns, chance(F.col("odds")).alias("click_probability")
    )
