"""Traffic forecasting and unit clustering based on daily seasonality."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import combinations
from statistics import median

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.measures import total
from adtally.functions.time import DAY, HOUR, timestamp_ntz_lit
from adtally.intervals import Interval
from adtally.operators.constraints import not_null
from adtally.quality.traffic import build_hourly_series, array_median
from adtally.session import materialize

HOURS = range(24)

TRAINING_DAYS = 14

# Exponential decay factor: each day's weight relative to the following day.
_DAILY_DECAY = 0.9

# Deviation from the hourly median, in multiples of the spread, at which a count gets half weight.
_HALF_WEIGHT_SPREADS = 15

# One k-means initialization can waste a cluster on a single outlier, so keep the best of several.
_SEEDS = (0, 1, 2)


def get_forecast_input_interval(day: datetime) -> Interval:
    """Return the interval that `forecast_day` reads: the training window plus the forecast day."""
    return Interval(day - TRAINING_DAYS * DAY, day + DAY)


def forecast_day(impressions: DataFrame, day: datetime) -> DataFrame:
    """Return forecast and actual impressions per active unit for the 24 hours starting at `day`.

    The forecast is an exponentially weighted mean of the same hour on previous days, smoothed with
    the two adjacent hours. Traffic spikes and outages are heavily downweighted.
    Per-unit traffic is too sparse to estimate a trend, so all forecasts are scaled to the
    network-wide trend. No data from `day` onwards leaks into the forecasts.
    """
    counts, baseline = F.col("counts"), F.col("usual")
    history = F.slice(counts, 1, TRAINING_DAYS)
    spread = F.sqrt(baseline + 1) + array_median(
        F.transform(history, lambda n: F.abs(n - baseline))
    )
    day_cols = {
        f"day_{i}": _downweight_outlier(counts[i], baseline, F.col("spread"))
        for i in range(TRAINING_DAYS)
    }
    series = (
        build_hourly_series(impressions, get_forecast_input_interval(day))
        .withColumn("usual", array_median(history))
        .withColumn("spread", spread)
        .withColumns({**day_cols, "actual": counts[TRAINING_DAYS]})
    )
    series = materialize(series.drop("counts", "usual", "spread"), "traffic")

    weights = _compute_day_weights(series.agg(*map(total, day_cols)).first())
    level = sum(weight * F.col(name) for weight, name in zip(weights, day_cols))
    hourly_levels = series.withColumns(
        {"level": level, "has_history": F.greatest(*day_cols) > 0}
    )

    def sum_by_hour(name: str) -> Column:
        return F.array(
            [total(F.when(F.col("hour_no") == h, F.col(name))) for h in HOURS]
        )

    units = hourly_levels.groupBy("unit_id").agg(
        F.bool_or("has_history").alias("has_history"),
        sum_by_hour("level").alias("levels"),
        sum_by_hour("actual").alias("actuals"),
    )
    prev_level, curr_level, next_level = (
        F.col("levels")[F.pmod(F.col("hour_no") + n, 24)] for n in (-1, 0, 1)
    )
    return (
        units.where("has_history")
        .select(
            "unit_id",
            "levels",
            F.posexplode("actuals").alias("hour_no", "actual_impressions"),
        )
        .select(
            "unit_id",
            (timestamp_ntz_lit(day) + F.lit(HOUR) * F.col("hour_no")).alias("data_at"),
            ((prev_level + 2 * curr_level + next_level) / 4).alias(
                "forecast_impressions"
            ),
            "actual_impressions",
        )
    )


def _downweight_outlier(count: Column, baseline: Column, spread: Column) -> Column:
    """Shrink outlying counts towards `baseline` using one step of a redescending M-estimator.

    `spread` is the series' median absolute deviation plus Poisson noise, so the outlier threshold
    adapts to each unit's variability.
    """
    residual = (count - baseline) / (_HALF_WEIGHT_SPREADS * spread)
    return baseline + (count - baseline) / (1 + residual**4)


def _compute_day_weights(totals: Sequence[int]) -> list[float]:
    """Return decaying weights, scaled so the weighted sum of `totals` is the trend's next value.

    The trend is fitted with the Theil-Sen estimator, which is robust to a single spike or outage.
    """
    days = list(enumerate(totals))
    slope = median((b - a) / (j - i) for (i, a), (j, b) in combinations(days, 2))
    next_total = median(
        count + slope * (len(days) - day_index) for day_index, count in days
    )
    weights = [_DAILY_DECAY ** (len(days) - day_index) for day_index, _ in days]
    weighted_sum = sum(weight * count for weight, count in zip(weights, totals))
    scale = next_total / weighted_sum if next_total > 0 else 1 / sum(weights)
    return [weight * scale for weight in weights]


def build_daypart_profiles(impressions: DataFrame, min_impressions: int) -> DataFrame:
    """Return the hour-of-day distribution and earliest peak hour of each unit with enough data."""
    counts = F.array([F.count_if(F.col("hour") == hour) for hour in HOURS])
    return (
        impressions.where(not_null("unit_id", "created_at"))
        .select("unit_id", F.hour("created_at").alias("hour"))
        .groupBy("unit_id")
        .agg(F.count("*").alias("impressions"), counts.alias("counts"))
        .where(F.col("impressions") >= min_impressions)
        .select(
            "unit_id",
            "impressions",
            (F.array_position("counts", F.array_max("counts")) - 1)
            .cast("int")
            .alias("peak_hour"),
            F.transform("counts", lambda count: count / F.col("impressions")).alias(
                "profile"
            ),
        )
    )


def cluster_profiles(profiles: DataFrame, k: int) -> DataFrame:
    """Replace each `profile` with its k-means cluster and its squared distance to the centroid."""
    profiles = materialize(profiles, "profiles")
    if profiles.isEmpty():
        clustered = profiles.withColumn("cluster_no", F.lit(0))
    else:
        features = profiles.withColumn("features", array_to_vector("profile"))
        # The block solver fails when there are fewer distinct points than clusters.
        kmeans = KMeans(
            k=k, maxIter=100, tol=1e-6, solver="row", predictionCol="cluster_no"
        )
        models = [kmeans.setSeed(seed).fit(features) for seed in _SEEDS]
        clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
            features
        )

    mean_profile = F.array([F.avg(F.col("profile")[hour]) for hour in HOURS])
    centroids = clustered.groupBy("cluster_no").agg(mean_profile.alias("centre"))
    squared_diffs = F.zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    # Safe to broadcast: there is one centroid per cluster, regardless of data size.
    return clustered.join(F.broadcast(centroids), "cluster_no").select(
        *profiles.drop("profile").columns,
        "cluster_no",
        distance.alias("centre_distance"),
    )
