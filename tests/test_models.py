"""Validate models against held-out data and brute-force results, and check for temporal leakage."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta
from math import isfinite

import numpy as np
import pytest

from adtally.intervals import Interval, Period
from adtally.models import queries, recommendations
from adtally.operators.skew import HOT_KEY_MIN_ROWS
from adtally.sources.datasets import open_tables
from adtally.tables import CLICKS, IMPRESSIONS, LINEITEMS, UNITS
from tests.odd_tables import generate_edge_case_rows
from tests.support import (
    at,
    to_multiset,
    change_row,
    connect_duckdb,
    fact,
    write_tables,
)

LABELED_EXAMPLES_SQL = """
    SELECT *, EXISTS (
        SELECT 1 FROM ad_click AS c
        WHERE c.user_id = e.user_id AND c.lineitem_id = e.lineitem_id AND c.unit_id = e.unit_id
          AND c.created_at BETWEEN e.created_at AND e.created_at + INTERVAL 10 MINUTE
    )
    FROM (SELECT DISTINCT user_id, lineitem_id, unit_id, created_at FROM ad_impression) AS e
    WHERE COLUMNS(*) IS NOT NULL
"""


def examples(data_dir: str) -> tuple[list, list]:
    rows = connect_duckdb(data_dir).sql(LABELED_EXAMPLES_SQL).fetchall()
    return tuple(
        [r for r in rows if (r[3] >= queries.SCORING_START) == is_holdout]
        for is_holdout in (0, 1)
    )


def log_loss(labels: np.ndarray, probability) -> float:
    return -np.mean(np.where(labels, np.log(probability), np.log(1 - probability)))


@pytest.mark.parametrize(
    "query",
    [
        queries.click_probability_model,
        queries.lineitem_unit_recommendations,
        queries.unit_traffic_forecast,
        queries.unit_daypart_clusters,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_click_model_outperforms_base_rate_on_holdout(spark, medium_dir):
    train_rows, holdout_rows = examples(medium_dir)
    rows = queries.click_probability_model(spark, medium_dir).collect()
    assert to_multiset([row[:5] for row in rows]) == to_multiset(holdout_rows)
    labels, probabilities = (np.array(column) for column in list(zip(*rows))[4:])
    base_rate = np.mean([example[4] for example in train_rows])
    assert log_loss(labels, probabilities) < 0.95 * log_loss(labels, base_rate)


def test_holdout_clicks_affect_labels_but_not_predictions(spark, odd_dir, tmp_path):
    rows = queries.click_probability_model(spark, odd_dir).collect()
    assert to_multiset([row[:5] for row in rows]) == to_multiset(examples(odd_dir)[1])
    assert all(0 < row.click_probability < 1 for row in rows)

    tables = generate_edge_case_rows()
    tables[CLICKS] = [
        row for row in tables[CLICKS] if row[4] and row[4] < queries.SCORING_START
    ]
    rows_without_clicks = queries.click_probability_model(
        spark, write_tables(tmp_path, tables)
    ).collect()
    assert {r[:4]: r[5] for r in rows_without_clicks} == pytest.approx(
        {r[:4]: r[5] for r in rows}
    )


def test_hot_key_duplicates_do_not_change_examples_or_predictions(
    spark, odd_dir, tmp_path
):
    rows = queries.click_probability_model(spark, odd_dir).collect()
    user, lineitem, unit, timestamp, *_ = min(row for row in rows if row.clicked)
    tables = generate_edge_case_rows()
    tables[IMPRESSIONS] += [
        fact(timestamp, lineitem, unit, user=user)
    ] * HOT_KEY_MIN_ROWS
    rescored_rows = queries.click_probability_model(
        spark, write_tables(tmp_path, tables)
    ).collect()
    assert len(rescored_rows) == len(rows)
    assert {r[:5]: r[5] for r in rescored_rows} == pytest.approx(
        {r[:5]: r[5] for r in rows}
    )


def test_forecast_outperforms_previous_day_baseline(spark, medium_dir):
    unit_hours_sql = "SELECT unit_id, date_trunc('hour', created_at) FROM ad_impression"
    counts = Counter(connect_duckdb(medium_dir).sql(unit_hours_sql).fetchall())
    rows = queries.unit_traffic_forecast(spark, medium_dir).collect()
    assert all(actual == counts[unit, hour] for unit, hour, _, actual in rows)

    forecast_error = sum(abs(forecast - actual) for _, _, forecast, actual in rows)
    baseline_error = sum(
        abs(counts[unit, hour - timedelta(1)] - actual)
        for unit, hour, _, actual in rows
    )
    assert forecast_error < 0.95 * baseline_error
    assert sum(row[2] for row in rows) == pytest.approx(
        sum(row[3] for row in rows), rel=0.15
    )


def test_forecast_covers_units_with_history_without_target_day_leakage(spark, tmp_path):
    history = [fact(at("14:30", day)) for day in range(1, 15)] * 4 + [
        fact(at("10:00"), unit=None)
    ]
    excluded_rows = [fact(None, unit=2), fact(at("14:59", 1) - timedelta(1), unit=3)]
    target_day_rows = [fact(at("15:00", 14), unit=unit) for unit in (1, 4)] * 50
    data_dir = write_tables(
        tmp_path, {IMPRESSIONS: history + excluded_rows + target_day_rows}
    )
    rows = queries.unit_traffic_forecast(spark, data_dir).collect()

    assert len(rows) == 24 and {row.unit_id for row in rows} == {1}
    forecasts = {row.data_at.hour: row.forecast_impressions for row in rows}
    assert forecasts == pytest.approx(
        dict.fromkeys(range(24), 0) | {13: 1, 14: 2, 15: 1}
    )
    assert sum(row.actual_impressions for row in rows) == 50


def test_forecast_is_robust_to_historical_traffic_spike(spark, tmp_path):
    history = [fact(at("14:30", day)) for day in range(1, 15)] * 40
    spike_rows = [fact(at("14:30", 9))] * 20_000
    control_rows = [fact(timestamp, unit=2) for *_, timestamp in history]
    data_dir = write_tables(
        tmp_path, {IMPRESSIONS: history + spike_rows + control_rows}
    )
    forecast_df = queries.unit_traffic_forecast(spark, data_dir)
    totals_by_unit = dict(
        forecast_df.groupBy("unit_id").sum("forecast_impressions").collect()
    )
    assert totals_by_unit == pytest.approx({1: 40, 2: 40}, rel=0.1)


def test_forecasts_are_finite_and_non_negative_for_erratic_traffic(spark, odd_dir):
    forecasts = [
        row[2] for row in queries.unit_traffic_forecast(spark, odd_dir).collect()
    ]
    assert forecasts and all(
        isfinite(forecast) and forecast >= 0 for forecast in forecasts
    )


@pytest.mark.parametrize("tables", ["medium_dir", "large_dir", "odd_dir"])
def test_daypart_clusters_are_compact_and_assign_units_to_nearest_centroid(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    eligible_units = connect_duckdb(data_dir).sql(
        """SELECT unit_id, list(hour(created_at)) FROM ad_impression
        WHERE unit_id IS NOT NULL AND created_at IS NOT NULL
        GROUP BY ALL HAVING count(*) >= 100 ORDER BY unit_id"""
    )
    unit_ids, hours = zip(*eligible_units.fetchall())
    counts = np.array([np.bincount(unit_hours, minlength=24) for unit_hours in hours])
    rows = sorted(queries.unit_daypart_clusters(spark, data_dir).collect())
    assert [row[:3] for row in rows] == list(
        zip(unit_ids, counts.sum(1), counts.argmax(1))
    )

    profiles = counts / counts.sum(1, keepdims=True)
    cluster_ids = np.array([row[3] for row in rows])
    assert set(cluster_ids) <= {0, 1, 2, 3}
    squared_distances = {
        c: ((profiles - profiles[cluster_ids == c].mean(0)) ** 2).sum(1)
        for c in set(cluster_ids)
    }
    actual_distances = np.array([row.centre_distance for row in rows])
    assert actual_distances == pytest.approx(
        [squared_distances[cluster_id][i] for i, cluster_id in enumerate(cluster_ids)]
    )
    assert actual_distances == pytest.approx(
        np.min(list(squared_distances.values()), axis=0)
    )
    assert actual_distances.sum() <= 0.7 * ((profiles - profiles.mean(0)) ** 2).sum()


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_recommendations_match_brute_force_scoring_of_unused_units(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    dataset = open_tables(spark, data_dir)
    lineitems_df = dataset.read(LINEITEMS)
    units_df = dataset.read(UNITS)
    fact_dfs = dataset.read(IMPRESSIONS), dataset.read(CLICKS)
    history = recommendations.PerformanceHistory.of(*fact_dfs, lineitems_df, units_df)
    ranking_df = recommendations.rank_units(units_df, history.model)
    formats_df = recommendations.build_candidate_formats(
        history, lineitems_df, ranking_df, units_df.count()
    )
    candidates_df = formats_df.join(ranking_df, "format")
    assert candidates_df.count() == lineitems_df.count() * units_df.count()

    used_pairs = {(row.lineitem_id, row.unit_id) for row in history.earnings.collect()}
    scores_by_lineitem = {}
    for row in recommendations.score_candidates(candidates_df).collect():
        if (row.lineitem_id, row.unit_id) not in used_pairs:
            score = (row.expected_revenue_per_thousand, row.expected_click_rate)
            scores_by_lineitem.setdefault(row.lineitem_id, []).append(score)
    expected = {
        (lineitem, rank): pytest.approx(score)
        for lineitem, scores in scores_by_lineitem.items()
        for rank, score in enumerate(sorted(scores, reverse=True)[:5], start=1)
    }

    rows = queries.lineitem_unit_recommendations(spark, data_dir).collect()
    assert not used_pairs & {(row.lineitem_id, row.unit_id) for row in rows}
    assert {row[:2]: (row[-1], row[-2]) for row in rows} == expected


def test_recommends_high_ctr_units_despite_bot_clicks_and_cold_start(spark, tmp_path):
    rng = random.Random(8)
    true_rates = [0.3] * 6 + [0.03] * 24
    impressions, clicks = [], []
    for lineitem in range(40):
        for unit in rng.sample(range(30), 8):
            impressions += [
                fact(at("10:00"), lineitem, unit, "0", f"u{n}") for n in range(30)
            ]
            clicking_users = range(rng.binomialvariate(30, true_rates[unit]))
            clicks += [
                fact(at("10:00"), lineitem, unit, user=f"u{n}") for n in clicking_users
            ]
    bot_clicks = [
        fact(at("10:00") + timedelta(seconds=n), 0, 29, user="bot") for n in range(3000)
    ]
    impressions = [*impressions, bot_clicks[0]]
    clicks = clicks + bot_clicks
    tables = {
        IMPRESSIONS: impressions,
        CLICKS: clicks,
        LINEITEMS: [
            change_row(key, "cpc" if key < 41 else "new", None) for key in range(42)
        ],
        UNITS: [
            change_row(unit, [None, "video"][unit % 2], None) for unit in range(30)
        ],
    }
    rows = queries.lineitem_unit_recommendations(
        spark, write_tables(tmp_path, tables), 2
    ).collect()
    assert len(rows) == 84 and all(0 < row.expected_click_rate < 1 for row in rows)
    assert all(true_rates[row.unit_id] == 0.3 for row in rows if row.lineitem_id >= 40)
    assert 29 not in {row.unit_id for row in rows}
    assert np.mean([true_rates[row.unit_id] for row in rows]) > 0.28


def test_unit_ranking_generalizes_to_holdout_days(spark, medium_dir):
    dataset = open_tables(spark, medium_dir)
    train_period = Period.of([Interval(datetime.min, queries.SCORING_START)])
    fact_dfs = dataset.read(IMPRESSIONS, train_period), dataset.read(
        CLICKS, train_period
    )
    history = recommendations.PerformanceHistory.of(
        *fact_dfs, dataset.read(LINEITEMS), dataset.read(UNITS)
    )
    ranking_df = recommendations.rank_units(dataset.read(UNITS), history.model)
    unit_factors = dict(ranking_df.select("unit_id", "unit_factor").collect())

    holdout_rows = [
        (unit_factors[row[2]], row[4])
        for row in examples(medium_dir)[1]
        if row[2] in unit_factors
    ]
    high_factor_labels, low_factor_labels = (
        [clicked for factor, clicked in holdout_rows if (factor > 1) == is_high]
        for is_high in (True, False)
    )
    assert np.mean(high_factor_labels) > 1.3 * np.mean(low_factor_labels)
