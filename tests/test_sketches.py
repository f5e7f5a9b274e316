"""Test sketch estimates against exact results on large, edge-case and empty tables."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import timedelta
from decimal import Decimal
from itertools import combinations

import pytest

from adtally.errors import IntervalError
from adtally.intervals import Interval, Period
from adtally.sketches import queries, reach
from adtally.sketches.quantiles import estimate_paid_quantiles
from adtally.tables import CLICKS, IMPRESSIONS, LINEITEM_STAGING, UNIT_STAGING
from tests.support import (
    at,
    to_multiset,
    connect_duckdb,
    fact,
    populate_warehouse,
    make_df,
)

DAY_START_SQL = "date_trunc('day', created_at - INTERVAL 15 HOUR) + INTERVAL 15 HOUR"


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def about(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def get_users_per_day(data_dir: str, key: str) -> dict[tuple, list[str]]:
    daily_users = connect_duckdb(data_dir).sql(
        f"""SELECT {key}, {DAY_START_SQL}, list(user_id) FROM ad_impression
        WHERE user_id IS NOT NULL AND {key} IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL"""
    )
    return {(value, day): users for value, day, users in daily_users.fetchall()}


def assert_is_quantile(
    estimate: Decimal, probability: float, amounts: list[Decimal]
) -> None:
    lower_rank = bisect_left(amounts, estimate)
    upper_rank = bisect_right(amounts, estimate)
    assert lower_rank < upper_rank
    assert (
        lower_rank / len(amounts) <= probability + 0.002
        and upper_rank / len(amounts) >= probability - 0.002
    )


def test_daily_reach(spark, data_dir):
    daily_users = get_users_per_day(data_dir, "lineitem_id")
    rows = queries.approx_daily_reach(spark, data_dir).collect()
    actual = {
        (row.lineitem_id, row.day_start): (row.impressions, row.reach) for row in rows
    }
    assert actual == {
        key: (len(users), about(len(set(users)))) for key, users in daily_users.items()
    }


def test_trailing_reach(spark, data_dir):
    daily_users = get_users_per_day(data_dir, "unit_id")
    expected = {}
    for unit, day in daily_users:
        users = [
            user
            for days_ago in range(7)
            for user in daily_users.get((unit, day - timedelta(days_ago)), [])
        ]
        expected[unit, day] = (len(users), about(len(set(users))))
    rows = queries.approx_trailing_reach(spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in rows} == expected


def test_incremental_reach_does_not_require_historical_facts(warehouse):
    for day, users in ((2, ["ann", ""]), (8, ["ann", "bob"]), (9, ["cy"])):
        populate_warehouse(
            warehouse,
            {IMPRESSIONS: [fact(at("16:00", day), user=user) for user in users]},
        )
        period = Period.of([Interval(at("15:00", day), at("15:00", day + 1))])
        reach.summarize_unit_audiences(warehouse, period)
    reach_df = reach.estimate_trailing_reach(
        warehouse.read(reach.UNIT_AUDIENCES), "unit_id", 7
    )
    expected = [(2, 2, 2), (8, 4, 3), (9, 3, 3)]
    assert to_multiset(reach_df) == to_multiset(
        [(1, at("15:00", day), *counts) for day, *counts in expected]
    )
    with pytest.raises(IntervalError):
        reach.summarize_unit_audiences(
            warehouse, Period.of([Interval(at("10:00"), at("11:00"))])
        )


def test_audience_overlap(spark, data_dir):
    audiences = connect_duckdb(data_dir).sql(
        """SELECT unit_type, list(DISTINCT user_id) FROM ad_impression JOIN unit ON id = unit_id
        WHERE user_id IS NOT NULL AND unit_type IS NOT NULL GROUP BY ALL"""
    )
    expected = {}
    for (a, users_a), (b, users_b) in combinations(sorted(audiences.fetchall()), 2):
        union_size = len({*users_a, *users_b})
        intersection_size = len({*users_a} & {*users_b})
        expected[a, b] = pytest.approx(
            (union_size, intersection_size), abs=max(3, 0.05 * union_size)
        )
    rows = queries.approx_audience_overlap(spark, data_dir).collect()
    assert len(rows) == len(expected)
    assert {row[:2]: row[2:] for row in rows} == expected


def test_revenue_quantiles(spark, data_dir):
    groups = connect_duckdb(data_dir).sql(
        """SELECT source, revenue_type, unit_type, list(revenue ORDER BY revenue)
        FROM (SELECT 'impression' AS source, * FROM ad_impression
              UNION ALL SELECT 'click', * FROM ad_click)
        JOIN ad_lineitem ON ad_lineitem.id = lineitem_id JOIN unit ON unit.id = unit_id
        WHERE revenue > 0 GROUP BY ALL"""
    )
    amounts_by_group = {row[:3]: row[3] for row in groups.fetchall()}
    rows = queries.approx_revenue_quantiles(spark, data_dir).collect()
    assert {row[:3]: row.paid_rows for row in rows} == {
        k: len(amounts) for k, amounts in amounts_by_group.items()
    }
    for row in rows:
        assert row.p50 <= row.p90 <= row.p99
        for estimate, probability in zip(row[4:], (0.5, 0.9, 0.99)):
            assert_is_quantile(estimate, probability, amounts_by_group[row[:3]])


@pytest.mark.parametrize("whole_part", [999_999, 97_789_810, 10**17])
def test_quantiles_preserve_decimal_precision(spark, whole_part):
    amounts = [whole_part + Decimal(i).scaleb(-9) for i in range(500)]
    rows_with_unpaid = [(None, amount) for amount in [*amounts, Decimal(0), None]]
    df = make_df(spark, "k long, v decimal(27, 9)", rows_with_unpaid)
    row = estimate_paid_quantiles(
        df, ["k"], "v", {"low": 0.1, "middle": 0.5, "high": 0.99}
    ).first()
    for estimate, probability in zip(row[2:], (0.1, 0.5, 0.99), strict=True):
        assert_is_quantile(estimate, probability, amounts)


def test_heavy_keys(spark, data_dir):
    conn, exact_counts = connect_duckdb(data_dir), {}
    for column in ("user_id", "lineitem_id", "unit_id"):
        counts = conn.sql(
            f"SELECT {column}::TEXT, count(*) FROM ad_impression GROUP BY ALL"
        )
        exact_counts |= {(column, value): count for value, count in counts.fetchall()}
    row_count = sum(exact_counts.values()) / 3
    estimates = {
        row[:2]: row[2] for row in queries.approx_heavy_keys(spark, data_dir).collect()
    }
    heavy_hitters = {
        key
        for key, count in exact_counts.items()
        if count >= 0.005 * row_count and key[1] is not None
    }
    assert heavy_hitters <= estimates.keys()
    for key, estimate in estimates.items():
        assert key[1] is not None and exact_counts[key] >= 0.004 * row_count
        assert estimate == pytest.approx(exact_counts[key], abs=0.001 * row_count)


def test_input_profile(spark, data_dir):
    conn, expected = connect_duckdb(data_dir), {}
    for table in (IMPRESSIONS, CLICKS, LINEITEM_STAGING, UNIT_STAGING):
        for column in table.columns:
            counts_sql = f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table.name}"
            [(rows, non_null_count, distinct_count)] = conn.sql(counts_sql).fetchall()
            expected[table.name, column] = (
                rows,
                rows - non_null_count,
                about(distinct_count),
            )
    rows = queries.approx_input_profile(spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in rows} == expected
