"""Test boundary conditions of reports and data quality checks against hand-computed results."""

from __future__ import annotations

from datetime import datetime

import pytest

from adtally.catalog import discover_queries
from adtally.functions.time import DAY, HOUR, MICROSECOND
from adtally.mart import point_in_time
from adtally.tables import (
    CLICKS,
    CORE_TABLES,
    IMPRESSIONS,
    LINEITEM_CHANGE_LOG,
    LINEITEM_LOG,
    LINEITEM_STAGING,
    LINEITEMS,
    MART,
    MART_LOG,
    UNIT_LOG,
    UNIT_STAGING,
    UNITS,
)
from tests.support import at, to_multiset, change_row, fact, mart_row, write_tables

# Start times of two consecutive mart days. Times with no explicit day fall in the first.
FIFTH, SIXTH = at("15:00", 5), at("15:00", 6)
TEN = at("10:00")
ELEVEN = at("11:00")
NOON = at("12:00")
KNOWN_IDS = {
    LINEITEMS: [change_row(1, "cpm", None)],
    UNITS: [change_row(1, "banner", None)],
}


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a query on the given rows, with all other tables empty."""

    def run_query(name: str, tables: dict, **kwargs) -> list:
        data_dir = write_tables(
            tmp_path / name, dict.fromkeys(CORE_TABLES, []) | tables
        )
        return discover_queries()[name](spark, data_dir, **kwargs).collect()

    return run_query


def test_daily_performance_starts_day_at_3pm_and_avoids_division_by_zero(result):
    mart = [
        *[mart_row(SIXTH - HOUR, 2, 4, "1")] * 2,
        mart_row(FIFTH, None, None, None, unit=None),
        mart_row(SIXTH, 0, 0, "-0.5", unit=2),
        mart_row(None, 9, 9, "9"),
        mart_row(SIXTH, 9, 9, "9", lineitem=None),
    ]
    assert sorted(result("lineitem_daily_performance", {MART: mart})) == [
        (FIFTH, 1, 4, 8, 2, 1, 2.0, 500.0, 0.25, 2),
        (SIXTH, 1, 0, 0, -0.5, 1, None, None, None, 1.5),
    ]


def test_subtotals_distinguish_null_type_from_rolled_up_type(result):
    mart = [
        mart_row(TEN, 1, 0, "1", types=(None, "banner")),
        mart_row(TEN, 2, None, None, lineitem=2),
        mart_row(None, 9, 9, "9"),
    ]
    revenue_groups = [
        (0, None, 1, 0, 1, 1),
        (0, "cpm", 2, 0, 0, 1),
        (2, None, 3, 0, 1, 2),
    ]
    day_unit_groups = [
        (0, FIFTH, "banner"),
        (1, FIFTH, None),
        (4, None, "banner"),
        (5, None, None),
    ]
    expected = [
        (revenue_level + day_unit_level, day, revenue_type, unit_type, *measures)
        for revenue_level, revenue_type, *measures in revenue_groups
        for day_unit_level, day, unit_type in day_unit_groups
    ]
    assert to_multiset(result("mart_type_subtotals", {MART: mart})) == to_multiset(
        expected
    )


def test_top_lineitems_break_ties_by_id_and_report_share_of_total_revenue(result):
    mart = [
        *(
            mart_row(TEN, 1, 0, "5" if key == 12 else "1", lineitem=key)
            for key in range(1, 13)
        ),
        mart_row(TEN, 1, 0, None, types=("cpm", None)),
    ]
    assert to_multiset(
        result("top_lineitems_per_unit_type", {MART: mart})
    ) == to_multiset(
        [
            (FIFTH, "banner", 1, 12, 5, 5 / 16),
            *((FIFTH, "banner", key + 1, key, 1, 1 / 16) for key in range(1, 10)),
            (FIFTH, None, 1, 1, 0, None),
        ]
    )


def test_current_and_prior_week_trailing_windows_exclude_lower_bound(result):
    revenue_by_hours_ago = {
        192: "1",
        191: "2",
        168: "4",
        167: "8",
        24: "16",
        23: "32",
        0: "64",
    }
    mart = [
        mart_row(TEN - hours_ago * HOUR, 1, None, revenue)
        for hours_ago, revenue in revenue_by_hours_ago.items()
    ]
    rows = sorted(result("unit_trailing_metrics", {MART: mart}))
    assert [row[2:] for row in rows] == [
        (1, 0, 1, 0),
        (2, 0, 3, 0),
        (2, 0, 6, 0),
        (2, 0, 12, 0),
        (1, 0, 16, 1),
        (2, 0, 48, 3),
        (2, 0, 96, 6),
    ]


def test_frequency_counts_duplicate_impressions_and_clicks_on_any_unit(result):
    impressions = [fact(None, user=user) for user in ("ann", "ann", "Ann", "", None)]
    clicks = [
        *[fact(TEN, unit=2)] * 2,
        fact(TEN, lineitem=2, user=""),
        fact(TEN, user="bob"),
    ]
    rows = result("reach_and_frequency", {IMPRESSIONS: impressions, CLICKS: clicks})
    assert sorted(rows) == [(1, 1, 2, 3, 0), (1, 2, 1, 1, 1)]


def test_thirty_minute_session_gap_is_inclusive(result):
    after_timeout = ELEVEN + MICROSECOND
    impressions = [
        fact(TEN),
        fact(after_timeout, unit=None, revenue=None),
        fact(None),
        fact(TEN, user=None),
    ]
    rows = result(
        "user_ad_sessions",
        {IMPRESSIONS: impressions, CLICKS: [fact(at("10:30"), unit=2)] * 2},
    )
    assert sorted(rows) == [
        ("ann", TEN, at("10:30"), 2, 1, 2, 3),
        ("ann", after_timeout, after_timeout, 0, 1, 0, None),
    ]


def test_one_hour_attribution_window_is_inclusive(result):
    unmatched_clicks = [
        fact(ELEVEN + MICROSECOND),
        fact(TEN, user="ann "),
        fact(TEN, user=None),
    ]
    impressions = [fact(at("09:30")), *[fact(TEN)] * 2, fact(TEN, user=None)]
    clicks = [
        fact(TEN - MICROSECOND),
        fact(TEN),
        *[fact(ELEVEN)] * 2,
        *unmatched_clicks,
    ]
    assert to_multiset(
        result("click_attribution", {IMPRESSIONS: impressions, CLICKS: clicks})
    ) == to_multiset(
        [
            (*clicks[0], at("09:30"), 1_799_999_999),
            (*clicks[1], TEN, 0),
            *[(*clicks[2], TEN, 3_600_000_000)] * 2,
            *((*click, None, None) for click in unmatched_clicks),
        ]
    )


def test_ten_second_repeat_click_window_is_inclusive_and_spans_days(result):
    clicks = [
        *(fact(at("14:59:55"), revenue=revenue) for revenue in (None, "1", "2")),
        fact(at("15:00:05"), revenue="4"),
        fact(at("15:00:15"), revenue="8"),
        fact(at("15:00:25.000001"), revenue="16"),
        *[fact(TEN, lineitem=None)] * 2,
    ]
    assert to_multiset(result("repeat_click_filter", {CLICKS: clicks})) == to_multiset(
        [(FIFTH, 1, 3, 1, 3, 2), (SIXTH, 1, 3, 1, 28, 16), (FIFTH, None, 2, 2, 2, 2)]
    )


def test_click_ring_edge_requires_four_distinct_timestamps_in_one_clock_hour(result):
    def make_clicks(user: str, unit: int, *minutes: int) -> list:
        return [
            fact(TEN + minute * HOUR / 60, unit=unit, user=user) for minute in minutes
        ]

    edges = [("ann", 7), ("ann", 5), ("bob", 5), ("bob", 3), ("cy", 9)]
    clicks = [click for edge in edges for click in make_clicks(*edge, 0, 1, 2, 59)]
    clicks += make_clicks("cy", 3, 0, 1, 2, 60) + make_clicks("cy", 5, 0, 1, 2, 2)
    expected = [*((*edge, 3, 2, 3) for edge in edges[:4]), ("cy", 9, 9, 1, 1)]
    assert to_multiset(
        result("click_ring_components", {CLICKS: clicks})
    ) == to_multiset(expected)


def test_orphan_facts_report_cause_per_dimension(result):
    staged_key_fact = fact(None, lineitem=2)
    unknown_key_fact = fact(TEN, lineitem=None, unit=3)
    tables = {
        **KNOWN_IDS,
        LINEITEM_STAGING: [change_row(key, "cpc", None) for key in (1, 2, 2, None)],
        IMPRESSIONS: [fact(TEN), staged_key_fact, staged_key_fact],
        CLICKS: [unknown_key_fact],
    }
    assert to_multiset(result("orphan_facts", tables)) == to_multiset(
        [
            *[("impression", *staged_key_fact, "staged", "known")] * 2,
            ("click", *unknown_key_fact, "no_id", "unknown"),
        ]
    )


def test_duplicates_must_match_on_all_columns_within_one_table(result):
    impressions = [*[fact(TEN)] * 3, fact(TEN, user="Ann"), fact(SIXTH)]
    clicks = [fact(TEN), *[(None,) * 5] * 2]
    assert to_multiset(
        result("duplicate_fact_impact", {IMPRESSIONS: impressions, CLICKS: clicks})
    ) == to_multiset(
        [("impression", FIFTH, 1, 4, 2, 4, 2), ("click", None, None, 2, 1, 0, 0)]
    )


def test_spike_and_drop_thresholds_are_inclusive(result):
    def make_impressions(unit: int, baseline_count: int, last_day_count: int) -> list:
        days = [*list(range(1, 15)) * baseline_count, *[15] * last_day_count]
        return [fact(at("10:30", day), unit=unit) for day in days]

    impressions = (
        make_impressions(1, 2, 16)
        + make_impressions(2, 2, 15)
        + make_impressions(3, 10, 0)
        + make_impressions(4, 12, 1)
    )
    assert sorted(result("unit_traffic_anomalies", {IMPRESSIONS: impressions})) == [
        (1, at("10:00", 15), 16, 2, "spike"),
        (3, at("10:00", 15), 0, 10, "drop"),
    ]


def test_row_diff_reports_first_matching_status_within_logged_days(result):
    hours = [at(f"0{hour}:00") for hour in range(5)]
    mart = [
        mart_row(hours[0], 1, None, "1", types=("other", None)),
        *[mart_row(hours[2], 1, 0, "1")] * 2,
        mart_row(hours[3], 1, 0, "1.5"),
        *[mart_row(hours[4], 1, 0, None)] * 2,
    ]
    impressions = list(map(fact, [*hours[:4], SIXTH]))
    tables = {
        **KNOWN_IDS,
        IMPRESSIONS: impressions,
        MART: mart,
        MART_LOG: [(0, 0, FIFTH, SIXTH)] * 2,
    }
    assert sorted(result("mart_row_diff", tables)) == [
        (hours[1], 1, 1, "missing", 0, 0, 0, 0, 1, 0, 1),
        (hours[2], 1, 1, "repeated", 2, 2, 0, 2, 1, 0, 1),
        (hours[3], 1, 1, "different", 1, 1, 0, 1.5, 1, 0, 1),
        (hours[4], 1, 1, "extra", 2, 2, 0, 0, 0, 0, 0),
    ]


def test_restatement_lists_only_days_with_changed_totals(result):
    mart = [mart_row(NOON, 1, 0, "1"), *[mart_row(SIXTH, 1, 0, "1")] * 2]
    tables = {**KNOWN_IDS, IMPRESSIONS: [fact(TEN), fact(SIXTH)], MART: mart}
    assert result("mart_restatement", tables) == [(SIXTH, 1, 2, 0, 2, 1, 0, 1, -1)]


def test_rechecks_and_reloads_cover_every_day_with_facts(result):
    outlier_time = datetime(2001, 1, 1)
    row_without_facts = mart_row(at("10:00", 20), 5, 0, None)
    mart = [mart_row(outlier_time + HOUR, 9, 9, "9"), row_without_facts]
    tables = {**KNOWN_IDS, IMPRESSIONS: [fact(outlier_time)] * 2, MART: mart}
    assert to_multiset(result("mart_recheck", tables)) == to_multiset(
        [mart_row(outlier_time, 2, 0, "2"), row_without_facts]
    )
    assert result("mart_reload_without_repeats", tables) == [
        mart_row(outlier_time, 1, 0, "1")
    ]


def test_audit_log_matches_runs_on_exact_interval_bounds(result):
    log = [(1, 1, TEN, ELEVEN), (1, 2, TEN, ELEVEN), (None, None, ELEVEN, NOON)]
    tables = {
        UNIT_LOG: [*log, (1, 1, NOON, NOON + DAY)],
        UNITS: [change_row(1, "video", ELEVEN)],
    }
    rows = result("audit_log_health", tables)
    assert len(rows) == 351 + 351 + 14
    assert sorted(
        row for row in rows if row.target == "unit" and TEN <= row[1] <= NOON
    ) == [
        ("unit", TEN, ELEVEN, 2, 1, "ok", 0),
        ("unit", ELEVEN, NOON, 1, 0, "mismatch", 1),
        ("unit", NOON, NOON + HOUR, 0, 0, "missing", 0),
    ]


def test_positive_upstream_offset_waits_for_previous_hour(result):
    staged = [
        *[change_row(None, None, NOON)] * 2,
        change_row(1, None, datetime(2020, 1, 1)),
    ]
    upstream_log = [(1, 2, ELEVEN, NOON), (1, 1, NOON, NOON + DAY)]
    tables = {
        UNIT_STAGING: staged,
        UNIT_LOG: [(0, 0, TEN, ELEVEN)],
        LINEITEM_LOG: upstream_log,
    }
    rows = sorted(result("upstream_readiness", tables))
    assert rows[1] == (at("00:00", 1), 0, at("00:00", 1), "blocked", 1)
    assert [row for row in rows if row.status != "blocked"] == [
        (TEN, -3600, ELEVEN, "done", 0),
        (TEN, 0, TEN, "done", 0),
        (TEN, 3600, at("09:00"), "done", 0),
        (ELEVEN, 0, ELEVEN, "ready", 0),
        (NOON, 3600, ELEVEN, "ready", 2),
    ]


def test_click_rate_factors_after_one_iteration(result):
    impressions = [fact(None, lineitem) for lineitem in (1, 2)] * 10
    clicks = [*[fact(TEN)] * 10, fact(TEN, unit=2)]
    rows = result(
        "click_rate_factors", {IMPRESSIONS: impressions, CLICKS: clicks}, iterations=1
    )
    expected = [
        ("lineitem", 1, 10, 10, 1.5),
        ("lineitem", 2, 10, 0, 0.5),
        ("unit", 1, 20, 10, 1.0),
    ]
    assert sorted(rows) == expected


def test_drift_occurs_only_within_last_clock_hour_of_changes(result):
    staged = [
        *(
            change_row(1, label, time)
            for label, time in (("a", TEN), ("c", at("10:59")))
        ),
        change_row(1, "b", at("10:59")),
        *(
            change_row(2, label, time)
            for label, time in (("a", at("10:59")), ("b", ELEVEN))
        ),
        *(
            change_row(3, label, time)
            for label, time in ((None, TEN), ("", at("10:01")))
        ),
        *(change_row(4, None, time) for time in (TEN, at("10:01"))),
    ]
    assert sorted(result("dimension_source_drift", {LINEITEM_STAGING: staged})) == [
        (1, "a", TEN, "b", at("10:59")),
        (3, None, TEN, "", at("10:01")),
    ]


def test_key_conflicts_include_single_null_id_and_ties_require_distinct_rows(result):
    staged = [
        *[change_row(1, "a", TEN)] * 2,
        *(
            change_row(1, label, time)
            for label in ("a", "A")
            for time in (ELEVEN, None)
        ),
        change_row(2, "a", TEN),
    ]
    tables = {LINEITEM_STAGING: staged, UNIT_STAGING: [change_row(None, None, None)]}
    assert sorted(result("staging_key_conflicts", tables)) == [
        ("ad_lineitem_staging", 1, 6, 5, 1, TEN, ELEVEN),
        ("unit_staging", None, 1, 1, 0, None, None),
    ]


def test_upsert_preview_classifies_all_four_change_types(result):
    existing = [
        change_row(2, None, TEN),
        change_row(3, "a", TEN + MICROSECOND),
        change_row(4, "a", None),
    ]
    staged = [
        *(change_row(1, label, FIFTH) for label in (None, "b", "a")),
        change_row(2, None, TEN),
        *(change_row(key, "a", time) for key in (3, 4) for time in (TEN, NOON)),
        change_row(5, "a", SIXTH),
        change_row(None, "a", TEN),
    ]
    assert sorted(
        result("upsert_change_preview", {UNITS: existing, UNIT_STAGING: staged})
    ) == [
        (1, "insert", None, None, None, "a", None, FIFTH),
        (2, "unchanged", None, None, TEN, None, None, TEN),
        (3, "overwrites_newer", "a", None, TEN + MICROSECOND, "a", None, TEN),
        (4, "update", "a", None, None, "a", None, TEN),
    ]


def test_earliest_changes_exclude_unmergeable_rows(result):
    unmergeable = [
        change_row(None, "a", TEN),
        change_row(1, "a", None),
        change_row(2, "a", None),
    ]
    staged = [
        *unmergeable,
        change_row(1, "c", TEN),
        change_row(1, "b", TEN),
        change_row(1, "a", NOON),
    ]
    assert result("staging_earliest_changes", {LINEITEM_STAGING: staged}) == [
        change_row(1, "b", TEN)
    ]


def test_cdc_precedence_is_timestamp_then_sequence_number_then_delete(result):
    change_log = [
        (*change_row(1, "returned", ELEVEN), 1, None),
        (*change_row(1, None, TEN), 9, True),
        (*change_row(2, "higher number", TEN), 2**40, False),
        (*change_row(2, None, TEN), None, True),
        (*change_row(3, "tied", TEN), 5, False),
        (*change_row(3, None, TEN), 5, True),
        (*change_row(4, None, None), 5, True),
        (*change_row(5, None, TEN), 5, True),
    ]
    existing = [change_row(key, "stored", NOON) for key in (1, 2, 3, 4)]
    rows = result(
        "lineitem_upsert_with_deletes",
        {LINEITEMS: existing, LINEITEM_CHANGE_LOG: change_log},
    )
    assert sorted(rows) == [change_log[0][:4], change_log[2][:4], existing[3]]


def test_only_facts_near_dimension_change_are_joined_individually(result, monkeypatch):
    probe_counts = []
    original_asof_join = point_in_time.asof_join

    def asof_join_spy(df, *args, **kwargs):
        probe_counts.append(df.count())
        return original_asof_join(df, *args, **kwargs)

    monkeypatch.setattr(point_in_time, "asof_join", asof_join_spy)
    impressions = [
        fact(TEN + minute * HOUR / 60, key)
        for key in (1, 2)
        for minute in range(0, 120, 10)
    ]
    staged = [change_row(1, "cpc", at("10:20")), change_row(2, "cpa", ELEVEN)]
    rows = result(
        "mart_point_in_time",
        {**KNOWN_IDS, IMPRESSIONS: impressions, LINEITEM_STAGING: staged},
    )
    assert to_multiset([(*row[:2], *row[4:6]) for row in rows]) == to_multiset(
        [
            (1, "cpm", TEN, 2),
            (1, "cpc", TEN, 4),
            (1, "cpc", ELEVEN, 6),
            (2, "cpa", ELEVEN, 6),
        ]
    )
    assert probe_counts == [4, 3, 6, 6]
