"""Test each operator against a brute-force reference on data with skew, ties and nulls."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from adtally.errors import ConstraintError
from adtally.operators.compare import get_changed_rows, compare_contents
from adtally.operators.components import find_connected_components
from adtally.operators.constraints import text_length_error, validate_primary_key
from adtally.operators.dedup import (
    get_new_rows,
    get_max_rows_per_key,
    filter_unique_keys,
)
from adtally.operators.joins import filter_in_intervals, filter_outside_intervals
from adtally.operators.ranking import with_row_number
from adtally.operators.sessions import aggregate_sessions
from adtally.operators.skew import find_hot_keys, find_heavy_hitters, salted_joins
from adtally.operators.stacking import count_rows_per_group
from adtally.operators.timelines import asof_join, build_validity_periods
from adtally.operators.upsert import upsert
from tests.support import at, to_multiset, make_df, settings

MINUTE = timedelta(minutes=1)
STATE_SCHEMA = "k long, t timestamp_ntz, v string"
TIME_SLICE_CASES = [
    (MINUTE, "true"),
    (7 * MINUTE, "true"),
    (timedelta(days=400), "true"),
    (7 * MINUTE, "k <=> 1"),
    (7 * MINUTE, "false"),
]


def generate_skewed_states(count: int, seed: int) -> list[tuple]:
    """Generate rows with one value per key and timestamp, skewed toward key 1."""
    choice = random.Random(seed).choice
    key_times = {
        (choice([1] * 6 + [2, 3, 4]), at("10:00") + choice(range(240)) * MINUTE)
        for _ in range(count)
    }
    return [
        (key, time, choice(["a", "a", "a", "b", None]))
        for key, time in sorted(key_times)
    ]


@pytest.mark.parametrize(("time_slice", "busy"), TIME_SLICE_CASES)
def test_asof_join(spark, time_slice, busy):
    versions = generate_skewed_states(60, 1) + [
        (2, None, "first"),
        (None, at("09:00"), "keyless"),
    ]
    probes = [
        row[:2] for row in generate_skewed_states(300, 2) + versions + versions
    ] + [(9, at("12:00"))]

    def get_expected_version(key, time):
        if key is None or time is None:
            return None
        candidates = [
            (t, v) for k, t, v in versions if k == key and (t or datetime.min) <= time
        ]
        return max(
            candidates, key=lambda version: version[0] or datetime.min, default=None
        )

    probes_df = make_df(spark, "k long, t timestamp_ntz", probes)
    versions_df = make_df(spark, STATE_SCHEMA, versions)
    joined_df = asof_join(
        probes_df, versions_df, ["k"], "t", "held", time_slice, F.expr(busy)
    )
    assert to_multiset(joined_df) == to_multiset(
        [(*probe, get_expected_version(*probe)) for probe in probes]
    )


def test_asof_join_can_derive_time_slices_from_superset(spark):
    versions_df = make_df(
        spark, STATE_SCHEMA, generate_skewed_states(60, 1) + [(2, None, "first")]
    )
    probes = [row[:2] for row in generate_skewed_states(300, 2)] * 2 + [
        (None, at("12:00")),
        (1, None),
    ]
    probes_df = make_df(spark, "k long, t timestamp_ntz", probes)
    subset_df = probes_df.where("t IS NULL OR minute(t) < 20")
    joined_df = asof_join(subset_df, versions_df, ["k"], "t", "held", among=probes_df)
    assert to_multiset(joined_df) == to_multiset(
        asof_join(subset_df, versions_df, ["k"], "t", "held")
    )


def test_hot_keys_can_exclude_null(spark):
    df = make_df(spark, "k long, other long", [(7, None), (None, None)])
    hot_keys, null_only_keys = find_hot_keys(df, [["k"], ["other"]], hot_rows=1)
    assert to_multiset(df.where(hot_keys.without_null().matches())) == to_multiset(
        [(7, None)]
    )
    assert null_only_keys and not null_only_keys.without_null()


@pytest.mark.parametrize(("time_slice", "busy"), TIME_SLICE_CASES)
def test_validity_periods(spark, time_slice, busy):
    states = generate_skewed_states(300, 3)
    expected = []
    for key, key_states in groupby(states, key=lambda state: state[0]):
        starts = [
            next(group) for _, group in groupby(key_states, key=lambda state: state[2])
        ]
        ends = [time for _, time, _ in starts[1:]] + [None]
        for version, ((_, time, value), end) in enumerate(zip(starts, ends), start=1):
            expected.append((key, version, value, time, end))
    df = make_df(spark, STATE_SCHEMA, states)
    assert to_multiset(
        build_validity_periods(df, ["k"], "t", "v", time_slice, F.expr(busy))
    ) == to_multiset(expected)


@pytest.mark.parametrize("busy", ["true", "k = 1", "false"])
def test_session_gap_is_inclusive(spark, busy):
    events = generate_skewed_states(120, 4) * 2 + generate_skewed_states(30, 5)
    gap = 3 * MINUTE
    sessions, previous = [], (None, None)
    for key, time, value in sorted(events, key=lambda event: event[:2]):
        if key != previous[0] or time - previous[1] > gap:
            sessions.append([])
        sessions[-1].append((key, time, value))
        previous = (key, time)
    expected = [
        (
            *session[0][:2],
            session[-1][1],
            len({v for *_, v in session} - {None}),
            len(session),
        )
        for session in sessions
    ]

    df = make_df(
        spark, STATE_SCHEMA, events + [(None, at("10:00"), "a"), (1, None, "a")]
    )
    df = df.withColumn("n", F.lit(1))
    aggregations = [F.sum("n").alias("n")]
    sessions_df = aggregate_sessions(
        df, ["k"], "t", gap, aggregations, {"values": "v"}, F.expr(busy)
    )
    assert to_multiset(sessions_df) == to_multiset(expected)


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(5).sample(range(-50, 70), 120)
    star = list(range(1000, 1060))
    cycle = [2**40, 2001, 2002]
    star_edges = [(node, 1059) for node in star]
    edges = [*zip(chain, chain[1:]), *star_edges, *zip(cycle, cycle[1:] + cycle)]
    components_df = find_connected_components(
        make_df(spark, "a long, b long", edges * 2 + [(7777, 7777)]), "a", "b"
    )
    components = (chain, star, cycle)
    assert to_multiset(components_df) == to_multiset(
        [(n, min(nodes)) for nodes in components for n in nodes if n > min(nodes)]
    )


def test_row_numbers_across_many_partitions(spark):
    values = random.Random(6).sample(range(3000), 3000)
    rows = [
        ("hot" if value % 4 else None if value % 8 else "cold", value)
        for value in values
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = with_row_number(
            make_df(spark, "k string, v long", rows), ["k"], [F.desc("v")], "n"
        )
    row_counts, expected = Counter(), []
    for key, value in sorted(rows, key=lambda row: -row[1]):
        row_counts[key] += 1
        expected.append((key, value, row_counts[key]))
    assert to_multiset(ranked_df) == to_multiset(expected)


def test_filters_rows_inside_and_outside_logged_intervals(spark):
    intervals = [
        (at("10:00"), at("11:00")),
        (at("10:00"), at("11:00")),
        (at("10:30"), at("00:00", 9)),
        (at("09:00"), at("08:00")),
        (None, at("09:00")),
        (at("00:00", 20), None),
    ]
    inside = [
        (at("10:00"),),
        (at("10:45"),),
        (at("10:45"),),
        (at("23:59:59.999999", 8),),
    ]
    outside = [(at("08:30"),), (at("00:00", 9),), (at("00:00", 21),), (None,)]
    df = make_df(spark, "t timestamp_ntz", inside + outside)
    log_df = make_df(spark, "started_at timestamp_ntz, end_at timestamp_ntz", intervals)
    assert to_multiset(filter_in_intervals(df, "t", log_df)) == to_multiset(inside)
    assert to_multiset(filter_outside_intervals(df, "t", log_df)) == to_multiset(
        outside
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_joins_match_plain_joins_and_distribute_hot_keys(spark, how):
    id_col = F.col("id")
    key = F.when(id_col % 3 == 0, 1).when(id_col % 3 == 1, id_col % 500)
    left_df = spark.range(0, 90_000, numPartitions=8).select(key.alias("k"))
    right_df = spark.range(400).select(id_col.alias("k"), (id_col * 2).alias("v"))
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        joined_df = salted_joins(left_df, [(right_df, ["k"])], how, hot_rows=1000)
        assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "k", how))
        hot_key_df = joined_df.withColumn("task", F.spark_partition_id()).where(
            "k = 1 OR k IS NULL"
        )
        assert (
            max(
                row["count"]
                for row in hot_key_df.groupBy("k", "task").count().collect()
            )
            < 20_000
        )


def test_heavy_hitters_with_more_distinct_values_than_counters(spark):
    id_col = F.col("id")
    value = (
        F.when(id_col % 10 == 0, -1)
        .when(id_col % 200 == 1, -2)
        .when(id_col % 300 == 3, -3)
    )
    value = value.when(id_col % 7 > 0, id_col)
    df = spark.range(0, 300_000, numPartitions=3).select(value.alias("v"))
    estimates = {
        row.key_value: row.estimated_rows
        for row in find_heavy_hitters(df, 0.005).collect()
    }
    assert estimates == {
        -1: pytest.approx(30_000, abs=100),
        -2: pytest.approx(1_500, abs=100),
    }


def test_hot_key_must_meet_share_and_row_count_thresholds(spark):
    id_col = F.col("id")
    df = spark.range(60_000).select(F.when(id_col % 3 > 0, id_col).alias("k"), id_col)
    hot_keys, composite_hot_keys = find_hot_keys(df, [["k"], ["k", "id"]])
    assert to_multiset(
        df.where(hot_keys.matches()).groupBy("k").count()
    ) == to_multiset([(None, 20_000)])
    assert not composite_hot_keys and df.where(composite_hot_keys.matches()).isEmpty()
    assert not any(find_hot_keys(df.where(id_col < 600), [["k"]]))


def test_changed_rows(spark):
    old_df = make_df(
        spark, "k long, v string", [(1, None), (2, None), (3, "a"), (4, None)]
    )
    new_df = make_df(
        spark, "v string, k long", [(None, 1), ("", 2), ("a", 3), (None, 5)]
    )
    expected = [
        (2, "update", None, ""),
        (4, "delete", None, None),
        (5, "insert", None, None),
    ]
    assert to_multiset(get_changed_rows(old_df, new_df, ["k"])) == to_multiset(expected)


def test_compare_contents_detects_value_null_and_duplicate_changes_but_ignores_order(
    spark,
):
    cases = {
        "reordered": ([(1, 2), (None, None), (1, 2)], [(1, 2), (1, 2), (None, None)]),
        "altered": ([(1, 2)], [(1, 3)]),
        "moved null": ([(1, None)], [(None, 1)]),
        "other repeat": ([(1, 1), (1, 1), (2, 2)], [(1, 1), (2, 2), (2, 2)]),
        None: ([], [(1, 2)]),
    }
    source, target = (
        [(name, *row) for name, sides in cases.items() for row in sides[side]]
        for side in (0, 1)
    )
    dfs = [
        make_df(spark, "g string, a long, b long", rows) for rows in (source, target)
    ]
    expected = [
        (name, len(a), len(b), to_multiset(a) == to_multiset(b))
        for name, (a, b) in cases.items()
    ]
    assert to_multiset(compare_contents(*dfs, F.col("g"))) == to_multiset(expected)


def test_deduplication_operators(spark):
    rows = [
        (1, 5, "a"),
        (1, 5, "a"),
        (1, 5, "b"),
        (1, 4, "c"),
        (2, None, None),
        (None, 9, "d"),
    ]
    df = make_df(spark, "k long, t long, v string", rows)
    assert to_multiset(get_max_rows_per_key(df, ["k"], "t")) == to_multiset(
        [(*row, 3) for row in rows[:3]]
    )
    assert to_multiset(filter_unique_keys(df, ["k"])) == to_multiset([(2, None, None)])
    existing_df = make_df(
        spark, "k long, t long, v string", [(2, None, None), (1, 5, "b"), (8, 8, "z")]
    )
    assert to_multiset(get_new_rows(df, existing_df)) == to_multiset(
        [(1, 5, "a"), (1, 4, "c"), (None, 9, "d")]
    )
    assert (
        to_multiset(get_new_rows(df, None))
        == to_multiset(get_new_rows(df, existing_df.limit(0)))
        == to_multiset(set(rows))
    )


def test_upsert_matches_columns_by_name(spark):
    target_df = make_df(
        spark, "v string, k long", [("old", 1), ("kept", 2), ("keyless", None)]
    )
    changes_df = make_df(spark, "k long, v string", [(1, None), (3, "new")])
    expected = [(None, 1), ("kept", 2), ("keyless", None), ("new", 3)]
    assert to_multiset(upsert(target_df, changes_df, ["k"])) == to_multiset(expected)


def test_count_rows_per_group_keeps_empty_groups_and_drops_unknown_groups(spark):
    groups_df, df = (
        make_df(spark, "k long", keys) for keys in ([(1,), (2,)], [(1,), (1,), (3,)])
    )
    assert to_multiset(
        count_rows_per_group(groups_df, a=df, b=df.limit(0))
    ) == to_multiset([(1, 2, 0), (2, 0, 0)])


@pytest.mark.parametrize("keys", [[(1,), (1,)], [(None,)]])
def test_rejects_duplicate_or_null_primary_key(spark, keys):
    with pytest.raises(ConstraintError):
        validate_primary_key(make_df(spark, "k long", keys), ["k"], "example")


def test_text_length_limit_counts_code_points_and_whitespace(spark):
    df = make_df(spark, "v string", [("😀😀",), ("a  ",), ("",), (None,)])
    invalid_df = df.where(text_length_error({"v": 2}).isNotNull())
    assert to_multiset(invalid_df) == to_multiset([("a  ",)])
