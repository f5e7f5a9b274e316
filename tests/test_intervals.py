from __future__ import annotations

from datetime import datetime, timezone

import pytest
from adtally.errors import IntervalError, NotDueError
from adtally.functions.time import HOUR, MICROSECOND, day_start, hour_start
from adtally.intervals import ALL_TIME, Interval, Period, Runs
from tests.support import at, to_multiset, make_df, settings


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_hour_start_and_day_start_ignore_session_time_zone(spark, zone):
    expected = [
        (at("14:59:59.999999"), at("14:00"), at("15:00", 5)),
        (at("15:00"), at("15:00"), at("15:00")),
        (
            datetime(2022, 3, 13, 2, 40),
            datetime(2022, 3, 13, 2),
            datetime(2022, 3, 12, 15),
        ),
        (
            datetime(1969, 12, 31, 9, 30),
            datetime(1969, 12, 31, 9),
            datetime(1969, 12, 30, 15),
        ),
        (None, None, None),
    ]
    df = make_df(spark, "t timestamp_ntz", [row[:1] for row in expected])
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert to_multiset(
            df.select("t", hour_start("t"), day_start("t"))
        ) == to_multiset(expected)


def test_period_filter_and_its_negation_are_complementary(spark):
    hours = list(Interval(at("00:00"), at("20:00")).every(HOUR))
    selected_hours = [hours[i] for i in (0, 1, 4, 7, 8, 9, 15, 19)]
    timestamps = [
        hour.start + offset * MICROSECOND for hour in hours for offset in (-1, 0)
    ] + [at("20:00")]
    df = make_df(
        spark, "t timestamp_ntz", [(timestamp,) for timestamp in [*timestamps, None]]
    )
    expected = to_multiset(
        [
            (t,)
            for t in timestamps
            if any(hour.start <= t < hour.end for hour in selected_hours)
        ]
    )

    period = Period.of(reversed(selected_hours))
    assert len(period.intervals) == 5
    assert to_multiset(df.where(period.contains("t"))) == expected
    assert to_multiset(df.where(~period.contains("t"))) == to_multiset(df) - expected
    assert to_multiset(df.where(ALL_TIME.contains("t"))) == to_multiset(df)
    assert to_multiset(df.where(Period((), undated=True).contains("t"))) == to_multiset(
        [(None,)]
    )


@pytest.mark.parametrize(
    "build",
    [
        lambda: Interval(at("10:00"), at("10:00")),
        lambda: Interval(at("10:00").replace(tzinfo=timezone.utc), at("11:00")),
        lambda: Interval(at("10:00"), at("11:30")).every(HOUR),
        lambda: Runs((at("10:00"), at("10:30")), HOUR),
        lambda: Runs((at("11:00"), at("10:00")), HOUR),
    ],
)
def test_rejects_invalid_intervals(build):
    with pytest.raises(IntervalError):
        build()


def test_interval_becomes_due_at_end_plus_delay():
    interval = Interval(at("10:00"), at("11:00"))
    interval.require_due(HOUR, now=at("12:00"))
    with pytest.raises(NotDueError):
        interval.require_due(HOUR, now=at("11:59:59"))


def test_runs_with_gaps_convert_to_and_from_dataframe(spark):
    runs = Runs((at("01:00"), at("02:00"), at("05:00")), HOUR)
    assert to_multiset(runs.to_frame(spark)) == to_multiset(
        [(run.start, run.end) for run in runs]
    )
    start_rows = [
        (at("02:00"),),
        (at("02:00"),),
        (at("03:00"),),
        (at("05:30"),),
        (None,),
    ]
    matched_runs = runs.found_in(make_df(spark, "started_at timestamp_ntz", start_rows))
    assert matched_runs.starts == (at("02:00"),)
