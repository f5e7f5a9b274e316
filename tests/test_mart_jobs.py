from __future__ import annotations

import pytest

from adtally.dimensions.drill import InjectedFailure, FaultInjectingWarehouse
from adtally.errors import IntervalError, NotDueError
from adtally.functions.time import DAY
from adtally.intervals import Interval, Period
from adtally.mart import jobs, repair
from adtally.mart.drill import LossyWarehouse
from adtally.quality.recheck import reload_inconsistent_days
from adtally.sources.maintenance import compact
from adtally.tables import (
    CLICKS,
    IMPRESSIONS,
    LINEITEMS,
    MART,
    MART_LOG,
    UNIT_STAGING,
    UNITS,
)
from tests.support import (
    at,
    to_multiset,
    change_row,
    fact,
    populate_warehouse,
    make_df,
    mart_row,
)

SEPT_5 = Interval(at("15:00", 5), at("15:00", 6))
SEPT_6 = Interval(at("15:00", 6), at("15:00", 7))
THREE_DAILY_INTERVALS = Interval(at("15:00", 4), at("15:00", 7)).every(DAY)

STALE_ROW = mart_row(at("09:00"), 99, 0, "9")
OUT_OF_INTERVAL_ROWS = [mart_row(at("14:00", 5), 7, 0, None)] * 2 + [
    mart_row(None, 1, 1, "1")
]
LOADED_ROWS = [
    mart_row(at("15:00", 5), 3, 1, "2.000000001"),
    mart_row(at("14:00"), 0, 1, None),
]


@pytest.fixture
def ready(warehouse):
    impressions = [
        *[fact(at("15:00", 5))] * 2,
        fact(at("15:59:59.999999", 5), revenue=None),
        fact(at("15:00", 6)),
        fact(at("16:00", 5), unit=2),
        fact(at("16:00", 5), lineitem=None),
        fact(None),
    ]
    clicks = [
        fact(at("15:30", 5), revenue="0.000000001"),
        fact(at("14:59"), revenue=None),
    ]
    populate_warehouse(
        warehouse,
        {
            IMPRESSIONS: impressions,
            CLICKS: clicks,
            LINEITEMS: [change_row(1, "cpm", None)],
            UNITS: [change_row(1, "banner", None)],
            MART: [STALE_ROW, *OUT_OF_INTERVAL_ROWS],
        },
    )
    compact(warehouse, MART)
    return warehouse


def get_changed_days(before, after):
    return {part.day for part in set(before.parts(MART)) ^ set(after.parts(MART))}


def test_daily_load_is_idempotent_and_overwrites_only_its_partition(ready):
    before = ready.snapshot()
    for run_count in (1, 2):
        jobs.load_mart(ready, SEPT_5.as_run())
        assert to_multiset(ready.read(MART)) == to_multiset(
            OUT_OF_INTERVAL_ROWS + LOADED_ROWS
        )
        assert to_multiset(ready.read(MART_LOG)) == to_multiset(
            [(2, 2, SEPT_5.start, SEPT_5.end)] * run_count
        )
    assert get_changed_days(before, ready.snapshot()) == {"2022-09-05"}


def test_loading_interval_without_facts_deletes_stale_rows(ready):
    interval = Interval(at("09:00"), at("10:00"))
    jobs.load_mart(ready, interval.as_run())
    assert to_multiset(ready.read(MART)) == to_multiset(OUT_OF_INTERVAL_ROWS)
    assert to_multiset(ready.read(MART_LOG)) == to_multiset(
        [(0, 0, interval.start, interval.end)]
    )


def test_retry_is_idempotent_after_write_failure_or_commit(ready):
    for table in (MART, MART_LOG):
        with pytest.raises(InjectedFailure):
            jobs.load_mart(
                FaultInjectingWarehouse(ready, table), SEPT_5.as_run(), run_id="fifth"
            )
        assert to_multiset(ready.read(MART)) == to_multiset(
            [STALE_ROW, *OUT_OF_INTERVAL_ROWS]
        )
    for _ in range(2):
        jobs.load_mart(ready, SEPT_5.as_run(), run_id="fifth")
    assert to_multiset(ready.read(MART)) == to_multiset(
        OUT_OF_INTERVAL_ROWS + LOADED_ROWS
    )
    assert ready.read(MART_LOG).count() == 1


def test_rejects_intervals_not_hour_aligned_or_not_yet_due(warehouse):
    for bounds in ((at("10:30"), at("11:30")), (at("10:00"), at("10:30"))):
        with pytest.raises(IntervalError):
            jobs.load_mart(warehouse, Interval(*bounds).as_run())
    with pytest.raises(NotDueError):
        jobs.load_mart(warehouse, SEPT_5.as_run(), now=at("15:59:59"))
    with pytest.raises(NotDueError):
        jobs.append_to_mart(warehouse, SEPT_5, now=at("15:59:59"))


def test_resume_loads_only_days_without_passing_audit(ready):
    populate_warehouse(
        ready,
        {
            MART_LOG: [
                (1, 1, SEPT_5.start, SEPT_5.end),
                (1, 2, SEPT_6.start, SEPT_6.end),
            ]
        },
    )
    assert jobs.load_mart(ready, THREE_DAILY_INTERVALS, resume=True).skipped == (
        SEPT_5,
    )
    assert to_multiset(ready.read(MART)) == to_multiset(
        [STALE_ROW, OUT_OF_INTERVAL_ROWS[2], mart_row(at("15:00"), 1, 0, "1")]
    )

    version = ready.version()
    assert not jobs.load_mart(ready, THREE_DAILY_INTERVALS, resume=True).succeeded
    assert ready.version() == version


def test_lossy_write_fails_audit_and_is_repaired_on_resume(ready):
    jobs.load_mart(
        LossyWarehouse(ready, Interval(at("14:00"), at("15:00"))), THREE_DAILY_INTERVALS
    )
    assert to_multiset(
        ready.read(MART_LOG).where("mart_count <> query_count")
    ) == to_multiset([(1, 2, SEPT_5.start, SEPT_5.end)])
    before = ready.snapshot()
    assert jobs.load_mart(ready, THREE_DAILY_INTERVALS, resume=True).succeeded == (
        SEPT_5,
    )
    assert get_changed_days(before, ready.snapshot()) == {"2022-09-05"}
    assert to_multiset(ready.read(MART, Period.of([SEPT_5]))) == to_multiset(
        LOADED_ROWS
    )
    assert not jobs.reload_failed_audit_days(ready).succeeded


def test_reconciliation_reloads_only_day_with_late_arriving_fact(ready):
    jobs.load_mart(ready, THREE_DAILY_INTERVALS)
    with ready.transaction() as tx:
        tx.append(CLICKS, make_df(ready.spark, CLICKS.schema, [fact(at("15:10"))]))
    before = ready.snapshot()
    assert reload_inconsistent_days(ready, THREE_DAILY_INTERVALS).succeeded == (SEPT_6,)
    assert get_changed_days(before, ready.snapshot()) == {"2022-09-06"}
    assert to_multiset(ready.read(MART, Period.of([SEPT_6]))) == to_multiset(
        [mart_row(at("15:00"), 1, 1, "2")]
    )


def test_append_writes_separate_impression_and_click_rows_once_per_run_id(ready):
    with pytest.raises(InjectedFailure):
        jobs.append_to_mart(
            FaultInjectingWarehouse(ready, MART), SEPT_5, run_id="first"
        )
    for run_id in ("first", "first", "second", "first"):
        jobs.append_to_mart(ready, SEPT_5, run_id=run_id)
    hour = at("15:00", 5)
    appended_rows = [
        mart_row(hour, 3, 0, "2"),
        mart_row(hour, 0, 1, "0.000000001"),
        LOADED_ROWS[1],
    ]
    assert to_multiset(ready.read(MART)) == to_multiset(
        [STALE_ROW, *OUT_OF_INTERVAL_ROWS] + appended_rows * 2
    )


def test_consolidating_appended_rows_matches_overwrite_load(ready):
    for _ in range(2):
        jobs.append_to_mart(ready, SEPT_5)
    for _ in range(2):
        repair.consolidate_mart(ready)
        assert to_multiset(ready.read(MART)) == to_multiset(
            [STALE_ROW, *OUT_OF_INTERVAL_ROWS[1:], *LOADED_ROWS]
        )


def test_relabel_rewrites_only_partitions_with_stale_labels(ready):
    def make_rows(types):
        return [mart_row(hour, 1, 0, "1", types=types) for hour in (None, at("15:00"))]

    unmatched_row = mart_row(
        at("09:00"), 1, 0, "1", lineitem=None, unit=5, types=("old", "old")
    )
    populate_warehouse(
        ready, {MART: [*make_rows((None, "Banner")), STALE_ROW, unmatched_row]}
    )
    compact(ready, MART)
    before = ready.snapshot()
    assert repair.relabel_mart(ready) == Period.of([SEPT_6], undated=True)
    assert to_multiset(ready.read(MART)) == to_multiset(
        [*make_rows(("cpm", "banner")), STALE_ROW, unmatched_row]
    )
    assert "2022-09-05" not in get_changed_days(before, ready.snapshot())
    assert not repair.relabel_mart(ready)


def test_recovers_pending_unit_rows_exactly_once(ready):
    populate_warehouse(
        ready,
        {
            UNIT_STAGING: [
                change_row(2, "video", at("01:00")),
                change_row(2, "audio", None),
            ]
        },
    )
    for _ in range(2):
        repair.recover_pending_rows(ready)
    recovered_row = mart_row(at("16:00", 5), 1, 0, "1", unit=2, types=("cpm", "video"))
    assert to_multiset(ready.read(MART)) == to_multiset(
        [STALE_ROW, *OUT_OF_INTERVAL_ROWS, recovered_row]
    )
