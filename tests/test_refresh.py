from __future__ import annotations

import pytest

from adtally.dimensions.drill import InjectedFailure, FaultInjectingWarehouse
from adtally.dimensions.jobs import merge_runs
from adtally.dimensions.merge import Merge
from adtally.functions.time import DAY
from adtally.intervals import Interval
from adtally.mart.jobs import load_mart
from adtally.plans import refresh
from adtally.plans.refresh import refresh_warehouse
from adtally.sources.warehouse import Warehouse
from adtally.tables import (
    IMPRESSIONS,
    LINEITEM_STAGING,
    LINEITEMS,
    MART,
    UNIT_STAGING,
    UNITS,
)
from tests.support import (
    at,
    to_multiset,
    change_row,
    collect_tables,
    fact,
    populate_warehouse,
)

START = at("15:00", 1)
DAILY_INTERVALS = Interval(START, at("15:00", 4)).every(DAY)
LINEITEM_MERGE = Merge(LINEITEMS, LINEITEM_STAGING, start_date=START)
UNIT_MERGE = Merge(UNITS, UNIT_STAGING, start_date=START)

TABLES = {
    IMPRESSIONS: [
        fact(at("10:00", day), lineitem, unit)
        for day in (2, 3, 4)
        for lineitem in (1, 2)
        for unit in (1, 2, 3)
    ],
    LINEITEMS: [change_row(1, "stored", None)],
    LINEITEM_STAGING: [
        change_row(1, "backlog", at("01:00", 1)),
        change_row(None, "faulty", at("12:00", 3)),
        change_row(1, "third day", at("12:00", 4)),
        change_row(2, "third day", at("12:00", 4)),
    ],
    UNITS: [change_row(1, "stored", None)],
    UNIT_STAGING: [
        change_row(2, "first day", at("14:00", 2)),
        change_row(3, "skipped", at("12:00", 3)),
    ],
}


@pytest.fixture(scope="module")
def job_by_job(spark, tmp_path_factory):
    """Return the contents of all tables after running each day's jobs sequentially."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("jobs") / "warehouse"))
    populate_warehouse(warehouse, TABLES)
    for day in DAILY_INTERVALS.batches(1):
        if merge_runs(warehouse, LINEITEM_MERGE, day).succeeded:
            merge_runs(warehouse, UNIT_MERGE, day)
        load_mart(warehouse, day)
    return collect_tables(warehouse)


def test_batched_refresh_matches_sequential_jobs(warehouse, job_by_job):
    populate_warehouse(warehouse, TABLES)
    outcomes = refresh_warehouse(warehouse, DAILY_INTERVALS, START)
    assert (
        outcomes[LINEITEMS.name].failed
        == outcomes[UNITS.name].skipped
        == (list(DAILY_INTERVALS)[1],)
    )
    assert collect_tables(warehouse) == job_by_job
    assert job_by_job[MART.name].total() == 2 + 2 + 4


def test_restart_resumes_from_first_incomplete_job(warehouse, job_by_job):
    populate_warehouse(warehouse, TABLES)
    merge_runs(warehouse, LINEITEM_MERGE, DAILY_INTERVALS.batches(1)[0])
    with pytest.raises(InjectedFailure):
        refresh_warehouse(
            FaultInjectingWarehouse(warehouse, UNITS), DAILY_INTERVALS, START
        )
    refresh_warehouse(warehouse, DAILY_INTERVALS, START, days_per_commit=2)
    assert collect_tables(warehouse) == job_by_job

    version = warehouse.version()
    refresh_warehouse(warehouse, DAILY_INTERVALS, START)
    assert warehouse.version() == version


def test_merges_changes_and_backlog_when_mart_day_is_already_logged(
    warehouse, job_by_job
):
    populate_warehouse(warehouse, TABLES)
    load_mart(warehouse, DAILY_INTERVALS.batches(1)[0])
    assert refresh_warehouse(warehouse, DAILY_INTERVALS, START)[MART.name].skipped == (
        list(DAILY_INTERVALS)[0],
    )
    for table in (LINEITEMS, LINEITEM_STAGING, UNITS, UNIT_STAGING):
        assert to_multiset(warehouse.read(table)) == job_by_job[table.name]


def test_failure_preserves_previously_committed_days(
    warehouse, job_by_job, monkeypatch
):
    class FailOnSecondCommitWarehouse(Warehouse):
        def after_write(self, table):
            if self.version() > initial_version:
                raise InjectedFailure

    populate_warehouse(warehouse, TABLES)
    initial_version = warehouse.version()
    monkeypatch.setattr(refresh, "BYTES_PER_COMMIT", 1)
    failing_warehouse = FailOnSecondCommitWarehouse(
        warehouse.spark, warehouse.root.path
    )
    with pytest.raises(InjectedFailure):
        refresh_warehouse(failing_warehouse, DAILY_INTERVALS, START)
    outcomes = refresh_warehouse(warehouse, DAILY_INTERVALS, START)
    assert all(
        list(DAILY_INTERVALS)[0] in outcome.skipped for outcome in outcomes.values()
    )
    assert collect_tables(warehouse) == job_by_job


def test_backfill_does_not_overwrite_newer_rows(warehouse):
    newer_row = change_row(1, "third day", at("12:00", 4))
    backfill_row = change_row(2, "first day", at("12:00", 2))
    populate_warehouse(
        warehouse,
        {
            LINEITEM_STAGING: [
                change_row(1, "first day", at("12:00", 2)),
                backfill_row,
                newer_row,
            ]
        },
    )
    merge_runs(warehouse, LINEITEM_MERGE, DAILY_INTERVALS.batches(1)[2])
    outcome = refresh_warehouse(warehouse, DAILY_INTERVALS, START)[LINEITEMS.name]
    assert (outcome.succeeded, outcome.skipped) == (
        tuple(DAILY_INTERVALS)[:2],
        tuple(DAILY_INTERVALS)[2:],
    )
    assert to_multiset(warehouse.read(LINEITEMS)) == to_multiset(
        [newer_row, backfill_row]
    )


@pytest.mark.parametrize("overlap_writes", [True, False])
def test_invalid_unit_merge_is_skipped_when_lineitem_merge_fails(
    spark, tmp_path, overlap_writes
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), overlap_writes)
    invalid_batch = [
        change_row(None, "faulty", at("12:00", 3)),
        change_row(1, "waiting", at("12:00", 3)),
    ]
    populate_warehouse(
        warehouse, {LINEITEM_STAGING: invalid_batch, UNIT_STAGING: invalid_batch}
    )
    outcomes = refresh_warehouse(warehouse, DAILY_INTERVALS, START)
    assert (
        outcomes[LINEITEMS.name].failed
        == outcomes[UNITS.name].skipped
        == (list(DAILY_INTERVALS)[1],)
    )
    assert not outcomes[UNITS.name].failed
    assert to_multiset(warehouse.read(UNIT_STAGING)) == to_multiset(invalid_batch)
