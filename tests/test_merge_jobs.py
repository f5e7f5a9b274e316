from __future__ import annotations

import random
from contextlib import suppress
from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from adtally.dimensions import jobs
from adtally.dimensions.drill import InjectedFailure, FaultInjectingWarehouse
from adtally.dimensions.merge import Merge
from adtally.errors import ConflictError, ConstraintError, SchemaError, SettingError
from adtally.functions.time import HOUR
from adtally.intervals import Interval
from adtally.tables import (
    LINEITEM_STAGING,
    UNIT_LOG,
    UNIT_STAGING,
    UNITS,
    quarantine_table,
)
from tests.support import (
    at,
    to_multiset,
    change_row,
    collect_tables,
    populate_warehouse,
    make_df,
)

JOB = Merge(UNITS, UNIT_STAGING, start_date=at("08:00"))
TEN_AM_INTERVAL = Interval(at("10:00"), at("11:00"))
REJECTS = quarantine_table(UNIT_STAGING)

EXISTING_ROWS = [
    change_row(1, "newer", at("12:00")),
    change_row(2, "untouched", at("10:30")),
]
IN_INTERVAL_ROWS = [
    change_row(1, "video", at("10:05"), created=None),
    change_row(1, "video", at("10:05"), created=at("01:00")),
    change_row(1, None, at("10:05")),
    change_row(1, "banner", at("10:40")),
    change_row(3, None, at("10:00")),
    change_row(3, None, at("10:00")),
]
OUT_OF_INTERVAL_ROWS = [
    change_row(2, "at the end", at("11:00")),
    change_row(2, "undated", None),
    change_row(4, "", at("09:59")),
]
MERGED_ROWS = [IN_INTERVAL_ROWS[1], EXISTING_ROWS[1], IN_INTERVAL_ROWS[4]]
EXPECTED_AFTER_ONE_RUN = {
    UNITS.name: to_multiset(MERGED_ROWS),
    UNIT_STAGING.name: to_multiset(OUT_OF_INTERVAL_ROWS),
    UNIT_LOG.name: to_multiset([(2, 3, TEN_AM_INTERVAL.start, TEN_AM_INTERVAL.end)]),
}


@pytest.fixture
def staged(warehouse):
    populate_warehouse(
        warehouse,
        {UNITS: EXISTING_ROWS, UNIT_STAGING: IN_INTERVAL_ROWS + OUT_OF_INTERVAL_ROWS},
    )
    return warehouse


def test_merge_upserts_and_consumes_staging_rows_and_logs_every_run(staged):
    jobs.merge_interval(staged, JOB, TEN_AM_INTERVAL)
    assert collect_tables(staged) == EXPECTED_AFTER_ONE_RUN

    jobs.merge_interval(staged, JOB, TEN_AM_INTERVAL)
    expected_log = EXPECTED_AFTER_ONE_RUN[UNIT_LOG.name] + to_multiset(
        [(0, 3, TEN_AM_INTERVAL.start, TEN_AM_INTERVAL.end)]
    )
    assert collect_tables(staged) == {
        **EXPECTED_AFTER_ONE_RUN,
        UNIT_LOG.name: expected_log,
    }


def test_retry_is_idempotent_after_write_failure_or_commit(staged):
    version = staged.version()
    for table in (UNITS, UNIT_LOG, UNIT_STAGING):
        with pytest.raises(InjectedFailure):
            jobs.merge_interval(
                FaultInjectingWarehouse(staged, table),
                JOB,
                TEN_AM_INTERVAL,
                run_id="ten",
            )
        assert staged.version() == version
    for _ in range(2):
        jobs.merge_interval(staged, JOB, TEN_AM_INTERVAL, run_id="ten")
    assert collect_tables(staged) == EXPECTED_AFTER_ONE_RUN


def test_audit_detects_rows_lost_during_write(staged):
    plan = jobs.plan_in(staged.snapshot(), JOB, TEN_AM_INTERVAL.as_run())
    written_df = make_df(staged.spark, UNITS.schema, MERGED_ROWS[:1])
    assert to_multiset(plan.audit(written_df)) == to_multiset(
        [(2, 1, TEN_AM_INTERVAL.start, TEN_AM_INTERVAL.end)]
    )


def test_null_key_fails_run_before_any_write(warehouse):
    populate_warehouse(
        warehouse,
        {
            UNITS: EXISTING_ROWS,
            UNIT_STAGING: [*IN_INTERVAL_ROWS, change_row(None, "video", at("10:59"))],
        },
    )
    with pytest.raises(ConstraintError):
        jobs.merge_interval(warehouse, JOB, TEN_AM_INTERVAL)
    assert warehouse.root.names() == ["_locks", "_versions"]
    assert warehouse.version() == 1


def test_concurrent_merge_raises_conflict_error(staged):
    with staged.transaction(UNITS), pytest.raises(ConflictError):
        jobs.merge_interval(staged, JOB, TEN_AM_INTERVAL)


def test_late_changes_are_skipped_on_resume_and_applied_by_sweep_only_if_newer(staged):
    jobs.merge_interval(staged, JOB, TEN_AM_INTERVAL)
    late_rows = [
        change_row(1, "late", at("10:06")),
        change_row(2, "stale", at("10:30")),
    ]
    null_key_row = change_row(None, "video", at("10:10"))
    with staged.transaction() as tx:
        tx.append(
            UNIT_STAGING,
            make_df(staged.spark, UNIT_STAGING.schema, [*late_rows, null_key_row]),
        )
    assert jobs.merge_runs(
        staged, JOB, TEN_AM_INTERVAL.as_run(), resume=True
    ).skipped == (TEN_AM_INTERVAL,)

    for _ in range(2):
        jobs.sweep_late_changes(staged, JOB)
        assert to_multiset(staged.read(UNITS)) == to_multiset(
            [late_rows[0], *MERGED_ROWS[1:]]
        )
        assert to_multiset(staged.read(UNIT_STAGING)) == to_multiset(
            [*OUT_OF_INTERVAL_ROWS, null_key_row]
        )


def test_unambiguous_load_upserts_or_quarantines_every_staging_row(warehouse):
    unique_key_row = change_row(2, "video", at("09:00"), at("01:00"))
    null_key_row = change_row(None, "video", None)
    populate_warehouse(
        warehouse,
        {
            UNITS: EXISTING_ROWS,
            UNIT_STAGING: [*IN_INTERVAL_ROWS, unique_key_row, null_key_row],
        },
    )
    with pytest.raises(ConstraintError):
        jobs.load_unambiguous_changes(warehouse, JOB, strict=True)
    with suppress(InjectedFailure):
        jobs.load_unambiguous_changes(FaultInjectingWarehouse(warehouse, REJECTS), JOB)

    jobs.load_unambiguous_changes(warehouse, JOB, columns=["id", "unit_type"])
    assert collect_tables(warehouse) == {
        UNITS.name: to_multiset([EXISTING_ROWS[0], change_row(2, "video", None)]),
        UNIT_STAGING.name: to_multiset([]),
        REJECTS.name: to_multiset(
            [
                *((*row, "repeated key") for row in IN_INTERVAL_ROWS),
                (*null_key_row, "null key"),
            ]
        ),
    }


def test_merge_whole_staging_applies_latest_change_per_key(warehouse):
    null_timestamp_row = change_row(5, "undated", None)
    null_key_row = change_row(None, "video", None)
    populate_warehouse(
        warehouse,
        {
            UNITS: EXISTING_ROWS,
            UNIT_STAGING: [
                *IN_INTERVAL_ROWS,
                *OUT_OF_INTERVAL_ROWS,
                null_timestamp_row,
                null_key_row,
            ],
        },
    )
    jobs.merge_whole_staging(warehouse, JOB)
    assert collect_tables(warehouse) == {
        UNITS.name: to_multiset(
            [
                IN_INTERVAL_ROWS[3],
                OUT_OF_INTERVAL_ROWS[0],
                IN_INTERVAL_ROWS[4],
                OUT_OF_INTERVAL_ROWS[2],
                null_timestamp_row,
            ]
        ),
        UNIT_STAGING.name: to_multiset([]),
        REJECTS.name: to_multiset([(*null_key_row, "null key")]),
    }


def simulate_sequential_merges(job, runs, existing_rows, staging_rows):
    """Merge one interval at a time in plain Python and return the resulting tables and failed runs."""
    key_indices = [UNITS.columns.index(name) for name in job.keys]
    sort_direction = 1 if job.keep == "earliest" else -1

    def get_merge_key(row):
        return tuple(row[i] for i in key_indices)

    def get_sort_key(row):
        _, label, created_at, changed_at = row
        return (
            sort_direction * (changed_at - datetime.min),
            label is None,
            label,
            created_at is None,
            created_at,
        )

    target, audit_rows, rejected_rows, failed_runs = (
        {get_merge_key(row): row for row in existing_rows},
        [],
        [],
        [],
    )
    for run in runs:
        lower_bound = datetime.min if run.start == job.start_date else run.start
        batch = [
            row for row in staging_rows if row[3] and lower_bound <= row[3] < run.end
        ]
        null_key_rows = [row for row in batch if None in get_merge_key(row)]
        if null_key_rows and job.null_keys == "fail":
            failed_runs.append(run)
            if job.stop_at_failure:
                break
            continue
        deduplicated = {
            get_merge_key(r): r
            for r in sorted(batch, key=get_sort_key, reverse=True)
            if r not in null_key_rows
        }
        for key, row in deduplicated.items():
            target_changed_at = target.get(key, [None] * 4)[3] or datetime.min
            if not job.only_if_newer or target_changed_at < row[3]:
                target[key] = row
        in_interval_rows = [
            row for row in target.values() if row[3] and lower_bound <= row[3] < run.end
        ]
        audit_rows.append(
            (len(deduplicated), len(in_interval_rows), run.start, run.end)
        )
        rejected_rows += [(*row, "null key") for row in null_key_rows]
        staging_rows = [row for row in staging_rows if row not in batch]
    return [
        to_multiset(list(rows))
        for rows in (target.values(), staging_rows, audit_rows, rejected_rows)
    ], tuple(failed_runs)


@pytest.mark.parametrize(
    "rules",
    [
        {},
        {"keep": "latest", "start_date": None},
        {"only_if_newer": True},
        {"keep": "latest", "only_if_newer": True, "null_keys": "set_aside"},
        {"keys": ("id", "unit_type"), "null_keys": "set_aside"},
        {"stop_at_failure": True},
    ],
    ids=str,
)
def test_single_pass_merge_matches_sequential_merges(warehouse, rules):
    random_choice = random.Random(str(rules)).choice

    def make_random_row(key):
        timestamp = at("06:00") + random_choice(range(60)) * timedelta(minutes=15)
        label = random_choice(["a", "b", "B", None])
        return change_row(
            key,
            label,
            random_choice([timestamp] * 9 + [None]),
            random_choice([None, timestamp]),
        )

    existing_rows = [make_random_row(key) for key in range(0, 60, 2)]
    staging_rows = [
        make_random_row(random_choice([1] * 20 + list(range(45)))) for _ in range(200)
    ]
    staging_rows = [row for row in staging_rows if not row[3] or row[3].hour != 12]
    staging_rows.append(change_row(None, "a", at("15:30")))
    runs = (
        Interval(at("08:00"), at("20:00"))
        .every(HOUR)
        .where(lambda run: run.start.hour != 17)
    )
    job = replace(JOB, **rules)

    populate_warehouse(warehouse, {UNITS: existing_rows, UNIT_STAGING: staging_rows})
    result = jobs.merge_runs(warehouse, job, runs)
    actual_tables = [
        to_multiset(warehouse.read(table))
        for table in (UNITS, UNIT_STAGING, UNIT_LOG, REJECTS)
    ]
    assert (actual_tables, result.failed) == simulate_sequential_merges(
        job, runs, existing_rows, staging_rows
    )


def test_rejects_invalid_merge_configuration(staged):
    with pytest.raises(SchemaError):
        Merge(UNITS, LINEITEM_STAGING)
    for overrides in ({"keys": ()}, {"keys": ("colour",)}, {"keep": "any"}):
        with pytest.raises(SettingError):
            replace(JOB, **overrides)
    with pytest.raises(SettingError):
        jobs.merge_interval(staged, JOB, Interval(at("07:00"), at("08:00")))
    with pytest.raises(SettingError):
        jobs.load_unambiguous_changes(staged, JOB, columns=["unit_type"])
