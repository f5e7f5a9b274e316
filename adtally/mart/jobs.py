"""Jobs that load the mart from the fact tables. Data and audit rows are committed atomically."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from adtally.audit_log import clean_runs, mismatched_intervals
from adtally.errors import IntervalError
from adtally.functions.time import (
    DAY,
    DAY_OFFSET,
    HOUR,
    MICROSECOND,
    day_start,
    is_day_start,
)
from adtally.intervals import Interval, Outcome, Runs, utc_now
from adtally.mart.build import build_mart_rows, read_facts, build_mart_rows_by_source
from adtally.operators.stacking import count_rows_per_group
from adtally.session import cached
from adtally.sources.warehouse import Snapshot, Transaction, Warehouse
from adtally.tables import (
    CLICKS,
    IMPRESSIONS,
    LINEITEMS,
    MART,
    MART_LOG,
    UNITS,
    Table,
    load_log_table,
)

# Grace period for late-arriving logs, measured from the end of an interval.
LOG_DELAY = timedelta(seconds=3600)


def load_mart(
    warehouse: Warehouse,
    runs: Runs,
    *,
    resume: bool = False,
    run_id: str | None = None,
    delay: timedelta = LOG_DELAY,
    now: datetime | None = None,
) -> Outcome:
    """Overwrite the given mart intervals in a single pass and write an audit row for each.

    An hour never spans two intervals, so one aggregation is equivalent to separate loads. With
    `resume`, intervals that have a clean audit row are skipped. Reusing the `run_id` of any
    committed load is treated as a retry and is a no-op.
    """
    validate_load_intervals(runs, delay, now)
    with warehouse.transaction() as tx:
        if not tx.begin_run(MART.name, run_id):
            return Outcome(skipped=tuple(runs))
        pending_runs = (
            runs.without(clean_runs(tx.read(MART_LOG), runs)) if resume else runs
        )
        if pending_runs:
            _load_intervals(tx, pending_runs)
    return Outcome(
        succeeded=tuple(pending_runs), skipped=tuple(runs.without(pending_runs))
    )


def reload_failed_audit_days(
    warehouse: Warehouse, now: datetime | None = None
) -> Outcome:
    """Reload mart days whose row counts have never matched, based only on the audit log."""
    failed_runs = mismatched_intervals(warehouse.read(MART_LOG))
    starts = (
        run.start
        for run in failed_runs
        if run.length == DAY and is_day_start(run.start)
    )
    return load_mart(warehouse, Runs(tuple(starts), DAY), now=now)


def get_days_with_facts(tables: Snapshot, now: datetime | None = None) -> Runs:
    """Return the mart days that have facts and are ready to load. Collects one row per day."""
    last_start = (now or utc_now()) - LOG_DELAY - DAY
    due = Interval(datetime.min + DAY_OFFSET, last_start + MICROSECOND)
    starts = read_facts(tables).select(day_start("created_at").alias("day")).distinct()
    return Runs(
        tuple(sorted(row.day for row in starts.where(due.contains("day")).collect())),
        DAY,
    )


def deduplicate_and_reload(
    warehouse: Warehouse, days: Runs, *, now: datetime | None = None
) -> Outcome:
    """Remove exact duplicate facts in `days` and reload those days of the mart.

    Facts and mart are updated in one commit, so they stay consistent. Both updates are idempotent.
    """
    validate_load_intervals(days, LOG_DELAY, now)
    with warehouse.transaction() as tx:
        for table in (IMPRESSIONS, CLICKS):
            tx.delete(
                table, days.period, sparing=tx.read(table, days.period).distinct()
            )
        _load_intervals(tx, days)
    return Outcome(succeeded=tuple(days))


def _load_intervals(tx: Transaction, runs: Runs) -> None:
    mart_rows = build_mart_rows(
        read_facts(tx, runs.period), tx.read(LINEITEMS), tx.read(UNITS)
    )
    replace_and_log(tx, MART, runs, MART.conform(mart_rows))


def append_to_mart(
    warehouse: Warehouse,
    interval: Interval,
    *,
    run_id: str | None = None,
    delay: timedelta = LOG_DELAY,
    now: datetime | None = None,
) -> None:
    """Append an interval's impressions and clicks to the mart as separate rows.

    Intended for consumers of the legacy layout. Unlike `load_mart`, a rerun appends duplicates
    unless it uses the same `run_id`.
    """
    interval.require_due(delay, now)
    with warehouse.transaction() as tx:
        if tx.begin_run(MART.name, run_id):
            facts = read_facts(tx, interval.as_run().period)
            mart_rows = build_mart_rows_by_source(
                facts, tx.read(LINEITEMS), tx.read(UNITS)
            )
            tx.append(MART, MART.conform(mart_rows))


def validate_load_intervals(runs: Runs, delay: timedelta, now: datetime | None) -> None:
    """Raise if an interval is not hour-aligned or is still in the grace period for late logs."""
    for run in runs:
        if (run.start - datetime.min) % HOUR or run.length % HOUR:
            raise IntervalError(f"{run} must start and end on whole hours")
        run.require_due(delay, now)


def replace_and_log(tx: Transaction, table: Table, runs: Runs, df: DataFrame) -> None:
    """Overwrite the given intervals with `df`. Intervals with no new rows are cleared.

    For each interval, the audit log records the row count of `df` and the row count read back
    after the write, so any rows lost or duplicated by the write show up as a mismatch.
    """
    started_at = runs.start_of(table.time_column).alias("started_at")
    with cached(df):
        tx.replace(table, runs.period, df)
        counts = count_rows_per_group(
            runs.to_frame(tx.spark).select("started_at"),
            mart_count=tx.read(table, runs.period).select(started_at),
            query_count=df.select(started_at),
        )
        tx.append(
            load_log_table(table.name),
            counts.withColumn("end_at", runs.end_of("started_at")),
        )
