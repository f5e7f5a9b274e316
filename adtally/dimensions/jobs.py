"""Jobs that merge staged changes into a warehouse's dimensions.

Each job locks its destination and commits the dimension, the audit log and the staging table
atomically, so it is safe to retry after a failure at any point.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import functions as F

from adtally.audit_log import logged_runs, logged_span
from adtally.dimensions.merge import (
    CHANGE_TIME,
    Merge,
    MergePlan,
    null_key_rejects,
    plan_merge,
)
from adtally.errors import ConstraintError, SettingError
from adtally.intervals import Interval, Outcome, Runs
from adtally.operators.constraints import not_null, validate_primary_key
from adtally.operators.dedup import get_first_per_key, filter_unique_keys
from adtally.operators.joins import filter_in_intervals, filter_outside_intervals
from adtally.operators.skew import salted_join
from adtally.operators.upsert import filter_newer_changes
from adtally.sources.warehouse import Snapshot, Transaction, Warehouse
from adtally.tables import quarantine_table


def merge_interval(
    warehouse: Warehouse, job: Merge, interval: Interval, run_id: str | None = None
) -> None:
    """Merge a single interval, raising `ConstraintError` if it fails on a null key."""
    if merge_runs(warehouse, job, interval.as_run(), run_id=run_id).failed:
        raise ConstraintError(f"{job.staging.name} has a null key in {interval}")


def merge_runs(
    warehouse: Warehouse,
    job: Merge,
    runs: Runs,
    *,
    resume: bool = False,
    run_id: str | None = None,
) -> Outcome:
    """Merge any number of intervals in one pass, as if they ran sequentially in time order.

    A failed interval keeps its staged rows and writes no audit row. With `resume`, intervals already
    in the audit log are skipped; otherwise a rerun merges newly arrived rows and is logged again.
    `run_id` is an idempotency key: a call with an already committed `run_id` is a no-op.
    """
    with warehouse.transaction(job.destination) as tx:
        if not tx.begin_run(job.destination.name, run_id):
            return Outcome(skipped=tuple(runs))
        plan = plan_in(tx, job, runs, resume=resume)
        apply_merge(tx, plan)
    return plan.outcome(runs)


def recover_failed_runs(warehouse: Warehouse, job: Merge, runs: Runs) -> Outcome:
    """Merge the `runs` that never succeeded, quarantining changes with a null key.

    Later runs may have written newer rows in the meantime, so a change only replaces an older row.
    """
    recovery_job = replace(job, null_keys="set_aside", only_if_newer=True)
    return merge_runs(warehouse, recovery_job, runs, resume=True)


def plan_in(
    tables: Snapshot, job: Merge, runs: Runs, *, resume: bool = False
) -> MergePlan:
    """Plan `runs` against a snapshot. With `resume`, skip runs already in the audit log."""
    if resume:
        runs = runs.without(logged_runs(tables.read(job.log), runs))
    staged_df = tables.read(job.staging, job.scope(runs))
    return plan_merge(job, runs, tables.read(job.destination), staged_df)


def apply_merge(tx: Transaction, plan: MergePlan) -> None:
    """Upsert the deduplicated changes, log the runs and delete the processed staging rows."""
    job = plan.job
    if not plan.succeeded:
        return

    def upsert_and_audit() -> None:
        tx.upsert(job.destination, plan.winners(), job.keys)
        tx.append(job.log, plan.audit(written=tx.read(job.destination)))

    steps = [upsert_and_audit, lambda: tx.delete(job.staging, plan.consumed)]
    if job.null_keys == "set_aside":
        steps.append(
            lambda: tx.append_if_any(quarantine_table(job.staging), plan.set_aside())
        )
    tx.side_by_side(*steps)


def merge_whole_staging(warehouse: Warehouse, job: Merge) -> None:
    """Merge all staged changes with last-write-wins semantics, then clear the staging table.

    A change with a null timestamp counts as the oldest. Changes with a null key are quarantined.
    """
    order_by = replace(job, keep="latest").order()
    with warehouse.transaction(job.destination) as tx:
        staged_df = tx.read(job.staging)
        latest_df = get_first_per_key(
            staged_df.where(not_null(*job.keys)), job.keys, order_by
        )
        tx.side_by_side(
            lambda: tx.upsert(job.destination, latest_df, job.keys),
            lambda: tx.append_if_any(
                quarantine_table(job.staging), null_key_rejects(staged_df, job)
            ),
        )
        tx.delete(job.staging)


def load_unambiguous_changes(
    warehouse: Warehouse,
    job: Merge,
    columns: Sequence[str] | None = None,
    *,
    strict: bool = False,
) -> None:
    """Upsert the staged rows whose key appears exactly once, then clear the staging table.

    Rows with a duplicate or null key are quarantined, or fail the job if `strict` is set. If
    `columns` is given, only those are loaded, and the other columns of each upserted row are set
    to null.
    """
    columns = list(columns or job.destination.columns)
    if not set(job.keys) <= set(columns) <= set(job.destination.columns):
        raise SettingError(
            f"{columns} must be columns of {job.destination.name}, with all keys"
        )
    with warehouse.transaction(job.destination) as tx:
        staged_df = tx.read(job.staging)
        if strict:
            validate_primary_key(staged_df, job.keys, job.staging.name)
        unique_df = job.destination.conform(
            filter_unique_keys(staged_df.select(columns), job.keys)
        )
        loaded_df = tx.upsert(job.destination, unique_df, job.keys)
        rejected_df = salted_join(
            staged_df, loaded_df.select(*job.keys), job.keys, "left_anti"
        )
        reason = F.when(not_null(*job.keys), "repeated key").otherwise("null key")
        tx.append_if_any(
            quarantine_table(job.staging),
            rejected_df.withColumn("reject_reason", reason),
        )
        tx.delete(job.staging)


def sweep_late_changes(warehouse: Warehouse, job: Merge) -> None:
    """Merge late-arriving changes for already processed intervals, which later runs would miss.

    The latest such change per key is upserted only if it is newer than the existing row. All late
    changes are removed from the staging table, except those with a null key.
    """
    order_by = replace(job, keep="latest").order()
    with warehouse.transaction(job.destination) as tx:
        target_df = tx.read(job.destination)
        log_df = tx.read(job.log)
        logged_period = logged_span(log_df)
        if not logged_period:
            return
        staged_df = tx.read(job.staging, logged_period)
        valid_df = staged_df.where(not_null(*job.keys))
        null_key_df = staged_df.where(~not_null(*job.keys))
        latest_df = get_first_per_key(
            filter_in_intervals(valid_df, CHANGE_TIME, log_df), job.keys, order_by
        )
        upserts_df = filter_newer_changes(latest_df, target_df, job.keys, CHANGE_TIME)
        tx.upsert(job.destination, upserts_df, job.keys)
        pending_df = filter_outside_intervals(
            valid_df, CHANGE_TIME, log_df
        ).unionByName(null_key_df)
        tx.delete(job.staging, logged_period, sparing=pending_df)
