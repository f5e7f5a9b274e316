"""Predefined merges and change-log reports over the tables in `data_dir`.

Queries that execute a job run it on a working copy and return the resulting table.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from adtally.dimensions import changes, jobs
from adtally.dimensions.deletes import merge_change_log
from adtally.dimensions.drill import run_recovery_drill
from adtally.dimensions.merge import CHANGE_TIME, Merge
from adtally.functions.time import HOUR
from adtally.intervals import Interval, Runs
from adtally.operators.compare import get_changed_rows
from adtally.operators.constraints import not_null
from adtally.operators.dedup import get_first_per_key, get_max_rows_per_key
from adtally.operators.stacking import union_with_source
from adtally.schedules import (
    FIRST_HOUR,
    FORTNIGHT,
    HOURLY_RUNS,
    HOURLY_START,
    ONE_DAY,
    ONE_HOUR,
)
from adtally.sources.datasets import open_tables, create_working_copy
from adtally.sources.warehouse import Warehouse
from adtally.tables import (
    DIMENSIONS,
    LINEITEM,
    LINEITEM_CHANGE_LOG,
    LINEITEM_LOG,
    LINEITEM_STAGING,
    LINEITEMS,
    UNIT_LOG,
    UNIT_STAGING,
    UNITS,
)

LINEITEM_MERGE = Merge(LINEITEMS, LINEITEM_STAGING, start_date=HOURLY_START)
UNIT_MERGE = Merge(UNITS, UNIT_STAGING, start_date=HOURLY_START)


def _merge_into_copy(
    spark: SparkSession, data_dir: str, job: Merge, runs: Runs
) -> Warehouse:
    warehouse = create_working_copy(spark, data_dir, job.destination, job.staging)
    jobs.merge_runs(warehouse, job, runs)
    return warehouse


def lineitem_upsert_hourly(
    spark: SparkSession, data_dir: str, interval: Interval = ONE_HOUR
) -> DataFrame:
    """Upsert one hour of line item changes. The table is unchanged if any has a null id."""
    return _merge_into_copy(spark, data_dir, LINEITEM_MERGE, interval.as_run()).read(
        LINEITEMS
    )


def unit_upsert_hourly(
    spark: SparkSession, data_dir: str, interval: Interval = ONE_HOUR
) -> DataFrame:
    """Upsert one hour of unit changes. The table is unchanged if any has a null id."""
    return _merge_into_copy(spark, data_dir, UNIT_MERGE, interval.as_run()).read(UNITS)


def lineitem_upsert_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first hourly line item merge, which also loads the backlog of older changes."""
    return lineitem_upsert_hourly(spark, data_dir, FIRST_HOUR)


def unit_upsert_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first hourly unit merge, which also loads the backlog of older changes."""
    return unit_upsert_hourly(spark, data_dir, FIRST_HOUR)


def lineitem_upsert_catch_up(
    spark: SparkSession, data_dir: str, runs: Runs = HOURLY_RUNS
) -> DataFrame:
    """Backfill missed hourly line item merges in a single pass."""
    return _merge_into_copy(spark, data_dir, LINEITEM_MERGE, runs).read(LINEITEMS)


def failed_merge_recovery(
    spark: SparkSession, data_dir: str, runs: Runs = HOURLY_RUNS
) -> DataFrame:
    """Backfill line item merges, then recover the runs that failed on null ids."""
    warehouse = _merge_into_copy(spark, data_dir, LINEITEM_MERGE, runs)
    jobs.recover_failed_runs(warehouse, LINEITEM_MERGE, runs)
    return warehouse.read(LINEITEMS)


def lineitem_upsert_out_of_order(
    spark: SparkSession, data_dir: str, runs: Runs = HOURLY_RUNS
) -> DataFrame:
    """Merge recent line item changes before older ones, without overwriting newer rows."""
    job = replace(LINEITEM_MERGE, only_if_newer=True)
    warehouse = create_working_copy(spark, data_dir, LINEITEMS, LINEITEM_STAGING)
    for batch in reversed(runs.batches(len(runs) // 2 + 1)):
        jobs.merge_runs(warehouse, job, batch)
    return warehouse.read(LINEITEMS)


def lineitem_change_feed(
    spark: SparkSession, data_dir: str, runs: Runs = HOURLY_RUNS
) -> DataFrame:
    """Return the net line item inserts and updates across merges, for downstream replicas."""
    before_df = open_tables(spark, data_dir).read(LINEITEMS)
    after_df = _merge_into_copy(spark, data_dir, LINEITEM_MERGE, runs).read(LINEITEMS)
    return get_changed_rows(before_df, after_df, LINEITEMS.key)


def upsert_audit_log(
    spark: SparkSession, data_dir: str, runs: Runs = HOURLY_RUNS
) -> DataFrame:
    """Return the audit log of hourly line item merges: staged id counts vs. stored row counts."""
    return _merge_into_copy(spark, data_dir, LINEITEM_MERGE, runs).read(LINEITEM_LOG)


def staging_remainder(
    spark: SparkSession, data_dir: str, runs: Runs = HOURLY_RUNS
) -> DataFrame:
    """Return unit changes still staged after merging: null or later timestamps, or failed runs."""
    return _merge_into_copy(spark, data_dir, UNIT_MERGE, runs).read(UNIT_STAGING)


def unit_upsert_resume(
    spark: SparkSession, data_dir: str, runs: Runs = HOURLY_RUNS
) -> DataFrame:
    """Resume hourly unit merges, skipping runs already recorded in the audit log."""
    warehouse = create_working_copy(spark, data_dir, UNITS, UNIT_STAGING, UNIT_LOG)
    jobs.merge_runs(warehouse, UNIT_MERGE, runs, resume=True)
    return warehouse.read(UNITS)


def lineitem_upsert_latest(
    spark: SparkSession, data_dir: str, interval: Interval = FORTNIGHT
) -> DataFrame:
    """Upsert the latest change per line item, so that the dimension matches its source."""
    job = replace(LINEITEM_MERGE, keep="latest", null_keys="set_aside")
    return _merge_into_copy(spark, data_dir, job, interval.as_run()).read(LINEITEMS)


def lineitem_upsert_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a sequence-numbered change log, including deletes, into the line items."""
    warehouse = create_working_copy(spark, data_dir, LINEITEMS, LINEITEM_CHANGE_LOG)
    merge_change_log(warehouse, LINEITEMS, LINEITEM_CHANGE_LOG)
    return warehouse.read(LINEITEMS)


def upsert_composite_key(
    spark: SparkSession,
    data_dir: str,
    keys: tuple[str, ...] = ("id", "revenue_type"),
    interval: Interval = FORTNIGHT,
) -> DataFrame:
    """Upsert into a copy of the line items on a composite key, by default id and revenue type."""
    job = Merge(
        replace(LINEITEMS, key=keys), LINEITEM_STAGING, keys, null_keys="set_aside"
    )
    return _merge_into_copy(spark, data_dir, job, interval.as_run()).read(
        job.destination
    )


def lineitem_upsert_unwindowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every line item whose id is staged exactly once, regardless of timestamp."""
    warehouse = create_working_copy(spark, data_dir, LINEITEMS, LINEITEM_STAGING)
    jobs.load_unambiguous_changes(warehouse, LINEITEM_MERGE)
    return warehouse.read(LINEITEMS)


def unit_upsert_partial_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert only the id and type of every unit whose id is staged exactly once."""
    warehouse = create_working_copy(spark, data_dir, UNITS, UNIT_STAGING)
    jobs.load_unambiguous_changes(warehouse, UNIT_MERGE, columns=["id", "unit_type"])
    return warehouse.read(UNITS)


def unit_upsert_last_write_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the entire unit staging table in timestamp order."""
    warehouse = create_working_copy(spark, data_dir, UNITS, UNIT_STAGING)
    jobs.merge_whole_staging(warehouse, UNIT_MERGE)
    return warehouse.read(UNITS)


def late_change_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving line item changes whose interval has already been processed."""
    warehouse = create_working_copy(
        spark, data_dir, LINEITEMS, LINEITEM_STAGING, LINEITEM_LOG
    )
    jobs.sweep_late_changes(warehouse, LINEITEM_MERGE)
    return warehouse.read(LINEITEMS)


def upsert_retry_and_rerun(
    spark: SparkSession, data_dir: str, interval: Interval = ONE_DAY
) -> DataFrame:
    """Return audit rows and table sizes for a merge that is interrupted, retried and rerun."""
    warehouse = create_working_copy(spark, data_dir, LINEITEMS, LINEITEM_STAGING)
    return run_recovery_drill(warehouse, LINEITEM_MERGE, interval)


def upsert_change_preview(
    spark: SparkSession, data_dir: str, interval: Interval = ONE_DAY
) -> DataFrame:
    """Dry-run a unit merge, returning the stored row, new row and change type for each id."""
    job = replace(UNIT_MERGE, null_keys="set_aside")
    plan = jobs.plan_in(open_tables(spark, data_dir), job, interval.as_run())
    return changes.preview_changes(plan)


def staging_earliest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the line item change log, keeping the earliest valid change per id."""
    valid_df = (
        open_tables(spark, data_dir)
        .read(LINEITEM_STAGING)
        .where(not_null("id", CHANGE_TIME))
    )
    return get_first_per_key(valid_df, LINEITEM_MERGE.keys, LINEITEM_MERGE.order())


def staging_latest_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest line item changes per id, keeping ties to expose ambiguous ordering."""
    return get_max_rows_per_key(
        open_tables(spark, data_dir).read(LINEITEM_STAGING), ["id"], CHANGE_TIME
    )


def staging_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged ids that would violate a dimension's primary key if loaded as is."""
    tables = open_tables(spark, data_dir)
    conflicts = {
        d.staging.name: changes.key_conflicts(tables.read(d.staging))
        for d in DIMENSIONS
    }
    return union_with_source("staging_table", conflicts)


def dimension_source_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line items left with a stale type when hourly merges keep the earliest change."""
    staged_df = open_tables(spark, data_dir).read(LINEITEM_STAGING)
    return changes.source_drift(staged_df, LINEITEM.label, HOUR)


def lineitem_type_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line item's revenue type history as validity periods."""
    tables = open_tables(spark, data_dir)
    stored_df = tables.read(LINEITEMS)
    staged_df = tables.read(LINEITEM_STAGING)
    return changes.label_history(stored_df, staged_df, LINEITEM.label)
