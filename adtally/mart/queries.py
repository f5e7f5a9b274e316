"""Predefined queries that build, load and repair the mart using the tables in `data_dir`.

Queries that run a job use a working copy of the tables and return the resulting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.dimensions.changes import label_versions
from adtally.intervals import ALWAYS, Interval, Period, Runs
from adtally.mart import build, jobs, repair
from adtally.mart.drill import simulate_lost_write
from adtally.mart.point_in_time import build_point_in_time_rows
from adtally.schedules import BACKFILL_RUNS, DAILY_RUNS, LOST_HOURS, ONE_DAY
from adtally.sources.datasets import open_tables, create_working_copy
from adtally.sources.maintenance import compact
from adtally.sources.warehouse import Warehouse
from adtally.tables import (
    CLICKS,
    DIMENSIONS,
    IMPRESSIONS,
    LINEITEM_STAGING,
    LINEITEMS,
    MART,
    MART_LOG,
    UNIT_STAGING,
    UNITS,
    Table,
)

_LOAD_INPUTS = (IMPRESSIONS, CLICKS, LINEITEMS, UNITS)


def _create_mart_working_copy(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a working copy with the mart partitioned by day, so jobs can skip unaffected days."""
    warehouse = create_working_copy(spark, data_dir, MART, *tables)
    compact(warehouse, MART)
    return warehouse


def hourly_ad_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return impressions, clicks and revenue per hour, line item and unit, with current types."""
    tables = open_tables(spark, data_dir)
    return build.build_mart_rows(
        build.read_facts(tables), tables.read(LINEITEMS), tables.read(UNITS)
    )


def hourly_fact_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all facts by hour, line item and unit, including those with no dimension match."""
    return build.aggregate_hourly_by_source(
        build.read_facts(open_tables(spark, data_dir))
    )


def mart_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly mart using the types in effect at event time instead of the current ones."""
    tables = open_tables(spark, data_dir)
    versions = [
        label_versions(tables.read(d.table), tables.read(d.staging), d.label)
        for d in DIMENSIONS
    ]
    return build_point_in_time_rows(build.read_facts(tables), *versions)


def mart_replace_daily(
    spark: SparkSession, data_dir: str, interval: Interval = ONE_DAY
) -> DataFrame:
    """Reload one day from the facts and return the full mart."""
    warehouse = _create_mart_working_copy(spark, data_dir, *_LOAD_INPUTS)
    jobs.load_mart(warehouse, interval.as_run())
    return warehouse.read(MART)


def mart_append_daily(
    spark: SparkSession, data_dir: str, interval: Interval = ONE_DAY
) -> DataFrame:
    """Append one day's impressions and clicks as separate rows and return the full mart."""
    warehouse = create_working_copy(spark, data_dir, MART, *_LOAD_INPUTS)
    jobs.append_to_mart(warehouse, interval)
    return warehouse.read(MART)


def mart_backfill(
    spark: SparkSession, data_dir: str, runs: Runs = BACKFILL_RUNS
) -> DataFrame:
    """Backfill multiple days in a single pass and return their mart rows."""
    warehouse = create_working_copy(spark, data_dir, MART, *_LOAD_INPUTS)
    jobs.load_mart(warehouse, runs)
    return warehouse.read(MART, runs.period)


def mart_audit_log(
    spark: SparkSession, data_dir: str, runs: Runs = BACKFILL_RUNS
) -> DataFrame:
    """Load multiple days and return the audit log of computed versus stored row counts."""
    warehouse = create_working_copy(spark, data_dir, MART, *_LOAD_INPUTS)
    jobs.load_mart(warehouse, runs)
    return warehouse.read(MART_LOG)


def mart_resume(
    spark: SparkSession, data_dir: str, runs: Runs = DAILY_RUNS
) -> DataFrame:
    """Reload the days that have no clean audit row and return the full mart."""
    warehouse = _create_mart_working_copy(spark, data_dir, MART_LOG, *_LOAD_INPUTS)
    jobs.load_mart(warehouse, runs, resume=True)
    return warehouse.read(MART)


def mart_lost_write_recovery(
    spark: SparkSession, data_dir: str, lost_interval: Interval = LOST_HOURS
) -> DataFrame:
    """Simulate a lost write and return the audit rows of the initial and recovery loads."""
    return simulate_lost_write(
        create_working_copy(spark, data_dir, *_LOAD_INPUTS), lost_interval
    )


def mart_reload_without_repeats(
    spark: SparkSession, data_dir: str, interval: Interval = ALWAYS
) -> DataFrame:
    """Deduplicate and reload the days in `interval` that have facts, and return their mart rows."""
    warehouse = create_working_copy(spark, data_dir, MART, *_LOAD_INPUTS)
    days = jobs.get_days_with_facts(warehouse.snapshot()).where(
        Period.of([interval]).covers
    )
    jobs.deduplicate_and_reload(warehouse, days)
    return warehouse.read(MART, days.period)


def mart_legacy_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a legacy append-only mart to one row per hour, line item and unit."""
    warehouse = create_working_copy(spark, data_dir, MART)
    repair.consolidate_mart(warehouse)
    return warehouse.read(MART)


def mart_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart with its types refreshed from the dimensions, without reaggregating facts."""
    warehouse = _create_mart_working_copy(spark, data_dir, LINEITEMS, UNITS)
    repair.relabel_mart(warehouse)
    return warehouse.read(MART)


def mart_late_dimension_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the mart rows that were dropped because a line item or unit was still in staging."""
    warehouse = create_working_copy(
        spark, data_dir, LINEITEM_STAGING, UNIT_STAGING, *_LOAD_INPUTS
    )
    repair.recover_pending_rows(warehouse)
    return warehouse.read(MART).select(build.LOADED_COLUMNS)
