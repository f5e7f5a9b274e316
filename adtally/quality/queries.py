"""Predefined data quality checks for the tables in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.audit_log import logged_span
from adtally.dimensions.queries import UNIT_MERGE
from adtally.functions.time import DAY, HOUR
from adtally.intervals import ALWAYS, Interval, Period, Runs
from adtally.mart.build import read_facts
from adtally.mart.jobs import get_days_with_facts, load_mart
from adtally.operators.joins import filter_in_intervals
from adtally.operators.stacking import union_with_source
from adtally.quality import facts, mart
from adtally.quality.recheck import reload_inconsistent_days
from adtally.quality.runs import check_log_health, check_merge_readiness
from adtally.quality.traffic import detect_traffic_anomalies, extend_with_history
from adtally.schedules import DAILY_RUNS, FORTNIGHT, HOURLY_RUNS
from adtally.sources.datasets import open_tables, create_working_copy
from adtally.tables import (
    CLICKS,
    DIMENSIONS,
    IMPRESSIONS,
    LINEITEM_LOG,
    LINEITEMS,
    MART,
    MART_LOG,
    UNIT_LOG,
    UNIT_STAGING,
    UNITS,
)

SECOND_WEEK = Interval(FORTNIGHT.end - 7 * DAY, FORTNIGHT.end)


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report facts excluded from the mart by a missing dimension row, with the reason."""
    tables = open_tables(spark, data_dir)
    id_statuses = [
        facts.get_id_statuses(tables.read(d.table), tables.read(d.staging))
        for d in DIMENSIONS
    ]
    return facts.find_orphan_facts(read_facts(tables), *id_statuses)


def duplicate_fact_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate log rows inflate counts and revenue, per day and line item."""
    return facts.compute_duplicate_impact(read_facts(open_tables(spark, data_dir)))


def unit_traffic_anomalies(
    spark: SparkSession, data_dir: str, interval: Interval = SECOND_WEEK
) -> DataFrame:
    """Find hourly impression spikes and drops per unit, which may indicate floods or lost logs."""
    read_period = Period.of([extend_with_history(interval)])
    return detect_traffic_anomalies(
        open_tables(spark, data_dir).read(IMPRESSIONS, read_period), interval
    )


def fact_mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per day that the mart and the orphan facts together account for all facts."""
    tables = open_tables(spark, data_dir)
    return mart.reconcile_days(
        read_facts(tables),
        tables.read(LINEITEMS),
        tables.read(UNITS),
        tables.read(MART),
    )


def mart_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, extra, duplicate or mismatched mart keys for the days in the audit log."""
    tables = open_tables(spark, data_dir)
    log = tables.read(MART_LOG)
    span = logged_span(log)
    # Include every hour that starts inside the span in full, even if the span ends mid-hour.
    fact_period = Period.of(interval.extended(HOUR) for interval in span.intervals)
    lineitems = tables.read(LINEITEMS)
    units = tables.read(UNITS)
    stored_mart = tables.read(MART, span)
    mismatches = mart.find_mart_mismatches(
        read_facts(tables, fact_period), lineitems, units, stored_mart
    )
    return filter_in_intervals(mismatches, "data_at", log)


def mart_recheck(
    spark: SparkSession, data_dir: str, within: Interval = ALWAYS
) -> DataFrame:
    """Return a working copy of the mart after reloading each inconsistent day that has facts."""
    warehouse = create_working_copy(
        spark, data_dir, IMPRESSIONS, CLICKS, LINEITEMS, UNITS, MART
    )
    days = get_days_with_facts(warehouse.snapshot()).where(Period.of([within]).covers)
    reload_inconsistent_days(warehouse, days)
    return warehouse.read(MART)


def mart_restatement(
    spark: SparkSession, data_dir: str, days: Runs = DAILY_RUNS
) -> DataFrame:
    """Report how reloading `days` changes the daily totals that each line item is billed on."""
    warehouse = create_working_copy(
        spark, data_dir, IMPRESSIONS, CLICKS, LINEITEMS, UNITS, MART
    )
    mart_before = warehouse.read(MART, days.period)
    load_mart(warehouse, days)
    return mart.find_restatements(mart_before, warehouse.read(MART, days.period))


def audit_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all three audit logs for missing, repeated or mismatched runs, and recount the rows."""
    tables = open_tables(spark, data_dir)
    jobs = (
        (LINEITEMS, "updated_at", LINEITEM_LOG, HOURLY_RUNS),
        (UNITS, "updated_at", UNIT_LOG, HOURLY_RUNS),
        (MART, "data_at", MART_LOG, DAILY_RUNS),
    )
    health_by_target = {
        target.name: check_log_health(
            tables.read(log), runs, tables.read(target), time_column
        )
        for target, time_column, log, runs in jobs
    }
    return union_with_source("target", health_by_target)


def upstream_readiness(
    spark: SparkSession,
    data_dir: str,
    runs: Runs = HOURLY_RUNS,
    shifts_seconds: tuple[int, ...] = (-3600, 0, 3600),
) -> DataFrame:
    """Check each hourly unit merge's line item merge dependency and count its staged changes."""
    tables = open_tables(spark, data_dir)
    staged = tables.read(UNIT_STAGING, UNIT_MERGE.scope(runs))
    job_log = tables.read(UNIT_LOG)
    upstream_log = tables.read(LINEITEM_LOG)
    return check_merge_readiness(
        UNIT_MERGE, runs, staged, job_log, upstream_log, shifts_seconds
    )
