"""CLI command handlers. Each handler's docstring is used as its help text."""

from __future__ import annotations

from argparse import Namespace
from dataclasses import replace
from functools import partial

from pyspark.sql import SparkSession

from adtally.catalog import with_interval, discover_queries
from adtally.database.connection import Database
from adtally.database.sync import sync_job
from adtally.dimensions import jobs as dimension_jobs
from adtally.dimensions.deletes import merge_change_log
from adtally.dimensions.merge import Merge
from adtally.errors import ConstraintError, SettingError
from adtally.functions.time import DAY, HOUR
from adtally.ingest.fact_logs import ingest_csv
from adtally.ingest.initial_load import load_from_database, load_warehouse
from adtally.ingest.parquet_files import append_parquet
from adtally.ingest.verification import verify_load
from adtally.intervals import Interval, Outcome, Period
from adtally.mart import jobs as mart_jobs
from adtally.mart import repair
from adtally.plans.job_files import load_jobs
from adtally.plans.refresh import refresh_warehouse
from adtally.plans.runner import run_job
from adtally.quality.recheck import reload_inconsistent_days
from adtally.sketches.reach import summarize_unit_audiences
from adtally.sources import maintenance
from adtally.sources.datasets import open_tables
from adtally.sources.warehouse import Warehouse
from adtally.streaming.jobs import STREAMS
from adtally.streaming.mart import publish_live_mart
from adtally.streaming.runtime import LandingZone
from adtally.tables import (
    CLICKS,
    DIMENSIONS,
    IMPRESSIONS,
    LINEITEM_CHANGE_LOG,
    LINEITEM_STAGING,
    LINEITEMS,
    MART,
    UNIT_STAGING,
)

Outcomes = dict[str, Outcome]

STEPS = {"hour": HOUR, "day": DAY}
LOG_TABLES = {
    table.name: table for table in (IMPRESSIONS, CLICKS, LINEITEM_STAGING, UNIT_STAGING)
}
MERGES = {dim.table.name: Merge(dim.table, dim.staging) for dim in DIMENSIONS}
DRAINS = {
    "late": dimension_jobs.sweep_late_changes,
    "last-write-wins": dimension_jobs.merge_whole_staging,
    "unambiguous": dimension_jobs.load_unambiguous_changes,
    "strict": partial(dimension_jobs.load_unambiguous_changes, strict=True),
}
REPAIRS = {
    "consolidate": repair.consolidate_mart,
    "relabel": repair.relabel_mart,
    "recover-pending": repair.recover_pending_rows,
}


def init(spark: SparkSession, options: Namespace) -> None:
    """Create the ten tables from Parquet exports or from a database."""
    warehouse = Warehouse(spark, options.warehouse)
    if options.connection:
        counts_df = load_from_database(
            warehouse, Database.named(spark, options.connection)
        )
    else:
        counts_df = load_warehouse(warehouse, options.exports)
    counts_df.show(truncate=False)


def verify(spark: SparkSession, options: Namespace) -> None:
    """Check that the ten tables hold the same rows as Parquet exports or a database."""
    if options.connection:
        source = Database.named(spark, options.connection)
    else:
        source = open_tables(spark, options.exports)
    comparison_df = verify_load(source, Warehouse(spark, options.warehouse).snapshot())
    mismatches = (
        comparison_df.where("NOT is_equal").orderBy("table_name", "day_start").collect()
    )
    for table_name, day_start, source_count, target_count, _ in mismatches:
        print(
            f"{table_name}, day {day_start}: {source_count} rows there, {target_count} here"
        )
    if mismatches:
        raise ConstraintError("the warehouse differs from its source")


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Append new CSV files to a fact or staging table."""
    ingest_csv(
        Warehouse(spark, options.warehouse), LOG_TABLES[options.table], options.source
    )


def append(spark: SparkSession, options: Namespace) -> None:
    """Append Parquet files to any table, creating it if it doesn't exist."""
    warehouse = Warehouse(spark, options.warehouse)
    append_parquet(
        warehouse, options.table, options.source, options.time_column, options.run_id
    )


def run(spark: SparkSession, options: Namespace) -> Outcomes:
    """Execute the pending runs of the jobs defined in the job files."""
    warehouse = Warehouse(spark, options.warehouse)
    jobs = load_jobs(options.jobs)
    return {
        name: run_job(warehouse, jobs, name, _range(options), again=options.again)
        for name in options.names or jobs
    }


def sync(spark: SparkSession, options: Namespace) -> Outcomes:
    """Execute pending job runs against the databases configured in the job files."""
    jobs = load_jobs(options.jobs)
    return {
        name: sync_job(spark, jobs, name, _range(options), again=options.again)
        for name in options.names
        or [job.name for job in jobs.values() if job.connection]
    }


def merge(spark: SparkSession, options: Namespace) -> Outcomes:
    """Merge the staged changes for one or more intervals into a dimension."""
    job = replace(
        MERGES[options.dimension],
        start_date=options.start_date,
        keep=options.keep,
        null_keys=options.null_keys,
        only_if_newer=options.only_if_newer,
    )
    warehouse = Warehouse(spark, options.warehouse)
    interval = _range(options)
    runs = interval.every(STEPS[options.every]) if options.every else interval.as_run()
    retry_kwargs = {"resume": options.resume, "run_id": options.run_id}
    return {
        options.dimension: dimension_jobs.merge_runs(
            warehouse, job, runs, **retry_kwargs
        )
    }


def recover(spark: SparkSession, options: Namespace) -> Outcomes:
    """Retry the merge intervals in a range that failed on null ids, quarantining those rows."""
    warehouse = Warehouse(spark, options.warehouse)
    job = replace(MERGES[options.dimension], start_date=options.start_date)
    runs = _range(options).every(STEPS[options.every])
    return {options.dimension: dimension_jobs.recover_failed_runs(warehouse, job, runs)}


def drain(spark: SparkSession, options: Namespace) -> None:
    """Merge late-arriving changes or all staged changes, without specifying an interval."""
    kwargs = {"columns": options.columns} if options.columns else {}
    if kwargs and options.mode not in ("unambiguous", "strict"):
        raise SettingError(f"--columns doesn't go with {options.mode}")
    DRAINS[options.mode](
        Warehouse(spark, options.warehouse), MERGES[options.dimension], **kwargs
    )


def merge_deletes(spark: SparkSession, options: Namespace) -> None:
    """Merge the sequenced line item change log, including deletes."""
    warehouse = Warehouse(spark, options.warehouse)
    merge_change_log(warehouse, LINEITEMS, LINEITEM_CHANGE_LOG, options.run_id)


def load_mart(spark: SparkSession, options: Namespace) -> Outcomes:
    """Rebuild a time range of the mart from the fact tables, logging whole days separately."""
    warehouse = Warehouse(spark, options.warehouse)
    interval = _range(options)
    runs = interval.as_run() if interval.length % DAY else interval.every(DAY)
    retry_kwargs = {"resume": options.resume, "run_id": options.run_id}
    return {MART.name: mart_jobs.load_mart(warehouse, runs, **retry_kwargs)}


def append_mart(spark: SparkSession, options: Namespace) -> None:
    """Append an interval's impressions and clicks to the mart as separate rows."""
    warehouse = Warehouse(spark, options.warehouse)
    mart_jobs.append_to_mart(warehouse, _range(options), run_id=options.run_id)


def recheck_mart(spark: SparkSession, options: Namespace) -> Outcomes:
    """Reload the days in a range where the mart no longer matches the fact tables."""
    warehouse = Warehouse(spark, options.warehouse)
    return {MART.name: reload_inconsistent_days(warehouse, _range(options).every(DAY))}


def remove_repeats(spark: SparkSession, options: Namespace) -> Outcomes:
    """Deduplicate impressions and clicks for a range of days, and reload those days."""
    warehouse = Warehouse(spark, options.warehouse)
    return {
        MART.name: mart_jobs.deduplicate_and_reload(
            warehouse, _range(options).every(DAY)
        )
    }


def summarize_audiences(spark: SparkSession, options: Namespace) -> None:
    """Store the daily audience sketches of each unit for a range of days."""
    summarize_unit_audiences(
        Warehouse(spark, options.warehouse), Period.of([_range(options)])
    )


def repair_mart(spark: SparkSession, options: Namespace) -> None:
    """Repair the existing mart without reloading it."""
    REPAIRS[options.repair](Warehouse(spark, options.warehouse))


def refresh(spark: SparkSession, options: Namespace) -> Outcomes:
    """Run both dimension merges and the mart load for each unfinished day in a range."""
    warehouse = Warehouse(spark, options.warehouse)
    return refresh_warehouse(warehouse, _range(options).every(DAY), options.start_date)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Process the available files in a landing directory, or keep polling it for new ones."""
    landing_zone = LandingZone(
        spark, options.source, options.files_per_batch, options.every
    )
    STREAMS[options.name](
        Warehouse(spark, options.warehouse), landing_zone
    ).awaitTermination()


def publish_mart(spark: SparkSession, options: Namespace) -> None:
    """Publish a time range of the warehouse stream's live mart to the mart table."""
    publish_live_mart(Warehouse(spark, options.warehouse), Period.of([_range(options)]))


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the small data directories created by appends. Merged tables never need this."""
    warehouse = Warehouse(spark, options.warehouse)
    for table in warehouse.snapshot().manifest.tables.values():
        if not table.key:
            maintenance.compact(warehouse, table)


def superseded(spark: SparkSession, options: Namespace) -> None:
    """List the data directories referenced only by old versions. Nothing is deleted."""
    warehouse = Warehouse(spark, options.warehouse)
    for path in maintenance.list_superseded_folders(
        warehouse, options.keep_versions, options.since
    ):
        print(path)


def query(spark: SparkSession, options: Namespace) -> None:
    """Preview a built-in query or write its full result. The source data is never modified."""
    query_fn = discover_queries()[options.name]
    if options.range:
        query_fn = with_interval(query_fn, Interval(*options.range))
    result_df = query_fn(spark, options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _range(options: Namespace) -> Interval:
    return Interval(options.start, options.end)
