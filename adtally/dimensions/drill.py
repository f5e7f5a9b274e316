"""A fault-injection drill that verifies, on a copy of real tables, that a merge is safe to retry."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.dimensions.jobs import merge_runs
from adtally.dimensions.merge import Merge
from adtally.intervals import Interval
from adtally.operators.stacking import union_by_name
from adtally.sources.warehouse import Snapshot, Warehouse
from adtally.tables import Table


class InjectedFailure(Exception):
    """Raised to simulate a job failure during a recovery drill."""


class FaultInjectingWarehouse(Warehouse):
    """A handle on `warehouse` that raises `InjectedFailure` as soon as a job has written `table`."""

    def __init__(self, warehouse: Warehouse, table: Table) -> None:
        super().__init__(warehouse.spark, warehouse.root.path, overlap_writes=False)
        self._last_table = table.name

    def after_write(self, table: Table) -> None:
        if table.name == self._last_table:
            raise InjectedFailure(f"stopped after writing {table.name}")


def run_recovery_drill(
    warehouse: Warehouse, job: Merge, interval: Interval
) -> DataFrame:
    """Fail a run after it writes the dimension, retry it, then rerun the completed interval.

    Returns the audit rows added by the retry (`run_no` 1) and the rerun (2), each with the resulting
    dimension and staging row counts. A correct job logs each of the two runs exactly once.
    """
    run = interval.as_run()
    with suppress(InjectedFailure):
        merge_runs(
            FaultInjectingWarehouse(warehouse, job.destination),
            job,
            run,
            run_id="drill-1",
        )

    reports = []
    for run_no in (1, 2):
        before = warehouse.snapshot()
        merge_runs(warehouse, job, run, run_id=f"drill-{run_no}")
        reports.append(_build_run_report(job, run_no, before, warehouse.snapshot()))
    return union_by_name(*reports)


def _build_run_report(
    job: Merge, run_no: int, before: Snapshot, after: Snapshot
) -> DataFrame:
    new_audit_df = after.read(job.log).exceptAll(before.read(job.log))
    return new_audit_df.select(
        F.lit(run_no).alias("run_no"),
        "*",
        after.read(job.destination).agg(F.count("*")).scalar().alias("dimension_rows"),
        after.read(job.staging).agg(F.count("*")).scalar().alias("staging_rows"),
    )
