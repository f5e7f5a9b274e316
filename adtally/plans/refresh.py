"""Daily warehouse refresh: merge the line items, merge the units, then load the mart.

The days in a commit are processed as one batch. Their merges are planned together, which also
gives each id's type on each day, and the facts are read only once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.audit_log import clean_runs, logged_span
from adtally.dimensions.jobs import apply_merge, merge_runs, plan_in
from adtally.dimensions.merge import RUN_START, Merge, MergePlan
from adtally.functions.time import timestamp_ntz_lit
from adtally.intervals import Outcome, Runs
from adtally.mart.build import aggregate_hourly, read_facts
from adtally.mart.jobs import LOG_DELAY, replace_and_log, validate_load_intervals
from adtally.operators.joins import join_summary
from adtally.operators.stacking import union_by_name
from adtally.sources.warehouse import Snapshot, Transaction, Warehouse
from adtally.tables import (
    DIMENSIONS,
    IMPRESSIONS,
    LINEITEMS,
    MART,
    MART_LOG,
    UNITS,
    Dimension,
)

# An interruption loses at most one commit. Large days are committed singly; small ones are batched.
BYTES_PER_COMMIT = 1 << 30
MAX_DAYS_PER_COMMIT = 7


def refresh_warehouse(
    warehouse: Warehouse,
    days: Runs,
    start_date: datetime | None = None,
    *,
    days_per_commit: int | None = None,
    now: datetime | None = None,
) -> dict[str, Outcome]:
    """Run both dimension merges and the mart load for `days`, and return each table's outcome.

    The merges for `start_date` also include all earlier changes. A failed line item merge skips
    that day's unit merge; the mart is always loaded, using the dimensions' state at that point.

    Each job processes only the days missing from its own audit log, so a restart resumes unfinished
    work. A day that is merged out of order never overwrites a newer row.
    """
    validate_load_intervals(days, LOG_DELAY, now)
    outcomes = {}
    in_order_days = {}
    eligible_days = days
    for dimension in DIMENSIONS:
        job = Merge(dimension.table, dimension.staging, start_date=start_date)
        backfill_days = _get_days_through_last_run(
            warehouse.snapshot(), job, eligible_days
        )
        outcome = Outcome(skipped=tuple(days.without(eligible_days)))
        if backfill_days:
            outcome += merge_runs(
                warehouse, replace(job, only_if_newer=True), backfill_days, resume=True
            )
        outcomes[dimension.table.name], in_order_days[job] = (
            outcome,
            eligible_days.without(backfill_days),
        )
        eligible_days = eligible_days.where(lambda day: day not in outcome.failed)

    outcomes[MART.name] = Outcome()
    for batch in days.batches(
        days_per_commit or _choose_days_per_commit(warehouse.snapshot(), days)
    ):
        with warehouse.transaction(LINEITEMS, UNITS) as tx:
            for name, outcome in _refresh_batch(tx, batch, in_order_days).items():
                outcomes[name] += outcome
    return outcomes


def _get_days_through_last_run(tables: Snapshot, job: Merge, days: Runs) -> Runs:
    """Return the days that end no later than the job's last logged run, processed or not."""
    logged_spans = (
        logged_span(tables.read(job.log)).intervals if tables.parts(job.log) else ()
    )
    return days.where(lambda day: any(day.end <= span.end for span in logged_spans))


def _choose_days_per_commit(tables: Snapshot, days: Runs) -> int:
    batch_size = (
        BYTES_PER_COMMIT * len(days) // max(tables.size(IMPRESSIONS, days.period), 1)
    )
    return max(1, min(batch_size, MAX_DAYS_PER_COMMIT))


def _refresh_batch(
    tx: Transaction, days: Runs, in_order_days: dict[Merge, Runs]
) -> dict[str, Outcome]:
    """Refresh `days` in one transaction, limiting each merge to its days in `in_order_days`."""
    requested = {
        job: allowed.where(days.period.covers) for job, allowed in in_order_days.items()
    }
    loaded_days, lineitem_plan, unit_plan = tx.side_by_side(
        lambda: clean_runs(tx.read(MART_LOG), days),
        *(
            partial(plan_in, tx, job, runs, resume=True)
            for job, runs in requested.items()
        ),
    )
    plans = (lineitem_plan, unit_plan.without(lineitem_plan.failed))
    pending_days = days.without(loaded_days)
    merges = (partial(apply_merge, tx, plan) for plan in plans)
    tx.side_by_side(*merges, partial(_load_mart, tx, pending_days, plans))
    outcomes = {
        plan.job.destination.name: plan.outcome(requested[plan.job]) for plan in plans
    }
    return {
        **outcomes,
        MART.name: Outcome(succeeded=tuple(pending_days), skipped=tuple(loaded_days)),
    }


def _load_mart(tx: Transaction, days: Runs, plans: Sequence[MergePlan]) -> None:
    if not days:
        return
    totals = aggregate_hourly(read_facts(tx, days.period))
    for dimension, plan in zip(DIMENSIONS, plans):
        totals = _join_label_as_of_day(totals, dimension, plan)
    replace_and_log(tx, MART, days, MART.conform(totals))


def _join_label_as_of_day(
    totals: DataFrame, dimension: Dimension, plan: MergePlan
) -> DataFrame:
    """Join each total to its dimension label as of that day's merge, dropping unmatched rows.

    An id has at most one version per merged day, so the join fan-out is small.
    """
    versions = union_by_name(
        plan.stored.withColumn(RUN_START, timestamp_ntz_lit(datetime.min)),
        plan.winners_by_run(),
    )
    next_change = F.lead(RUN_START).over(Window.partitionBy("id").orderBy(RUN_START))
    valid_to = F.coalesce(next_change, timestamp_ntz_lit(datetime.max)).alias("until")
    labels = versions.select(
        F.col("id").alias(dimension.fact_key), dimension.label, RUN_START, valid_to
    )
    is_effective = (F.col(RUN_START) <= F.col("data_at")) & (
        F.col("data_at") < F.col("until")
    )
    labelled = join_summary(totals, labels, dimension.fact_key).where(is_effective)
    return labelled.select(*totals.columns, dimension.label)
