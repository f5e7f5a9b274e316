"""Storage-independent planning of upserts from a staging table into a dimension.

A run selects the staged rows whose `updated_at` falls in its interval, deduplicates them by key and
upserts them. Multiple runs are computed in a single pass, with the same result as running them
sequentially: each key ends up with the row selected by the last run that processed it.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.errors import SettingError
from adtally.functions.time import timestamp_ntz_lit
from adtally.intervals import Interval, Outcome, Period, Runs
from adtally.operators.constraints import not_null
from adtally.operators.dedup import get_first_per_key
from adtally.operators.stacking import count_rows_per_group, union_by_name
from adtally.operators.upsert import filter_newer_changes
from adtally.tables import TIME, Table, merge_log_table

log = logging.getLogger(__name__)

CHANGE_TIME = "updated_at"
RUN_START = "_run_start"

Keep = Literal["earliest", "latest"]
NullKeys = Literal["fail", "set_aside"]


@dataclass(frozen=True)
class Merge:
    """Configuration for merging the changes in `staging` into `destination`.

    keys: the columns that uniquely identify a row.
    start_date: the start of the job's first run, which also loads all older changes.
    keep: which change to keep per key within a run. Only "latest" keeps the dimension in sync with
        its source; "earliest" stores the key's first change in the interval.
    null_keys: whether a change with a null key fails its run or is moved to a quarantine table.
    only_if_newer: only overwrite a stored row with a newer change. Otherwise the staged change
        always overwrites it, which is correct only if runs execute in chronological order.
    stop_at_failure: skip all remaining runs after the first failure.
    """

    destination: Table
    staging: Table
    keys: tuple[str, ...] = ("id",)
    start_date: datetime | None = None
    keep: Keep = "earliest"
    null_keys: NullKeys = "fail"
    only_if_newer: bool = False
    stop_at_failure: bool = False

    def __post_init__(self) -> None:
        self.destination.require_schema(self.staging.schema)
        if (
            self.staging.time_column != CHANGE_TIME
            or self.staging.types[CHANGE_TIME] != TIME
        ):
            raise SettingError(
                f"{self.staging.name} is not stored by a zone-less {CHANGE_TIME}"
            )
        if not self.keys or not set(self.keys) <= set(self.staging.columns):
            raise SettingError(
                f"{list(self.keys)} are not key columns of {self.staging.name}"
            )
        for value, choices in (
            (self.keep, get_args(Keep)),
            (self.null_keys, get_args(NullKeys)),
        ):
            if value not in choices:
                raise SettingError(f"{value!r} is not one of {choices}")

    @property
    def log(self) -> Table:
        return merge_log_table(self.destination.name)

    def scope(self, runs: Runs) -> Period:
        """Return the period of change timestamps covered by `runs`."""
        return Period.of(
            Interval(datetime.min, run.end) if run.start == self.start_date else run
            for run in runs
        )

    def with_run(self, df: DataFrame, runs: Runs) -> DataFrame:
        """Filter `df` to the scope of `runs` and add each row's run start as `RUN_START`."""
        run_start = runs.start_of(CHANGE_TIME)
        if self.start_date in runs.starts:
            run_start = F.greatest(run_start, timestamp_ntz_lit(self.start_date))
        return df.where(self.scope(runs).contains(CHANGE_TIME)).withColumn(
            RUN_START, run_start
        )

    def order(self) -> list[Column]:
        """Return a total ordering of a key's changes, with the row to keep first.

        Change logs have no sequence number, so timestamp ties are broken by the remaining columns
        in schema order. This makes the result independent of row order and partitioning.
        """
        time_order = F.asc_nulls_last if self.keep == "earliest" else F.desc_nulls_last
        tiebreakers = [
            c for c in self.destination.columns if c not in (*self.keys, CHANGE_TIME)
        ]
        return [time_order(CHANGE_TIME), *map(F.asc_nulls_last, tiebreakers)]


@dataclass(frozen=True)
class MergePlan:
    """The planned effect of a job's `succeeded` runs on the `stored` and `staged` rows."""

    job: Merge
    succeeded: Runs
    failed: Runs
    stored: DataFrame
    staged: DataFrame

    @property
    def consumed(self) -> Period:
        """The period of change timestamps to delete from the staging table."""
        return self.job.scope(self.succeeded)

    def without(self, runs: Runs) -> MergePlan:
        """Return a plan that skips `runs`, e.g. because an upstream job failed on them."""
        succeeded = self.succeeded.without(runs)
        failed = self.failed.without(runs)
        return replace(self, succeeded=succeeded, failed=failed)

    def outcome(self, requested_runs: Runs) -> Outcome:
        """Return the outcome of `requested_runs`. Runs not in the plan count as skipped."""
        skipped = requested_runs.without(self.succeeded).without(self.failed)
        return Outcome(tuple(self.succeeded), tuple(self.failed), tuple(skipped))

    def winners(self) -> DataFrame:
        """Return the final rows to upsert, one per changed key."""
        order = [F.desc(RUN_START), *self.job.order()]
        return self._effective(
            get_first_per_key(self._changes(), self.job.keys, order)
        ).drop(RUN_START)

    def winners_by_run(self) -> DataFrame:
        """Return the rows each run upserts, with the run's start in the `RUN_START` column."""
        keys = [*self.job.keys, RUN_START]
        return self._effective(
            get_first_per_key(self._changes(), keys, self.job.order())
        )

    def set_aside(self) -> DataFrame:
        """Return the consumed rows to quarantine, with their reject reason."""
        return null_key_rejects(
            self.staged.where(self.consumed.contains(CHANGE_TIME)), self.job
        )

    def audit(self, written: DataFrame) -> DataFrame:
        """Return one audit row per run: its staged key count and post-merge in-scope row count.

        The last run is counted against `written`, the actual destination data, so that a bad write
        shows up in the log. Earlier states are never persisted, so their counts are derived.
        """
        job, runs = self.job, self.succeeded
        change_time = (F.min if job.keep == "earliest" else F.max)(CHANGE_TIME)
        keys_df = (
            self._changes()
            .groupBy(*job.keys, RUN_START)
            .agg(change_time.alias("_winning_time"))
        )
        keys_df = keys_df.withColumn(CHANGE_TIME, F.col("_winning_time"))
        last_run = Runs(runs.starts[-1:], runs.step)
        in_scope_df = job.with_run(written, last_run).select(RUN_START)
        if earlier_runs := runs.without(last_run):
            in_scope_df = union_by_name(
                in_scope_df, self._rows_after(earlier_runs, keys_df)
            )

        runs_df = runs.to_frame(self.stored.sparkSession).select(
            F.col("started_at").alias(RUN_START)
        )
        counts_df = count_rows_per_group(
            runs_df, staging_count=keys_df, query_count=in_scope_df
        )
        bounds = {"started_at": F.col(RUN_START), "end_at": runs.end_of(RUN_START)}
        return job.log.conform(counts_df.withColumns(bounds))

    def _rows_after(self, runs: Runs, keys_df: DataFrame) -> DataFrame:
        """Return `RUN_START` for every row in a run's scope immediately after that run.

        These are the rows the run upserted, plus the original rows in its scope that neither it
        nor an earlier run has overwritten.
        """
        applied_df = self._effective(keys_df)
        join_conditions = [
            F.col(f"old.{key}") == F.col(f"new.{key}") for key in self.job.keys
        ]
        join_conditions.append(F.col(f"new.{RUN_START}") <= F.col(f"old.{RUN_START}"))
        original_df = self.job.with_run(self.stored, runs).alias("old")
        unchanged_df = original_df.join(
            applied_df.alias("new"), join_conditions, "left_anti"
        )
        upserted_df = applied_df.where(self.job.scope(runs).contains(CHANGE_TIME))
        return union_by_name(
            upserted_df.select(RUN_START), unchanged_df.select(RUN_START)
        )

    def _changes(self) -> DataFrame:
        return self.job.with_run(
            self.staged.where(not_null(*self.job.keys)), self.succeeded
        )

    def _effective(self, changes_df: DataFrame) -> DataFrame:
        if not self.job.only_if_newer:
            return changes_df
        return filter_newer_changes(changes_df, self.stored, self.job.keys, CHANGE_TIME)


def plan_merge(
    job: Merge, runs: Runs, stored_df: DataFrame, staged_df: DataFrame
) -> MergePlan:
    """Identify the runs that fail on a null key and build a merge plan for the rest.

    Only the null-key check reads data, and file statistics let it skip files without null keys.
    """
    if job.start_date and runs and runs.starts[0] < job.start_date:
        raise SettingError(
            f"the merge into {job.destination.name} starts on {job.start_date}"
        )
    failed = Runs((), runs.step)
    if job.null_keys == "fail":
        failed = runs.found_in(
            job.with_run(staged_df.where(~not_null(*job.keys)), runs), RUN_START
        )
    if failed and job.stop_at_failure:
        failed = Runs(failed.starts[:1], runs.step)
        runs = runs.where(lambda run: run.start < failed.starts[0])
    for run in failed:
        log.warning("not merging %s: %s has a null key there", run, job.staging.name)
    return MergePlan(job, runs.without(failed), failed, stored_df, staged_df)


def null_key_rejects(staged_df: DataFrame, job: Merge) -> DataFrame:
    """Return staged rows with a null key column, adding a reject reason for quarantine."""
    return staged_df.where(~not_null(*job.keys)).withColumn(
        "reject_reason", F.lit("null key")
    )


def invalid_change_rejects(changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return changes with a null key or timestamp, adding a reject reason for quarantine."""
    reason = F.when(not_null(*keys), "null time").otherwise("null key")
    return changes_df.where(~not_null(*keys, CHANGE_TIME)).withColumn(
        "reject_reason", reason
    )
