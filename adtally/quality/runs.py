"""Check audit logs against their job schedules."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.audit_log import counts_match, filter_by_interval_length
from adtally.dimensions.merge import RUN_START, Merge
from adtally.intervals import Runs
from adtally.operators.constraints import not_null
from adtally.operators.stacking import count_rows_per_group


def check_log_health(
    log: DataFrame, runs: Runs, target: DataFrame, time_column: str
) -> DataFrame:
    """Count log entries, clean log entries and current target rows for each scheduled run.

    `status` is 'missing' if there is no entry, 'mismatch' if none is clean, and 'ok' otherwise.
    """
    entries = filter_by_interval_length(log, runs)
    target_rows = target.where(runs.period.contains(time_column))
    counts = count_rows_per_group(
        runs.to_frame(log.sparkSession).select("started_at"),
        run_count=entries,
        clean_runs=entries.where(counts_match(log)),
        rows_now=target_rows.select(runs.start_of(time_column).alias("started_at")),
    )
    status = (
        F.when(F.col("run_count") == 0, "missing")
        .when(F.col("clean_runs") == 0, "mismatch")
        .otherwise("ok")
    )
    return counts.select(
        "started_at",
        runs.end_of("started_at").alias("end_at"),
        "run_count",
        "clean_runs",
        status.alias("status"),
        "rows_now",
    )


def check_merge_readiness(
    job: Merge,
    runs: Runs,
    staged: DataFrame,
    job_log: DataFrame,
    upstream_log: DataFrame,
    shifts_seconds: Sequence[int],
) -> DataFrame:
    """Return the status ('done', 'ready' or 'blocked') and staged row count per run and shift.

    A run is ready once the upstream job has logged an interval of the same length starting
    `shift_seconds` earlier, so a positive shift looks back in time.
    """
    counts = count_rows_per_group(
        runs.to_frame(staged.sparkSession).select("started_at"),
        own_runs=filter_by_interval_length(job_log, runs),
        staged_rows=job.with_run(staged, runs).select(
            F.col(RUN_START).alias("started_at")
        ),
    )
    shift = F.lit(timedelta(seconds=1)) * F.col("shift_seconds")
    shifted = counts.withColumn(
        "shift_seconds", F.explode(F.lit(list(shifts_seconds)))
    ).withColumn("upstream_started_at", F.col("started_at") - shift)
    upstream_runs = filter_by_interval_length(upstream_log, runs).select(
        F.col("started_at").alias("finished")
    )
    status = (
        F.when(F.col("own_runs") > 0, "done")
        .when(not_null("finished"), "ready")
        .otherwise("blocked")
    )
    return shifted.join(
        upstream_runs.distinct(),
        F.col("upstream_started_at") == F.col("finished"),
        "left",
    ).select(
        "started_at",
        "shift_seconds",
        "upstream_started_at",
        status.alias("status"),
        "staged_rows",
    )
