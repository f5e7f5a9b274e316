"""Time ranges for scheduling runs and filtering data.

An `Interval` is the time range of one run. `Runs` holds intervals from one schedule that a job
processes in a single pass. A `Period` is any set of timestamps, and selects rows to read or replace.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.errors import IntervalError, NotDueError
from adtally.functions.time import floor_time, timestamp_ntz_lit, sql_literal


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True, order=True)
class Interval:
    """A half-open time range from `start` (inclusive) to `end` (exclusive).

    `datetime.min` and `datetime.max` represent an unbounded start and end.
    """

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start.tzinfo or self.end.tzinfo:
            raise IntervalError(
                f"bounds are UTC wall-clock times without a zone, not {self}"
            )
        if self.start >= self.end:
            raise IntervalError(f"{self} is empty")

    def __str__(self) -> str:
        return f"[{self.start}, {self.end})"

    @property
    def length(self) -> timedelta:
        return self.end - self.start

    def contains(self, time_col: str) -> Column:
        return Period((self,)).contains(time_col)

    def extended(self, duration: timedelta) -> Interval:
        """Return a copy with the end extended by `duration`, capped at `datetime.max`."""
        return Interval(self.start, self.end + min(duration, datetime.max - self.end))

    def every(self, step: timedelta) -> Runs:
        """Split this interval into runs of length `step`."""
        if step <= timedelta(0) or self.length % step:
            raise IntervalError(f"{self} can't be cut into whole steps of {step}")
        return Runs(
            tuple(self.start + n * step for n in range(self.length // step)), step
        )

    def as_run(self) -> Runs:
        """Return this interval as a single run."""
        return self.every(self.length)

    def is_due(self, delay: timedelta, now: datetime | None = None) -> bool:
        """Return whether `delay` has elapsed since the end of the interval."""
        return self.end + delay <= (now or utc_now())

    def require_due(self, delay: timedelta, now: datetime | None = None) -> None:
        if not self.is_due(delay, now):
            raise NotDueError(f"{self} waits for late logs until {self.end + delay}")


@dataclass(frozen=True)
class Period:
    """Sorted, disjoint, non-adjacent intervals, plus null timestamps if `undated` is set."""

    intervals: tuple[Interval, ...]
    undated: bool = False

    @classmethod
    def of(cls, intervals: Iterable[Interval], undated: bool = False) -> Period:
        """Return the union of `intervals`, which may be unsorted and overlapping."""
        merged: list[Interval] = []
        for interval in sorted(intervals):
            if merged and interval.start <= merged[-1].end:
                merged[-1] = Interval(
                    merged[-1].start, max(merged[-1].end, interval.end)
                )
            else:
                merged.append(interval)
        return cls(tuple(merged), undated)

    def __bool__(self) -> bool:
        return bool(self.intervals) or self.undated

    def overlaps(self, other: Interval) -> bool:
        return any(
            iv.start < other.end and other.start < iv.end for iv in self.intervals
        )

    def covers(self, other: Interval) -> bool:
        return any(
            iv.start <= other.start and other.end <= iv.end for iv in self.intervals
        )

    def contains(self, time_col: str) -> Column:
        """Return a predicate for this period that can be pushed down to file and database scans.

        It never evaluates to null, so its negation selects exactly the remaining rows.
        """
        predicate = (
            _build_interval_predicate(f"`{time_col}`", self.intervals)
            if self.intervals
            else "false"
        )
        if self.undated:
            return F.expr(f"`{time_col}` IS NULL OR {predicate}")
        return F.expr(f"`{time_col}` IS NOT NULL AND {predicate}")


ALWAYS = Interval(datetime.min, datetime.max)
ALL_TIME = Period((ALWAYS,), undated=True)
NO_TIME = Period(())


def _build_interval_predicate(time_expr: str, intervals: Sequence[Interval]) -> str:
    """Build a binary-search SQL predicate over sorted intervals to keep its depth and cost low."""
    conditions = []
    if intervals[0].start != datetime.min:
        conditions.append(f"{time_expr} >= {sql_literal(intervals[0].start)}")
    if intervals[-1].end != datetime.max:
        conditions.append(f"{time_expr} < {sql_literal(intervals[-1].end)}")
    if mid := len(intervals) // 2:
        conditions.append(
            f"({_build_interval_predicate(time_expr, intervals[:mid])} OR {_build_interval_predicate(time_expr, intervals[mid:])})"
        )
    return " AND ".join(conditions) or "true"


def _by_time(
    time_expr: str, starts: Sequence[datetime], values: Sequence[datetime]
) -> str:
    """Build a SQL binary search for the value of the last start at or before `time_expr`."""
    mid = len(starts) // 2
    if not mid:
        return sql_literal(values[0] if values else datetime.min)
    left_expr = _by_time(time_expr, starts[:mid], values[:mid])
    right_expr = _by_time(time_expr, starts[mid:], values[mid:])
    return f"if({time_expr} < {sql_literal(starts[mid])}, {left_expr}, {right_expr})"


class Ticks(Protocol):
    """The interval boundaries of a schedule with variable-length intervals."""

    def after(self, time: datetime) -> datetime: ...


@dataclass(frozen=True)
class Runs:
    """Intervals from one schedule, in chronological order and possibly with gaps.

    `step` is either a fixed interval length or the `Ticks` that determine where each interval ends.
    """

    starts: tuple[datetime, ...]
    step: timedelta | Ticks

    def __post_init__(self) -> None:
        for previous, current in zip(self.starts, self.starts[1:]):
            if current <= previous or (
                self.are_even and (current - previous) % self.step
            ):
                raise IntervalError(
                    f"{current} doesn't follow {previous} in steps of {self.step}"
                )

    def __len__(self) -> int:
        return len(self.starts)

    def __iter__(self) -> Iterator[Interval]:
        for start in self.starts:
            yield Interval(
                start, start + self.step if self.are_even else self.step.after(start)
            )

    @property
    def are_even(self) -> bool:
        return isinstance(self.step, timedelta)

    @property
    def period(self) -> Period:
        return Period.of(self)

    def where(self, predicate: Callable[[Interval], bool]) -> Runs:
        return Runs(tuple(run.start for run in self if predicate(run)), self.step)

    def without(self, other: Runs) -> Runs:
        excluded_starts = set(other.starts)
        return self.where(lambda run: run.start not in excluded_starts)

    def batches(self, size: int) -> list[Runs]:
        """Split into consecutive batches of at most `size` runs."""
        return [
            Runs(self.starts[i : i + size], self.step)
            for i in range(0, len(self), size)
        ]

    def start_of(self, time_col: str) -> Column:
        """Return the start of the interval containing `time_col`.

        For variable-length runs, the result is valid only for timestamps within these runs.
        """
        if self.are_even:
            return floor_time(time_col, self.step, self._anchor)
        return F.expr(_by_time(f"`{time_col}`", self.starts, self.starts))

    def end_of(self, start_col: str) -> Column:
        """Return the end of the interval that begins at `start_col`."""
        if self.are_even:
            return F.col(start_col) + F.lit(self.step)
        return F.expr(
            _by_time(f"`{start_col}`", self.starts, [run.end for run in self])
        )

    def found_in(self, df: DataFrame, start_col: str = "started_at") -> Runs:
        """Return the runs whose start appears in `df`. Collects at most one row per run."""
        is_start = self.period.contains(start_col) & (
            F.col(start_col) == self.start_of(start_col)
        )
        found_starts = {
            row[0] for row in df.where(is_start).select(start_col).distinct().collect()
        }
        return self.where(lambda run: run.start in found_starts)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per run, with its bounds as `started_at` and `end_at`."""
        if self.are_even:
            count = (self.starts[-1] - self._anchor) // self.step + 1 if self else 0
            start = timestamp_ntz_lit(self._anchor) + F.lit(self.step) * F.col("id")
        else:
            count = len(self)
            literals = ", ".join(map(sql_literal, self.starts or [self._anchor]))
            start = F.expr(f"array({literals})[id]")
        return (
            spark.range(count, numPartitions=1)
            .select(start.alias("started_at"))
            .where(self.period.contains("started_at"))
            .withColumn("end_at", self.end_of("started_at"))
        )

    @property
    def _anchor(self) -> datetime:
        return self.starts[0] if self else datetime.min


@dataclass(frozen=True)
class Outcome:
    """The result of a job: which of its intervals succeeded, failed or were skipped."""

    succeeded: tuple[Interval, ...] = ()
    failed: tuple[Interval, ...] = ()
    skipped: tuple[Interval, ...] = ()

    def __str__(self) -> str:
        counts = f"{len(self.succeeded)} succeeded, {len(self.skipped)} skipped"
        return " ".join(
            [f"{counts}, {len(self.failed)} failed", *map(str, self.failed)]
        )

    def __add__(self, other: Outcome) -> Outcome:
        return Outcome(
            tuple(sorted(self.succeeded + other.succeeded)),
            tuple(sorted(self.failed + other.failed)),
            tuple(sorted(self.skipped + other.skipped)),
        )
