"""JSON manifest that records which Parquet directories make up each table."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adtally.functions.time import DAY, DAY_OFFSET, MICROSECOND
from adtally.intervals import ALL_TIME, Interval, Period
from adtally.tables import Table

# Spark's partition directory name for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def day_partition_value(time_column: str) -> Column:
    """Return the daily partition value: the start date of the mart day containing the timestamp.

    Sentinel timestamps outside the supported date range are clamped to its first or last day.
    """
    day = (F.col(time_column) - F.lit(DAY_OFFSET)).cast("date")
    min_date, max_date = (
        F.to_date(F.lit(bound.isoformat())) for bound in (date.min, date.max)
    )
    return F.when(
        F.isnotnull(time_column), F.least(F.greatest(day, min_date), max_date)
    )


def partitions_to_period(labels: Iterable[str]) -> Period:
    """Return the period covered by the given daily partition labels."""
    labels = set(labels)
    return Period.of(
        map(_partition_to_interval, labels - {NULL_PARTITION}),
        undated=NULL_PARTITION in labels,
    )


def is_within_one_day(period: Period) -> bool:
    """Return whether `period` falls within a single mart day."""
    if period.undated or not period.intervals:
        return not period.intervals
    first_ts = period.intervals[0].start
    last_ts = period.intervals[-1].end - MICROSECOND
    return (
        len({(ts - datetime.min - DAY_OFFSET) // DAY for ts in (first_ts, last_ts)})
        == 1
    )


def _partition_to_interval(label: str) -> Interval:
    start = datetime.fromisoformat(label) + DAY_OFFSET
    return Interval(
        datetime.min if start.date() == date.min else start,
        datetime.max if start.date() == date.max else start + DAY,
    )


@dataclass(frozen=True)
class Part:
    """An immutable set of Parquet files. If `day` is set, all rows belong to that partition."""

    path: str
    day: str | None = None

    def overlaps(self, period: Period) -> bool:
        """Return whether this part may contain rows in `period`."""
        if self.day is None:
            return bool(period)
        return (
            period.undated
            if self.day == NULL_PARTITION
            else period.overlaps(_partition_to_interval(self.day))
        )

    def lies_in(self, period: Period) -> bool:
        """Return whether all rows are guaranteed to fall within `period`."""
        if self.day is None:
            return period == ALL_TIME
        return (
            period.undated
            if self.day == NULL_PARTITION
            else period.covers(_partition_to_interval(self.day))
        )


@dataclass(frozen=True)
class Manifest:
    """Table definitions, their parts, and commit markers for runs and streaming batches."""

    tables: dict[str, Table] = field(default_factory=dict)
    parts: dict[str, tuple[Part, ...]] = field(default_factory=dict)
    last_runs: dict[str, str] = field(default_factory=dict)

    def with_table(self, table: Table, parts: Iterable[Part]) -> Manifest:
        return Manifest(
            {**self.tables, table.name: table},
            {**self.parts, table.name: tuple(parts)},
            self.last_runs,
        )

    def with_run(self, writer: str, run_id: str) -> Manifest:
        return Manifest(self.tables, self.parts, {**self.last_runs, writer: run_id})

    def to_json(self, root: str) -> str:
        """Serialize to JSON, making paths under `root` relative so the warehouse can be moved or copied."""
        tables = {
            name: {
                "schema": table.schema.jsonValue(),
                "key": table.key,
                "time_column": table.time_column,
                "parts": [
                    (_to_relative_path(part.path, root), part.day)
                    for part in self.parts[name]
                ],
            }
            for name, table in self.tables.items()
        }
        return json.dumps({"tables": tables, "last_runs": self.last_runs})

    @classmethod
    def from_json(cls, text: str, root: str) -> Manifest:
        payload = json.loads(text)
        manifest = cls(last_runs=payload["last_runs"])
        for name, entry in payload["tables"].items():
            schema = StructType.fromJson(entry["schema"])
            table = Table(name, schema, tuple(entry["key"]), entry["time_column"])
            parts = (
                Part(_to_absolute_path(path, root), day) for path, day in entry["parts"]
            )
            manifest = manifest.with_table(table, parts)
        return manifest


def _to_relative_path(path: str, root: str) -> str:
    return f".{path.removeprefix(root)}" if path.startswith(f"{root}/") else path


def _to_absolute_path(path: str, root: str) -> str:
    return f"{root}{path.removeprefix('.')}" if path.startswith("./") else path
