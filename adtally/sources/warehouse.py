"""Parquet tables with atomic multi-table commits.

A merge must update a dimension, its audit log and its staging table atomically. Plain Parquet has
no transactions, so jobs write only to new folders and commit by publishing a versioned manifest
that lists the current folders of every table::

    <root>/<table>/<write id>/[mart_day=<date>/]part-*.parquet
    <root>/_versions/<number>/manifest.json

A run that stops before committing leaves no changes visible to readers or retries.
"""

from __future__ import annotations

import logging
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from adtally.errors import ConflictError, SchemaError
from adtally.intervals import ALL_TIME, NO_TIME, Period
from adtally.operators.upsert import upsert, exclude_changed_keys
from adtally.sources.folders import NO_SUCCESS_MARKER_OPTIONS, Folder
from adtally.sources.locks import hold_lock
from adtally.sources.manifest import (
    NULL_PARTITION,
    Manifest,
    Part,
    day_partition_value,
    partitions_to_period,
    is_within_one_day,
)
from adtally.tables import Table, pending_upserts_table

log = logging.getLogger(__name__)

_PARTITION_COLUMN = "mart_day"
_MANIFEST_FILE = "manifest.json"
_MAX_COMMIT_ATTEMPTS = 20
_MAX_CONCURRENT_STEPS = 8
_RECENT_SHARE = 0.05


def get_covered_period(rows: DataFrame, time_column: str) -> Period:
    """Return the full mart days present in `time_column` as a period. Collects one row per day."""
    return partitions_to_period(_collect_day_partitions(rows, time_column))


def list_covered_days(rows: DataFrame, time_column: str) -> list[Period]:
    """Return the days of `get_covered_period` as one period per day."""
    return [
        partitions_to_period([day])
        for day in _collect_day_partitions(rows, time_column)
    ]


def _collect_day_partitions(rows: DataFrame, time_column: str) -> list[str]:
    partitions = (
        rows.select(day_partition_value(time_column).alias("day")).distinct().collect()
    )
    return [row.day.isoformat() if row.day else NULL_PARTITION for row in partitions]


class Snapshot:
    """A point-in-time view of all tables."""

    def __init__(self, spark: SparkSession, manifest: Manifest) -> None:
        self.spark = spark
        self.manifest = manifest

    def find(self, name: str) -> Table | None:
        """Return the stored definition of the named table, or None if it doesn't exist."""
        return self.manifest.tables.get(name)

    def parts(self, table: Table, period: Period = ALL_TIME) -> list[Part]:
        return [
            part
            for part in self.manifest.parts.get(table.name, ())
            if part.overlaps(period)
        ]

    def read(self, table: Table, period: Period = ALL_TIME) -> DataFrame:
        """Read the rows of `table` in `period` with the declared schema, pruning other partitions.

        A table that was never written reads as empty.
        """
        rows = self._scan(table, self.parts(table, period), period)
        pending_table = self._recent_rows(table)
        return (
            upsert(rows, self.read(pending_table), pending_table.key)
            if pending_table
            else rows
        )

    def size(self, table: Table, period: Period = ALL_TIME) -> int:
        """Return the total size in bytes of the parts that overlap `period`."""
        return sum(
            Folder(self.spark, part.path).size() for part in self.parts(table, period)
        )

    def _recent_rows(self, table: Table) -> Table | None:
        """Return the pending upserts table that `Transaction.amend` wrote for `table`, if any."""
        pending_table = pending_upserts_table(table)
        return self.find(pending_table.name) if self.parts(pending_table) else None

    def _scan(
        self, table: Table, parts: Sequence[Part], period: Period = ALL_TIME
    ) -> DataFrame:
        if not parts:
            return table.conform(self.spark.range(0).select()).limit(0)
        rows = self.spark.read.schema(table.schema).parquet(
            *(part.path for part in parts)
        )
        return (
            rows
            if period == ALL_TIME
            else rows.where(period.contains(table.time_column))
        )


@dataclass(frozen=True)
class _PartReplacement:
    """Parts to remove from and add to a table. Conflicts with concurrent writes in `reserved`."""

    table: Table
    removed: Sequence[Part]
    added: Sequence[Part]
    reserved: Period

    def __call__(self, manifest: Manifest) -> Manifest:
        current = manifest.parts.get(self.table.name, ())
        removed = set(self.removed)
        retained = [part for part in current if part not in removed]
        if not removed <= set(current) or any(
            part.overlaps(self.reserved) for part in retained
        ):
            raise ConflictError(
                f"another run changed the same rows of {self.table.name}"
            )
        if (
            retained
            and manifest.tables[self.table.name].time_column != self.table.time_column
        ):
            raise SchemaError(
                f"{self.table.name} is not stored by {self.table.time_column}"
            )
        if retained:
            manifest.tables[self.table.name].require_schema(self.table.schema)
        return manifest.with_table(self.table, [*retained, *self.added])


@dataclass(frozen=True)
class _RunMarker:
    """A compare-and-set update of a writer's last committed run id."""

    writer: str
    previous: str | None
    run_id: str

    def __call__(self, manifest: Manifest) -> Manifest:
        if manifest.last_runs.get(self.writer) != self.previous:
            raise ConflictError(f"another run of {self.writer} finished first")
        return manifest.with_run(self.writer, self.run_id)


class Transaction(Snapshot):
    """A writable snapshot. It reads its own writes, which become visible to others on commit.

    A DataFrame returned by `read` is unaffected by later writes.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse.spark, warehouse.snapshot().manifest)
        self._warehouse = warehouse
        self._changing = threading.Lock()
        self.changes: list[Callable[[Manifest], Manifest]] = []

    def begin_run(self, writer: str, run_id: str | None) -> bool:
        """Record `run_id` for `writer`. Return False if that run has already been committed.

        This distinguishes a new run from the retry of one that stopped just after committing.
        """
        return run_id is None or self._mark(f"{writer}, run {run_id}", "done")

    def begin_batch(self, stream_name: str, batch_id: int) -> bool:
        """Like `begin_run`, but track only a stream's last batch, as no other can be replayed."""
        return self._mark(stream_name, str(batch_id))

    def append(
        self, table: Table, rows: DataFrame, in_time_order: bool = False
    ) -> DataFrame:
        """Append `rows` and return a scan of the written files, so reuse avoids recomputation.

        `in_time_order` sorts the files by time, so a query for a few hours can skip most data.
        """
        added = self._write(table, rows, in_time_order=in_time_order)
        self._swap(table, (), added)
        return self._scan(table, added)

    def append_if_any(self, table: Table, rows: DataFrame) -> None:
        """Append a DataFrame that is usually empty, such as rejects, without adding empty parts."""
        added = self._write(table, rows)
        self._swap(table, (), [] if self._scan(table, added).isEmpty() else added)

    def overwrite(self, table: Table, rows: DataFrame) -> None:
        self.attach(table, self._write(table, rows))

    def upsert(
        self, table: Table, changes: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Upsert `changes`, which must have one row per key, and return them as written.

        The changes are written first, so Spark knows their size when it plans the join. If they
        are small, it broadcasts their keys and copies the unchanged rows without a shuffle.
        """
        added = self._write(table, changes)
        written = self._scan(table, added)
        existing_parts = self.parts(table)
        if existing_parts and written.isEmpty():
            self._swap(table, existing_parts, existing_parts, ALL_TIME)
            return written
        if existing_parts:
            added += self._write(
                table, exclude_changed_keys(self.read(table), written, keys)
            )
        self.attach(table, added)
        return written

    def amend(self, table: Table, changes: DataFrame, keys: Sequence[str]) -> None:
        """Upsert frequent, small `changes` into an unpartitioned table using merge-on-read.

        Changes go to a small pending upserts table, which `read` merges with the base rows. It is
        compacted into `table` once it grows too large, or once rewriting it for every batch has
        cost about as much as rewriting `table` once.
        """
        if not self.parts(table) or table.time_column:
            self.upsert(table, changes, keys)
            return
        pending_table = pending_upserts_table(table, keys)
        changed_count = self.upsert(pending_table, changes, keys).count()
        pending_count = self.read(pending_table).count()
        base_count = self._scan(table, self.parts(table)).count()
        if changed_count and (
            pending_count > _RECENT_SHARE * base_count
            or pending_count**2 > changed_count * base_count
        ):
            self.overwrite(table, self.read(table))

    def attach(self, table: Table, parts: Sequence[Part]) -> None:
        """Replace the contents of `table` with existing Parquet files, which are never modified."""
        self._swap(table, self.parts(table), parts, ALL_TIME)
        self._drop_recent_rows(table)

    def replace(self, table: Table, period: Period, rows: DataFrame) -> DataFrame:
        """Overwrite the data in `period` with `rows`, rewriting only the affected partitions.

        Returns a scan of the written rows, so reuse avoids recomputation.
        """
        removed = self.parts(table, period)
        added = self._rewrite(table, period, rows)
        self._swap(table, removed, added, period)
        return self._scan(table, added, period)

    def delete(
        self, table: Table, period: Period = ALL_TIME, sparing: DataFrame | None = None
    ) -> None:
        """Delete the rows in `period` except `sparing`. Concurrent appends are preserved."""
        self._swap(
            table, self.parts(table, period), self._rewrite(table, period, sparing)
        )
        self._drop_recent_rows(table)

    def side_by_side(self, *steps: Callable[[], object]) -> list:
        """Run steps on different tables or partitions concurrently to reduce total run time.

        Returns their results in the order of `steps`.
        """
        if len(steps) < 2 or not self._warehouse.overlap_writes:
            return [step() for step in steps]
        with ThreadPoolExecutor(min(len(steps), _MAX_CONCURRENT_STEPS)) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(step))
                for step in steps
            ]
        return [future.result() for future in futures]

    def _mark(self, writer: str, marker: str) -> bool:
        previous = self.manifest.last_runs.get(writer)
        if previous != marker:
            self._apply(_RunMarker(writer, previous, marker))
        return previous != marker

    def _drop_recent_rows(self, table: Table) -> None:
        if pending_table := self._recent_rows(table):
            self.attach(pending_table, [])

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        single_day: bool = False,
        in_time_order: bool = False,
    ) -> list[Part]:
        """Write `rows` to a new folder and return its parts without adding them to the manifest."""
        table.require_schema(rows.schema)
        folder = self._warehouse.root / f"{table.name}/{uuid.uuid4().hex}"
        rows = self._warehouse.before_write(table, rows.select(table.columns))
        if table.time_column is None:
            rows.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(folder.path)
            parts = [Part(folder.path)]
        else:
            output_df = rows.withColumn(
                _PARTITION_COLUMN, day_partition_value(table.time_column)
            )
            if (
                not single_day
                and rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
            ):
                # Rebalancing splits large partitions and coalesces small ones for even file sizes.
                output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
            if in_time_order:
                output_df = output_df.sortWithinPartitions(
                    _PARTITION_COLUMN, table.time_column
                )
            output_df.write.options(**NO_SUCCESS_MARKER_OPTIONS).partitionBy(
                _PARTITION_COLUMN
            ).parquet(folder.path)
            names = folder.names(f"{_PARTITION_COLUMN}=*")
            parts = [
                Part(f"{folder.path}/{name}", name.partition("=")[2]) for name in names
            ]
        log.info("wrote rows of %s to %s", table.name, folder.path)
        return parts

    def _rewrite(
        self, table: Table, period: Period, rows: DataFrame | None
    ) -> list[Part]:
        """Write `rows` plus the rows outside `period` from parts that it only partially covers."""
        partial_parts = [
            part for part in self.parts(table, period) if not part.lies_in(period)
        ]
        if partial_parts:
            retained = self._scan(table, partial_parts).where(
                ~period.contains(table.time_column)
            )
            rows = retained if rows is None else retained.unionByName(rows)
        single_day = is_within_one_day(period) and all(
            part.day for part in partial_parts
        )
        return [] if rows is None else self._write(table, rows, single_day)

    def _swap(
        self,
        table: Table,
        removed: Sequence[Part],
        added: Sequence[Part],
        reserved: Period = NO_TIME,
    ) -> None:
        self._apply(_PartReplacement(table, removed, added, reserved))
        self._warehouse.after_write(table)

    def _apply(self, change: Callable[[Manifest], Manifest]) -> None:
        with self._changing:
            self.manifest = change(self.manifest)
            self.changes.append(change)


class Warehouse:
    """The tables under one root folder. Requires a file system with atomic folder renames.

    With `overlap_writes` disabled, a job's writes run sequentially and use fewer cluster resources.
    """

    def __init__(
        self, spark: SparkSession, root: str, overlap_writes: bool = True
    ) -> None:
        self.spark = spark
        self.overlap_writes = overlap_writes
        self.root = Folder(spark, root)
        self._versions = self.root / "_versions"
        self._known_version = 0

    def version(self) -> int:
        """Return the latest version. Versions are listed once; later calls probe for newer ones."""
        version = self._known_version or int(self._versions.last_name("[0-9]*") or 0)
        while self._versions.exists(_format_version(version + 1)):
            version += 1
        self._known_version = version
        return version

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of the tables at `version`, which defaults to the latest."""
        version = self.version() if version is None else version
        if version == 0:
            return Snapshot(self.spark, Manifest())
        text = self._versions.read_text(f"{_format_version(version)}/{_MANIFEST_FILE}")
        return Snapshot(self.spark, Manifest.from_json(text, self.root.path))

    def read(self, table: Table, period: Period = ALL_TIME) -> DataFrame:
        return self.snapshot().read(table, period)

    @contextmanager
    def transaction(self, *tables_to_lock: Table) -> Iterator[Transaction]:
        """Commit the block's changes atomically, or discard them if it raises.

        While it is open, no other transaction that locks any of `tables_to_lock` can start.
        """
        with ExitStack() as locks:
            for table in tables_to_lock:
                locks.enter_context(hold_lock(self.root / f"_locks/{table.name}"))
            transaction = Transaction(self)
            yield transaction
            if transaction.changes:
                self._commit(transaction.changes)

    def before_write(self, table: Table, rows: DataFrame) -> DataFrame:
        """Return the rows to write to storage. Fault injection uses this hook to drop rows."""
        return rows

    def after_write(self, table: Table) -> None:
        """Hook called after a transaction writes a change to `table`, before it commits."""
        log.debug("a change of %s waits for its commit", table.name)

    def _commit(self, changes: Sequence[Callable[[Manifest], Manifest]]) -> None:
        """Commit `changes` on top of the latest manifest, so non-conflicting runs all succeed."""
        for _ in range(_MAX_COMMIT_ATTEMPTS):
            version = self.version()
            manifest = self.snapshot(version).manifest
            for change in changes:
                manifest = change(manifest)
            text = manifest.to_json(self.root.path)
            if self._versions.publish(
                _format_version(version + 1), _MANIFEST_FILE, text
            ):
                log.info("committed version %d of %s", version + 1, self.root.path)
                return
        raise ConflictError(f"could not publish a new version in {self._versions.path}")


def _format_version(version: int) -> str:
    return f"{version:012d}"
