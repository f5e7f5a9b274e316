"""Warehouse maintenance: compaction and listing of superseded data folders."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame

from adtally.intervals import ALL_TIME
from adtally.sources.manifest import partitions_to_period
from adtally.sources.warehouse import Transaction, Warehouse
from adtally.tables import Table


def compact(warehouse: Warehouse, table: Table) -> None:
    """Compact `table` to one folder per day partition, or a single folder if it is unpartitioned.

    Every append adds a folder, and attached files aren't partitioned by day. Partitions that
    already have a single folder are skipped, and the table's contents don't change.
    """
    with warehouse.transaction() as tx:
        compact_parts(tx, table, most_parts=1)


def compact_parts(
    tx: Transaction,
    table: Table,
    most_parts: int,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Rewrite day partitions, or an unpartitioned table, with more than `most_parts` folders."""
    folders_per_day = Counter(part.day for part in tx.parts(table))
    fragmented_days = [
        day for day, count in folders_per_day.items() if count > most_parts
    ]
    if None in (folders_per_day if table.time_column else fragmented_days):
        period = ALL_TIME
    else:
        period = partitions_to_period(fragmented_days)
    if period:
        tx.delete(table, period, sparing=transform(tx.read(table, period)))


def list_superseded_folders(
    warehouse: Warehouse, keep_versions: int, since: int = 1
) -> list[str]:
    """List the warehouse's data folders no longer referenced by the last `keep_versions` versions.

    Jobs never delete data files. Pass this list to the storage system's retention tooling once no
    reader can be using the older versions. `since` skips versions covered by an earlier call.
    """

    def get_referenced_paths(versions: range) -> set[str]:
        manifests = (warehouse.snapshot(version).manifest for version in versions)
        return {
            part.path
            for manifest in manifests
            for parts in manifest.parts.values()
            for part in parts
        }

    end = warehouse.version() + 1
    first_retained = max(1, end - max(1, keep_versions))
    superseded = get_referenced_paths(
        range(since, first_retained)
    ) - get_referenced_paths(range(first_retained, end))
    return sorted(
        path for path in superseded if path.startswith(f"{warehouse.root.path}/")
    )
