"""Reconciliation of a loaded warehouse against its source tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.time import day_start
from adtally.operators.compare import compare_contents
from adtally.operators.stacking import union_by_name, union_with_source
from adtally.sources.warehouse import Snapshot
from adtally.tables import CORE_TABLES, TIME, Table, TableReader, quarantine_table


def verify_load(
    source: TableReader, target: Snapshot, tables: Sequence[Table] = CORE_TABLES
) -> DataFrame:
    """Report per table and mart day whether stored plus quarantined rows exactly match `source`.

    `day_start` is null for rows with a null timestamp and for tables not partitioned by day.
    """

    def reconcile_table(table: Table) -> DataFrame:
        day = (
            day_start(table.time_column)
            if table.time_column
            else F.lit(None).cast(TIME)
        )
        loaded_df = union_by_name(
            target.read(table), target.read(quarantine_table(table))
        )
        return compare_contents(source.read(table), loaded_df, day.alias("day_start"))

    return union_with_source(
        "table_name", {table.name: reconcile_table(table) for table in tables}
    )
