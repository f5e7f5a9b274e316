"""Initial load of warehouse tables from a directory of Parquet exports or from a database."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.database.connection import Database
from adtally.operators.constraints import (
    not_null,
    text_length_error,
    validate_primary_key,
)
from adtally.operators.stacking import count_rows_per_group, union_with_source
from adtally.session import materialize
from adtally.sources.warehouse import Transaction, Warehouse
from adtally.tables import CORE_TABLES, TEXT_LIMITS, Table, quarantine_table


def load_warehouse(
    warehouse: Warehouse, source_dir: str, tables: Sequence[Table] = CORE_TABLES
) -> DataFrame:
    """Overwrite each of `tables` with the data in `<source_dir>/<table>.parquet`.

    Rows that exceed a text length limit are quarantined, never truncated. The load is atomic: if
    any input has a schema mismatch or primary key violation, no table is modified. Returns the
    read, rejected and stored row counts per table.
    """
    source_dfs = [_read_export(warehouse.spark, source_dir, table) for table in tables]
    return _load_tables(warehouse, tables, source_dfs)


def load_from_database(
    warehouse: Warehouse, database: Database, tables: Sequence[Table] = CORE_TABLES
) -> DataFrame:
    """Load `tables` like `load_warehouse`, but from database tables with the same names.

    Each table is read once, but not from a consistent snapshot, so pause jobs that write to them.
    """
    source_dfs = [materialize(database.read(table), table.name) for table in tables]
    return _load_tables(warehouse, tables, source_dfs)


def _load_tables(
    warehouse: Warehouse, tables: Sequence[Table], source_dfs: Sequence[DataFrame]
) -> DataFrame:
    with warehouse.transaction() as tx:
        tx.side_by_side(
            *(partial(_load_table, tx, *args) for args in zip(tables, source_dfs))
        )

    def union_with_table_name(dfs: Iterable[DataFrame]) -> DataFrame:
        return union_with_source(
            "table_name", {t.name: df.select() for t, df in zip(tables, dfs)}
        )

    snapshot = warehouse.snapshot()
    return count_rows_per_group(
        warehouse.spark.tvf.explode(F.lit([table.name for table in tables])).toDF(
            "table_name"
        ),
        rows_read=union_with_table_name(source_dfs),
        rows_rejected=union_with_table_name(
            snapshot.read(quarantine_table(t)) for t in tables
        ),
        rows_stored=union_with_table_name(snapshot.read(t) for t in tables),
    )


def _read_export(spark: SparkSession, source_dir: str, table: Table) -> DataFrame:
    df = spark.read.parquet(f"{source_dir}/{table.name}.parquet")
    table.require_schema(df.schema)
    return df


def _load_table(tx: Transaction, table: Table, rows: DataFrame) -> None:
    if table.key:
        validate_primary_key(rows, table.key, table.name)
    length_limits = {
        name: limit for name, limit in TEXT_LIMITS.items() if name in table.columns
    }
    if length_limits:
        flagged_df = rows.withColumn("reject_reason", text_length_error(length_limits))
        tx.overwrite(
            quarantine_table(table), flagged_df.where(not_null("reject_reason"))
        )
        rows = flagged_df.where(F.isnull("reject_reason")).drop("reject_reason")
    tx.overwrite(table, rows)
