"""Ingestion of Parquet files into any table, such as the change log of a new dimension."""

from __future__ import annotations

from adtally.errors import SchemaError
from adtally.sources.warehouse import Warehouse
from adtally.tables import TIME, Table


def append_parquet(
    warehouse: Warehouse,
    table_name: str,
    path: str,
    time_column: str | None = None,
    run_id: str | None = None,
) -> None:
    """Append the Parquet data at `path` to a table, unless its last append had the same `run_id`.

    A missing table is created with the input schema and partitioned by day on `time_column`.
    """
    df = warehouse.spark.read.parquet(path)
    if time_column and (time_column, TIME.simpleString()) not in df.dtypes:
        raise SchemaError(f"{path} has no zone-less timestamp {time_column}")
    with warehouse.transaction() as tx:
        if tx.begin_run(f"append to {table_name}", run_id):
            tx.append(
                tx.find(table_name) or Table.like(table_name, df.schema, time_column),
                df,
            )
