"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adtally.sources.manifest import Part
from adtally.sources.warehouse import Warehouse
from adtally.tables import Table

Rows = Sequence[tuple]


def at(time: str, day: int = 6) -> datetime:
    """Return a naive datetime for the given time and day in September 2022."""
    return datetime.fromisoformat(f"2022-09-{day:02d} {time}")


def fact(time, lineitem=1, unit=1, revenue="1", user="ann") -> tuple:
    return (user, lineitem, unit, None if revenue is None else Decimal(revenue), time)


def change_row(key, label, time, created=None) -> tuple:
    return (key, label, created, time)


def mart_row(
    hour, impressions, clicks, revenue, lineitem=1, unit=1, types=("cpm", "banner")
):
    amount = None if revenue is None else Decimal(revenue)
    return (lineitem, *types, unit, hour, impressions, clicks, amount, None, None)


def make_arrow_table(schema: StructType, rows: Rows) -> pa.Table:
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType | str, rows: Rows) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, tables: Mapping[Table, Rows]) -> str:
    """Add one Parquet file to `<data_dir>/<table>.parquet` for each table."""
    for table, rows in tables.items():
        table_dir = data_dir / f"{table.name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table.schema, rows),
            table_dir / f"{uuid.uuid4().hex}.parquet",
        )
    return str(data_dir)


def populate_warehouse(warehouse: Warehouse, tables: Mapping[Table, Rows]) -> None:
    """Replace the contents of the given warehouse tables with the supplied rows."""
    input_dir = Path(urlparse(warehouse.root.path).path).with_name(
        f"input-{uuid.uuid4().hex}"
    )
    write_tables(input_dir, tables)
    with warehouse.transaction() as tx:
        for table in tables:
            tx.attach(table, [Part(f"{input_dir}/{table.name}.parquet")])


def to_multiset(rows: DataFrame | Rows) -> Counter:
    """Count occurrences of each row for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def collect_tables(warehouse: Warehouse) -> dict[str, Counter]:
    snapshot = warehouse.snapshot()
    return {
        name: to_multiset(snapshot.read(table))
        for name, table in snapshot.manifest.tables.items()
    }


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW \"{path.stem}\" AS SELECT * FROM '{file_pattern}'"
        )
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns and rows match the DuckDB query, with a tolerance for floats only."""
    relation = connect_duckdb(data_dir).sql(sql)
    assert actual_df.columns == list(relation.columns)
    expected = [
        tuple(map(_approx_if_float, row))
        for row in sorted(relation.fetchall(), key=_exact_sort_key)
    ]
    assert sorted(map(tuple, actual_df.collect()), key=_exact_sort_key) == expected


def _exact_sort_key(row: tuple) -> list:
    return [
        (value is None, 0 if isinstance(value, float | None) else value)
        for value in row
    ]


def _approx_if_float(value):
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)
