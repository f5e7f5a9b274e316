"""Test the database jobs against Spark's bundled in-memory Derby, which needs no server or port."""

from __future__ import annotations

import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from adtally.database.connection import Database
from adtally.functions.time import DAY
from adtally.ingest.initial_load import load_from_database
from adtally.intervals import Interval, Period
from adtally.tables import (
    CLICKS,
    IMPRESSIONS,
    LINEITEM_LOG,
    LINEITEM_STAGING,
    LINEITEMS,
    MART,
    MART_LOG,
    UNITS,
)
from tests.support import at, to_multiset, change_row, fact, make_df

SEPT_5 = Interval(at("15:00", 5), at("15:00", 6))
STORED_ROWS = [change_row(1, "cpm", at("01:00", 9)), change_row(2, "cpa", None)]
CONSUMED_CHANGES = [
    change_row(1, "cpc", at("10:00")),
    change_row(1, "cpi", at("11:00")),
    change_row(3, None, SEPT_5.start),
]
REMAINING_CHANGES = [change_row(2, "later", SEPT_5.end), change_row(2, "undated", None)]
PRE_MERGE_TABLES = {
    LINEITEMS: STORED_ROWS,
    LINEITEM_STAGING: CONSUMED_CHANGES + REMAINING_CHANGES,
    LINEITEM_LOG: [],
}


def make_database(spark, tables) -> Database:
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", null_stream_method
    )
    database = Database(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
    for table, rows in tables.items():
        insert(database, table, rows)
    return database


def insert(database, table, rows) -> None:
    make_df(database.spark, table.schema, rows).write.jdbc(
        database.url, table.name, mode="append"
    )


def assert_database_equals(database, expected_tables) -> None:
    """Assert that the database contains exactly the expected tables and rows."""
    catalog_df = database.spark.read.jdbc(database.url, "SYS.SYSTABLES").where(
        "TABLETYPE = 'T'"
    )
    assert {row.TABLENAME.lower() for row in catalog_df.collect()} == {
        table.name for table in expected_tables
    }
    for table, rows in expected_tables.items():
        assert to_multiset(database.read(table)) == to_multiset(rows), table.name


def test_parallel_reads_fetch_each_row_once(spark):
    rows = [fact(at(f"10:00:00.00000{digit}")) for digit in "0011235"]
    rows += [fact(None), fact(SEPT_5.end)]
    database = make_database(spark, {CLICKS: rows})
    assert database.read(CLICKS).rdd.getNumPartitions() == 8
    assert to_multiset(database.read(CLICKS)) == to_multiset(rows)
    assert to_multiset(database.read(CLICKS, Period.of([SEPT_5]))) == to_multiset(
        rows[:7]
    )


def test_outliers_do_not_skew_read_partitions(spark):
    timestamps = [
        datetime(2001, 1, 1),
        *(SEPT_5.start + DAY * i / 100 for i in range(400)),
    ]
    units = [change_row(key, None, None) for key in (-(2**40), *range(400), 2**40)]
    database = make_database(spark, {CLICKS: list(map(fact, timestamps)), UNITS: units})
    for table in (CLICKS, UNITS):
        partition_sizes = (
            database.read(table).groupBy(F.spark_partition_id()).count().collect()
        )
        assert (
            len(partition_sizes) == 8
            and max(count for _, count in partition_sizes) < 60
        )


def test_initial_load_copies_database_tables_to_warehouse(spark, warehouse):
    database = make_database(spark, PRE_MERGE_TABLES)
    load_from_database(warehouse, database, list(PRE_MERGE_TABLES))
    for table, rows in PRE_MERGE_TABLES.items():
        assert to_multiset(warehouse.read(table)) == to_multiset(rows)
