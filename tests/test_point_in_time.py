"""Test that hot keys cause no extra passes over the point-in-time mart's inputs."""

from __future__ import annotations

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.catalog import equivalent_sql
from adtally.dimensions.changes import label_versions
from adtally.functions.time import HOUR, MICROSECOND
from adtally.mart import point_in_time
from adtally.mart.build import read_facts
from adtally.mart.queries import mart_point_in_time
from adtally.operators.skew import HOT_KEY_MIN_ROWS
from adtally.sources.datasets import open_tables
from adtally.tables import (
    CLICKS,
    DIMENSIONS,
    IMPRESSIONS,
    LINEITEM_STAGING,
    LINEITEMS,
    UNIT_STAGING,
    UNITS,
)
from tests.support import assert_matches_sql, at, change_row, fact, write_tables


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory) -> str:
    """Write tables with skewed line item and unit IDs.

    ID 1 has many hourly aggregates; ID 2 has many facts in an hour with a type change.
    """
    hourly_facts = [fact(at("10:10") + i * HOUR) for i in range(HOT_KEY_MIN_ROWS)]
    burst_facts = [
        fact(at("10:29:59.995") + i * MICROSECOND, 2, 2)
        for i in range(HOT_KEY_MIN_ROWS)
    ]
    edge_case_facts = [
        fact(None),
        *(fact(at("10:40"), *ids) for ids in [(1, None), (None, 1), (9, 1), (3, 3)]),
    ]
    changes = [
        change_row(key, label, at("10:30"))
        for key in (1, 2, None)
        for label in ("new", None)
    ]
    tables = {
        IMPRESSIONS: hourly_facts + burst_facts + edge_case_facts,
        CLICKS: [fact(at("10:50"), revenue=None), *edge_case_facts] * 2,
        LINEITEMS: [change_row(key, "cpm", None) for key in (1, 2, 3)],
        UNITS: [change_row(key, "banner", at("09:00")) for key in (1, 2, 3)],
        LINEITEM_STAGING: changes * 2,
        UNIT_STAGING: [*changes, change_row(1, None, at("12:00", 20))],
    }
    return write_tables(tmp_path_factory.mktemp("hot"), tables)


def counted(rows: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return the same rows and an accumulator incremented each time a row is evaluated."""
    counter = rows.sparkSession.sparkContext.accumulator(0)

    def increment_counter() -> bool:
        counter.add(1)
        return True

    return (
        rows.where(F.udf(increment_counter, "boolean").asNondeterministic()()),
        counter,
    )


def test_facts_are_read_twice_and_versions_are_computed_once(spark, hot_dir):
    tables = open_tables(spark, hot_dir)
    version_dfs = [
        label_versions(tables.read(d.table), tables.read(d.staging), d.label)
        for d in DIMENSIONS
    ]
    input_dfs = [read_facts(tables), *version_dfs]
    instrumented_dfs, counters = zip(*map(counted, input_dfs))
    result_df = point_in_time.build_point_in_time_rows(*instrumented_dfs)
    assert_matches_sql(result_df, equivalent_sql(mart_point_in_time), hot_dir)
    assert [counter.value / df.count() for counter, df in zip(counters, input_dfs)] == [
        2,
        1,
        1,
    ]


def test_each_asof_join_time_slices_its_own_hot_keys(spark, hot_dir, monkeypatch):
    sliced_keys = []
    original_asof_join = point_in_time.asof_join

    def asof_join_spy(rows, versions, keys, *args, busy, **kwargs):
        sliced_keys.append(
            {row[0] for row in versions.where(busy).select(keys).collect()}
        )
        return original_asof_join(rows, versions, keys, *args, busy=busy, **kwargs)

    monkeypatch.setattr(point_in_time, "asof_join", asof_join_spy)
    mart_point_in_time(spark, hot_dir)
    assert sliced_keys == [{1}, {1}, {2}, {2}]
