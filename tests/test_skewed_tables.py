"""Test that queries stay correct when one key or duplicated row makes up a third of a table.

Broadcast joins are disabled to simulate large dimensions, and the tables are large enough to
trigger slicing or salting of the hot keys.
"""

from __future__ import annotations

import pytest

from adtally.catalog import equivalent_sql, discover_queries
from adtally.functions.time import MICROSECOND
from adtally.operators.skew import HOT_KEY_MIN_ROWS
from adtally.tables import CLICKS, IMPRESSIONS, LINEITEM_STAGING, MART, UNIT_STAGING
from tests.odd_tables import generate_edge_case_rows
from tests.support import (
    assert_matches_sql,
    at,
    change_row,
    fact,
    mart_row,
    settings,
    write_tables,
)


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory) -> str:
    timestamps = [
        at("02:00") + i * 700_001 * MICROSECOND for i in range(HOT_KEY_MIN_ROWS)
    ]
    facts = [fact(ts) for ts in timestamps] + [fact(at("02:30"))] * HOT_KEY_MIN_ROWS
    changes = [
        change_row(1, ["cpm", "cpc", None][ts.minute // 7 % 3], ts) for ts in timestamps
    ]
    skewed_rows = {
        IMPRESSIONS: facts,
        CLICKS: [fact(ts + 9 * MICROSECOND) for *_, ts in facts],
        LINEITEM_STAGING: changes + changes[-1:] * HOT_KEY_MIN_ROWS,
        UNIT_STAGING: changes[::2],
        MART: [mart_row(at("02:00"), 1, 0, "1")] * HOT_KEY_MIN_ROWS,
    }
    tables = {
        table: rows + skewed_rows.get(table, [])
        for table, rows in generate_edge_case_rows().items()
    }
    return write_tables(tmp_path_factory.mktemp("skewed"), tables)


@pytest.mark.parametrize(
    "name",
    [
        "click_attribution",
        "lineitem_type_history",
        "lineitem_upsert_unwindowed",
        "mart_point_in_time",
        "mart_relabel",
        "orphan_facts",
        "repeat_click_filter",
        "staging_latest_with_ties",
        "user_ad_sessions",
    ],
)
def test_query_matches_equivalent_sql(spark, skewed_dir, name):
    query = discover_queries()[name]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(query(spark, skewed_dir), equivalent_sql(query), skewed_dir)
