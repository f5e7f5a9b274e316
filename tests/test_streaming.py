"""Test that streams produce the same tables regardless of batching, arrival order and restarts."""

from __future__ import annotations

import random
from contextlib import contextmanager
from itertools import chain

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from adtally.catalog import equivalent_sql
from adtally.dimensions.drill import InjectedFailure
from adtally.errors import ConflictError, SettingError
from adtally.intervals import ALL_TIME
from adtally.sources.warehouse import Warehouse
from adtally.streaming import queries
from adtally.streaming.dimensions import STAGING_COUNTS, batch_log_table
from adtally.streaming.facts import (
    ARRIVED_FACTS,
    ARRIVED_TOTALS,
    CLICK_MATCHES,
    CLOSED_HOURS,
    LATE_TOTALS,
    MATCHABLE_FACTS,
    OPEN_HOURS,
)
from adtally.streaming.jobs import STREAMS
from adtally.streaming.lateness import LATE_FACTS, report_late_facts
from adtally.streaming.mart import read_live_mart, publish_live_mart
from adtally.streaming.runtime import LandingZone
from adtally.tables import (
    CLICK_FEED,
    CLICKS,
    IMPRESSION_FEED,
    IMPRESSIONS,
    LINEITEM_STAGING,
    LINEITEMS,
    MART,
    UNIT_STAGING,
    UNITS,
    quarantine_table,
)
from tests.odd_tables import generate_edge_case_rows
from tests.support import (
    assert_matches_sql,
    at,
    to_multiset,
    change_row,
    fact,
    populate_warehouse,
    make_df,
    mart_row,
    settings,
    write_tables,
)

STREAMED_TABLES = (
    IMPRESSIONS,
    CLICKS,
    LINEITEM_STAGING,
    UNIT_STAGING,
    IMPRESSION_FEED,
    CLICK_FEED,
)


class FailAfterCommitWarehouse(Warehouse):
    """Warehouse that fails a stream after a batch commits but before Spark checkpoints it."""

    @contextmanager
    def transaction(self, *locks):
        with super().transaction(*locks) as tx:
            yield tx
        raise InjectedFailure


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a helper that writes rows to the landing zone and runs a stream to completion."""
    landing_zone = LandingZone(
        spark, write_tables(tmp_path / "landing", dict.fromkeys(STREAMED_TABLES, []))
    )

    def run_stream(stream, warehouse, rows_by_table):
        write_tables(tmp_path / "landing", rows_by_table)
        STREAMS[stream](warehouse, landing_zone).awaitTermination()

    return run_stream


def make_fail_after_commit_warehouse(warehouse):
    return FailAfterCommitWarehouse(warehouse.spark, warehouse.root.path)


def count_state_rows(warehouse) -> int:
    state_tables = (ARRIVED_FACTS, ARRIVED_TOTALS, MATCHABLE_FACTS, OPEN_HOURS)
    return sum(warehouse.read(table).count() for table in state_tables)


def count_rows_written_since(before, warehouse) -> int:
    after = warehouse.snapshot()
    old_parts, new_parts = (
        set(chain(*snapshot.manifest.parts.values())) for snapshot in (before, after)
    )
    return sum(
        warehouse.spark.read.parquet(part.path).count()
        for part in new_parts - old_parts
    )


@pytest.mark.parametrize("files_per_batch", [1, 3])
@pytest.mark.parametrize(
    ("stream", "result", "query"),
    [
        ("closed-hours", CLOSED_HOURS, queries.stream_hourly_metrics),
        ("click-matches", CLICK_MATCHES, queries.stream_click_matching),
    ],
    ids=["closed-hours", "click-matches"],
)
def test_backlog_drops_no_rows_when_each_file_spans_all_days(
    spark, warehouse, odd_dir, tmp_path, stream, result, query, files_per_batch
):
    rows = generate_edge_case_rows()
    for offset in range(4):
        file_rows = {table: rows[table][offset::4] for table in (IMPRESSIONS, CLICKS)}
        backlog_dir = write_tables(tmp_path / "backlog", file_rows)
    STREAMS[stream](
        warehouse, LandingZone(spark, backlog_dir, files_per_batch)
    ).awaitTermination()

    assert_matches_sql(warehouse.read(result), equivalent_sql(query), odd_dir)
    event_times = [row[4] for row in rows[IMPRESSIONS] + rows[CLICKS] if row[4]]
    assert (
        0
        < count_state_rows(warehouse)
        <= sum(ts.date() == max(event_times).date() for ts in event_times)
    )


def test_running_stream_publishes_after_each_batch(spark, warehouse, tmp_path):
    landing_dir = write_tables(
        tmp_path / "landing", {IMPRESSIONS: [fact(at("10:10"))], CLICKS: []}
    )
    query = STREAMS["closed-hours"](
        warehouse, LandingZone(spark, landing_dir, 1, "100 milliseconds")
    )
    try:
        make_df(spark, CLICKS.schema, [fact(at("12:00"))]).write.parquet(
            f"{landing_dir}/{CLICKS.name}.parquet", mode="append"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(warehouse.read(CLOSED_HOURS)) == to_multiset(
        [(at("10:00"), 1, 1, 1, 0, 1)]
    )


@pytest.mark.parametrize("stream", ["lineitems", "impressions", "mart", "warehouse"])
def test_small_batch_has_low_write_amplification(warehouse, arrive, stream):
    lineitems = [change_row(key, "cpm", None) for key in range(300)]
    populate_warehouse(
        warehouse, {LINEITEMS: lineitems, UNITS: [change_row(1, "banner", None)]}
    )
    facts = [
        fact(at("10:00", day), lineitem_id)
        for day in (5, 6)
        for lineitem_id in range(300)
    ]
    arrive(stream, warehouse, {IMPRESSIONS: facts})
    before = warehouse.snapshot()
    small_batch = {
        IMPRESSIONS: [fact(at("11:00"))],
        LINEITEM_STAGING: [change_row(1, "cpc", at("11:00"))],
    }
    arrive(stream, warehouse, small_batch)
    assert 0 < count_rows_written_since(before, warehouse) <= 2


def test_batch_is_deduplicated_only_against_nonempty_partitions(
    warehouse, arrive, monkeypatch, capsys
):
    compared_with_existing = []

    def inspect_plan(table, df):
        if table == IMPRESSIONS:
            df.explain()
            compared_with_existing.append("xxhash64" in capsys.readouterr().out)
        return df

    monkeypatch.setattr(warehouse, "before_write", inspect_plan)
    day_6_rows, day_8_rows = (
        [
            fact(at("10:00", day), None, None, None, user)
            for user in (None, "", " ", "ann", "Ann")
        ]
        for day in (6, 8)
    )
    late_row = fact(at("10:30"))
    null_time_rows = [fact(None), (None,) * 5] * 2
    for batch in (
        day_6_rows * 2 + null_time_rows,
        day_8_rows * 2,
        [*day_6_rows, late_row, late_row],
        null_time_rows,
        [],
    ):
        arrive("impressions", warehouse, {IMPRESSIONS: batch})

    assert to_multiset(warehouse.read(IMPRESSIONS)) == to_multiset(
        [*day_6_rows, *day_8_rows, late_row]
    )
    quarantined_rows = [(*row, "null time") for row in null_time_rows * 2]
    assert to_multiset(warehouse.read(quarantine_table(IMPRESSIONS))) == to_multiset(
        quarantined_rows
    )
    assert compared_with_existing == [False, False, True, False, False]


def test_later_batch_can_backdate_publish_time_and_mark_rows_late(warehouse, arrive):
    def get_first_hour_report(wait_seconds: int) -> tuple:
        report_df = warehouse.read(LATE_FACTS).where(f"wait_seconds = {wait_seconds}")
        return report_df.orderBy("data_at").first()[2:]

    hour_rows = [
        (*fact(at("10:30"), revenue=amount), at(f"12:0{amount}")) for amount in "123"
    ]
    row_before_cutoff = (*fact(at("11:59:59.999999")), at("12:00"))
    arrive("late-facts", warehouse, {IMPRESSION_FEED: [*hour_rows, row_before_cutoff]})
    assert (get_first_hour_report(900), get_first_hour_report(3600)) == (
        (at("12:00"), 3, 0, 3, 0, 6),
        (None, 3, 0, 0, 0, 0),
    )
    arrive("late-facts", warehouse, {CLICK_FEED: [(*fact(at("16:00")), at("12:02"))]})
    assert get_first_hour_report(3600) == (at("12:02"), 3, 0, 1, 0, 3)
    with pytest.raises(SettingError):
        report_late_facts(warehouse, LandingZone(warehouse.spark, "unread"), [60])


def test_change_batches_are_logged_once_and_invalid_rows_quarantined(warehouse, arrive):
    latest_row = change_row(1, "cpc", at("11:00"))
    older_row = change_row(1, "cpm", at("10:00"))
    null_key_row = change_row(None, "cpm", at("10:30"))
    null_time_row = change_row(2, "cpm", None)
    with pytest.raises(StreamingQueryException):
        arrive(
            "lineitems",
            make_fail_after_commit_warehouse(warehouse),
            {LINEITEM_STAGING: [latest_row, null_key_row]},
        )
    arrive(
        "lineitems",
        warehouse,
        {LINEITEM_STAGING: [older_row, older_row, null_time_row]},
    )

    assert to_multiset(warehouse.read(LINEITEMS)) == to_multiset([latest_row])
    quarantined_rows = [(*null_key_row, "null key"), (*null_time_row, "null time")]
    assert to_multiset(
        warehouse.read(quarantine_table(LINEITEM_STAGING))
    ) == to_multiset(quarantined_rows)
    expected_log = [
        (2, 1, 1, at("10:30"), at("11:00")),
        (3, 1, 1, at("10:00"), at("10:00")),
    ]
    assert to_multiset(warehouse.read(batch_log_table(LINEITEMS))) == to_multiset(
        expected_log
    )


def test_hour_is_published_once_when_either_stream_is_an_hour_past_its_end(
    warehouse, arrive
):
    rows_before_cutoff = [fact(at("10:10")), fact(at("11:59:59.999999"))]
    arrive("closed-hours", warehouse, {IMPRESSIONS: rows_before_cutoff})
    assert warehouse.read(CLOSED_HOURS).isEmpty()

    with pytest.raises(StreamingQueryException):
        batch_within_watermark = {CLICKS: [fact(at("10:20")), fact(at("12:00"))]}
        arrive(
            "closed-hours",
            make_fail_after_commit_warehouse(warehouse),
            batch_within_watermark,
        )
    arrive("closed-hours", warehouse, {})
    arrive("closed-hours", warehouse, {IMPRESSIONS: [fact(at("10:30"))]})
    assert to_multiset(warehouse.read(CLOSED_HOURS)) == to_multiset(
        [(at("10:00"), 1, 1, 1, 1, 2)]
    )
    assert to_multiset(warehouse.read(LATE_TOTALS)) == to_multiset(
        [(at("10:00"), 1, 1, 1, 0, 1)]
    )
    assert count_state_rows(warehouse) == 2


def test_clicks_match_across_batches_and_expired_state_is_evicted(warehouse, arrive):
    clicks = [
        fact(at("10:10")),
        fact(at("10:10:00.000001"), revenue="2"),
        fact(at("09:59:59")),
    ]
    with pytest.raises(StreamingQueryException):
        arrive(
            "click-matches",
            make_fail_after_commit_warehouse(warehouse),
            {CLICKS: clicks},
        )
    impressions = [
        fact(at("10:00")),
        fact(at("10:00")),
        fact(at("10:05"), user="Ann"),
        fact(at("14:00")),
    ]
    arrive(
        "click-matches",
        warehouse,
        {IMPRESSIONS: impressions, CLICKS: [fact(at("13:00"))]},
    )

    expected_match = ("ann", 1, 1, at("10:00"), at("10:10"), 1)
    assert to_multiset(warehouse.read(CLICK_MATCHES)) == to_multiset(
        [expected_match] * 2
    )
    assert count_state_rows(warehouse) == 2


def test_late_fact_updates_its_hour_without_rewriting_other_partitions(
    warehouse, arrive
):
    populate_warehouse(
        warehouse,
        {
            LINEITEMS: [change_row(1, "cpm", None)],
            UNITS: [change_row(1, "banner", None)],
        },
    )
    arrive(
        "mart", warehouse, {IMPRESSIONS: [fact(at("10:00", 2)), fact(at("10:00", 9))]}
    )
    original_parts = set(warehouse.snapshot().parts(MART))
    arrive(
        "mart",
        warehouse,
        {CLICKS: [fact(at("10:30", 2)), fact(at("10:30", 9), unit=7)]},
    )

    expected = [
        mart_row(at("10:00", 2), 1, 1, "2"),
        mart_row(at("10:00", 9), 1, 0, "1"),
    ]
    assert to_multiset(warehouse.read(MART)) == to_multiset(expected)
    assert [
        part.day for part in original_parts - set(warehouse.snapshot().parts(MART))
    ] == ["2022-09-01"]


def test_hot_lineitem_totals_are_distributed_across_tasks(
    warehouse, arrive, monkeypatch, capsys
):
    max_partition_sizes = []

    def record_max_partition_size(table, df):
        df.explain()
        rows_per_partition = to_multiset(df.select(F.spark_partition_id()))
        max_partition_sizes.append(max(rows_per_partition.values(), default=0))
        return df

    unit_ids, hour = range(200), at("10:00")
    banner_units = [change_row(unit_id, "banner", None) for unit_id in unit_ids]
    populate_warehouse(
        warehouse, {LINEITEMS: [change_row(1, "cpm", None)], UNITS: banner_units}
    )
    monkeypatch.setattr(warehouse, "before_write", record_max_partition_size)
    monkeypatch.setattr("adtally.streaming.mart._KEYS_PER_TASK", 50, raising=False)
    with settings(warehouse.spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        arrive(
            "mart",
            warehouse,
            {IMPRESSIONS: [fact(hour, unit=unit_id) for unit_id in unit_ids]},
        )
        first_plan = capsys.readouterr().out
        arrive(
            "mart",
            warehouse,
            {CLICKS: [fact(hour, unit=unit_id) for unit_id in unit_ids]},
        )

    assert to_multiset(warehouse.read(MART)) == to_multiset(
        [mart_row(hour, 1, 1, "2", unit=unit_id) for unit_id in unit_ids]
    )
    assert 0 < max(max_partition_sizes) <= 75
    assert "ShuffledHashJoin" in first_plan and "SortMergeJoin" not in first_plan


def test_live_mart_handles_late_arriving_dimensions_and_type_changes(warehouse, arrive):
    initial_batch = {
        IMPRESSIONS: [fact(at("10:00"))],
        UNIT_STAGING: [change_row(1, "banner", at("01:00"))],
    }
    arrive("warehouse", warehouse, initial_batch)
    assert read_live_mart(warehouse.snapshot()).isEmpty()

    for lineitem_type, changed_at in (("cpm", at("01:00")), ("cpc", at("02:00"))):
        arrive(
            "warehouse",
            warehouse,
            {LINEITEM_STAGING: [change_row(1, lineitem_type, changed_at)]},
        )
        expected = mart_row(at("10:00"), 1, 0, "1", types=(lineitem_type, "banner"))
        assert to_multiset(read_live_mart(warehouse.snapshot())) == to_multiset(
            [expected[:-2]]
        )
    publish_live_mart(warehouse, ALL_TIME)
    assert to_multiset(warehouse.read(MART)) == to_multiset([expected])


def test_lost_checkpoint_raises_conflict_instead_of_reprocessing(warehouse, arrive):
    with warehouse.transaction() as tx:
        tx.begin_batch(f"stream {MART.name}", 0)
    with pytest.raises(ConflictError):
        arrive("mart", warehouse, {})
