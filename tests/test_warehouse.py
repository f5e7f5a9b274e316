from __future__ import annotations

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from types import SimpleNamespace

import pytest

from adtally.errors import ConflictError, SchemaError, SettingError
from adtally.intervals import Interval, Period
from adtally.session import materialize, new_scratch_path
from adtally.sources.datasets import open_tables, create_working_copy
from adtally.sources.folders import Folder
from adtally.sources.locks import hold_lock
from adtally.sources.maintenance import compact, list_superseded_folders
from adtally.sources.warehouse import Warehouse, get_covered_period
from adtally.tables import (
    BIGINT,
    TIME,
    UNITS,
    Table,
    pending_upserts_table,
    make_schema,
)
from tests.support import (
    at,
    to_multiset,
    change_row,
    populate_warehouse,
    make_df,
    settings,
)

EVENTS = Table("events", make_schema(n=BIGINT, t=TIME), time_column="t")
NOTES = Table("notes", EVENTS.schema)
ROWS = [
    (1, at("14:59", 5)),
    (2, at("15:00", 5)),
    (3, at("02:00")),
    (4, at("15:00")),
    (5, None),
]
DAY_5_PERIOD = Period.of([Interval(at("15:00", 5), at("15:00", 6))])
DAY_6_PERIOD = Period.of([Interval(at("15:00", 6), at("15:00", 7))])


def events(warehouse, rows):
    return make_df(warehouse.spark, EVENTS.schema, rows)


def append(warehouse, rows, table=EVENTS):
    with warehouse.transaction() as tx:
        tx.append(table, events(warehouse, rows))


def test_reading_one_day_prunes_other_partitions(warehouse):
    append(warehouse, ROWS)
    assert to_multiset(warehouse.read(EVENTS)) == to_multiset(ROWS)
    day_df = warehouse.read(EVENTS, DAY_5_PERIOD)
    assert to_multiset(day_df) == to_multiset(ROWS[1:3])
    assert all("mart_day=2022-09-05" in path for path in day_df.inputFiles())


def test_partial_day_replace_preserves_other_rows_and_partitions(warehouse):
    append(warehouse, ROWS)
    before = warehouse.snapshot()
    with warehouse.transaction() as tx:
        hour = Period.of([Interval(at("02:00"), at("03:00"))])
        written_df = tx.replace(EVENTS, hour, events(warehouse, [(9, at("02:30"))]))
    assert to_multiset(written_df) == to_multiset([(9, at("02:30"))])
    assert to_multiset(warehouse.read(EVENTS)) == to_multiset(ROWS) - to_multiset(
        [ROWS[2]]
    ) + to_multiset(written_df)
    removed_parts = set(before.parts(EVENTS)) - set(warehouse.snapshot().parts(EVENTS))
    assert [part.day for part in removed_parts] == ["2022-09-05"]
    assert to_multiset(before.read(EVENTS)) == to_multiset(ROWS)


def test_min_and_max_sentinel_timestamps_map_to_day_partitions(warehouse):
    sentinel_rows = [(8, datetime.min), (9, datetime.max)]
    append(warehouse, ROWS + sentinel_rows)
    period = get_covered_period(events(warehouse, sentinel_rows), "t")
    assert to_multiset(warehouse.read(EVENTS, period)) == to_multiset(sentinel_rows)
    with warehouse.transaction() as tx:
        tx.delete(EVENTS, period)
    assert to_multiset(warehouse.read(EVENTS)) == to_multiset(ROWS)


def test_upsert_rewrites_table_only_when_there_are_changes(warehouse):
    def upsert(rows):
        with warehouse.transaction() as tx:
            assert to_multiset(
                tx.upsert(NOTES, events(warehouse, rows), ["n"])
            ) == to_multiset(rows)
        return warehouse.snapshot().parts(NOTES)

    upsert(ROWS[:2])
    assert upsert([(2, None), (9, None)]) == upsert([])
    assert to_multiset(warehouse.read(NOTES)) == to_multiset(
        [ROWS[0], (2, None), (9, None)]
    )


def test_pending_upserts_are_visible_to_readers_and_periodically_merged(
    spark, warehouse
):
    units = {key: change_row(key, "old", None) for key in range(50)}
    populate_warehouse(warehouse, {UNITS: list(units.values())})
    original_parts = warehouse.snapshot().parts(UNITS)

    def write_unit(method: str, key: int) -> bool:
        units[key] = change_row(key, method, None)
        with warehouse.transaction() as tx:
            getattr(tx, method)(
                UNITS, make_df(spark, UNITS.schema, [units[key]]), ["id"]
            )
        working_copy = create_working_copy(spark, warehouse.root.path, UNITS)
        assert to_multiset(working_copy.read(UNITS)) == to_multiset(units.values())
        return bool(warehouse.snapshot().parts(pending_upserts_table(UNITS)))

    assert write_unit("amend", 1) and write_unit("amend", 99)
    assert warehouse.snapshot().parts(UNITS) == original_parts
    assert not write_unit("amend", 2)
    assert (
        write_unit("amend", 3)
        and write_unit("amend", 4)
        and not write_unit("upsert", 3)
    )


def test_uncommitted_writes_are_isolated_and_rolled_back_on_error(warehouse):
    with pytest.raises(ZeroDivisionError), warehouse.transaction() as tx:
        tx.append(EVENTS, events(warehouse, ROWS))
        assert to_multiset(tx.read(EVENTS)) == to_multiset(ROWS)
        assert warehouse.read(EVENTS).isEmpty()
        raise ZeroDivisionError
    assert warehouse.version() == 0


def test_delete_preserves_concurrently_appended_rows(warehouse):
    append(warehouse, ROWS)
    with warehouse.transaction() as tx:
        tx.delete(EVENTS)
        append(warehouse, [(9, at("02:00"))])
    assert to_multiset(warehouse.read(EVENTS)) == to_multiset([(9, at("02:00"))])


def test_concurrent_loads_conflict_only_on_same_partition(warehouse):
    def load(tx, period, row):
        tx.replace(EVENTS, period, events(warehouse, [row]))

    with warehouse.transaction() as slow_tx, warehouse.transaction() as fast_tx:
        load(slow_tx, DAY_5_PERIOD, ROWS[1])
        load(fast_tx, DAY_6_PERIOD, ROWS[3])
    assert to_multiset(warehouse.read(EVENTS)) == to_multiset([ROWS[1], ROWS[3]])

    with pytest.raises(ConflictError), warehouse.transaction() as slow_tx:
        load(slow_tx, DAY_5_PERIOD, (8, at("01:00")))
        append(warehouse, [ROWS[2]])
    assert to_multiset(warehouse.read(EVENTS)) == to_multiset(ROWS[1:4])


def test_run_id_commits_only_once(warehouse):
    with pytest.raises(ConflictError), warehouse.transaction() as slow_tx:
        assert slow_tx.begin_run("job", "a")
        with warehouse.transaction() as fast_tx:
            assert fast_tx.begin_run("job", "a")
    with warehouse.transaction() as tx:
        assert tx.begin_run("job", "b")
    with warehouse.transaction() as tx:
        assert not tx.begin_run("job", "a")
        assert tx.begin_run("other job", "a")


def test_append_rejects_schema_mismatch(warehouse):
    append(warehouse, ROWS)
    missing_column_df = events(warehouse, ROWS).drop("n")
    for table in (EVENTS, Table("events", make_schema(t=TIME), time_column="t")):
        with pytest.raises(SchemaError), warehouse.transaction() as tx:
            tx.append(table, missing_column_df)


def test_exactly_one_concurrent_publish_succeeds(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    with ThreadPoolExecutor(8) as pool:
        results = list(pool.map(lambda n: folder.publish("1", "who", str(n)), range(8)))
    assert results.count(True) == 1
    assert folder.read_text("1/who") == str(results.index(True))
    assert (folder.names(), (folder / "1").names()) == (["1"], ["who"])


def test_lock_is_exclusive_while_held_and_reclaimed_when_stale(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    with hold_lock(folder, abandoned_after=1.5):
        time.sleep(2)
        with pytest.raises(ConflictError), hold_lock(folder, abandoned_after=1.5):
            pass

    folder.publish("00000001", "holder", "a run that was killed")
    with pytest.raises(ConflictError), hold_lock(folder):
        pass
    time.sleep(0.5)
    with hold_lock(folder, abandoned_after=0.3):
        assert folder.names() == ["00000001", "00000002"]


def test_compaction_merges_folders_and_preserves_rows(warehouse):
    for rows in (ROWS, ROWS[2:3]):
        append(warehouse, rows)
        append(warehouse, rows, NOTES)
    before = warehouse.snapshot()
    for table, expected_part_count in ((EVENTS, 4), (NOTES, 1)):
        compact(warehouse, table)
        assert len(warehouse.snapshot().parts(table)) == expected_part_count
        assert to_multiset(warehouse.read(table)) == to_multiset(before.read(table))

    superseded_parts = before.parts(EVENTS, DAY_5_PERIOD) + before.parts(NOTES)
    assert list_superseded_folders(warehouse, keep_versions=1) == sorted(
        p.path for p in superseded_parts
    )
    assert list_superseded_folders(warehouse, keep_versions=3) == []


def test_copied_warehouse_reads_its_own_files(warehouse, tmp_path):
    append(warehouse, ROWS)
    copy_root = shutil.copytree(tmp_path / "warehouse", tmp_path / "copied elsewhere")
    df = Warehouse(warehouse.spark, f"{copy_root}/").read(EVENTS)
    assert to_multiset(df) == to_multiset(ROWS)
    assert all("elsewhere" in path for path in df.inputFiles())


def test_working_copy_does_not_modify_source(spark, warehouse):
    units = [change_row(1, "banner", None)]
    populate_warehouse(warehouse, {UNITS: units})
    working_copy = create_working_copy(spark, warehouse.root.path, UNITS)
    with working_copy.transaction() as tx:
        assert to_multiset(tx.read(UNITS)) == to_multiset(units)
        tx.delete(UNITS)
    assert to_multiset(
        open_tables(spark, warehouse.root.path).read(UNITS)
    ) == to_multiset(units)
    assert list_superseded_folders(working_copy, keep_versions=1) == []


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    with settings(
        session, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        session.conf.set("spark.checkpoint.dir", str(tmp_path))
    files = materialize(session.range(3), "numbers").inputFiles()
    assert files and all(str(tmp_path) in path for path in files)


def test_cluster_session_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingError):
        new_scratch_path(
            SimpleNamespace(sparkContext=spark_context, conf={}), "numbers"
        )
