from __future__ import annotations

import pytest
from adtally.cli import build_parser, main
from adtally.functions.time import HOUR
from adtally.mart.queries import mart_backfill
from adtally.sketches.reach import UNIT_AUDIENCES
from adtally.sources.datasets import create_working_copy
from adtally.tables import (
    CLICKS,
    CORE_TABLES,
    IMPRESSIONS,
    LINEITEM_STAGING,
    LINEITEMS,
    MART,
    UNIT_STAGING,
    UNITS,
    Table,
)
from tests.support import (
    at,
    to_multiset,
    change_row,
    fact,
    populate_warehouse,
    mart_row,
    write_tables,
)


@pytest.fixture
def stocked(spark, small_dir):
    return create_working_copy(
        spark, small_dir, IMPRESSIONS, CLICKS, LINEITEMS, LINEITEM_STAGING, UNITS
    )


def run_cli(warehouse, command: str) -> int:
    return main([*command.split(), "--warehouse", warehouse.root.path], warehouse.spark)


def test_exit_code_distinguishes_failed_intervals_from_validation_errors(
    stocked, capsys
):
    assert (
        run_cli(
            stocked,
            "merge ad_lineitem --start 2022-09-09 --end 2022-09-10 --every hour",
        )
        == 1
    )
    assert "failed [2022-09-09 0" in capsys.readouterr().out
    assert (
        run_cli(stocked, "load-mart --start 2022-09-01T15:30 --end 2022-09-02T15:30")
        == 2
    )
    assert "whole hours" in capsys.readouterr().err


def test_help_lists_subcommands():
    assert "repair-mart" in build_parser().format_help()


def test_end_to_end_from_initial_load_to_maintenance(warehouse, tmp_path, capsys):
    tables = dict.fromkeys(CORE_TABLES, []) | {
        IMPRESSIONS: [fact(at("10:00"))] * 2,
        LINEITEM_STAGING: [
            change_row(1, "cpm", at("09:00")),
            change_row(None, "cpm", at("09:30")),
        ],
        UNITS: [change_row(1, "banner", None)],
    }
    exports_dir = write_tables(tmp_path / "exports", tables)
    interval_args = "--start 2022-09-05T15:00 --end 2022-09-06T15:00"
    assert run_cli(warehouse, f"init --exports {exports_dir}") == 0
    assert run_cli(warehouse, f"verify --exports {exports_dir}") == 0

    assert run_cli(warehouse, f"refresh {interval_args}") == 1
    assert run_cli(warehouse, f"recover ad_lineitem --every day {interval_args}") == 0
    assert run_cli(warehouse, f"recheck-mart {interval_args}") == 0
    assert to_multiset(warehouse.read(MART)) == to_multiset(
        [mart_row(at("10:00"), 2, 0, "2")]
    )
    assert run_cli(warehouse, f"remove-repeats {interval_args}") == 0
    assert to_multiset(warehouse.read(MART)) == to_multiset(
        [mart_row(at("10:00"), 1, 0, "1")]
    )
    assert run_cli(warehouse, f"summarize-audiences {interval_args}") == 0
    assert warehouse.read(UNIT_AUDIENCES).first().impressions == 1

    capsys.readouterr()
    assert run_cli(warehouse, f"verify --exports {exports_dir}") == 2
    assert (
        "ad_impression, day 2022-09-05 15:00:00: 2 rows there, 1 here"
        in capsys.readouterr().out
    )
    assert (
        run_cli(warehouse, "compact")
        == run_cli(warehouse, "superseded --keep-versions 1")
        == 0
    )
    active_paths = {
        part.path
        for parts in warehouse.snapshot().manifest.parts.values()
        for part in parts
    }
    superseded_paths = set(capsys.readouterr().out.split())
    assert superseded_paths and not superseded_paths & active_paths


def test_drain_processes_entire_staging_table(warehouse):
    staging_rows = [
        change_row(1, "video", at("10:00")),
        *[change_row(2, "audio", None)] * 2,
    ]
    populate_warehouse(warehouse, {UNIT_STAGING: staging_rows})
    assert run_cli(warehouse, "drain unit strict") == 2
    assert run_cli(warehouse, "drain unit late --columns id") == 2
    assert run_cli(warehouse, "drain unit unambiguous --columns id unit_type") == 0
    assert to_multiset(warehouse.read(UNITS)) == to_multiset(
        [change_row(1, "video", None)]
    )


def test_query_accepts_custom_date_range(spark, small_dir, tmp_path):
    def run_query(name: str) -> int:
        range_args = ["--range", "2022-09-03", "2022-09-05"]
        return main(
            ["query", name, small_dir, *range_args, "--output", str(tmp_path / name)],
            spark,
        )

    assert run_query("upstream_readiness") == 0
    hours_df = (
        spark.read.parquet(str(tmp_path / "upstream_readiness"))
        .select("started_at")
        .distinct()
    )
    assert to_multiset(hours_df) == to_multiset(
        [(at("00:00", 3) + i * HOUR,) for i in range(48)]
    )
    assert run_query("orphan_facts") == 2
