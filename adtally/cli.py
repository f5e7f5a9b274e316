"""Runs the warehouse's jobs and queries. All times are UTC, such as 2022-09-01T15:00.

The exit status is 0 on success, 1 if some intervals failed, and 2 if a job or check raised an
error, such as for an unusable setting.
"""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import get_args

from pyspark.sql import SparkSession

from adtally import commands
from adtally.catalog import discover_queries
from adtally.dimensions.merge import Keep, NullKeys
from adtally.errors import JobError
from adtally.plans.settings import utc_time
from adtally.session import build_session


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("adtally").setLevel(logging.INFO)
    try:
        outcomes = options.command(spark or build_session(), options) or {}
    except JobError as refusal:
        print(f"error: {refusal}", file=sys.stderr)
        return 2
    for name, outcome in outcomes.items():
        print(f"{name}: {outcome}")
    return 1 if any(outcome.failed for outcome in outcomes.values()) else 0


def build_parser() -> ArgumentParser:
    root = ArgumentParser(prog="adtally", description=__doc__)
    subparsers = root.add_subparsers(required=True, metavar="COMMAND")

    def command(
        function: Callable, *groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = function.__name__.replace("_", "-")
        summary = function.__doc__
        parser = subparsers.add_parser(name, help=summary, description=summary)
        parser.set_defaults(command=function)
        for add_options in groups:
            add_options(parser)
        return parser

    command(commands.init, _warehouse, _origin)
    command(commands.verify, _warehouse, _origin)

    ingest = command(commands.ingest, _warehouse)
    ingest.add_argument("table", choices=commands.LOG_TABLES)
    ingest.add_argument("source", help="a folder of CSV files")

    append = command(commands.append, _warehouse, _run_id)
    append.add_argument("table")
    append.add_argument("source", help="a Parquet file or folder")
    append.add_argument(
        "--time-column", help="keep a new table by the day of this column"
    )

    command(commands.run, _warehouse, _job_files)
    command(commands.sync, _job_files)

    merge = command(
        commands.merge, _warehouse, _dimension, _range, _first_run, _retries
    )
    merge.add_argument(
        "--every", choices=commands.STEPS, help="by default the range is one run"
    )
    merge.add_argument("--keep", choices=get_args(Keep), default="earliest")
    merge.add_argument("--null-keys", choices=get_args(NullKeys), default="fail")
    merge.add_argument(
        "--only-if-newer", action="store_true", help="never replace a newer row"
    )

    recover = command(commands.recover, _warehouse, _dimension, _range, _first_run)
    recover.add_argument("--every", choices=commands.STEPS, required=True)

    drain = command(commands.drain, _warehouse, _dimension)
    drain.add_argument("mode", choices=commands.DRAINS)
    drain.add_argument(
        "--columns", nargs="+", help="load only these; the others become null"
    )

    command(commands.merge_deletes, _warehouse, _run_id)
    command(commands.load_mart, _warehouse, _range, _retries)
    command(commands.append_mart, _warehouse, _range, _run_id)
    command(commands.recheck_mart, _warehouse, _range)
    command(commands.remove_repeats, _warehouse, _range)
    command(commands.summarize_audiences, _warehouse, _range)
    command(commands.repair_mart, _warehouse).add_argument(
        "repair", choices=commands.REPAIRS
    )
    command(commands.refresh, _warehouse, _range, _first_run)

    stream = command(commands.stream, _warehouse)
    stream.add_argument("name", choices=commands.STREAMS)
    stream.add_argument("source", help="a folder of growing <table>.parquet folders")
    stream.add_argument(
        "--every", help='keep running and look for files this often: "1 minute"'
    )
    stream.add_argument("--files-per-batch", type=int)

    command(commands.publish_mart, _warehouse, _range)
    command(commands.compact, _warehouse)
    superseded = command(commands.superseded, _warehouse)
    superseded.add_argument("--keep-versions", type=int, required=True)
    superseded.add_argument(
        "--since", type=int, default=1, help="the first version to look at"
    )

    query = command(commands.query)
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument(
        "data", help="a warehouse's root, or a folder of <table>.parquet"
    )
    query.add_argument("--range", nargs=2, type=utc_time, metavar=("START", "END"))
    query.add_argument("--output", help="a new folder for the whole result, as Parquet")
    return root


def _warehouse(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )


def _origin(parser: ArgumentParser) -> None:
    origin = parser.add_mutually_exclusive_group(required=True)
    origin.add_argument("--exports", help="a folder of <table>.parquet")
    origin.add_argument("--connection", help="the name of a database connection")


def _dimension(parser: ArgumentParser) -> None:
    parser.add_argument("dimension", choices=commands.MERGES)


def _range(parser: ArgumentParser) -> None:
    parser.add_argument("--start", type=utc_time, required=True)
    parser.add_argument("--end", type=utc_time, required=True, help="excluded")


def _first_run(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--start-date",
        type=utc_time,
        help="the run that starts then also takes all older changes",
    )


def _retries(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--resume", action="store_true", help="skip runs that the audit log shows"
    )
    _run_id(parser)


def _run_id(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--run-id", help="a name under which a retry of this call does nothing"
    )


def _job_files(parser: ArgumentParser) -> None:
    parser.add_argument("--jobs", required=True, help="a folder of .yaml job files")
    parser.add_argument("names", nargs="*", metavar="JOB", help="by default all jobs")
    parser.add_argument("--start", type=utc_time, default=datetime.min)
    parser.add_argument("--end", type=utc_time, default=datetime.max, help="excluded")
    parser.add_argument(
        "--again", action="store_true", help="repeat runs that have succeeded"
    )
