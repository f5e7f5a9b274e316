"""Runs a corpus operator on a folder of tables, and shows or stores its result."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from adtally.catalog import discover_queries
from adtally.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    queries = discover_queries(["llm"])
    parser = ArgumentParser(prog="adtally.llm", description=__doc__)
    parser.add_argument("name", choices=queries)
    parser.add_argument("data", help="a folder of <table>.parquet")
    parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    args = parser.parse_args(argv)
    result_df = queries[args.name](spark or build_session(), args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
