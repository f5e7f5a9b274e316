"""Ingestion of exported log files into tables partitioned by mart day."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.measures import money_sum
from adtally.functions.time import day_start
from adtally.operators.constraints import not_null
from adtally.session import cached
from adtally.sources.csv_logs import MALFORMED_LINE, read_csv_stream
from adtally.sources.folders import Folder
from adtally.sources.warehouse import Transaction, Warehouse
from adtally.streaming.runtime import start_stream
from adtally.tables import TEXT, Table, make_schema

# Commit large backlogs in batches of about this size, so an interruption loses at most one batch.
BYTES_PER_COMMIT = 16 << 30


def malformed_lines_table(table: Table) -> Table:
    """Return the quarantine table for lines that don't match the schema of `table`."""
    return Table(
        f"{table.name}_malformed", make_schema(file=TEXT, **{MALFORMED_LINE: TEXT})
    )


def ingest_csv(warehouse: Warehouse, table: Table, source_dir: str) -> None:
    """Incrementally append new CSV files in `source_dir` to `table`.

    Files are tracked by path, so each is loaded only once. Rows are not deduplicated.
    """
    source_path = Folder(warehouse.spark, source_dir).path
    stream_df = read_csv_stream(warehouse.spark, source_path, table, BYTES_PER_COMMIT)

    def write_batch(tx: Transaction, batch_df: DataFrame) -> None:
        with cached(batch_df):
            tx.append(
                table, batch_df.where(F.isnull(MALFORMED_LINE)).select(table.columns)
            )
            malformed_df = batch_df.where(not_null(MALFORMED_LINE)).select(
                "file", MALFORMED_LINE
            )
            tx.append_if_any(malformed_lines_table(table), malformed_df)

    stream_name = (
        f"{table.name}-from-{hashlib.sha256(source_path.encode()).hexdigest()[:16]}"
    )
    start_stream(stream_df, warehouse, stream_name, write_batch).awaitTermination()


def daily_control_totals(facts_df: DataFrame) -> DataFrame:
    """Compute control totals per source and mart day, for reconciliation with the exporter."""
    return facts_df.groupBy("source", day_start("created_at").alias("day_start")).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("user_id")).alias("null_user_rows"),
        F.count_distinct("user_id").alias("user_count"),
        money_sum("revenue").alias("revenue_sum"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
