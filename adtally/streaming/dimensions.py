"""Streaming jobs that process dimension changes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.dimensions.merge import CHANGE_TIME, Merge, invalid_change_rejects
from adtally.functions.measures import total
from adtally.functions.time import hour_start
from adtally.operators.constraints import not_null
from adtally.operators.dedup import get_first_per_key, get_new_rows
from adtally.operators.stacking import union_by_name, union_with_source
from adtally.session import cached
from adtally.sources.maintenance import compact_parts
from adtally.sources.warehouse import Transaction, Warehouse, get_covered_period
from adtally.streaming.runtime import MAX_PARTS, LandingZone, start_stream
from adtally.tables import (
    BIGINT,
    LINEITEM_STAGING,
    TEXT,
    TIME,
    UNIT_STAGING,
    Table,
    quarantine_table,
    make_schema,
)

STAGING_COUNTS = Table(
    "staging_hourly_counts",
    make_schema(
        staging_table=TEXT,
        started_at=TIME,
        staged_rows=BIGINT,
        staging_count=BIGINT,
        null_id_rows=BIGINT,
    ),
    time_column="started_at",
)
STAGED_IDS = Table(
    "staging_hourly_ids",
    make_schema(staging_table=TEXT, started_at=TIME, id=BIGINT),
    time_column="started_at",
)


def batch_log_table(table: Table) -> Table:
    """Return the audit log table for the stream into `table`, with one row per micro-batch."""
    schema = make_schema(
        staged_rows=BIGINT,
        rejected_rows=BIGINT,
        staging_count=BIGINT,
        first_updated_at=TIME,
        last_updated_at=TIME,
    )
    return Table(f"{table.name}_batches", schema)


def get_latest_changes(
    job: Merge, existing: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the latest change per key, unless the existing row supersedes or equals it.

    Changes with a null key or timestamp are ignored. Changes and existing rows use the same
    ordering, so arrival order and duplicates can't affect the final state. Only existing rows with
    changed keys are ranked, which keeps the shuffle small for a small batch.
    """
    keys = list(job.keys)
    order = replace(job, keep="latest").order()
    deduplicated = get_first_per_key(
        changes.where(not_null(*keys, CHANGE_TIME)), keys, order
    )
    candidates = union_by_name(
        existing.join(deduplicated, keys, "left_semi"),
        deduplicated.withColumn("_new", F.lit(True)),
    )
    latest = get_first_per_key(candidates, keys, [*order, F.asc_nulls_first("_new")])
    return latest.where("_new").select(existing.columns)


def store_newest(tx: Transaction, job: Merge, changes: DataFrame) -> None:
    """Upsert the result of `get_latest_changes`, using merge-on-read to avoid a full rewrite."""
    tx.amend(
        job.destination,
        get_latest_changes(job, tx.read(job.destination), changes),
        job.keys,
    )


def follow_changes(
    warehouse: Warehouse, landing: LandingZone, job: Merge
) -> StreamingQuery:
    """Stream the latest change per key into the destination of `job`, however late it arrives."""
    is_valid = not_null(*job.keys, CHANGE_TIME)

    def process_batch(tx: Transaction, batch: DataFrame) -> None:
        batch_metrics = batch.agg(
            F.count("*").alias("staged_rows"),
            F.count_if(~is_valid).alias("rejected_rows"),
            F.count_distinct(F.when(is_valid, F.struct(*job.keys))).alias(
                "staging_count"
            ),
            F.min(CHANGE_TIME).alias("first_updated_at"),
            F.max(CHANGE_TIME).alias("last_updated_at"),
        )
        log_table = batch_log_table(job.destination)
        rejects_table = quarantine_table(job.staging)
        with cached(batch):
            tx.side_by_side(
                lambda: store_newest(tx, job, batch),
                lambda: tx.append_if_any(
                    rejects_table, invalid_change_rejects(batch, job.keys)
                ),
                lambda: tx.append(log_table, batch_metrics),
            )
        for table in (log_table, rejects_table):
            compact_parts(tx, table, MAX_PARTS)

    changes = landing.stream(job.staging)
    return start_stream(
        changes, warehouse, job.destination.name, process_batch, landing.every
    )


def count_staged_changes(
    warehouse: Warehouse,
    landing: LandingZone,
    tables: Sequence[Table] = (LINEITEM_STAGING, UNIT_STAGING),
) -> StreamingQuery:
    """Maintain exact counts of rows, distinct ids and null ids per staging table and hour.

    Seen ids are stored in a day-partitioned table instead of the state store, so late rows are
    never dropped and each micro-batch reads only the partitions it affects.
    """
    hour_key = ["staging_table", "started_at"]
    id_key = STAGED_IDS.columns
    started_at = hour_start(CHANGE_TIME).alias("started_at")
    streams = {
        table.name: landing.stream(table).select(started_at, "id") for table in tables
    }

    def process_batch(tx: Transaction, batch: DataFrame) -> None:
        with cached(
            batch.groupBy(id_key).agg(F.count("*").alias("staged_rows"))
        ) as id_counts:
            period = get_covered_period(id_counts, "started_at")
            if not period:
                return
            new_ids = get_new_rows(
                id_counts.where(not_null("id")).select(id_key),
                tx.read(STAGED_IDS, period),
            )
            counts = union_by_name(
                tx.read(STAGING_COUNTS, period),
                id_counts.withColumn(
                    "null_id_rows", F.when(F.isnull("id"), F.col("staged_rows"))
                ),
                tx.append(STAGED_IDS, new_ids).withColumn("staging_count", F.lit(1)),
            )
            sums = [
                total(name).alias(name)
                for name in STAGING_COUNTS.columns
                if name not in hour_key
            ]
            tx.replace(STAGING_COUNTS, period, counts.groupBy(hour_key).agg(*sums))
        compact_parts(tx, STAGED_IDS, MAX_PARTS)

    changes = union_with_source("staging_table", streams)
    return start_stream(
        changes, warehouse, STAGING_COUNTS.name, process_batch, landing.every
    )
