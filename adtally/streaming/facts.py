"""Streaming jobs for impressions and clicks that need no dimension joins.

State is stored in tables instead of a state store, so a backlog of any size needs no more memory
than a batch job, and skewed keys can be salted as in any other join.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.time import (
    HOUR,
    MICROSECOND,
    hour_start,
    timestamp_ntz_lit,
    time_bucket_index,
)
from adtally.intervals import Interval, Period
from adtally.mart.build import MART_KEY, TOTALS_SCHEMA, sum_measures, union_facts
from adtally.mart.jobs import LOG_DELAY
from adtally.operators.constraints import not_null
from adtally.operators.dedup import get_new_rows
from adtally.operators.skew import salted_join
from adtally.operators.stacking import union_by_name
from adtally.reports.clicks import EVENT_KEY, EXPOSURE_KEY
from adtally.session import cached
from adtally.sources.maintenance import compact_parts
from adtally.sources.warehouse import Transaction, Warehouse
from adtally.streaming.runtime import (
    MAX_PARTS,
    LandingZone,
    start_deferred_watermark_stream,
    start_stream,
)
from adtally.tables import (
    BIGINT,
    CLICKS,
    IMPRESSIONS,
    MONEY,
    TEXT,
    TIME,
    Table,
    quarantine_table,
    make_schema,
)

MATCH_WINDOW = timedelta(minutes=10)

CLOSED_HOURS = Table("closed_hourly_metrics", TOTALS_SCHEMA, time_column="data_at")
# Totals of rows that arrived after their hour was published, so late data isn't silently dropped.
LATE_TOTALS = Table("late_hourly_metrics", TOTALS_SCHEMA, time_column="data_at")
OPEN_HOURS = Table(
    "open_hourly_metrics", make_schema(**CLOSED_HOURS.types, created_at=TIME)
)
ARRIVED_TOTALS = Table("arrived_hourly_metrics", OPEN_HOURS.schema)

CLICK_MATCHES = Table(
    "click_matches",
    make_schema(
        user_id=TEXT,
        lineitem_id=BIGINT,
        unit_id=BIGINT,
        impression_at=TIME,
        click_at=TIME,
        click_revenue=MONEY,
    ),
    time_column="click_at",
)
MATCHABLE_FACTS = Table("matchable_facts", make_schema(source=TEXT, **CLICKS.types))
ARRIVED_FACTS = Table("arrived_facts", MATCHABLE_FACTS.schema)


def pooled_stream(landing: LandingZone) -> DataFrame:
    """Union the impression and click streams, dropping rows with a null `created_at`."""
    facts = union_facts(landing.stream(IMPRESSIONS), landing.stream(CLICKS))
    return facts.where(not_null("created_at"))


def publish_closed_hours(
    warehouse: Warehouse, landing: LandingZone, delay: timedelta = LOG_DELAY
) -> StreamingQuery:
    """Append each hour's totals once, when either stream's event time is `delay` past its end.

    Only the totals of open hours are retained as state. Late rows go to `LATE_TOTALS`.
    Backlog rows are never treated as late, however the backlog is split into micro-batches.
    """

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return df.groupBy(MART_KEY).agg(
            *sum_measures(), F.max("created_at").alias("created_at")
        )

    def stage_batch(tx: Transaction, batch: DataFrame) -> None:
        tx.append(
            ARRIVED_TOTALS,
            aggregate_totals(batch.withColumn("data_at", hour_start("created_at"))),
        )

    def process_staged(tx: Transaction) -> None:
        if not tx.parts(ARRIVED_TOTALS):
            return
        open_totals = tx.read(OPEN_HOURS)
        new_totals = tx.read(ARRIVED_TOTALS)
        hour_end = F.col("data_at") + F.lit(HOUR)
        was_closed = hour_end <= timestamp_ntz_lit(
            _compute_watermark(open_totals, delay)
        )
        totals = union_by_name(open_totals, new_totals.where(~was_closed))
        is_closed = hour_end <= timestamp_ntz_lit(_compute_watermark(totals, delay))
        tx.side_by_side(
            lambda: tx.append(
                CLOSED_HOURS,
                aggregate_totals(totals.where(is_closed)).drop("created_at"),
            ),
            lambda: tx.append(
                LATE_TOTALS,
                aggregate_totals(new_totals.where(was_closed)).drop("created_at"),
            ),
            lambda: tx.overwrite(
                OPEN_HOURS, aggregate_totals(totals.where(~is_closed))
            ),
        )
        tx.delete(ARRIVED_TOTALS)
        compact_parts(tx, LATE_TOTALS, MAX_PARTS)

    return start_deferred_watermark_stream(
        pooled_stream,
        warehouse,
        landing,
        CLOSED_HOURS.name,
        stage_batch,
        process_staged,
    )


def match_impressions_to_clicks(facts: DataFrame, window: timedelta) -> DataFrame:
    """Join impressions to clicks on the same ad up to `window` later, where either side `is_new`.

    The join key includes a time bucket, so a click is compared only with impressions in its own
    bucket and the previous one. Impressions are salted for keys that are still skewed.
    """
    bucket = time_bucket_index("created_at", window)
    impressions = facts.where(F.col("source") == "impression").select(
        *EXPOSURE_KEY,
        bucket.alias("slot"),
        F.col("created_at").alias("impression_at"),
        "is_new",
    )
    clicks = facts.where(F.col("source") == "click").select(
        *EXPOSURE_KEY,
        F.explode(F.array(bucket - 1, bucket)).alias("slot"),
        F.col("created_at").alias("click_at"),
        F.col("revenue").alias("click_revenue"),
        F.col("is_new").alias("click_is_new"),
    )
    in_window = (F.col("click_at") - F.col("impression_at")).between(
        timedelta(0), window
    )
    pairs = salted_join(impressions, clicks, [*EXPOSURE_KEY, "slot"])
    return (
        pairs.where(in_window)
        .where("is_new OR click_is_new")
        .select(CLICK_MATCHES.columns)
    )


def match_clicks(
    warehouse: Warehouse,
    landing: LandingZone,
    window: timedelta = MATCH_WINDOW,
    delay: timedelta = LOG_DELAY,
) -> StreamingQuery:
    """Append every pair of an impression and a click on the same ad at most `window` later.

    Rows are retained until event time is `delay` past their last possible match, so a row that
    arrives after that may miss matches. Backlog rows never do.
    """

    def stage_batch(tx: Transaction, batch: DataFrame) -> None:
        tx.append(
            ARRIVED_FACTS,
            batch.where(not_null(*EVENT_KEY)).select(ARRIVED_FACTS.columns),
        )

    def process_staged(tx: Transaction) -> None:
        if not tx.parts(ARRIVED_FACTS):
            return
        facts = union_by_name(
            tx.read(MATCHABLE_FACTS).withColumn("is_new", F.lit(False)),
            tx.read(ARRIVED_FACTS).withColumn("is_new", F.lit(True)),
        )
        lookahead = F.when(F.col("source") == "impression", window).otherwise(
            timedelta(0)
        )
        can_match = F.col("created_at") + lookahead >= timestamp_ntz_lit(
            _compute_watermark(facts, delay)
        )
        tx.side_by_side(
            lambda: tx.append(
                CLICK_MATCHES, match_impressions_to_clicks(facts, window)
            ),
            lambda: tx.overwrite(
                MATCHABLE_FACTS, facts.where(can_match).drop("is_new")
            ),
        )
        tx.delete(ARRIVED_FACTS)
        compact_parts(tx, CLICK_MATCHES, MAX_PARTS)

    name = CLICK_MATCHES.name
    return start_deferred_watermark_stream(
        pooled_stream, warehouse, landing, name, stage_batch, process_staged
    )


def land_once(
    warehouse: Warehouse, landing: LandingZone, table: Table
) -> StreamingQuery:
    """Append incoming rows not already in `table`, and quarantine rows with a null timestamp.

    Duplicates share a timestamp, so each micro-batch is deduplicated against only the stored hours
    it covers. This needs no streaming state and detects duplicates however late they arrive.
    """
    time_column = table.time_column

    def process_batch(tx: Transaction, batch: DataFrame) -> None:
        with cached(batch):
            valid_rows = batch.where(not_null(time_column))
            rejected_rows = batch.where(F.isnull(time_column)).withColumn(
                "reject_reason", F.lit("null time")
            )
            hours = _get_covered_hours(valid_rows, time_column)
            new_rows = get_new_rows(
                valid_rows, tx.read(table, hours) if tx.parts(table, hours) else None
            )
            tx.side_by_side(
                lambda: tx.append(table, new_rows, in_time_order=True),
                lambda: tx.append_if_any(quarantine_table(table), rejected_rows),
            )
        compact_parts(tx, quarantine_table(table), MAX_PARTS)
        # Raw fact partitions are expensive to rewrite, so use a higher compaction threshold.
        compact_parts(
            tx, table, 8 * MAX_PARTS, lambda df: df.repartitionByRange(time_column)
        )

    return start_stream(
        landing.stream(table), warehouse, table.name, process_batch, landing.every
    )


def _compute_watermark(df: DataFrame, delay: timedelta) -> datetime:
    """Return the watermark, the latest `created_at` minus `delay`. No earlier rows are expected."""
    max_event_time = df.agg(F.max("created_at")).first()[0] or datetime.min
    return max_event_time - min(delay, max_event_time - datetime.min)


def _get_covered_hours(df: DataFrame, time_column: str) -> Period:
    """Return the clock hours present in `time_column` as a period. Collects one row per hour."""
    hour_starts = (
        row[0] for row in df.select(hour_start(time_column)).distinct().collect()
    )
    return Period.of(
        Interval(start, start + MICROSECOND).extended(HOUR - MICROSECOND)
        for start in hour_starts
    )
