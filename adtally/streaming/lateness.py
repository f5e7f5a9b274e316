"""Report late-arriving facts per hour for several allowed-lateness thresholds.

An hour is published on the first arrival of a fact whose event time is at least `wait_seconds`
past the end of that hour. This uses the arrival times recorded in the feeds, not processing order.
A later batch can therefore make an hour's publication time earlier, so totals are stored per hour
and arrival time.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType

from adtally.errors import SettingError
from adtally.functions.measures import money_total, total
from adtally.functions.time import hour_start
from adtally.mart.build import sum_measures, union_facts
from adtally.operators.constraints import not_null
from adtally.operators.stacking import union_by_name
from adtally.session import cached
from adtally.sources.maintenance import compact_parts
from adtally.sources.warehouse import Transaction, Warehouse, get_covered_period
from adtally.streaming.runtime import MAX_PARTS, LandingZone, start_stream
from adtally.tables import (
    BIGINT,
    CLICK_FEED,
    IMPRESSION_FEED,
    MONEY,
    TIME,
    Table,
    make_schema,
)

WAITS_SECONDS = (0, 900, 3600, 21600, 86400)

_HOUR = {"data_at": TIME, "wait_seconds": IntegerType()}
_COUNTS = {"impression_count": BIGINT, "click_count": BIGINT}
_LATE = {"late_impressions": BIGINT, "late_clicks": BIGINT, "late_revenue": MONEY}

LATE_FACTS = Table(
    "late_fact_report",
    make_schema(**_HOUR, published_at=TIME, **_COUNTS, **_LATE),
    time_column="data_at",
)
ARRIVALS = Table(
    "fact_arrivals",
    make_schema(
        data_at=TIME, arrived_at=TIME, **_COUNTS, revenue_sum=MONEY, created_at=TIME
    ),
    time_column="data_at",
)
# Per threshold and hour, the earliest arrival of a fact whose event time minus the threshold falls
# in that hour. That arrival publishes all earlier hours. Table size is bounded by the hours covered.
PROGRESS = Table("fact_arrival_progress", make_schema(**_HOUR, reached_at=TIME))


def report_late_facts(
    warehouse: Warehouse,
    landing: LandingZone,
    waits_seconds: Sequence[int] = WAITS_SECONDS,
) -> StreamingQuery:
    """Incrementally update `LATE_FACTS`, rewriting only the range of days each batch affects."""
    waits = sorted(set(waits_seconds))
    stored_waits = sorted(
        warehouse.read(PROGRESS).agg(F.collect_set("wait_seconds")).first()[0]
    )
    if not waits or waits[0] < 0 or stored_waits not in ([], waits):
        raise SettingError(
            f"{waits} are no waits, or not those that the report was begun with"
        )
    exploded_waits = F.explode(F.lit(waits))

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        with_hour_df = batch_df.withColumn("data_at", hour_start("created_at"))
        arrivals_df = tx.append(
            ARRIVALS, _aggregate_by_arrival(with_hour_df)
        ).withColumn("wait_seconds", exploded_waits)
        tx.overwrite(PROGRESS, _advance_progress(tx.read(PROGRESS), arrivals_df))
        with cached(
            _get_publication_status(tx.read(LATE_FACTS), arrivals_df, tx.read(PROGRESS))
        ) as status_df:
            if changed_period := get_covered_period(
                status_df.where("is_changed"), "data_at"
            ):
                tx.replace(
                    LATE_FACTS,
                    changed_period,
                    _build_report(tx.read(ARRIVALS, changed_period), status_df),
                )
        compact_parts(tx, ARRIVALS, MAX_PARTS, _aggregate_by_arrival)

    facts_df = union_facts(landing.stream(IMPRESSION_FEED), landing.stream(CLICK_FEED))
    valid_df = facts_df.where(not_null("created_at", "arrived_at"))
    return start_stream(
        valid_df, warehouse, LATE_FACTS.name, process_batch, landing.every
    )


def _aggregate_by_arrival(rows: DataFrame) -> DataFrame:
    max_created_at = F.max("created_at").alias("created_at")
    return rows.groupBy("data_at", "arrived_at").agg(*sum_measures(), max_created_at)


def _advance_progress(progress_df: DataFrame, arrivals_df: DataFrame) -> DataFrame:
    watermark = F.col("created_at") - F.lit(timedelta(seconds=1)) * F.col(
        "wait_seconds"
    )
    batch_progress_df = arrivals_df.withColumn("waited", watermark).select(
        hour_start("waited").alias("data_at"),
        "wait_seconds",
        F.col("arrived_at").alias("reached_at"),
    )
    return (
        union_by_name(progress_df, batch_progress_df)
        .groupBy(*_HOUR)
        .agg(F.min("reached_at").alias("reached_at"))
    )


def _get_publication_status(
    report_df: DataFrame, arrivals_df: DataFrame, progress_df: DataFrame
) -> DataFrame:
    """Return `published_at` and an `is_changed` flag for each threshold and hour that has facts."""
    existing_df = report_df.select(
        *_HOUR, F.col("published_at").alias("was"), F.lit(False).alias("is_new")
    )
    hours_df = (
        union_by_name(
            existing_df,
            arrivals_df.select(*_HOUR, F.lit(True).alias("is_new")),
            progress_df,
        )
        .groupBy(*_HOUR)
        .agg(*(F.max(name).alias(name) for name in ("was", "is_new", "reached_at")))
    )
    latest_first_window = Window.partitionBy("wait_seconds").orderBy(F.desc("data_at"))
    published_at = F.min("reached_at").over(
        latest_first_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_changed = F.col("is_new") | ~F.col("published_at").eqNullSafe(F.col("was"))
    return (
        hours_df.withColumn("published_at", published_at)
        .where(not_null("is_new"))
        .select(*_HOUR, "published_at", is_changed.alias("is_changed"))
    )


def _build_report(arrivals_df: DataFrame, status_df: DataFrame) -> DataFrame:
    def when_late(measure: str) -> Column:
        return F.when(F.col("arrived_at") > F.col("published_at"), F.col(measure))

    return (
        arrivals_df.join(status_df, "data_at")
        .groupBy(*_HOUR, "published_at")
        .agg(
            *(total(name).alias(name) for name in _COUNTS),
            total(when_late("impression_count")).alias("late_impressions"),
            total(when_late("click_count")).alias("late_clicks"),
            money_total(when_late("revenue_sum")).alias("late_revenue"),
        )
    )
