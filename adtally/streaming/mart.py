"""Incrementally maintain the hourly mart from streams.

Counts and sums are additive, so the stored totals are the only state. No watermark is needed, and
rows are never dropped for arriving late.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.dimensions.merge import Merge
from adtally.intervals import ALL_TIME, Period
from adtally.mart.build import (
    LOADED_COLUMNS,
    MART_KEY,
    MEASURES,
    TOTALS_SCHEMA,
    aggregate_hourly,
    build_mart_rows,
    sum_measures,
    join_labels,
)
from adtally.operators.constraints import not_null
from adtally.operators.skew import hint_shuffle_hash_if_large
from adtally.operators.stacking import union_by_name, union_with_source
from adtally.operators.upsert import exclude_changed_keys
from adtally.session import cached
from adtally.sources.maintenance import compact_parts
from adtally.sources.warehouse import (
    Snapshot,
    Transaction,
    Warehouse,
    get_covered_period,
    list_covered_days,
)
from adtally.streaming.dimensions import store_newest
from adtally.streaming.facts import pooled_stream
from adtally.streaming.runtime import MAX_PARTS, LandingZone, start_stream
from adtally.tables import DIMENSIONS, LINEITEMS, MART, UNITS, Table

# Per-batch totals without dimension labels. A key can have multiple rows until its day is compacted.
LIVE_TOTALS = Table("live_fact_totals", TOTALS_SCHEMA, time_column="data_at")

_KEYS_PER_TASK = 250_000


def maintain_mart(warehouse: Warehouse, landing: LandingZone) -> StreamingQuery:
    """Upsert each batch of facts into the mart, dropping facts with no matching dimension row."""

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        lineitems_df, units_df = (
            hint_shuffle_hash_if_large(tx.read(table)) for table in (LINEITEMS, UNITS)
        )
        with cached(build_mart_rows(batch_df, lineitems_df, units_df)) as totals_df:
            _upsert_mart_totals(tx, totals_df)
        compact_parts(tx, MART, MAX_PARTS)

    return start_stream(
        _read_valid_facts(landing), warehouse, MART.name, process_batch, landing.every
    )


def maintain_warehouse(warehouse: Warehouse, landing: LandingZone) -> StreamingQuery:
    """Keep both dimensions and the live mart up to date, regardless of arrival order.

    Each batch only appends its own totals and upserts the dimension rows it changes. The four
    streams share one query, so each batch updates all tables atomically.
    """
    change_streams = {dim.table.name: landing.stream(dim.staging) for dim in DIMENSIONS}
    combined_df = union_with_source(
        "stream", {"facts": _read_valid_facts(landing), **change_streams}
    )
    stream_col = F.col("stream")

    def process_batch(tx: Transaction, batch_df: DataFrame) -> None:
        writes = [
            partial(
                tx.append,
                LIVE_TOTALS,
                aggregate_hourly(batch_df.where(stream_col == "facts")),
            )
        ]
        with cached(batch_df.where(stream_col != "facts")) as changes_df:
            for dimension in DIMENSIONS:
                dim_changes_df = changes_df.where(
                    stream_col == dimension.table.name
                ).select(dimension.table.columns)
                if not dim_changes_df.isEmpty():
                    job = Merge(dimension.table, dimension.staging)
                    writes.append(partial(store_newest, tx, job, dim_changes_df))
            tx.side_by_side(*writes)
        compact_parts(tx, LIVE_TOTALS, MAX_PARTS, _aggregate_totals)

    return start_stream(
        combined_df, warehouse, "warehouse", process_batch, landing.every
    )


def read_live_mart(snapshot: Snapshot, period: Period = ALL_TIME) -> DataFrame:
    """Return the totals written by `maintain_warehouse`, joined to the current dimension labels.

    Labels are joined at read time, so a fact appears only once both of its dimension rows exist,
    and a label change applies to all rows without rewriting them.
    """
    totals_df = _aggregate_totals(snapshot.read(LIVE_TOTALS, period))
    return join_labels(
        totals_df, snapshot.read(LINEITEMS), snapshot.read(UNITS)
    ).select(LOADED_COLUMNS)


def publish_live_mart(warehouse: Warehouse, period: Period) -> None:
    """Materialize a period of the live mart into the mart table, for consumers that cannot join."""
    with warehouse.transaction() as tx:
        tx.replace(MART, period, MART.conform(read_live_mart(tx, period)))


def _read_valid_facts(landing: LandingZone) -> DataFrame:
    keys = ["created_at", "lineitem_id", "unit_id"]
    return pooled_stream(landing).where(not_null(*keys)).select(*keys, *MEASURES)


def _aggregate_totals(totals: DataFrame, *also_by: str) -> DataFrame:
    return totals.groupBy(*MART_KEY, *also_by).agg(*sum_measures())


def _upsert_mart_totals(tx: Transaction, totals: DataFrame) -> None:
    """Add labelled totals (one row per key) to the existing mart totals.

    New keys are appended. A day partition is rewritten only if it already contains one of the
    keys, in which case its unchanged rows are copied without a shuffle.
    """
    existing_df = tx.read(MART, get_covered_period(totals, "data_at"))
    with cached(existing_df.join(totals, MART_KEY, "left_semi")) as matched_df:
        deletes = [
            partial(
                tx.delete,
                MART,
                day,
                exclude_changed_keys(tx.read(MART, day), matched_df, MART_KEY),
            )
            for day in list_covered_days(matched_df, "data_at")
        ]
        tx.side_by_side(*deletes)
        # The dimension joins leave all totals for a hot key in one partition. Repartition so the
        # aggregation does not hold them all in one task's memory.
        num_partitions = totals.count() // _KEYS_PER_TASK + 1
        repartitioned_df = union_by_name(totals, matched_df).repartition(
            num_partitions, *MART_KEY
        )
        updated_df = _aggregate_totals(repartitioned_df, "revenue_type", "unit_type")
        tx.append(MART, MART.conform(updated_df))
