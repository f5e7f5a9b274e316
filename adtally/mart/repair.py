"""Jobs that repair an existing mart without reloading it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.measures import money_sum, total
from adtally.intervals import Period
from adtally.mart.build import LOADED_COLUMNS, MART_KEY, aggregate_hourly, read_facts
from adtally.operators.constraints import not_null
from adtally.operators.dedup import get_first_per_key
from adtally.operators.joins import join_summary
from adtally.operators.skew import salted_joins
from adtally.operators.stacking import union_by_name
from adtally.sources.warehouse import Transaction, Warehouse, get_covered_period
from adtally.tables import DIMENSIONS, LINEITEM, LINEITEMS, MART, UNIT, UNITS, Dimension


def consolidated(mart: DataFrame) -> DataFrame:
    """Aggregate an append-only mart to one row per hour, line item and unit.

    Exact duplicates come from repeated loads and are dropped before the measures are summed.
    """
    aggregated = (
        mart.distinct()
        .groupBy(MART_KEY)
        .agg(
            F.min("revenue_type").alias("revenue_type"),
            F.min("unit_type").alias("unit_type"),
            total("impression_count").alias("impression_count"),
            total("click_count").alias("click_count"),
            money_sum("revenue_sum").alias("revenue_sum"),
        )
    )
    return MART.conform(aggregated)


def consolidate_mart(warehouse: Warehouse) -> None:
    """Overwrite the mart with its `consolidated` form. The old data stays readable until commit."""
    with warehouse.transaction() as tx:
        tx.overwrite(MART, consolidated(tx.read(MART)))


def relabelled(mart: DataFrame, lineitems: DataFrame, units: DataFrame) -> DataFrame:
    """Return the mart with labels from the given dimensions, flagging changed rows as `was_stale`.

    The existing label is kept when an id has no match in the dimension.
    """
    lookups, labels, was_stale = [], {}, F.lit(False)
    for dimension, dim_df in ((LINEITEM, lineitems), (UNIT, units)):
        key, label = dimension.fact_key, dimension.label
        # Wrap the label in a struct to distinguish a null label from an unmatched id.
        lookups.append(
            (dim_df.select("id", F.struct(label)).toDF(key, f"given_{label}"), [key])
        )
        labels[label] = F.coalesce(f"given_{label}", F.struct(label))[label]
        was_stale |= ~labels[label].eqNullSafe(F.col(label))
    joined = salted_joins(mart, lookups, "left")
    return joined.withColumns({**labels, "was_stale": was_stale}).select(
        *mart.columns, "was_stale"
    )


def apply_labels(tx: Transaction, lineitems: DataFrame, units: DataFrame) -> Period:
    """Rewrite the mart days whose labels differ from the given dimensions and return those days."""
    stale_days = get_covered_period(
        relabelled(tx.read(MART), lineitems, units).where("was_stale"), "data_at"
    )
    if stale_days:
        updated_rows = relabelled(tx.read(MART, stale_days), lineitems, units)
        tx.replace(MART, stale_days, updated_rows.drop("was_stale"))
    return stale_days


def relabel_mart(warehouse: Warehouse) -> Period:
    """Refresh the mart's types from the dimension tables and return the days that changed."""
    with warehouse.transaction() as tx:
        return apply_labels(tx, tx.read(LINEITEMS), tx.read(UNITS))


def get_expected_labels(
    dimension: Dimension, stored: DataFrame, staged: DataFrame
) -> DataFrame:
    """Return each id's stored label, falling back to its latest staged one, flagged as pending."""
    combined = union_by_name(
        stored.withColumn("pending", F.lit(False)),
        staged.where(not_null("id")).withColumn("pending", F.lit(True)),
    )
    order = [
        F.asc("pending"),
        F.desc_nulls_last("updated_at"),
        F.asc_nulls_last(dimension.label),
    ]
    return get_first_per_key(combined, ["id"], order).select(
        F.col("id").alias(dimension.fact_key),
        dimension.label,
        F.col("pending").alias(f"{dimension.fact_key}_pending"),
    )


def build_pending_rows(
    facts: DataFrame, lineitem_labels: DataFrame, unit_labels: DataFrame
) -> DataFrame:
    """Build the mart rows a load drops only due to a pending id (see `get_expected_labels`)."""
    totals = aggregate_hourly(facts.where(not_null("created_at")))
    labelled = join_summary(
        join_summary(totals, lineitem_labels, "lineitem_id"), unit_labels, "unit_id"
    )
    is_pending = F.col("lineitem_id_pending") | F.col("unit_id_pending")
    return labelled.where(is_pending).select(LOADED_COLUMNS)


def recover_pending_rows(warehouse: Warehouse) -> None:
    """Append the rows from `build_pending_rows` whose keys are not already in the mart."""
    with warehouse.transaction(MART) as tx:
        labels = [
            get_expected_labels(d, tx.read(d.table), tx.read(d.staging))
            for d in DIMENSIONS
        ]
        pending_rows = build_pending_rows(read_facts(tx), *labels)
        tx.append(
            MART, MART.conform(pending_rows.join(tx.read(MART), MART_KEY, "left_anti"))
        )
