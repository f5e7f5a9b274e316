"""Point-in-time mart rows, labelled with the types in effect at each fact's event time.

Facts are aggregated by hour first. If neither dimension has a new version between a group's first
and last fact, the group is labelled as a whole. Only the few remaining groups need an as-of join
per event timestamp.

Versions, hourly totals and the remaining groups' facts are each reused by several steps. They are
materialized so that Spark does not recompute them from the logs for every step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.time import hour_start
from adtally.mart.build import LOADED_COLUMNS, MART_KEY, sum_measures
from adtally.operators.constraints import not_null
from adtally.operators.skew import find_hot_keys, salted_join
from adtally.operators.stacking import union_by_name
from adtally.operators.timelines import asof_join
from adtally.session import materialize
from adtally.tables import DIMENSIONS

_LABELS = [dimension.label for dimension in DIMENSIONS]


def build_point_in_time_rows(
    facts: DataFrame, lineitem_versions: DataFrame, unit_versions: DataFrame
) -> DataFrame:
    """Build hourly mart rows using the dimension versions in effect at each fact's event time.

    Versions must be unique on `id` and `updated_at`. An hour in which a type changed is split, and
    facts that predate the first version of their line item or unit are dropped.
    """
    versions = [
        df.withColumnsRenamed({"id": dimension.fact_key, "updated_at": "created_at"})
        for dimension, df in zip(DIMENSIONS, (lineitem_versions, unit_versions))
    ]
    versions = [materialize(df, "versions") for df in versions]
    facts = facts.where(not_null("created_at", "lineitem_id", "unit_id"))

    facts_with_hour = facts.withColumn("data_at", hour_start("created_at"))
    totals = facts_with_hour.groupBy(MART_KEY).agg(
        *sum_measures(),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("created_at"),
    )
    totals = materialize(totals, "totals")
    labelled = materialize(_join_versions_as_of(totals, versions), "hours")
    last_change = F.greatest(*(f"{label}.created_at" for label in _LABELS))
    spans_versions = F.coalesce(last_change > F.col("first_at"), F.lit(False))

    keys_to_split = materialize(
        labelled.where(spans_versions).select(MART_KEY), "mixed-hours"
    )
    facts_to_split = salted_join(facts_with_hour, keys_to_split, MART_KEY, "left_semi")
    ts_totals = facts_to_split.groupBy(*MART_KEY, "created_at").agg(*sum_measures())
    split_rows = _to_mart_rows(
        _join_versions_as_of(materialize(ts_totals, "instants"), versions)
    )
    return union_by_name(
        _to_mart_rows(labelled.where(~spans_versions)),
        split_rows.groupBy(*MART_KEY, *_LABELS).agg(*sum_measures()),
    )


def _join_versions_as_of(rows: DataFrame, versions: Sequence[DataFrame]) -> DataFrame:
    """Inner join both dimensions as of `created_at`, each as a struct named after its label."""
    join_keys = [[dimension.fact_key] for dimension in DIMENSIONS]
    joined = rows
    for label, dim_df, hot in zip(
        _LABELS, versions, find_hot_keys(union_by_name(rows, *versions), join_keys)
    ):
        # The union fills the other dimension's id with null, which makes null look like a hot key.
        is_hot = hot.without_null().matches()
        joined = asof_join(
            joined, dim_df, hot.keys, "created_at", into=label, busy=is_hot, among=rows
        )
        joined = joined.where(not_null(label))
    return joined


def _to_mart_rows(rows: DataFrame) -> DataFrame:
    labels = {label: F.col(label)[label] for label in _LABELS}
    return rows.withColumns(labels).select(LOADED_COLUMNS)
