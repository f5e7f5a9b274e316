"""Detect data quality issues in the impression and click logs that silently corrupt the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.measures import money_total
from adtally.functions.time import day_start
from adtally.operators.joins import join_summary
from adtally.operators.skew import salted_join
from adtally.operators.stacking import union_with_source
from adtally.session import materialize
from adtally.tables import IMPRESSIONS

FACT_COLUMNS = ["source", *IMPRESSIONS.columns]


def get_id_statuses(dimension: DataFrame, staging: DataFrame) -> DataFrame:
    """Return each `id` and its `status`: 'known' if in `dimension`, 'staged' if only in `staging`."""
    ids = union_with_source(
        "place", {"known": dimension.select("id"), "staged": staging.select("id")}
    )
    is_known = F.bool_or(F.col("place") == "known")
    return ids.groupBy("id").agg(
        F.when(is_known, "known").otherwise("staged").alias("status")
    )


def find_orphan_facts(
    facts: DataFrame, lineitem_ids: DataFrame, unit_ids: DataFrame
) -> DataFrame:
    """Return the impressions and clicks dropped by the mart's joins, with the status of both ids.

    A status is one from `get_id_statuses`, 'no_id' for a null id, or 'unknown'. Distinct id pairs
    are classified first, so the facts are joined only once, to the orphan pairs.
    """
    keys = ["lineitem_id", "unit_id"]
    id_pairs = facts.select(keys).distinct()
    statuses = {}
    for key, status, ids in zip(
        keys, ("lineitem_status", "unit_status"), (lineitem_ids, unit_ids)
    ):
        id_pairs = join_summary(id_pairs, ids.toDF(key, status), key, "left")
        statuses[status] = F.coalesce(
            status, F.when(F.isnull(key), "no_id").otherwise("unknown")
        )

    # Struct fields are compared null-safely, so pairs with a null id still match.
    join_key = F.struct(keys).alias("pair")
    is_orphan = (F.col("lineitem_status") != "known") | (
        F.col("unit_status") != "known"
    )
    orphan_pairs = materialize(
        id_pairs.withColumns(statuses).where(is_orphan).select(join_key, *statuses),
        "lost",
    )
    orphan_facts = salted_join(
        facts.select(*FACT_COLUMNS, join_key), orphan_pairs, ["pair"]
    )
    return orphan_facts.select(*FACT_COLUMNS, *statuses)


def compute_duplicate_impact(facts: DataFrame) -> DataFrame:
    """Return the surplus row count and revenue for each source, day and line item with duplicates.
    In each group of identical rows, every row after the first counts as surplus."""
    grouped = facts.groupBy(FACT_COLUMNS).agg(
        F.count("*").alias("copies"), F.sum("revenue").alias("revenue_of_copies")
    )
    return (
        grouped.groupBy(
            "source", day_start("created_at").alias("day_start"), "lineitem_id"
        )
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(F.col("copies") - 1).alias("surplus_rows"),
            money_total("revenue_of_copies").alias("revenue"),
            money_total(F.col("revenue_of_copies") - grouped["revenue"]).alias(
                "surplus_revenue"
            ),
        )
        .where(F.col("surplus_rows") > 0)
    )
