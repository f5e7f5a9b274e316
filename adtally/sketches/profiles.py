"""Column profiling: null counts and approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.measures import total
from adtally.functions.sketches import distinct_sketch, task_group


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with exact row and null counts and an approximate distinct count.

    Runs in a single scan and returns zeros for an empty table.
    """
    columns = df.columns
    partial_aggs = df.groupBy(task_group()).agg(
        F.count("*").alias("rows"),
        *(F.count(name).alias(f"filled_{name}") for name in columns),
        *(distinct_sketch(name).alias(f"values_{name}") for name in columns),
    )
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            total("rows").alias("row_count"),
            (total("rows") - total(f"filled_{name}")).alias("null_count"),
            F.hll_sketch_estimate(F.hll_union_agg(f"values_{name}")).alias(
                "distinct_count"
            ),
        )
        for name in columns
    ]
    return partial_aggs.agg(F.array(profiles).alias("profiles")).select(
        F.inline("profiles")
    )
