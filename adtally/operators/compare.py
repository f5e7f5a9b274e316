"""Compare two snapshots of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.operators.stacking import union_with_source

_SIDES = ("old", "new")


def join_old_and_new(
    old: DataFrame, new: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys`, returning each side's row as an `old` or `new` struct (null if absent)."""
    old_structs, new_structs = (
        df.select(*keys, F.struct(*old.columns).alias(side))
        for side, df in zip(_SIDES, (old, new))
    )
    return old_structs.join(new_structs, list(keys), how)


def flatten_change_pairs(
    pairs: DataFrame, keys: Sequence[str], change_kind: Column
) -> DataFrame:
    """Flatten `join_old_and_new` output into keys, `change_kind`, `old_*` and `new_*` columns."""
    value_cols = [name for name in pairs.select("old.*").columns if name not in keys]
    fields = [
        F.col(side)[name].alias(f"{side}_{name}")
        for side in _SIDES
        for name in value_cols
    ]
    return pairs.select(*keys, change_kind.alias("change_kind"), *fields)


def get_changed_rows(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return changed rows labelled 'insert', 'update' or 'delete', using null-safe comparison."""
    changed = join_old_and_new(old, new, keys, "full").where(
        ~F.col("old").eqNullSafe(F.col("new"))
    )
    kind = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    return flatten_change_pairs(changed, keys, kind)


def compare_contents(source: DataFrame, copy: DataFrame, group_by: Column) -> DataFrame:
    """Return `source_rows`, `copy_rows` and an order-independent `is_equal` flag for each group.

    Each side is reduced to a checksum, the sum of its 64-bit row hashes, so no key is needed and
    only partial aggregates are shuffled. Unlike row counts, checksums also detect changed values.
    """
    # xxhash64 skips nulls, so hash each column's null flag as well.
    row_hash = F.xxhash64(*source.columns, *map(F.isnull, source.columns)).cast(
        "decimal(28, 0)"
    )
    is_source = F.col("_side") == "source"
    return (
        union_with_source("_side", {"source": source, "copy": copy})
        .groupBy(group_by)
        .agg(
            F.count_if(is_source).alias("source_rows"),
            F.count_if(~is_source).alias("copy_rows"),
            (F.sum(F.when(is_source, row_hash).otherwise(-row_hash)) == 0).alias(
                "is_equal"
            ),
        )
    )
