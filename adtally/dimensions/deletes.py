"""Merging a change log that is numbered and also says which rows the source has removed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.dimensions.merge import CHANGE_TIME, invalid_change_rejects
from adtally.operators.constraints import not_null
from adtally.operators.dedup import get_first_per_key
from adtally.operators.stacking import union_by_name
from adtally.operators.upsert import exclude_changed_keys
from adtally.session import materialize
from adtally.sources.warehouse import Warehouse
from adtally.tables import BIGINT, TIME, Table, quarantine_table, make_schema


def merge_audit_table(change_log: Table) -> Table:
    """The audit log of the merges of a change log: one row per run."""
    schema = make_schema(
        staged_rows=BIGINT,
        rejected_rows=BIGINT,
        first_updated_at=TIME,
        last_updated_at=TIME,
        upserted_keys=BIGINT,
        deleted_keys=BIGINT,
        stored_rows=BIGINT,
    )
    return Table(f"{change_log.name}_merges", schema)


def get_latest_changes(changes: DataFrame, destination: Table) -> DataFrame:
    """Each key's last change by time and then by `sequence_no`, with `is_deleted` never null.

    Remaining ties go to a delete, and then by the other columns in table order.
    """
    keys = destination.key
    others = [name for name in destination.columns if name not in (*keys, CHANGE_TIME)]
    latest = map(F.desc_nulls_last, (CHANGE_TIME, "sequence_no", "is_deleted"))
    usable = changes.where(not_null(*keys, CHANGE_TIME)).fillna({"is_deleted": False})
    return get_first_per_key(usable, keys, [*latest, *map(F.asc_nulls_last, others)])


def merge_change_log(
    warehouse: Warehouse,
    destination: Table,
    change_log: Table,
    run_id: str | None = None,
) -> None:
    """Apply each key's last change, even to a newer row, and take the rows read out of the log.

    A delete removes the key's row; any other change is its whole new row, so a deleted key can
    return. Changes without a key or time are set aside. All four tables change in one commit.
    """
    keys = destination.key
    with warehouse.transaction(destination) as tx:
        if not tx.begin_run(change_log.name, run_id):
            return
        changes = tx.read(change_log)
        # Once their size is known, a few winners are broadcast and the dimension isn't shuffled.
        winners = materialize(get_latest_changes(changes, destination), "winners")
        upserts = winners.where("NOT is_deleted")
        deletes = winners.where("is_deleted")
        if not winners.isEmpty():
            untouched = exclude_changed_keys(tx.read(destination), winners, keys)
            tx.overwrite(
                destination,
                union_by_name(untouched, upserts.select(destination.columns)),
            )

        def count(rows: DataFrame, name: str) -> Column:
            return rows.agg(F.count("*")).scalar().alias(name)

        audit = changes.agg(
            F.count("*").alias("staged_rows"),
            F.count_if(~not_null(*keys, CHANGE_TIME)).alias("rejected_rows"),
            F.min(CHANGE_TIME).alias("first_updated_at"),
            F.max(CHANGE_TIME).alias("last_updated_at"),
        ).select(
            "*",
            count(upserts, "upserted_keys"),
            count(deletes, "deleted_keys"),
            count(tx.read(destination), "stored_rows"),
        )
        tx.side_by_side(
            lambda: tx.append(merge_audit_table(change_log), audit),
            lambda: tx.append_if_any(
                quarantine_table(change_log), invalid_change_rejects(changes, keys)
            ),
        )
        tx.delete(change_log)
