from __future__ import annotations

import pytest

from adtally.dimensions.deletes import merge_change_log, merge_audit_table
from adtally.dimensions.drill import InjectedFailure, FaultInjectingWarehouse
from adtally.tables import LINEITEM_CHANGE_LOG, LINEITEMS, quarantine_table
from tests.support import (
    at,
    to_multiset,
    change_row,
    collect_tables,
    populate_warehouse,
)


def test_retry_after_any_write_failure_matches_uninterrupted_run(warehouse):
    existing_rows = [change_row(1, "cpm", None), change_row(2, "cpm", None)]
    insert_row = (*change_row(3, "cpc", at("10:00")), 1, None)
    delete_row = (*change_row(1, None, at("11:00")), 2, True)
    null_key_row = (*change_row(None, "cpc", at("12:00")), 3, False)
    populate_warehouse(
        warehouse,
        {
            LINEITEMS: existing_rows,
            LINEITEM_CHANGE_LOG: [insert_row, delete_row, delete_row, null_key_row],
        },
    )
    expected = {
        LINEITEMS: [existing_rows[1], insert_row[:4]],
        merge_audit_table(LINEITEM_CHANGE_LOG): [
            (4, 1, at("10:00"), at("12:00"), 1, 1, 2)
        ],
        quarantine_table(LINEITEM_CHANGE_LOG): [(*null_key_row, "null key")],
        LINEITEM_CHANGE_LOG: [],
    }
    for table in expected:
        failing_warehouse = FaultInjectingWarehouse(warehouse, table)
        with pytest.raises(InjectedFailure):
            merge_change_log(failing_warehouse, LINEITEMS, LINEITEM_CHANGE_LOG, "a")
    for _ in range(2):
        merge_change_log(warehouse, LINEITEMS, LINEITEM_CHANGE_LOG, "a")
    assert collect_tables(warehouse) == {
        table.name: to_multiset(rows) for table, rows in expected.items()
    }
