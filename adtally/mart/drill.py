"""Recovery drill: verify on a copy of real tables that rows lost during a write are restored."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.intervals import Interval
from adtally.mart.jobs import get_days_with_facts, load_mart, reload_failed_audit_days
from adtally.operators.stacking import union_by_name
from adtally.sources.warehouse import Warehouse
from adtally.tables import MART, MART_LOG, Table


class LossyWarehouse(Warehouse):
    """A fault-injecting warehouse that silently drops mart rows in `lost_interval` on write."""

    def __init__(self, warehouse: Warehouse, lost_interval: Interval) -> None:
        super().__init__(warehouse.spark, warehouse.root.path)
        self._lost = lost_interval

    def before_write(self, table: Table, df: DataFrame) -> DataFrame:
        return df.where(~self._lost.contains("data_at")) if table == MART else df


def simulate_lost_write(warehouse: Warehouse, lost_interval: Interval) -> DataFrame:
    """Load all days with facts under simulated data loss, then reload those that fail the audit.

    Returns the audit rows for the initial load (`pass_no` 1) and the reload (2). The drill does not
    wait for late-arriving logs, so it also includes incomplete days.
    """
    days = get_days_with_facts(warehouse.snapshot(), now=datetime.max)
    load_mart(LossyWarehouse(warehouse, lost_interval), days, now=datetime.max)
    load_audit = warehouse.read(MART_LOG)
    reload_failed_audit_days(warehouse, now=datetime.max)
    reload_audit = warehouse.read(MART_LOG).exceptAll(load_audit)
    audit_log = union_by_name(
        load_audit.withColumn("pass_no", F.lit(1)),
        reload_audit.withColumn("pass_no", F.lit(2)),
    )
    return audit_log.select(
        "pass_no", "started_at", "end_at", "query_count", "mart_count"
    )
