"""Reload mart days left inconsistent by late-arriving facts or faulty loads."""

from __future__ import annotations

from datetime import datetime

from adtally.intervals import Outcome, Runs
from adtally.mart.build import read_facts
from adtally.mart.jobs import LOG_DELAY, load_mart, validate_load_intervals
from adtally.quality.mart import find_mart_mismatches
from adtally.sources.warehouse import Warehouse
from adtally.tables import LINEITEMS, MART, UNITS


def reload_inconsistent_days(
    warehouse: Warehouse, days: Runs, now: datetime | None = None
) -> Outcome:
    """Compare `days` of the mart with the facts key by key, and reload those that differ.

    Some facts arrive days after their interval was loaded. The audit row still shows a clean run,
    so resuming from the log never picks them up. Consistent days are skipped, leaving their files
    and audit rows unchanged.
    """
    validate_load_intervals(days, LOG_DELAY, now)
    tables = warehouse.snapshot()
    mismatches = find_mart_mismatches(
        read_facts(tables, days.period),
        tables.read(LINEITEMS),
        tables.read(UNITS),
        tables.read(MART, days.period),
    )
    inconsistent_days = days.found_in(
        mismatches.select(days.start_of("data_at").alias("started_at"))
    )
    return Outcome(skipped=tuple(days.without(inconsistent_days))) + load_mart(
        warehouse, inconsistent_days, now=now
    )
