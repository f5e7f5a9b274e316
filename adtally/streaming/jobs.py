"""Registry of streaming jobs by name. Each takes a warehouse and a landing zone."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql.streaming import StreamingQuery

from adtally.dimensions.merge import Merge
from adtally.sources.warehouse import Warehouse
from adtally.streaming import dimensions, facts, lateness, mart
from adtally.streaming.runtime import LandingZone
from adtally.tables import (
    CLICKS,
    IMPRESSIONS,
    LINEITEM_STAGING,
    LINEITEMS,
    UNIT_STAGING,
    UNITS,
)

STREAMS: dict[str, Callable[[Warehouse, LandingZone], StreamingQuery]] = {
    "lineitems": partial(
        dimensions.follow_changes, job=Merge(LINEITEMS, LINEITEM_STAGING)
    ),
    "units": partial(dimensions.follow_changes, job=Merge(UNITS, UNIT_STAGING)),
    "staging-counts": dimensions.count_staged_changes,
    "impressions": partial(facts.land_once, table=IMPRESSIONS),
    "clicks": partial(facts.land_once, table=CLICKS),
    "closed-hours": facts.publish_closed_hours,
    "click-matches": facts.match_clicks,
    "late-facts": lateness.report_late_facts,
    "mart": mart.maintain_mart,
    "warehouse": mart.maintain_warehouse,
}
