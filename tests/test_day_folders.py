"""Check which day partitions a period reads, overwrites or writes against an hourly brute-force scan."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from adtally.functions.time import DAY_OFFSET, HOUR
from adtally.intervals import Interval, Period
from adtally.sources.manifest import (
    NULL_PARTITION,
    Part,
    partitions_to_period,
    is_within_one_day,
)
from tests.support import at

HOURS = [at("15:00", 1) + i * HOUR for i in range(96)]
PARTITION_BY_HOUR = {hour: (hour - DAY_OFFSET).date().isoformat() for hour in HOURS} | {
    None: NULL_PARTITION
}

bounds = st.sets(st.sampled_from(HOURS[::6]), min_size=2, max_size=2).map(sorted)


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(st.lists(bounds, max_size=4), st.booleans())
def test_partition_selection_matches_brute_force(spans, include_nulls):
    period = Period.of((Interval(*span) for span in spans), include_nulls)
    covered_hours = {
        hour for hour in HOURS if any(start <= hour < end for start, end in spans)
    }
    covered_hours |= {None} if include_nulls else set()
    matched_partitions = {PARTITION_BY_HOUR[hour] for hour in covered_hours}

    assert is_within_one_day(period) == (len(matched_partitions) <= 1)
    for partition in set(PARTITION_BY_HOUR.values()):
        part = Part("folder", partition)
        hours = {h for h in PARTITION_BY_HOUR if PARTITION_BY_HOUR[h] == partition}
        assert (
            part.overlaps(period)
            == part.lies_in(partitions_to_period(matched_partitions))
            == (partition in matched_partitions)
        )
        assert part.lies_in(period) == (hours <= covered_hours)
