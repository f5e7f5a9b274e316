"""Small synthetic tables with many nulls, duplicates, ties, unusual strings and boundary timestamps."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

from adtally import tables
from adtally.functions.time import DAY, HOUR, MICROSECOND
from tests.support import at

IDS = [-3, 0, 1, 2, 3, 4, 2**40, 7, 8, 9]
STORED_IDS, STAGED_IDS = IDS[:7], IDS[1:9]
LABELS = [
    "cpm",
    "cpm",
    "cpc",
    "CPC",
    "cpm ",
    "",
    "ｃｐｃ",
    "😀" * 16,
    "e\u0301",
    "x" * 17,
    None,
]
USERS = ["ann", "ann", "ann", "Ann", "ann ", "", "{user_id}", "b" * 33, 'a\n"b",', None]
AMOUNTS = [
    "0",
    "1.5",
    "-1.5",
    "0.000000001",
    "97789810.947278191",
    "97789810.947278192",
    None,
]

# Run and day boundaries, model cutoffs, clocks reset to the epoch, and a DST gap in some time zones.
BASE_TIMESTAMPS = [
    at("00:00", 1),
    at("01:00", 1),
    at("15:00", 1),
    at("15:00", 5),
    at("02:00", 6),
    at("03:00", 6),
    at("15:00", 6),
    at("15:00", 8),
    at("15:00", 12),
    at("02:00", 13),
    at("15:00", 14),
    at("15:00", 15),
    at("15:00", 17),
    datetime(2022, 3, 13, 2),
    datetime(1970, 1, 1),
]
GAPS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 10, 20, 300, 600, 1800, 3600, -10, -600)
]


def generate_edge_case_rows(seed: int = 1) -> dict[tables.Table, list[tuple]]:
    choice = random.Random(seed).choice

    def make_timestamp() -> datetime:
        return (
            choice(BASE_TIMESTAMPS) + choice(GAPS) + choice([0, 0, 1, -1]) * MICROSECOND
        )

    def maybe_null(value):
        return choice([value] * 12 + [None])

    def make_amount() -> Decimal | None:
        text = choice(AMOUNTS)
        return text and Decimal(text)

    def make_skewed_id() -> int | None:
        return maybe_null(choice([1] * 12 + IDS))

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + [choice(rows) for _ in range(len(rows) // 8)]

    def make_fact_rows(count: int) -> list[tuple]:
        rows = [
            (
                choice(USERS),
                make_skewed_id(),
                make_skewed_id(),
                make_amount(),
                maybe_null(make_timestamp()),
            )
            for _ in range(count)
        ]
        daily_rows = [("cy", 2, 2, None, at("07:30", day)) for day in range(1, 10)] * 11
        return add_duplicates(rows) + daily_rows

    def make_dimension_row(key: int | None) -> tuple:
        return (
            key,
            choice(LABELS),
            maybe_null(choice(BASE_TIMESTAMPS)),
            maybe_null(make_timestamp()),
        )

    def make_staging_rows(
        existing_rows: list[tuple], null_key_ts: datetime
    ) -> list[tuple]:
        rows = [make_dimension_row(choice(STAGED_IDS)) for _ in range(250)]
        ties = [
            (key, choice(LABELS), maybe_null(choice(BASE_TIMESTAMPS)), ts)
            for key, _, _, ts in rows[:80]
        ]
        unique_key_rows = [make_dimension_row(key) for key in (-3, 21, 22)] + [
            (23, "cpm", None, None)
        ]
        null_key_rows = [(None, "cpm", None, null_key_ts), (None, None, None, None)]
        return (
            add_duplicates(rows + ties)
            + existing_rows[1:3]
            + unique_key_rows
            + null_key_rows
        )

    def make_mart_row() -> tuple:
        hour = (
            choice(BASE_TIMESTAMPS)
            + choice([0, 0, -1, 23, 24, 168, 191, 192, 0.5]) * HOUR
        )
        counts = (maybe_null(choice(range(4))), maybe_null(choice(range(3))))
        manual_edit_ts = choice([None] * 9 + [at("12:00")])
        labels = (choice(LABELS), choice(LABELS))
        return (
            make_skewed_id(),
            *labels,
            make_skewed_id(),
            maybe_null(hour),
            *counts,
            make_amount(),
            manual_edit_ts,
            manual_edit_ts,
        )

    def make_log_rows(default_duration: timedelta) -> list[tuple]:
        def make_entry(start: datetime) -> tuple:
            duration = choice([default_duration] * 4 + [HOUR, DAY, HOUR / 2, -HOUR])
            return (
                maybe_null(choice([1, 1, 2])),
                maybe_null(1),
                maybe_null(start),
                maybe_null(start + duration),
            )

        starts = [
            choice(BASE_TIMESTAMPS[1:-3]) + choice([0, 0, 0, -1, 0.25]) * HOUR
            for _ in range(20)
        ]
        return add_duplicates([make_entry(start) for start in starts])

    def make_change_log_rows() -> list[tuple]:
        def make_entry(key: int | None) -> tuple:
            timestamps = (
                maybe_null(choice(BASE_TIMESTAMPS[:2])),
                maybe_null(choice(BASE_TIMESTAMPS[2:4])),
            )
            return (
                key,
                choice(LABELS),
                *timestamps,
                choice([1, 2**40, None]),
                choice([True, False, None]),
            )

        return add_duplicates(
            [
                make_entry(maybe_null(choice([*STAGED_IDS, *range(30, 90)])))
                for _ in range(400)
            ]
        )

    def make_feed_rows(count: int) -> list[tuple]:
        delays = [*GAPS, HOUR, 7 * HOUR, 3 * DAY, -2 * DAY]
        return [
            (*row, maybe_null((row[4] or make_timestamp()) + choice(delays)))
            for row in make_fact_rows(count)
        ]

    lineitems, units = (
        [make_dimension_row(key) for key in STORED_IDS] for _ in range(2)
    )
    return {
        tables.IMPRESSIONS: make_fact_rows(1500),
        tables.CLICKS: make_fact_rows(1200),
        tables.LINEITEMS: lineitems,
        tables.LINEITEM_STAGING: make_staging_rows(lineitems, at("15:20", 8)),
        tables.UNITS: units,
        tables.UNIT_STAGING: make_staging_rows(units, at("02:00", 13)),
        tables.MART: add_duplicates([make_mart_row() for _ in range(400)]),
        tables.LINEITEM_LOG: make_log_rows(HOUR),
        tables.UNIT_LOG: make_log_rows(HOUR),
        tables.MART_LOG: make_log_rows(DAY),
        tables.LINEITEM_CHANGE_LOG: make_change_log_rows(),
        tables.IMPRESSION_FEED: make_feed_rows(300),
        tables.CLICK_FEED: make_feed_rows(200),
    }
