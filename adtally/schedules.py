"""Default intervals and run schedules for the predefined queries."""

from datetime import datetime

from adtally.functions.time import DAY, HOUR
from adtally.intervals import Interval

HOURLY_START = datetime(2022, 9, 1)
DAILY_START = datetime(2022, 9, 1, 15)
FORTNIGHT = Interval(DAILY_START, DAILY_START + 14 * DAY)

HOURLY_RUNS = Interval(HOURLY_START, FORTNIGHT.end).every(HOUR)
DAILY_RUNS = FORTNIGHT.every(DAY)
BACKFILL_RUNS = Interval(DAILY_START, DAILY_START + 16 * DAY).every(DAY)

FIRST_HOUR = Interval(HOURLY_START, HOURLY_START + HOUR)
ONE_HOUR = Interval(datetime(2022, 9, 6, 2), datetime(2022, 9, 6, 3))
ONE_DAY = Interval(datetime(2022, 9, 5, 15), datetime(2022, 9, 6, 15))
LOST_HOURS = Interval(datetime(2022, 9, 5, 9), datetime(2022, 9, 6, 21))
