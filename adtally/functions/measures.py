"""Sums and ratios that follow the warehouse's null-handling and type conventions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtally.tables import MONEY


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum as `MONEY`, or null if there are no non-null values."""
    return F.sum(amount).cast(MONEY)


def money_total(amount: Column | str) -> Column:
    """Return the exact sum as `MONEY`, or 0 if there are no non-null values."""
    return total(amount).cast(MONEY)


def total(count: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(count), F.lit(0))


def ratio(numerator: str, denominator: str) -> Column:
    """Return the ratio as a double, or null if the denominator is 0.

    Operands are cast first because decimal division keeps only a few decimal places.
    """
    return F.try_divide(
        F.col(numerator).cast("double"), F.col(denominator).cast("double")
    )
