"""Primary key and text length checks that a database would normally enforce."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.errors import ConstraintError


def not_null(*columns: str) -> Column:
    """Build a non-null predicate on all `columns`. Unlike `dropna`, it pushes down to the scan."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in columns))


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that contain a null or are duplicated, with their `row_count`."""
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("row_count"))
    return key_counts.where(~not_null(*keys) | (F.col("row_count") > 1))


def validate_primary_key(df: DataFrame, keys: Sequence[str], table_name: str) -> None:
    """Raise `ConstraintError` unless `keys` are unique and non-null in `df`."""
    violation = find_key_violations(df, keys).first()
    if violation is not None:
        raise ConstraintError(
            f"{table_name} has a null or repeated key: {violation.asDict()}"
        )


def text_length_error(max_lengths: Mapping[str, int]) -> Column:
    """Build an error message listing columns over `max_lengths` code points, or null if none."""
    errors = [
        F.when(
            F.length(name) > max_length,
            f"{name} is longer than {max_length} characters",
        )
        for name, max_length in max_lengths.items()
    ]
    return F.nullif(F.concat_ws("; ", *errors), F.lit(""))
