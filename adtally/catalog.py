"""Discovery of the built-in queries and their equivalent SQL."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from adtally.errors import SettingError
from adtally.intervals import Interval, Runs

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "ingest",
    "dimensions",
    "mart",
    "plans",
    "quality",
    "reports",
    "streaming",
    "sketches",
    "models",
)


def discover_queries(packages: Sequence[str] = _PACKAGES) -> dict[str, Query]:
    """Return the public functions in each package's `queries` module, keyed by name."""
    modules = [import_module(f"adtally.{package}.queries") for package in packages]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def with_interval(query: Query, interval: Interval) -> Query:
    """Return `query` with its time parameter bound to `interval`.

    A `Runs` parameter keeps its default step. A `datetime` parameter gets the interval's start.
    """
    for name, parameter in inspect.signature(query).parameters.items():
        match parameter.default:
            case Interval():
                return partial(query, **{name: interval})
            case Runs(step=step):
                return partial(query, **{name: interval.every(step)})
            case datetime():
                return partial(query, **{name: interval.start})
    raise SettingError(f"{query.__name__} always covers its whole tables")


def equivalent_sql(query: Query) -> str | None:
    """Read the DuckDB SQL equivalent of `query` from the `sql` directory next to its module.

    Returns None if there is no SQL file, as with approximate queries and trained models.
    """
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
