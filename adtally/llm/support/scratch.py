"""Intermediate tables materialized to shared storage so that they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from adtally.session import new_scratch_path
from adtally.sources.folders import NO_SUCCESS_MARKER_OPTIONS, Folder

_JOB_SETTINGS = {
    # Without this, shuffle files accumulate until the JVM runs garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each batch sent to Python is buffered several times, all in off-heap memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}

# Some tables have multi-megabyte rows. Small row groups keep them splittable and limit reader memory.
_WRITE_OPTIONS = {
    **NO_SUCCESS_MARKER_OPTIONS,
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to a new folder and read them back. The job's shuffle files are cleaned up."""
    spark = rows.sparkSession
    with _job_settings(spark):
        rows.write.options(**_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def store(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize `rows` to shared storage for a result that will read them later."""
    return write_table(rows, new_scratch_path(rows.sparkSession, purpose))


class ScratchSpace:
    """Context manager for temporary tables scoped to one operator step and deleted on exit."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._folder = Folder(spark, new_scratch_path(spark, purpose))
        self._written: list[str] = []

    def new_path(self) -> str:
        self._written.append(uuid.uuid4().hex)
        return f"{self._folder.path}/{self._written[-1]}"

    def store(self, rows: DataFrame) -> DataFrame:
        return write_table(rows, self.new_path())

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        for name in self._written:
            self._folder.withdraw(name)


@contextmanager
def _job_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any `_JOB_SETTINGS` that are not already set on the session."""
    unset_keys = [key for key in _JOB_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _JOB_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
