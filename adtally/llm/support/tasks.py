"""Helpers for running NumPy code on size-bounded Arrow batches inside Spark tasks."""

from __future__ import annotations

import io
import itertools
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

import adtally
from adtally.llm.support.arrays import bounded_slices, run_offsets
from adtally.session import new_scratch_path
from adtally.sources.folders import Folder

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, object]

_ARCHIVE = "adtally-sources.zip"
_ship_lock = threading.Lock()

# Estimated per-row overhead, so that batches of empty texts are also bounded.
_ROW_BYTES = 64


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once, since they may not have it installed."""
    with _ship_lock:
        if any(name.endswith(_ARCHIVE) for name in spark.sparkContext.listFiles):
            return
        package_dir = Path(adtally.__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        folder = Folder(spark, new_scratch_path(spark, "code"))
        folder.write_bytes(_ARCHIVE, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.path}/{_ARCHIVE}")


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields named columns as lists, NumPy or Arrow arrays."""
    ship_package(df.sparkSession)
    spark_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            batch = pa.RecordBatch.from_pydict(dict(columns), arrow_schema)
            if batch.num_rows:
                yield batch
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str,
    order: Iterable[str] = (),
) -> DataFrame:
    """Group by the integer column `key` and stream each group's batches through `func`."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for _, group in itertools.groupby(
            _split_by_key(batches, key), lambda batch: batch[key][0].as_py()
        ):
            yield from func(group)

    return map_batches(
        df.repartition(key).sortWithinPartitions(key, *order), process_partition, schema
    )


def cogroup_streaming(
    build_df: DataFrame,
    probe_df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, Batches], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Cogroup by `key`, streaming `probe_df`. Only each key's `build_df` rows must fit in memory.

    Both sides are passed with the combined schema; columns from the other side are null or empty.
    """
    combined_df = build_df.withColumn("is_probe", F.lit(0)).unionByName(
        probe_df.withColumn("is_probe", F.lit(1)), allowMissingColumns=True
    )
    # Spark's Arrow conversion takes quadratic time on long runs of null arrays, but not empty ones.
    array_fields = [
        field for field in combined_df.schema if isinstance(field.dataType, ArrayType)
    ]
    combined_df = combined_df.withColumns(
        {field.name: F.coalesce(field.name, F.array()) for field in array_fields}
    )

    def process_group(group: Batches) -> Iterable[Columns]:
        build_batches = []
        batches = _split_by_key(group, "is_probe")
        for batch in batches:
            if batch["is_probe"][0].as_py():
                build_side = pa.concat_batches(build_batches or [batch.slice(0, 0)])
                return func(build_side, itertools.chain([batch], batches))
            build_batches.append(batch)
        return ()

    return map_groups(combined_df, key, process_group, schema, order=["is_probe"])


def map_small_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    rows_per_call: int,
    order: Iterable[str] = (),
) -> DataFrame:
    """Call `func` on about `rows_per_call` rows at a time, without splitting any `key` group.

    The caller must bound the group sizes. Batching groups avoids one Python call per group.
    """

    def process_partition(batches: Batches) -> Iterator[Columns]:
        buffered = []
        for batch in batches:
            batch = pa.concat_batches([*buffered, batch])
            offsets = run_offsets(batch[key].to_numpy())
            *complete_slices, last_slice = bounded_slices(
                np.diff(offsets), rows_per_call
            )
            for group_slice in complete_slices:
                yield func(
                    batch[offsets[group_slice.start] : offsets[group_slice.stop]]
                )
            buffered = [batch[offsets[last_slice.start] :]]
        yield from map(func, buffered)

    return map_batches(
        df.repartition(key).sortWithinPartitions(key, *order), process_partition, schema
    )


def rebatch(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int) -> Batches:
    """Rebatch rows to at most `max_bytes` of `column` per batch; an oversized row gets its own."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        row_sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + np.int64(
            _ROW_BYTES
        )
        for row_slice in bounded_slices(row_sizes, max_bytes // 8):
            slice_bytes = row_sizes[row_slice].sum()
            if buffered and buffered_bytes + slice_bytes > max_bytes:
                yield pa.concat_batches(buffered)
                buffered, buffered_bytes = [], 0
            buffered.append(batch[row_slice])
            buffered_bytes += slice_bytes
    if buffered:
        yield pa.concat_batches(buffered)


def iter_single_rows(batches: Batches) -> Batches:
    """Yield each row as its own batch, for tables with large rows."""
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def monotonic_ids() -> Iterator[int]:
    """Generate increasing ids greater than those of all earlier partitions in the current stage."""
    return itertools.count(TaskContext.get().partitionId() << 32)


def _split_by_key(batches: Batches, key: str) -> Batches:
    for batch in batches:
        for start, stop in itertools.pairwise(run_offsets(batch[key].to_numpy())):
            yield batch[start:stop]
