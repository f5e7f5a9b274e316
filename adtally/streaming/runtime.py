"""Read tables as streams and commit each micro-batch to a warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adtally.errors import ConflictError
from adtally.sources.folders import UNLIMITED_FILE_AGE_OPTIONS
from adtally.sources.warehouse import Transaction, Warehouse
from adtally.tables import Table

# Each batch appends a folder. A day partition or log that exceeds this limit is compacted into one.
MAX_PARTS = 32


@dataclass(frozen=True)
class LandingZone:
    """A folder where each table's data arrives as `<table>.parquet`, either a file or a folder.

    `every` is the trigger interval, such as "1 minute". By default a stream processes the available
    files and stops. `files_per_batch` splits a backlog into batches without affecting the results.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None
    every: str | None = None

    def stream(self, table: Table) -> DataFrame:
        """Read `table` as a streaming DataFrame with its declared schema."""
        reader = self.spark.readStream.schema(table.schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # Braces make the path a glob, which is the only way to stream from a single file.
        return reader.options(**UNLIMITED_FILE_AGE_OPTIONS).parquet(
            f"{self.folder}/{{{table.name}.parquet}}"
        )


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that processes each micro-batch of `stream_df` in its own transaction.

    The batch id is committed with the batch's changes, so a batch replayed after a restart is
    detected and skipped. See `LandingZone.every` for the meaning of `trigger_interval`.
    """
    checkpoint_root = warehouse.root / "_streams"
    writer_id = f"stream {name}"
    if (
        writer_id in warehouse.snapshot().manifest.last_runs
        and not checkpoint_root.exists(name)
    ):
        raise ConflictError(
            f"{writer_id} has committed batches, but its checkpoint is gone"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.transaction() as tx:
            if tx.begin_batch(writer_id, batch_id):
                process_batch(tx, batch_df)
            else:
                # Force evaluation: stateful operators persist state only when the batch is computed.
                batch_df.write.format("noop").mode("append").save()

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    stream_writer = stream_df.writeStream.foreachBatch(commit_batch).trigger(**trigger)
    return stream_writer.option(
        "checkpointLocation", (checkpoint_root / name).path
    ).start()


def start_deferred_watermark_stream(
    read_stream: Callable[[LandingZone], DataFrame],
    warehouse: Warehouse,
    landing: LandingZone,
    name: str,
    stage_batch: Callable[[Transaction, DataFrame], None],
    finalize: Callable[[Transaction], None],
) -> StreamingQuery:
    """Start a stream whose watermark advances only after all available files have been read.

    Files may be out of event-time order, so advancing the watermark after each backlog batch would
    mark the remaining data as late. Instead, `stage_batch` only stores each batch. `finalize`
    processes the staged rows once the backlog is complete, and after every subsequent batch. This
    call blocks until the backlog has been processed.
    """
    backlog_query = start_stream(read_stream(landing), warehouse, name, stage_batch)
    backlog_query.awaitTermination()
    with warehouse.transaction() as tx:
        finalize(tx)
    if not landing.every:
        return backlog_query

    def stage_and_finalize(tx: Transaction, batch_df: DataFrame) -> None:
        stage_batch(tx, batch_df)
        finalize(tx)

    unthrottled_df = read_stream(replace(landing, files_per_batch=None))
    return start_stream(
        unthrottled_df, warehouse, name, stage_and_finalize, landing.every
    )
