"""Open a directory of tables for reporting, or create a working copy to test a job on."""

from __future__ import annotations

from pyspark.sql import SparkSession

from adtally.session import new_scratch_path
from adtally.sources.manifest import Manifest, Part
from adtally.sources.warehouse import Snapshot, Warehouse
from adtally.tables import CORE_TABLES, FEED_TABLES, Table, pending_upserts_table


def open_tables(spark: SparkSession, data_dir: str) -> Snapshot:
    """Return a snapshot of `data_dir`: a warehouse root or a folder of `<table>.parquet` files."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.version():
        return warehouse.snapshot()
    manifest = Manifest()
    for table in (*CORE_TABLES, *FEED_TABLES):
        manifest = manifest.with_table(
            table, [Part(f"{warehouse.root.path}/{table.name}.parquet")]
        )
    return Snapshot(spark, manifest)


def create_working_copy(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Shallow-clone `tables` from `data_dir` into a new warehouse in the shared scratch folder.

    Data files are referenced, not copied. Jobs never modify a file, so `data_dir` is unaffected.
    """
    source = open_tables(spark, data_dir)
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    with warehouse.transaction() as tx:
        for table in tables:
            tx.attach(table, source.parts(table))
            if pending_table := source.find(pending_upserts_table(table).name):
                tx.attach(pending_table, source.parts(pending_table))
    return warehouse
