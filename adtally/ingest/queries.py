"""Predefined queries for the initial warehouse load from the tables in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.ingest.initial_load import load_warehouse
from adtally.ingest.verification import verify_load
from adtally.session import new_scratch_path
from adtally.sources.datasets import open_tables
from adtally.sources.warehouse import Warehouse


def warehouse_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all ten tables into a new warehouse and return read, rejected and stored row counts."""
    return load_warehouse(
        Warehouse(spark, new_scratch_path(spark, "warehouse")), data_dir
    )


def warehouse_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per table and day that an initial load stored or quarantined every row unmodified."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    load_warehouse(warehouse, data_dir)
    return verify_load(open_tables(spark, data_dir), warehouse.snapshot())
