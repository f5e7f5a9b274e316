"""Warehouse table definitions: schemas, primary keys and time columns for daily partitioning."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from adtally.errors import SchemaError

BIGINT = LongType()
MONEY = DecimalType(27, 9)
TEXT = StringType()
TIME = TimestampNTZType()

# Maximum length of each text column, in characters.
TEXT_LIMITS = {"user_id": 32, "revenue_type": 16, "unit_type": 16}


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Table:
    """A table definition.

    `key` lists the primary key columns (unique and non-null). A table with a `time_column` is
    partitioned by that column's mart day, so each day can be read or replaced independently.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    time_column: str | None = None

    @classmethod
    def like(
        cls, name: str, schema: StructType, time_column: str | None = None
    ) -> Table:
        """Define a table from `schema` with no primary key and all columns nullable."""
        return cls(
            name, make_schema(**{f.name: f.dataType for f in schema}), (), time_column
        )

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def types(self) -> dict[str, DataType]:
        return {field.name: field.dataType for field in self.schema}

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from `df` by name, filling missing columns with null."""
        return df.to(self.schema)

    def require_schema(self, schema: StructType) -> None:
        """Raise `SchemaError` if column names or types differ, ignoring column order."""
        expected = _describe_schema(self.schema)
        actual = _describe_schema(schema)
        if sorted(expected) != sorted(actual):
            raise SchemaError(
                f"{self.name} is declared as ({', '.join(expected)}), not ({', '.join(actual)})"
            )


class TableReader(Protocol):
    """Interface for reading tables from a warehouse, a warehouse snapshot or a database."""

    def read(self, table: Table) -> DataFrame: ...


def _describe_schema(schema: StructType) -> list[str]:
    return [f"{field.name} {field.dataType.simpleString()}" for field in schema]


def merge_log_table(table_name: str) -> Table:
    """Define the audit log for merges into a table, with one row per successful run."""
    schema = make_schema(
        staging_count=BIGINT, query_count=BIGINT, started_at=TIME, end_at=TIME
    )
    return Table(f"{table_name}_scheduler", schema)


def load_log_table(table_name: str) -> Table:
    """Define the audit log for a table's interval overwrites, with one row per successful run."""
    schema = make_schema(
        mart_count=BIGINT, query_count=BIGINT, started_at=TIME, end_at=TIME
    )
    return Table(f"{table_name}_scheduler", schema)


def quarantine_table(table: Table) -> Table:
    """Define the quarantine table for rejected rows of `table` and their rejection reasons."""
    return Table(
        f"{table.name}_rejected", make_schema(**table.types, reject_reason=TEXT)
    )


def pending_upserts_table(table: Table, keys: Sequence[str] = ()) -> Table:
    """Define the table that buffers a stream's upserts until they are merged into `table`."""
    return Table(f"{table.name}__recent", table.schema, tuple(keys))


_FACT_SCHEMA = make_schema(
    user_id=TEXT, lineitem_id=BIGINT, unit_id=BIGINT, revenue=MONEY, created_at=TIME
)
_LINEITEM_SCHEMA = make_schema(
    id=BIGINT, revenue_type=TEXT, created_at=TIME, updated_at=TIME
)
_UNIT_SCHEMA = make_schema(id=BIGINT, unit_type=TEXT, created_at=TIME, updated_at=TIME)
_MART_SCHEMA = make_schema(
    lineitem_id=BIGINT,
    revenue_type=TEXT,
    unit_type=TEXT,
    unit_id=BIGINT,
    data_at=TIME,
    impression_count=BIGINT,
    click_count=BIGINT,
    revenue_sum=MONEY,
    created_at=TIME,
    updated_at=TIME,
)

IMPRESSIONS = Table("ad_impression", _FACT_SCHEMA, time_column="created_at")
CLICKS = Table("ad_click", _FACT_SCHEMA, time_column="created_at")
LINEITEMS = Table("ad_lineitem", _LINEITEM_SCHEMA, key=("id",))
LINEITEM_STAGING = Table(
    "ad_lineitem_staging", _LINEITEM_SCHEMA, time_column="updated_at"
)
UNITS = Table("unit", _UNIT_SCHEMA, key=("id",))
UNIT_STAGING = Table("unit_staging", _UNIT_SCHEMA, time_column="updated_at")
MART = Table("m1_d_ad_unit_metrics", _MART_SCHEMA, time_column="data_at")
LINEITEM_LOG = merge_log_table(LINEITEMS.name)
UNIT_LOG = merge_log_table(UNITS.name)
MART_LOG = load_log_table(MART.name)

CORE_TABLES = (
    IMPRESSIONS,
    CLICKS,
    LINEITEMS,
    LINEITEM_STAGING,
    UNITS,
    UNIT_STAGING,
    MART,
    LINEITEM_LOG,
    UNIT_LOG,
    MART_LOG,
)

# Inputs only some sources provide: a sequenced CDC log with deletes, and facts with arrival times.
LINEITEM_CHANGE_LOG = Table(
    "ad_lineitem_change_log",
    make_schema(**LINEITEMS.types, sequence_no=BIGINT, is_deleted=BooleanType()),
    time_column="updated_at",
)
IMPRESSION_FEED = Table(
    "ad_impression_feed", make_schema(**IMPRESSIONS.types, arrived_at=TIME)
)
CLICK_FEED = Table("ad_click_feed", IMPRESSION_FEED.schema)
FEED_TABLES = (LINEITEM_CHANGE_LOG, IMPRESSION_FEED, CLICK_FEED)


@dataclass(frozen=True)
class Dimension:
    """A dimension table with its staging table, fact foreign key and label column."""

    table: Table
    staging: Table
    fact_key: str
    label: str


LINEITEM = Dimension(
    LINEITEMS, LINEITEM_STAGING, fact_key="lineitem_id", label="revenue_type"
)
UNIT = Dimension(UNITS, UNIT_STAGING, fact_key="unit_id", label="unit_type")
DIMENSIONS = (LINEITEM, UNIT)
