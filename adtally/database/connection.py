"""Parallel reads and transactional writes over JDBC.

Spark writes through multiple connections, which can't share a transaction. Results are therefore
written to scratch tables first, then moved into the target tables over a single connection.
"""

from __future__ import annotations

import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.database.statements import (
    LONGEST_VARCHAR,
    ROW_NO,
    Statement,
    Upload,
    period_condition,
    sql_value,
)
from adtally.errors import ConflictError, ConstraintError, SettingError
from adtally.intervals import ALL_TIME, Period
from adtally.session import materialize
from adtally.tables import BIGINT, TEXT, Table

CONNECTION_SETTINGS = "spark.adtally.connection"

_KEY_BUCKETS = 4096

_DEFAULT_OPTIONS = {
    "numPartitions": "8",
    "fetchsize": "10000",
    "batchsize": "10000",
    "preferTimestampNTZ": "true",
}


class Database:
    """A client for the database at a JDBC `url`. `options` are Spark JDBC data source options."""

    def __init__(self, spark: SparkSession, url: str, **options: str) -> None:
        self.spark = spark
        self.url = url
        self.options = {**_DEFAULT_OPTIONS, **options}

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> Database:
        """Create a `Database` from the `spark.adtally.connection.<name>.<option>` settings."""
        prefix = f"{CONNECTION_SETTINGS}.{name}."
        settings = spark.conf.getAll.items()
        options = {
            key[len(prefix) :]: value
            for key, value in settings
            if key.startswith(prefix)
        }
        if "url" not in options:
            raise SettingError(f"the session has no setting {prefix}url")
        return cls(spark, **options)

    def describe(self, name: str, time_column: str | None = None) -> Table:
        """Build a `Table` definition from the table's schema in the database."""
        return Table.like(
            name, self._query(f"SELECT * FROM {name}").schema, time_column
        )

    def read(self, table: Table, period: Period = ALL_TIME) -> DataFrame:
        """Read the rows of `table` in `period`, range-partitioned by time column or numeric key."""
        df = self.spark.read.jdbc(
            self.url,
            table.name,
            predicates=self._ranges(table, period),
            properties=self.options,
        )
        table.require_schema(df.schema)
        return df.select(table.columns)

    @contextmanager
    def uploaded(
        self, table: Table, df: DataFrame, time_column: str
    ) -> Iterator[Upload]:
        """Stage `df` for `table` in a new scratch table, which is dropped on exit."""
        table.require_schema(df.schema)
        scratch_table = f"adtally_{uuid.uuid4().hex}"
        upload_df = materialize(
            df.withColumn(ROW_NO, F.monotonically_increasing_id()), "upload"
        )
        for name in self._large_objects(table):
            code_units = F.octet_length(F.encode(name, "UTF-16LE")) / 2
            if not upload_df.where(code_units > LONGEST_VARCHAR).isEmpty():
                raise ConstraintError(
                    f"{table.name}.{name} is too long for this database"
                )
        upload_df.where(F.lit(False)).write.jdbc(
            self.url, scratch_table, properties=self.options
        )
        try:
            upload_df.write.jdbc(
                self.url, scratch_table, mode="append", properties=self.options
            )
            self.execute(
                [
                    Statement(
                        f'CREATE INDEX {scratch_table}_by_time ON {scratch_table} ("{time_column}")'
                    )
                ]
            )
            yield Upload(table, scratch_table, time_column, self._large_objects(table))
        finally:
            self.execute([Statement(f"DROP TABLE {scratch_table}")])

    def execute(self, statements: Iterable[Statement]) -> None:
        """Run `statements` in one serializable transaction."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key in self.options.keys() - _DEFAULT_OPTIONS.keys():
            properties.setProperty(key, self.options[key])
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            connection.setTransactionIsolation(
                java.sql.Connection.TRANSACTION_SERIALIZABLE
            )
            for statement in statements:
                affected_rows = connection.createStatement().executeLargeUpdate(
                    statement.sql
                )
                if statement.expected_rows not in (None, affected_rows):
                    raise ConflictError(
                        f"{affected_rows} rows instead of {statement.expected_rows}: {statement.sql}"
                    )
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _large_objects(self, table: Table) -> list[str]:
        """Return the columns that Spark writes as CLOBs, which are the text columns on Derby."""
        is_derby = self.url.startswith("jdbc:derby:")
        return [
            name
            for name, data_type in table.types.items()
            if is_derby and data_type == TEXT
        ]

    def _query(self, sql: str) -> DataFrame:
        return self.spark.read.jdbc(
            self.url, f"({sql}) AS fetched", properties=self.options
        )

    def _ranges(self, table: Table, period: Period) -> list[str]:
        """Build predicates that split all rows in `period` into disjoint, similar-sized partitions."""
        period_filter = period_condition(table.time_column, period)
        numeric_keys = [key for key in table.key if table.types[key] == BIGINT]
        if not table.time_column and not numeric_keys:
            return [period_filter]
        column = f'"{table.time_column or numeric_keys[0]}"'
        num_partitions = int(self.options["numPartitions"])
        buckets = (
            self._histogram(table, column, period_filter) if num_partitions > 1 else []
        )
        if not buckets or buckets[0][0] == buckets[-1][1]:
            return [period_filter]
        bounds = [
            sql_value(_quantile(buckets, i, num_partitions))
            for i in range(1, num_partitions)
        ]
        predicates = [
            f"{column} IS NULL OR {column} < {bounds[0]}",
            *(
                f"{column} >= {start} AND {column} < {end}"
                for start, end in zip(bounds, bounds[1:])
            ),
            f"{column} >= {bounds[-1]}",
        ]
        return [f"({period_filter}) AND ({predicate})" for predicate in predicates]

    def _histogram(self, table: Table, column: str, predicate: str) -> list[tuple]:
        """Return sorted (min, max, row count) buckets for `column`, one per hour or key range."""
        from_clause = f"FROM {table.name} WHERE ({predicate}) AND {column} IS NOT NULL"
        stats_sql = f"SELECT MIN({column}) AS low, MAX({column}) AS high, COUNT(*) AS n {from_clause}"
        if table.time_column:
            bucket_expr = f"CAST({column} AS DATE), {{fn HOUR({column})}}"
        else:
            low, high, row_count = self._query(stats_sql).first()
            bucket_expr = (
                f"{column} / {(high - low) // _KEY_BUCKETS + 1 if row_count else 1}"
            )
        return sorted(
            map(tuple, self._query(f"{stats_sql} GROUP BY {bucket_expr}").collect())
        )


def _quantile(buckets: list[tuple], index: int, num_partitions: int) -> int | datetime:
    """Estimate the `index / num_partitions` quantile, interpolating linearly within its bucket.

    With equal-width ranges, a single outlier, such as a timestamp from a reset clock, could put all
    other rows into one partition.
    """
    cumulative_counts = [0, *accumulate(row_count for *_, row_count in buckets)]
    target_rank = cumulative_counts[-1] * index // num_partitions
    bucket_index = bisect_right(cumulative_counts, target_rank) - 1
    low, high, row_count = buckets[bucket_index]
    return (
        low
        + (high - low) * (target_rank - cumulative_counts[bucket_index]) // row_count
    )
