"""Read and write the CSV log export format.

The header lists the table's columns in order, and each following line is one row. This isolates
malformed lines and keeps large files splittable. In string fields, a backslash followed by n, r or
another backslash encodes a line feed, a carriage return or a backslash, and quotes inside a quoted
field are doubled. An unquoted empty field is null, a quoted one is an empty string, and whitespace
is always preserved. Timestamps are formatted as 2022-09-06 10:00:00.000001, without a time zone.
"""

from __future__ import annotations

import operator
import re
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from adtally.sources.folders import UNLIMITED_FILE_AGE_OPTIONS
from adtally.tables import MONEY, TEXT, TIME, Table, make_schema

# Corrupt record column: holds the line's text if it doesn't match the schema, and null otherwise.
MALFORMED_LINE = "malformed_line"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped when next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_HIGH_PRECISION_MONEY = DecimalType(38, 20)
_TIMESTAMP_NTZ_PATTERN = r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6}0*)?$"


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` as CSV to a new directory so that every value round-trips losslessly."""
    escaped_columns = {
        name: _escape_text(F.col(name))
        for name, dtype in df.dtypes
        if dtype == "string"
    }
    writer = df.withColumns(escaped_columns).write.options(**_CSV_OPTIONS)
    writer.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(path)


def read_csv_stream(
    spark: SparkSession, path: str, table: Table, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream CSV files from `path`, returning `table`'s columns, `MALFORMED_LINE` and `file`.

    Fields are read as strings and cast afterwards, because the CSV reader would parse "1,5" as 15
    and silently round decimals that exceed the column's scale.
    """
    string_schema = make_schema(**dict.fromkeys([*table.columns, MALFORMED_LINE], TEXT))
    reader = spark.readStream.schema(string_schema).options(
        **_CSV_OPTIONS,
        **UNLIMITED_FILE_AGE_OPTIONS,
        enforceSchema=False,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=MALFORMED_LINE,
        # Spark reads unquoted empty fields as this sentinel, then maps it to null. With the empty
        # default, quoted empty strings would become null as well.
        nullValue=uuid.uuid4().hex,
    )
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)

    is_valid = reduce(
        operator.and_, (_is_lossless_cast(*column) for column in table.types.items())
    )
    line = F.to_csv(F.struct(*table.columns), _CSV_OPTIONS)
    return reader.csv(path).select(
        *(_parse_field(name, dtype).alias(name) for name, dtype in table.types.items()),
        F.coalesce(MALFORMED_LINE, F.when(~is_valid, line)).alias(MALFORMED_LINE),
        F.col("_metadata.file_path").alias("file"),
    )


def _escape_text(text: Column) -> Column:
    for char, escaped in (("\\", r"\\"), ("\n", r"\n"), ("\r", r"\r")):
        text = F.replace(text, F.lit(char), F.lit(escaped))
    return text


def _parse_field(field: str, dtype: DataType) -> Column:
    if dtype != TEXT:
        return F.col(field).try_cast(dtype)

    def unescape_newlines(segment: Column) -> Column:
        return F.replace(
            F.replace(segment, F.lit(r"\n"), F.lit("\n")), F.lit(r"\r"), F.lit("\r")
        )

    segments = F.transform(F.split(field, re.escape(r"\\")), unescape_newlines)
    return F.when(F.col(field).contains("\\"), F.array_join(segments, "\\")).otherwise(
        F.col(field)
    )


def _is_lossless_cast(field: str, dtype: DataType) -> Column:
    """Check whether a string field is null or can be cast to `dtype` without loss."""
    text = F.col(field)
    is_lossless = text.try_cast(dtype).isNotNull()
    if dtype == MONEY:
        is_lossless &= text.try_cast(MONEY) == text.try_cast(_HIGH_PRECISION_MONEY)
    elif dtype == TIME:
        is_lossless &= text.rlike(_TIMESTAMP_NTZ_PATTERN)
    return text.isNull() | is_lossless
