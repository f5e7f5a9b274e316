"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.support.scratch import store
from adtally.operators.skew import salted_join

DOC_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

# Broadcast threshold. A table with this many narrow entries takes a few tens of megabytes.
BROADCAST_ENTRIES = 300_000

_CHUNK_CHARS = 256


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_bytes(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def doc_key() -> Column:
    """Return the key for joining results back to documents, even with null or duplicate ids.

    Only rows with the same id and text share a key. Duplicate texts with different ids do not, so
    they cannot skew joins on this key.
    """
    return F.struct(doc_id(), F.xxhash64(text_or_empty()).alias("text_hash"))


def temp_column_name() -> str:
    """Return a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def broadcast_if_small(
    materialized_df: DataFrame, entries: Column | None = None
) -> DataFrame:
    """Add a broadcast hint if the row count, or the sum of `entries`, is within the threshold.

    Broadcasting avoids shuffling the texts in the join. Otherwise both sides are shuffled.
    """
    size = (
        materialized_df.count()
        if entries is None
        else materialized_df.agg(F.sum(entries)).first()[0] or 0
    )
    return (
        F.broadcast(materialized_df) if size <= BROADCAST_ENTRIES else materialized_df
    )


def broadcast_or_salted_join(
    rows: DataFrame, materialized_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` that may be skewed in `rows`. Broadcast `materialized_df` if it is small
    enough; otherwise salt the hot keys."""
    if materialized_df.count() <= BROADCAST_ENTRIES:
        return rows.join(F.broadcast(materialized_df), list(keys), how)
    return salted_join(rows, materialized_df, keys, how)


def attach(
    rows: DataFrame, key: Column, lookup_df: DataFrame, how: str
) -> tuple[DataFrame, str]:
    """Join `lookup_df` to `rows`, matching its first column against `key`.

    The lookup columns are nested in one struct to avoid name collisions with `rows`. Returns the
    joined DataFrame and the name of the struct column.
    """
    name = temp_column_name()
    nested_df = lookup_df.select(F.struct("*").alias(name))
    return rows.join(nested_df, key == F.col(name)[lookup_df.columns[0]], how), name


def with_running_total(
    rows: DataFrame, order: Sequence[Column], amount: Column, name: str
) -> DataFrame:
    """Add the sum of `amount` over all preceding rows, avoiding a single-partition sort.

    Each range partition of `order` is summed separately, and only its total is collected.
    """
    partitioned_df = rows.repartitionByRange(*order).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned_df = store(partitioned_df, name)
    preceding_frame = (Window.unboundedPreceding, -1)
    running_total, offset_entries = 0, []
    for partition_id, total in sorted(
        partitioned_df.groupBy("_range").agg(F.sum(amount)).collect()
    ):
        offset_entries.append(f"{partition_id}, {running_total}L")
        running_total += total
    partition_offset = F.expr(f"map({', '.join(offset_entries) or '0, 0L'})")[
        F.col("_range")
    ]
    local_sum = F.sum(amount).over(
        Window.partitionBy("_range").orderBy(*order).rowsBetween(*preceding_frame)
    )
    return partitioned_df.withColumn(
        name, partition_offset + F.coalesce(local_sum, F.lit(0))
    ).drop("_range")


def merge_spans(spans: DataFrame, key: str) -> DataFrame:
    """Merge overlapping or adjacent [start, end) rows into a sorted `spans` array per `key`."""
    collected_spans = F.col("found")
    endpoints = (
        spans.groupBy(key)
        .agg(F.collect_set(F.struct("start", "end")).alias("found"))
        .withColumns(
            {
                "starts": F.sort_array(collected_spans.start),
                "ends": F.sort_array(collected_spans.end),
            }
        )
    )
    # With starts and ends sorted independently, a gap occurs wherever an end precedes the next start.
    merged_starts = F.filter(
        "starts", lambda start, i: (i == 0) | (start > F.get("ends", i - 1))
    )
    merged_ends = F.filter(
        "ends", lambda end, i: F.coalesce(F.get("starts", i + 1), end + 1) > end
    )
    return endpoints.select(
        key, F.arrays_zip(merged_starts, merged_ends).cast(SPANS_TYPE).alias("spans")
    )


def spans_or_empty(spans: Column) -> Column:
    """Return `spans` with null replaced by an empty array."""
    return F.coalesce(spans, F.array().cast(SPANS_TYPE))


def bytes_outside_spans(data: Column, spans: Column) -> Column:
    """Return the slices of `data` before, between and after sorted, disjoint byte spans.

    The slices are cast to strings because only strings can be concatenated in linear time.
    """

    def extract_slice(start: Column, end: Column) -> Column:
        return F.substring(data, start + 1, end - start).cast("string")

    return _gaps(spans, F.length(data), extract_slice)


def chunk_text(text: Column) -> Column:
    """Split text into fixed-size chunks of code points, so offset lookups avoid a linear scan."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)


def text_outside_spans(chunks: Column, spans: Column) -> Column:
    """Like `bytes_outside_spans`, but for the output of `chunk_text` and code point spans."""

    def extract_slice(start: Column, end: Column) -> Column:
        first_chunk, last_chunk = (
            (offset / _CHUNK_CHARS).cast("int") for offset in (start, end)
        )
        covering_chunks = F.transform(
            F.sequence(first_chunk, last_chunk), lambda i: F.get(chunks, i)
        )
        return F.substring(
            F.array_join(covering_chunks, ""), start % _CHUNK_CHARS + 1, end - start
        )

    return _gaps(spans, F.size(chunks) * _CHUNK_CHARS, extract_slice)


def _gaps(
    spans: Column, length: Column, extract_slice: Callable[[Column, Column], Column]
) -> Column:
    def extract_gap(index: Column) -> Column:
        start = F.coalesce(F.get(spans, index - 1).end, F.lit(0))
        end = F.coalesce(F.get(spans, index).start, length)
        return extract_slice(start.cast("int"), end.cast("int"))

    return F.transform(F.sequence(F.lit(0), F.size(spans)), extract_gap)


def total_span_length(spans: Column | str) -> Column:
    """Return the total length of disjoint spans."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(spans, zero, lambda acc, span: acc + span.end - span.start)
