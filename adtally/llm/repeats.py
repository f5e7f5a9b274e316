"""Exact substring deduplication of a corpus using sharded suffix arrays.

The suffix array of a large corpus does not fit on one machine, and arbitrary sharding would miss
cross-shard repeats. The corpus is therefore sharded so that identical windows are co-located:

1. Split texts into overlapping segments, each with an anchor shared by all of its windows.
2. Drop segments with a unique anchor. They cannot contain a repeat, so their bytes are not shuffled.
3. Use longer anchors to split anchor groups with too many distinct segments for one shard.
4. Shard the distinct segments by anchor. Find repeated windows with each shard's suffix array and
   longest common prefix (LCP) array, then join them back to every occurrence of their segments.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.anchors import split_into_segments
from adtally.llm.suffix_array import permuted_lcp, suffix_array
from adtally.llm.support import frames
from adtally.llm.support.arrays import (
    binary_array,
    lengths_to_offsets,
    flat_bytes,
    concat_ranges,
)
from adtally.llm.support.scratch import ScratchSpace, store
from adtally.llm.support.tasks import (
    Batches,
    Columns,
    map_batches,
    map_small_groups,
    rebatch,
)
from adtally.operators.joins import join_summary
from adtally.operators.skew import salted_join

_SEPARATOR = 1


def remove_repeats(
    docs: DataFrame, window: int = 400, segments_per_shard: int = 1000
) -> DataFrame:
    """Remove from `docs` (doc_id, text) every byte covered by a repeated `window`-byte substring.

    Texts are processed as UTF-8 bytes, and windows never cross document boundaries. All occurrences
    are removed, including overlapping ones and those within one document. Returns one row per input
    row: `doc_id`, `n_bytes`, the maximal `removed` spans [start, end), and the `kept` bytes, which
    may start or end in the middle of a character.

    Null text is treated as empty. Duplicate rows count as repeats; rows with duplicate or null ids
    are distinguished by their text. Other columns are ignored, and empty input returns no rows.
    Texts of any length are split into segments. Each shard holds about `segments_per_shard`
    distinct segments, which affects memory usage but never the result.
    """
    texts = docs.select(
        frames.doc_key().alias("doc"), frames.text_bytes().alias("text")
    )
    spans = frames.broadcast_if_small(
        find_repeated_spans(docs, window, segments_per_shard), F.size("spans")
    )
    joined, match_col = frames.attach(texts, F.col("doc"), spans, "left")
    with_spans = joined.withColumn(
        "removed", frames.spans_or_empty(F.col(match_col).spans)
    )
    retained_parts = frames.bytes_outside_spans(F.col("text"), F.col("removed"))
    return with_spans.select(
        "doc.doc_id",
        F.length("text").cast("bigint").alias("n_bytes"),
        "removed",
        F.array_join(retained_parts, "").cast("binary").alias("kept"),
    )


def find_repeated_spans(
    docs: DataFrame, window: int = 400, segments_per_shard: int = 1000
) -> DataFrame:
    """Return the `doc` key and merged byte `spans` of each document with a repeated window."""
    if not 1 <= window <= 1 << 20 or segments_per_shard < 1:
        raise ValueError(
            "a window has 1 to 2**20 bytes, and a shard at least one piece"
        )
    texts = docs.select(
        frames.doc_key().alias("doc"), frames.text_bytes().alias("text")
    )
    with ScratchSpace(docs.sparkSession, "pieces") as scratch:
        segments = _split_oversized_groups(texts, window, segments_per_shard, scratch)
        digest = F.unhex(F.sha2("piece", 256)).alias("digest")
        distinct_segments = segments.groupBy("anchor", "piece").agg(
            F.count("*").alias("copies")
        )
        repeats = map_small_groups(
            distinct_segments.select("*", digest),
            "anchor",
            functools.partial(_find_shard_repeats, window),
            "digest binary, first bigint, stop bigint",
            segments_per_shard,
        )
        occurrences = segments.select("doc", "offset", digest)
        matches = salted_join(occurrences, scratch.store(repeats), ["digest"])
        spans = matches.selectExpr(
            "doc", "offset + first AS start", "offset + stop AS end"
        )
        return store(frames.merge_spans(spans, "doc"), "repeats")


def _split_oversized_groups(
    texts: DataFrame, window: int, max_segments: int, scratch: ScratchSpace
) -> DataFrame:
    """Return candidate segments, split to at most `max_segments` distinct segments per anchor.

    The final split uses each whole window as its anchor, so distinct segments rarely share one.
    """
    anchor_bytes = max(window // 4, 1)
    segments = _candidate_segments(texts, window, anchor_bytes, scratch)
    bounded_dfs = []
    while anchor_bytes < window:
        distinct_counts = segments.groupBy("anchor").agg(
            F.count_distinct(F.xxhash64("piece")).alias("kinds")
        )
        hot_anchors = scratch.store(
            distinct_counts.where(F.col("kinds") > max_segments).select("anchor")
        )
        if hot_anchors.isEmpty():
            break
        bounded_dfs.append(
            frames.broadcast_or_salted_join(
                segments, hot_anchors, ["anchor"], "left_anti"
            )
        )
        oversized_df = frames.broadcast_or_salted_join(
            segments, hot_anchors, ["anchor"], "left_semi"
        )
        anchor_bytes = window - (window - anchor_bytes) // 8
        refine = functools.partial(_refine_segments, window, anchor_bytes)
        segments = scratch.store(map_batches(oversized_df, refine, segments.schema))
    return functools.reduce(DataFrame.unionByName, bounded_dfs, segments)


def _candidate_segments(
    texts: DataFrame, window: int, anchor_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the segments (doc, offset, anchor, piece) whose anchor occurs more than once."""
    schema = (
        f"doc {frames.DOC_KEY_TYPE}, offset int, length int, anchor bigint, places int"
    )
    with ScratchSpace(texts.sparkSession, "anchors") as staging:
        spans = staging.store(
            map_batches(
                texts, functools.partial(_segment_texts, window, anchor_bytes), schema
            )
        )
        repeated_anchors = (
            spans.groupBy("anchor")
            .agg(F.sum("places").alias("places"))
            .where("places > 1")
        )
        candidates = (
            join_summary(spans, repeated_anchors, "anchor", "left_semi")
            .groupBy("doc")
            .agg(F.collect_set(F.struct("offset", "length", "anchor")).alias("cuts"))
        )

        def extract_segment(span: Column) -> Column:
            segment = F.substring("text", span["offset"] + 1, span["length"]).alias(
                "piece"
            )
            return F.struct(
                span["offset"].alias("offset"), span["anchor"].alias("anchor"), segment
            )

        segments = F.transform(F.sort_array("cuts"), extract_segment)
        return scratch.store(
            texts.join(candidates, "doc").select("doc", F.inline(segments))
        )


def _segment_texts(
    window: int, anchor_bytes: int, batches: Batches
) -> Iterator[Columns]:
    for batch in rebatch(batches, "text", 4 << 20):
        segments = split_into_segments(batch["text"], window, anchor_bytes)
        yield {
            "doc": batch["doc"].take(segments.text),
            "offset": segments.start,
            "length": segments.length,
            "anchor": segments.anchor,
            "places": 1 + segments.recurs,
        }


def _refine_segments(
    window: int, anchor_bytes: int, batches: Batches
) -> Iterator[Columns]:
    for batch in rebatch(batches, "piece", 1 << 18):
        segments = split_into_segments(batch["piece"], window, anchor_bytes)
        data, offsets = flat_bytes(batch["piece"])
        content = data[
            concat_ranges(offsets[segments.text] + segments.start, segments.length)
        ]
        yield {
            "doc": batch["doc"].take(segments.text),
            "offset": batch["offset"].to_numpy()[segments.text] + segments.start,
            "anchor": segments.anchor,
            "piece": binary_array(content, lengths_to_offsets(segments.length)),
        }


def _find_shard_repeats(window: int, shard: pa.RecordBatch) -> Columns:
    """Return the spans [first, stop) of each segment covered by consecutive repeated windows.

    A segment with multiple copies is included twice, which is enough to detect it as repeated. The
    second copies are appended in reverse order so that no common prefix spans many segments.
    """
    duplicates = shard["piece"].filter(shard["copies"].to_numpy() > 1)[::-1]
    data, offsets = flat_bytes(pa.concat_arrays([shard["piece"], duplicates]))
    text = np.insert(data.astype(np.int16) + _SEPARATOR + 1, offsets[1:], _SEPARATOR)
    text[-1] = 0
    predecessors, lcp_lengths = permuted_lcp(text, suffix_array(text))
    is_repeated = lcp_lengths >= window
    is_repeated[predecessors[is_repeated]] = True

    starts = offsets[: len(shard)] + np.arange(len(shard))
    is_valid_start = np.zeros(len(text), bool)
    is_valid_start[
        concat_ranges(starts, np.diff(offsets)[: len(shard)] - window + 1)
    ] = True
    first, stop = (
        np.flatnonzero(np.diff(is_repeated & is_valid_start, prepend=False))
        .reshape(-1, 2)
        .T
    )
    segment_idx = np.searchsorted(starts, first, "right") - 1
    return {
        "digest": shard["digest"].take(segment_idx),
        "first": first - starts[segment_idx],
        "stop": stop - starts[segment_idx] + window - 1,
    }
