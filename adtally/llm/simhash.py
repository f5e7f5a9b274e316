"""Near-duplicate clustering with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Fingerprints are deduplicated first, so any number of copies costs one row. The 64 bits are split
into `radius + 1` blocks. Two fingerprints within the Hamming radius must match on at least one, so
they are bucketed by block value. Buckets too large for one task are split recursively on their
remaining bits, which loses no matches. Each bucket is compared using bit planes and emits a
spanning forest instead of all matching pairs.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.llm.bit_slices import cluster_within_buckets
from adtally.llm.support import frames
from adtally.llm.support.arrays import run_offsets
from adtally.llm.support.scratch import ScratchSpace, store
from adtally.llm.support.tasks import (
    Batches,
    Columns,
    map_batches,
    map_small_groups,
    ship_package,
)
from adtally.operators.components import find_connected_components
from adtally.operators.joins import join_summary
from adtally.operators.skew import salted_join

_SHINGLES_PER_STEP = 2**16 - 1


@dataclass(frozen=True)
class SimHashConfig:
    """SimHash settings: `shingle_words` words per shingle and a maximum Hamming distance `radius`.

    `bucket_rows` limits the number of fingerprints compared together and never affects the result.
    """

    shingle_words: int = 3
    radius: int = 2
    seed: int = 42
    bucket_rows: int = 4096

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.radius < 0
            or self.bucket_rows < 2**self.radius
        ):
            raise ValueError(
                "shingles need a word, and buckets room for 2**radius fingerprints"
            )

    def fingerprint(self, text: bytes) -> int:
        """Return the bits set in more than half of the shingles' XXH64 hashes, as a signed integer.

        Words are split on ASCII whitespace, with A-Z lowercased. A text with too few words forms a
        single shingle, and a text with no words has fingerprint 0.
        """
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        num_shingles = len(words) - width + 1 if words else 0
        shingles = map(
            b" ".join, zip(*(itertools.islice(words, i, None) for i in range(width)))
        )
        hashes = map(xxhash.xxh64_digest, shingles, itertools.repeat(self.seed))
        bit_counts = np.zeros(64, np.int64)
        while digests := b"".join(itertools.islice(hashes, _SHINGLES_PER_STEP)):
            bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
            bit_counts += bits.sum(axis=0, dtype=np.uint16)
        return int.from_bytes(
            np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
        )


def cluster_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of `docs` (doc_id, text).

    Clusters are the connected components of the near-duplicate graph. A component's id is its
    smallest doc_id, or null if it has none. Null and empty texts have fingerprint 0 and are matched
    like any other. Clustering depends only on the text, so rows with null or duplicate ids are
    preserved. Other columns are ignored, and empty input returns no rows.
    """
    return _with_representatives(docs, config).select(
        "doc.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each component, with all its columns.

    If several rows share that id, exactly one is kept, chosen deterministically.
    """
    key_counts = _with_representatives(docs, config).groupBy("doc", "leader").count()
    is_representative = F.col("doc") == F.col("leader")
    dup_keys = key_counts.where(~is_representative | (F.col("count") > 1)).select(
        "doc", is_representative.alias("leads")
    )
    dup_keys = store(dup_keys, "copies")
    representatives_are_unique = dup_keys.where("leads").isEmpty()
    dup_keys = frames.broadcast_if_small(dup_keys)
    unique_df, _ = frames.attach(docs, frames.doc_key(), dup_keys, "left_anti")
    if representatives_are_unique:
        return unique_df
    tied_df, _ = frames.attach(
        docs, frames.doc_key(), dup_keys.where("leads"), "left_semi"
    )
    rank_col = frames.temp_column_name()
    row_hash = F.xxhash64(F.struct("*").cast("string"))
    key_window = Window.partitionBy(frames.doc_key()).orderBy(row_hash)
    deduped_df = tied_df.withColumn(rank_col, F.row_number().over(key_window)).where(
        F.col(rank_col) == 1
    )
    return unique_df.union(deduped_df.drop(rank_col))


def find_near_duplicate_edges(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges (`one`, `other`) spanning each near-duplicate cluster of distinct fingerprints."""
    with ScratchSpace(fingerprints.sparkSession, "buckets") as scratch:
        pending_df, bounded_dfs = (
            fingerprints.selectExpr("fingerprint", "0L AS mask"),
            [],
        )
        while True:
            expand_masks = functools.partial(_expand_bucket_masks, config.radius)
            bucketed_df = map_batches(
                pending_df, expand_masks, "fingerprint bigint, mask bigint, bits bigint"
            )
            bucket_sizes = scratch.store(
                bucketed_df.groupBy("mask", "bits").count().where("count > 1")
            )
            within_limit = F.col("count") <= config.bucket_rows
            bounded_dfs.append(
                bucketed_df.join(
                    bucket_sizes.where(within_limit), ["mask", "bits"], "left_semi"
                )
            )
            if bucket_sizes.where(~within_limit).isEmpty():
                break
            pending_df = bucketed_df.join(
                bucket_sizes.where(~within_limit), ["mask", "bits"], "left_semi"
            )
            pending_df = scratch.store(pending_df.distinct())
        candidates = functools.reduce(DataFrame.unionByName, bounded_dfs)
        edges = map_small_groups(
            candidates.select(
                F.xxhash64("mask", "bits").alias("bucket"), "fingerprint"
            ),
            "bucket",
            functools.partial(_build_spanning_forests, config.radius),
            "one bigint, other bigint",
            config.bucket_rows,
            order=["fingerprint"],
        )
        return store(edges, "links")


def _with_representatives(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each row's `doc` key, `fingerprint` and component representative key (`leader`)."""
    fingerprint = _fingerprints(docs.sparkSession, config).alias("fingerprint")
    fingerprints = store(
        docs.select(frames.doc_key().alias("doc"), fingerprint), "fingerprints"
    )
    sort_key = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc")
    first_docs = store(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "firsts",
    )
    edges = find_near_duplicate_edges(first_docs, config)
    roots = find_connected_components(edges, "one", "other").toDF("fingerprint", "root")
    components = roots.union(roots.select("root", "root").distinct())
    representatives = (
        first_docs.join(components, "fingerprint")
        .groupBy("root")
        .agg(F.min("first").alias("leader"))
    )
    mapping = first_docs.join(
        join_summary(components, representatives, "root"), "fingerprint", "left"
    )
    representative = F.coalesce("leader", "first").doc.alias("leader")
    return salted_join(
        fingerprints,
        store(mapping.select("fingerprint", representative), "leaders"),
        ["fingerprint"],
    )


def _fingerprints(spark: SparkSession, config: SimHashConfig) -> Column:
    ship_package(spark)

    @F.arrow_udf("bigint")
    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [config.fingerprint(text.as_py()) for text in texts], pa.int64()
        )

    return fingerprint_texts(frames.text_bytes())


def _expand_bucket_masks(radius: int, batches: Batches) -> Iterator[Columns]:
    """Emit `radius + 1` rows per fingerprint, each adding a different unmasked block to its mask."""
    for batch in batches:
        masks, mask_idx = np.unique(
            batch["mask"].to_numpy().view(np.uint64), return_inverse=True
        )
        refined_masks = np.array(
            [_refine_mask(int(mask), radius + 1) for mask in masks], np.uint64
        )
        mask = refined_masks[mask_idx].ravel().view(np.int64)
        fingerprint = np.repeat(batch["fingerprint"].to_numpy(), radius + 1)
        yield {"fingerprint": fingerprint, "mask": mask, "bits": fingerprint & mask}


def _refine_mask(mask: int, num_blocks: int) -> list[int]:
    unmasked_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    return [mask | sum(unmasked_bits[block::num_blocks]) for block in range(num_blocks)]


def _build_spanning_forests(radius: int, buckets: pa.RecordBatch) -> Columns:
    fingerprints = buckets["fingerprint"].to_numpy()
    offsets = run_offsets(buckets["bucket"].to_numpy())
    roots = fingerprints[
        cluster_within_buckets(fingerprints.view(np.uint64), offsets, radius)
    ]
    is_non_root = roots != fingerprints
    return {"one": fingerprints[is_non_root], "other": roots[is_non_root]}
