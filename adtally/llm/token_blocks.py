"""Encode a corpus as blocks of word ids for n-gram counting and lookup.

A block holds a few megabytes of complete documents. Words and n-grams are deduplicated within each
block before the shuffle, which prevents even the most common ones from becoming hot keys. Frequent
words get small ids so that n-grams pack into fewer bytes.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.support import arrays, frames
from adtally.llm.support.scratch import ScratchSpace
from adtally.llm.support.tasks import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    cogroup_streaming,
    rebatch,
    iter_single_rows,
    monotonic_ids,
)
from adtally.llm.support.words import LOWER_CASE, split_words

# Reserved ids. BOUNDARY is the end-of-text token and also pads the context at the start of a text.
# ANY is a wildcard for the unused positions of a shorter context. Word ids start after these.
BOUNDARY, UNKNOWN, ANY = range(3)

CELLS_SCHEMA = "shard bigint, block bigint, cell binary"

_WORD_BYTES_PER_STEP = 8 << 20

_DOCUMENTS_SCHEMA = """
    block bigint, doc_ids array<bigint>, training array<boolean>, lengths array<bigint>,
    tokens binary
"""


def build_token_blocks(
    docs: DataFrame, is_training: Column, block_bytes: int
) -> DataFrame:
    """Tokenize documents into blocks, each with its own `words` and their training `counts`.

    `tokens` holds 1-based indices into `words`. Integers are packed and words are space-delimited,
    so Spark handles only a few values per block.
    """
    training_flag = F.coalesce(is_training, F.lit(False)).alias("training")
    texts = docs.select(
        frames.doc_id(), frames.text_bytes().alias("text"), training_flag
    )
    schema = f"{_DOCUMENTS_SCHEMA}, words binary, counts binary"
    return map_batches(texts, functools.partial(_tokenize_batches, block_bytes), schema)


def training_totals(blocks: DataFrame) -> tuple[int, int]:
    """Return the training document count and token count, including end-of-text tokens."""
    documents = blocks.select(F.inline(F.arrays_zip("training", "lengths"))).where(
        "training"
    )
    return tuple(documents.agg(F.count("*"), F.zeroifnull(F.sum("lengths"))).first())


def count_words(blocks: DataFrame, n_shards: int) -> DataFrame:
    """Return each training `word` with its `shard`, `count` and an `id` based on in-shard rank."""
    merge_counts = functools.partial(_merge_word_counts, n_shards)
    schema = "shard bigint, word string, count bigint, id bigint"
    return map_groups(_word_cells(blocks, n_shards), "shard", merge_counts, schema)


def with_lexicons(
    blocks: DataFrame, vocabulary: DataFrame, n_shards: int, scratch: ScratchSpace
) -> DataFrame:
    """Replace each block's words with a `lexicon` of their global ids and corpus counts."""
    cells = _word_cells(blocks, n_shards)
    lookups = cogroup_streaming(
        vocabulary, cells, "shard", _look_up_words, "block bigint, found binary"
    )
    documents = blocks.drop("words", "counts")
    schema = f"{_DOCUMENTS_SCHEMA}, lexicon binary"
    return cogroup_streaming(
        scratch.store(lookups), documents, "block", _add_lexicon, schema
    )


@dataclass(frozen=True)
class Block:
    """An unpacked `with_lexicons` row, with the global id and corpus count of every token."""

    number: int
    doc_ids: pa.Array
    training: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray
    counts: np.ndarray

    def ngrams(self, order: int) -> np.ndarray:
        """Return the `order`-gram ending at each token, padded with BOUNDARY at text starts."""
        rows = np.empty((len(self.ids), order), np.int64)
        rows[:, -1] = self.ids
        starts = arrays.lengths_to_offsets(self.lengths)[:-1]
        for position in reversed(range(order - 1)):
            rows[1:, position] = rows[:-1, position + 1]
            rows[starts, position] = BOUNDARY
        return rows


def unpack_blocks(batches: Batches, boundary_count: int) -> Iterator[Block]:
    """Yield one `Block` per row. `boundary_count` is the corpus count of the BOUNDARY token."""
    for row in iter_single_rows(batches):
        ids, counts = arrays.unpack(row["lexicon"], 2)[0].T.copy()
        counts[0] = boundary_count
        tokens = arrays.unpack(row["tokens"])[0].ravel()
        is_training = row["training"].flatten().to_numpy(zero_copy_only=False)
        lengths = row["lengths"].flatten().to_numpy()
        block_id = row["block"][0].as_py()
        doc_ids = row["doc_ids"].flatten()
        yield Block(
            block_id, doc_ids, is_training, lengths, ids[tokens], counts[tokens]
        )


@dataclass(frozen=True)
class ShardedRows:
    """The distinct rows of an id matrix, hash-partitioned on the last two ids and sorted by shard.

    This co-locates an n-gram with all its suffixes of two or more words. `examples` maps each
    distinct row to its index in the matrix; `places` maps each matrix row to its distinct row.
    """

    rows: np.ndarray
    shards: np.ndarray
    examples: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray, n_shards: int) -> ShardedRows:
        indices, inverse = arrays.distinct_rows(matrix)
        hashes = np.zeros(len(indices), np.uint64)
        for column in matrix.T[-2:]:
            hashes = (hashes + column[indices].astype(np.uint64)) * np.uint64(
                0x9E3779B97F4A7C15
            )
            hashes ^= hashes >> 29
        shards = ((hashes >> 32) * np.uint64(n_shards) >> 32).astype(
            np.min_scalar_type(n_shards)
        )
        order = np.argsort(shards, kind="stable")
        positions = np.empty_like(order)
        positions[order] = np.arange(len(order))
        indices = indices[order]
        return cls(
            matrix.take(indices, axis=0), shards[order], indices, positions[inverse]
        )

    def cells(self, block_id: int, *extra_columns: np.ndarray) -> Columns:
        """Return one Spark row per shard, packing its rows and `extra_columns` into a `cell`."""
        offsets = arrays.run_offsets(self.shards)
        return {
            "shard": self.shards[offsets[:-1]],
            "block": np.full(len(offsets) - 1, block_id),
            "cell": arrays.pack(np.column_stack([self.rows, *extra_columns]), offsets),
        }


def _tokenize_batches(block_bytes: int, batches: Batches) -> Iterator[Columns]:
    for block_id, batch in zip(monotonic_ids(), rebatch(batches, "text", block_bytes)):
        words = split_words(batch["text"], LOWER_CASE)
        frequency_order = np.argsort(-np.bincount(words.codes), kind="stable")
        ranks = np.empty_like(frequency_order)
        ranks[frequency_order] = np.arange(len(ranks))
        tokens = ranks[words.codes]
        is_training = np.repeat(
            batch["training"].to_numpy(zero_copy_only=False), words.lengths
        )
        yield {
            "block": [block_id],
            "doc_ids": arrays.list_array(batch["doc_id"]),
            "training": arrays.list_array(batch["training"]),
            "lengths": arrays.list_array(words.lengths + 1),
            "tokens": arrays.pack(np.insert(tokens + 1, words.bounds[1:], 0)),
            "words": _join_words(words.distinct.take(frequency_order)),
            "counts": arrays.pack(
                np.bincount(tokens[is_training], minlength=len(ranks))
            ),
        }


def _join_words(words: pa.Array, offsets: np.ndarray | None = None) -> pa.Array:
    return pc.binary_join(arrays.list_array(words.cast(pa.binary()), offsets), b" ")


def _word_cells(blocks: DataFrame, n_shards: int) -> DataFrame:
    """Return `words` per block and shard, with a `cell` of their block-local ids and counts."""
    partition_words = functools.partial(_partition_words, n_shards)
    return map_batches(
        blocks.select("block", "words", "counts"),
        partition_words,
        f"{CELLS_SCHEMA}, words binary",
    )


def _partition_words(n_shards: int, batches: Batches) -> Iterator[Columns]:
    for row in iter_single_rows(batches):
        words = row["words"][0].as_py().split()
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64)
        shards = (hashes % n_shards).astype(np.min_scalar_type(n_shards))
        order = np.argsort(shards, kind="stable")
        offsets = arrays.run_offsets(shards[order])
        counts = arrays.unpack(row["counts"])[0]
        yield {
            "shard": shards[order[offsets[:-1]]],
            "block": np.full(len(offsets) - 1, row["block"][0].as_py()),
            "cell": arrays.pack(np.column_stack([order + 1, counts[order]]), offsets),
            "words": _join_words(pa.array(words, pa.binary()).take(order), offsets),
        }


def _merge_word_counts(n_shards: int, cells: Batches) -> Iterator[Columns]:
    words = pa.array([], pa.binary())
    counts = np.empty(0, np.int64)
    for batch in rebatch(cells, "words", _WORD_BYTES_PER_STEP):
        batch_words = pc.split_pattern(batch["words"], b" ").flatten()
        encoded = pa.concat_arrays([words, batch_words]).dictionary_encode()
        counts = np.append(counts, arrays.unpack(batch["cell"], 2)[0][:, 1])
        words = encoded.dictionary
        counts = arrays.sum_by(encoded.indices.to_numpy(), counts)
    training_words = pa.record_batch({"word": words, "count": counts}).filter(
        counts > 0
    )
    ranked = training_words.sort_by([("count", "descending"), ("word", "ascending")])
    shard = batch["shard"][0].as_py()
    yield {
        "shard": np.full(len(ranked), shard),
        "word": ranked["word"].view(pa.string()),
        "count": ranked["count"],
        "id": np.arange(len(ranked)) * n_shards + shard + ANY + 1,
    }


def _look_up_words(known: pa.RecordBatch, cells: Batches) -> Iterator[Columns]:
    ids = np.append(known["id"], UNKNOWN)
    counts = np.append(known["count"], 0)
    for batch in rebatch(cells, "words", _WORD_BYTES_PER_STEP):
        words = pc.split_pattern(batch["words"], b" ").flatten()
        indices = pc.index_in(words, known["word"].cast(pa.binary())).fill_null(
            len(known)
        )
        requests, offsets = arrays.unpack(batch["cell"], 2)
        lookups = np.column_stack([requests[:, 0], ids[indices], counts[indices]])
        yield {"block": batch["block"], "found": arrays.pack(lookups, offsets)}


def _add_lexicon(answers: pa.RecordBatch, blocks: Batches) -> Iterator[Columns]:
    (block,), (lookups, _) = blocks, arrays.unpack(answers["found"], 3)
    lexicon = np.full((len(lookups) + 1, 2), BOUNDARY)
    lexicon[lookups[:, 0]] = lookups[:, 1:]
    yield {
        **dict(zip(block.column_names, block.columns)),
        "lexicon": arrays.pack(lexicon),
    }
