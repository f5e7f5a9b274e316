"""Write and read a corpus as a single ordered stream of token ids in plane-compressed files."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.plane_format import PlaneLayout, PlaneReader, PlaneWriter
from adtally.llm.support import files, frames
from adtally.llm.support.arrays import binary_array, bounded_slices, lengths_to_offsets
from adtally.llm.support.scratch import ScratchSpace, write_table
from adtally.llm.support.tasks import (
    Batches,
    Columns,
    map_batches,
    rebatch,
    monotonic_ids,
)
from adtally.llm.support.vocabularies import load_vocabularies
from adtally.sources.folders import Folder

_TEXT_BYTES_PER_STEP = 4 << 20
_IDS_PER_STEP = 1 << 21

# A file's document index is held in memory, so roll over early when documents are very short.
_MAX_DOCUMENTS_PER_FILE = 1 << 20


@dataclass(frozen=True)
class EncodingConfig:
    """Tokenization and compression settings for token files.

    `vocabulary` is a tokenizer file readable by every executor. `end_id` terminates each document.
    Special token strings are encoded as plain text unless `match_special_tokens` is set.
    Blocks of `block_ids` ids are split into planes of `plane_bits` bits (1 or 8) and compressed at
    Zstandard `level`. A task rolls over to a new file once the current one reaches `file_ids` ids.
    """

    vocabulary: str
    end_id: int
    match_special_tokens: bool = False
    plane_bits: int = 8
    block_ids: int = 1 << 16
    level: int = 1
    file_ids: int = 1 << 28


def write_token_files(
    docs: DataFrame, folder: str, encoding: EncodingConfig
) -> DataFrame:
    """Tokenize `docs` (doc_id, text) into `folder` in ascending id order and return the manifest.

    The manifest lists each `file` with its `start` offset in the token stream. Null or empty text
    encodes to just the end id. All rows are written, including duplicates; null ids sort last, and
    ties on id are broken by the XXH64 hash of the text. Other columns are ignored. Empty input
    produces an empty manifest.
    """
    spark = docs.sparkSession
    folder = files.validate_output_folder(spark, folder)
    sort_keys = [F.col("doc.doc_id").asc_nulls_last(), F.col("doc.text_hash")]
    # Identical rows are interchangeable, so they can be salted by source partition to limit skew.
    sorted_docs = (
        docs.select(frames.doc_key().alias("doc"), frames.text_bytes().alias("text"))
        .withColumn("origin", F.spark_partition_id())
        .repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .select("doc.doc_id", "text")
    )
    schema = "file string, n_documents bigint, n_ids bigint, file_bytes bigint"
    with ScratchSpace(spark, "token-files") as scratch:
        write = functools.partial(_write_partition, folder, encoding)
        file_stats = scratch.store(map_batches(sorted_docs, write, schema))
        manifest = frames.with_running_total(
            file_stats, [F.col("file")], F.col("n_ids"), "start"
        )
        return write_table(manifest, f"{folder}/{files.MANIFEST}")


def read_token_files(
    spark: SparkSession, folder: str, start: int = 0, stop: int = 2**63 - 1
) -> DataFrame:
    """Read the documents whose token stream offset is in [start, stop). Defaults to all documents.

    Each row has `doc_id`, its `start` offset, `n_tokens` (including the end id), and `ids` as
    little-endian uint32 values. Files and chunks outside the range are skipped.
    """
    folder = Folder(spark, folder).path
    manifest = spark.read.parquet(f"{folder}/{files.MANIFEST}")
    files_in_range = manifest.where(
        (F.col("start") < stop) & (F.col("start") + F.col("n_ids") > start)
    )
    read = functools.partial(_read_partition, folder, start, stop)
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_batches(files.repartition_by_file_size(files_in_range), read, schema)


def _write_partition(
    folder: str, encoding: EncodingConfig, batches: Batches
) -> Iterator[Columns]:
    text_batches = rebatch(
        batches, "text", min(_TEXT_BYTES_PER_STEP, encoding.file_ids)
    )
    for file_number, first_batch in zip(monotonic_ids(), text_batches):
        (vocabulary,) = load_vocabularies(
            encoding.vocabulary, match_special_tokens=encoding.match_special_tokens
        )
        id_bits = max(vocabulary.size - 1, encoding.end_id).bit_length()
        layout = PlaneLayout(id_bits, encoding.plane_bits, encoding.block_ids)
        file_name = files.attempt_file_name(file_number, ".planes")
        with files.create_file(f"{folder}/{file_name}") as file:
            writer = PlaneWriter(file, layout, encoding.level)
            for batch in itertools.chain([first_batch], text_batches):
                ids, offsets = vocabulary.encode_texts(batch["text"])
                doc_ids = batch["doc_id"]
                doc_index = [
                    doc_ids.fill_null(0),
                    doc_ids.is_null(),
                    np.diff(offsets) + 1,
                ]
                writer.append(
                    np.column_stack(doc_index),
                    np.insert(ids, offsets[1:], encoding.end_id),
                )
                if (
                    writer.n_ids >= encoding.file_ids
                    or writer.n_documents >= _MAX_DOCUMENTS_PER_FILE
                ):
                    break
            writer.finish()
            file_bytes = file.tell()
        yield {
            "file": [file_name],
            "n_documents": [writer.n_documents],
            "n_ids": [writer.n_ids],
            "file_bytes": [file_bytes],
        }


def _read_partition(
    folder: str, start: int, stop: int, batches: Batches
) -> Iterator[Columns]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with files.open_file(f"{folder}/{entry['file']}") as file:
            reader = PlaneReader(file)
            offsets = lengths_to_offsets(reader.documents[:, 2])[:-1]
            doc_range = slice(*np.searchsorted(entry["start"] + offsets, [start, stop]))
            documents, offsets = reader.documents[doc_range], offsets[doc_range]
            for doc_slice in bounded_slices(documents[:, 2], _IDS_PER_STEP):
                doc_ids, is_null, lengths = documents[doc_slice].T
                ids = reader.ids(
                    offsets[doc_slice.start], offsets[doc_slice.start] + lengths.sum()
                )
                yield {
                    "doc_id": pa.array(doc_ids, mask=is_null == 1),
                    "start": entry["start"] + offsets[doc_slice],
                    "n_tokens": lengths,
                    "ids": binary_array(ids, 4 * lengths_to_offsets(lengths)),
                }
