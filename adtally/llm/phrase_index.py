"""Positional inverted index for phrase and proximity search over a corpus.

The corpus is split into segments of a few megabytes, and the index table holds one posting list
per segment and term. Building it therefore needs no shuffle, and posting lists stay bounded as the
corpus grows, even for common terms. A search reads only the posting lists of its query terms and
routes each phrase only to the segments that contain its rarest term.
"""

from __future__ import annotations

import functools
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.support import arrays, frames
from adtally.llm.support.scratch import ScratchSpace, store, write_table
from adtally.llm.support.tasks import (
    Batches,
    Columns,
    map_batches,
    cogroup_streaming,
    rebatch,
    monotonic_ids,
)
from adtally.llm.support.words import LETTERS_AND_DIGITS, split_words
from adtally.operators.joins import join_summary
from adtally.operators.skew import salted_join
from adtally.session import new_scratch_path

# Sentinel term for the row that lists a segment's documents.
_DOCUMENTS_TERM = ""

_CANDIDATES_PER_STEP = 1 << 20

_INDEX_SCHEMA = f"""
    segment bigint, term string, frequency int, positions binary,
    docs array<{frames.DOC_KEY_TYPE}>, lengths array<bigint>
"""


def extract_terms(text: Column) -> Column:
    """Tokenize text into runs of ASCII letters, digits and non-ASCII, lowercasing only A-Z."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(
        lowercased, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0
    )


@dataclass(frozen=True)
class PhraseIndex:
    """An index stored in `table`. Positions are segment word offsets, delta-encoded as varints."""

    table: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str | None = None, segment_bytes: int = 8 << 20
    ) -> PhraseIndex:
        """Index every word of `docs` (doc_id, text) into `path` (default: a scratch directory)."""
        texts_df = docs.select(
            frames.doc_key().alias("doc"), frames.text_bytes().alias("text")
        )
        index_df = map_batches(
            texts_df, functools.partial(_build_postings, segment_bytes), _INDEX_SCHEMA
        )
        return cls(
            write_table(
                index_df, path or new_scratch_path(docs.sparkSession, "phrase-index")
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PhraseIndex:
        return cls(spark.read.parquet(path))

    def documents(self) -> DataFrame:
        """Return the `doc` key and `n_words` of every indexed row."""
        doc_lists_df = self.table.where(F.col("term") == _DOCUMENTS_TERM)
        return doc_lists_df.select(
            F.inline(F.arrays_zip("docs", "lengths")).alias("doc", "n_words")
        )

    def search(self, phrases_df: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of each `phrase`, a string of terms separated by single spaces.

        The terms must appear in order within one document, with at most `slop` intervening words
        in total. Returns `phrase`, `doc` and the word positions [start, end) of the shortest match
        at each start position.
        """
        if slop < 0:
            raise ValueError("slop cannot be negative")
        with ScratchSpace(phrases_df.sparkSession, "search") as scratch:
            queries_df = (
                phrases_df.select("phrase").where(F.col("phrase") != "").distinct()
            )
            queries_df = scratch.store(
                queries_df.withColumn("term", F.explode(F.split("phrase", " ")))
            )
            terms_df = scratch.store(queries_df.select("term").distinct())
            postings_df = self.table.where(F.col("term") != _DOCUMENTS_TERM)
            postings_df = scratch.store(
                frames.broadcast_or_salted_join(
                    postings_df, terms_df, ["term"], "left_semi"
                )
            )

            frequencies_df = postings_df.groupBy("term").agg(
                F.sum("frequency").alias("frequency")
            )
            rarest_terms_df = (
                join_summary(queries_df, frequencies_df, "term", "left")
                .groupBy("phrase")
                .agg(
                    F.min(F.struct(F.zeroifnull("frequency"), "term")).term.alias(
                        "term"
                    )
                )
            )
            probes = salted_join(
                postings_df, scratch.store(rarest_terms_df), ["term"]
            ).select("segment", "phrase")
            segments_df = postings_df.unionByName(
                self.table.where(F.col("term") == _DOCUMENTS_TERM)
            )
            schema = (
                f"phrase string, doc {frames.DOC_KEY_TYPE}, start bigint, end bigint"
            )
            search_fn = functools.partial(_search_segment, slop)
            return store(
                cogroup_streaming(segments_df, probes, "segment", search_fn, schema),
                "matches",
            )


def _build_postings(segment_bytes: int, batches: Batches) -> Iterator[Columns]:
    for segment_id, batch in zip(
        monotonic_ids(), rebatch(batches, "text", segment_bytes)
    ):
        words = split_words(batch["text"], LETTERS_AND_DIGITS)
        yield {
            "segment": [segment_id],
            "term": [_DOCUMENTS_TERM],
            "frequency": [0],
            "positions": [b""],
            "docs": arrays.list_array(batch["doc"]),
            "lengths": arrays.list_array(words.lengths),
        }
        sorted_keys = np.sort(
            words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
        )
        positions = sorted_keys & 0xFFFFFFFF
        frequencies = np.bincount(words.codes)
        offsets = arrays.lengths_to_offsets(frequencies)
        deltas = np.diff(positions, prepend=0)
        deltas[offsets[:-1]] = positions[offsets[:-1]]
        yield {
            "segment": np.full(len(frequencies), segment_id),
            "term": words.distinct.view(pa.large_string()),
            "frequency": frequencies,
            "positions": arrays.pack(deltas, offsets),
            "docs": pa.nulls(len(frequencies)),
            "lengths": pa.nulls(len(frequencies)),
        }


def _search_segment(
    slop: int, rows: pa.RecordBatch, probes: Batches
) -> Iterator[Columns]:
    postings = _Postings(rows)
    docs = rows["docs"].flatten()
    doc_offsets = arrays.lengths_to_offsets(rows["lengths"].flatten().to_numpy())
    for batch in probes:
        for phrase_idx, start, end in postings.find(batch["phrase"], slop):
            doc_idx = np.searchsorted(doc_offsets, start, "right") - 1
            within_doc = end <= doc_offsets[doc_idx + 1]
            yield {
                "phrase": batch["phrase"].take(phrase_idx[within_doc]),
                "doc": docs.take(doc_idx[within_doc]),
                "start": (start - doc_offsets[doc_idx])[within_doc],
                "end": (end - doc_offsets[doc_idx])[within_doc],
            }


class _Postings:
    """A segment's posting lists, held as one sorted array of packed (term id, position) keys."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        self._terms = rows["term"]
        self._lengths = rows["frequency"].to_numpy().astype(np.int64)
        self._bounds = arrays.lengths_to_offsets(self._lengths)
        prefix_sums = arrays.lengths_to_offsets(
            arrays.unpack(rows["positions"])[0].ravel()
        )
        key_offsets = (np.arange(len(rows)) << 32) - prefix_sums[self._bounds[:-1]]
        self._keys = np.append(
            prefix_sums[1:] + np.repeat(key_offsets, self._lengths), 2**62
        )

    def find(self, phrases: pa.Array, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the phrase index, start and end of each match, in batches of bounded size."""
        phrase_terms = pc.split_pattern(phrases, " ")
        flat_term_ids = (
            pc.index_in(phrase_terms.flatten(), self._terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        phrase_lengths = phrase_terms.value_lengths().to_numpy()
        phrase_offsets = arrays.lengths_to_offsets(phrase_lengths)[:-1]
        for length in np.unique(phrase_lengths):
            selected_idx = np.flatnonzero(phrase_lengths == length)
            term_ids = flat_term_ids[
                phrase_offsets[selected_idx, None] + np.arange(length)
            ]
            has_all_terms = (term_ids >= 0).all(axis=1)
            selected_idx = selected_idx[has_all_terms]
            term_ids = term_ids[has_all_terms]
            candidate_counts = self._lengths[term_ids].min(axis=1) * (slop + 1)
            for batch_slice in arrays.bounded_slices(
                candidate_counts, _CANDIDATES_PER_STEP
            ):
                phrase_idx, start, end = self._intersect(term_ids[batch_slice], slop)
                yield selected_idx[batch_slice][phrase_idx], start, end

    def _intersect(self, term_ids: np.ndarray, slop: int) -> tuple[np.ndarray, ...]:
        """Intersect each phrase's posting lists, taking candidate starts from the shortest list."""
        rarity_order = np.argsort(self._lengths[term_ids], axis=1, kind="stable")
        rarest_ids = term_ids[np.arange(len(term_ids)), rarity_order[:, 0]]
        phrase_idx = arrays.parent_indices(self._lengths[rarest_ids])
        positions = (
            self._keys[
                arrays.concat_ranges(
                    self._bounds[rarest_ids], self._lengths[rarest_ids]
                )
            ]
            & 0xFFFFFFFF
        )
        starts = (positions - rarity_order[phrase_idx, 0])[:, None] - np.arange(
            slop + 1
        )
        candidates = np.unique((phrase_idx[:, None] << 32 | starts)[starts >= 0])
        phrase_idx = candidates >> 32
        start = candidates & 0xFFFFFFFF
        for offsets in rarity_order.T[1:]:
            min_position = start + offsets[phrase_idx]
            within_slop = (
                self._next(term_ids[phrase_idx, offsets[phrase_idx]], min_position)
                <= min_position + slop
            )
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]

        # With slop, the proximity check above does not guarantee term order, so verify it here.
        end = start
        for offset, ids_at_offset in enumerate(term_ids.T):
            end = self._next(ids_at_offset[phrase_idx], end) + 1
            within_slop = end - start <= offset + 1 + (slop if offset else 0)
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]
            end = end[within_slop]
        return phrase_idx, start, end

    def _next(self, term_ids: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each term's first position >= `position`, or a value past the segment if none."""
        return self._keys[np.searchsorted(self._keys, term_ids << 32 | position)] - (
            term_ids << 32
        )
