"""Train a Katz backoff language model on a corpus and score documents with it.

The model is as large as the corpus, so it is neither broadcast nor collected. Each text block sends
lookup requests for its distinct n-grams and contexts to the shards that store them, receives their
counts and backoff weights in the same order, and evaluates the backoff recursion for each token.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm import token_blocks
from adtally.llm.katz_model import (
    ModelStats,
    KatzModel,
    ngram_contexts,
    estimate_model,
    unpack_ngram_levels,
)
from adtally.llm.support import arrays
from adtally.llm.support.scratch import ScratchSpace, store
from adtally.llm.support.tasks import (
    Batches,
    Columns,
    map_batches,
    cogroup_streaming,
    rebatch,
)
from adtally.llm.token_blocks import CELLS_SCHEMA, ShardedRows, unpack_blocks

_SCORES_SCHEMA = """
    doc_id bigint, trained_on boolean, n_tokens bigint, n_known bigint,
    unigram_score double, score double
"""
_COUNTS_SCHEMA = "shard bigint, block bigint, counts binary"
_WEIGHTS_SCHEMA = "shard bigint, block bigint, totals binary, backoffs array<double>"
_LOOKUP_BATCH_BYTES = 4 << 20

_Partitioner = Callable[[ModelStats, np.ndarray], ShardedRows]


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for a model of n-grams up to `order` words.

    `block_bytes` and `shard_tokens` limit memory usage and do not affect results.
    """

    order: int = 2
    block_bytes: int = 8 << 20
    shard_tokens: int = 1 << 20

    def __post_init__(self) -> None:
        if self.order < 2:
            raise ValueError("a backoff model has an order of at least 2")


def train_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> KatzModel:
    """Train a model on all rows of `docs` (doc_id, text), without deduplicating them.

    Each text is split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended.
    A model trained on no documents contains only the unknown word, with probability 1.
    """
    with ScratchSpace(docs.sparkSession, "blocks") as scratch:
        return _train(docs, F.lit(True), config, scratch)[0]


def score_documents(
    model: KatzModel, docs: DataFrame, block_bytes: int = 8 << 20
) -> DataFrame:
    """Compute the log10 probability `score` of each row of `docs` (doc_id, text).

    The result also has `doc_id`, `n_tokens`, `n_known` (tokens seen in training) and a baseline
    `unigram_score` with add-one smoothing. Out-of-vocabulary words are scored as the unknown word.
    Scores include the end-of-text token, which is the only token of a null or empty text. Rows with
    null or duplicate ids are preserved. Other columns are ignored, and empty input returns no rows.
    """
    with ScratchSpace(docs.sparkSession, "blocks") as scratch:
        with ScratchSpace(docs.sparkSession, "words") as word_scratch:
            raw_blocks = word_scratch.store(
                token_blocks.build_token_blocks(docs, F.lit(False), block_bytes)
            )
            n_shards = model.figures.n_shards
            blocks = token_blocks.with_lexicons(
                raw_blocks, model.vocabulary, n_shards, word_scratch
            )
            blocks = scratch.store(blocks)
        return _score(model, blocks, scratch).drop("trained_on")


def train_and_score(
    docs: DataFrame, train_filter: Column, config: TrainingConfig = TrainingConfig()
) -> tuple[KatzModel, DataFrame]:
    """Train on the rows matching `train_filter` and score all rows, reading the texts only once.

    The scores are the same as from `score_documents`, with an additional `trained_on` column.
    """
    with ScratchSpace(docs.sparkSession, "blocks") as scratch:
        model, blocks = _train(docs, train_filter, config, scratch)
        return model, _score(model, blocks, scratch)


def _train(
    docs: DataFrame, train_filter: Column, config: TrainingConfig, scratch: ScratchSpace
) -> tuple[KatzModel, DataFrame]:
    with ScratchSpace(docs.sparkSession, "words") as word_scratch:
        raw_blocks = word_scratch.store(
            token_blocks.build_token_blocks(docs, train_filter, config.block_bytes)
        )
        n_documents, n_tokens = token_blocks.training_totals(raw_blocks)
        n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_shards = max(-(-n_tokens // config.shard_tokens), 2 * n_partitions)
        vocabulary = store(token_blocks.count_words(raw_blocks, n_shards), "vocabulary")
        blocks = scratch.store(
            token_blocks.with_lexicons(raw_blocks, vocabulary, n_shards, word_scratch)
        )
    stats = ModelStats(config.order, n_shards, n_documents, n_tokens)
    return estimate_model(blocks, vocabulary, stats), blocks


def _score(model: KatzModel, blocks: DataFrame, scratch: ScratchSpace) -> DataFrame:
    stats = model.figures

    def run_lookup(
        table: DataFrame, deal: _Partitioner, lookup_fn: Callable, schema: str
    ) -> DataFrame:
        requests = map_batches(
            blocks, functools.partial(_build_lookup_requests, stats, deal), CELLS_SCHEMA
        )
        bound_lookup = functools.partial(lookup_fn, stats)
        return scratch.store(
            cogroup_streaming(table, requests, "shard", bound_lookup, schema)
        )

    counts = run_lookup(
        model.ngrams, _partition_ngrams, _look_up_counts, _COUNTS_SCHEMA
    )
    weights = run_lookup(
        model.contexts, _partition_contexts, _look_up_weights, _WEIGHTS_SCHEMA
    )
    lookup_results = counts.unionByName(weights, allowMissingColumns=True)
    score_fn = functools.partial(_score_block, stats)
    return store(
        cogroup_streaming(lookup_results, blocks, "block", score_fn, _SCORES_SCHEMA),
        "scores",
    )


def _partition_ngrams(figures: ModelStats, ngrams: np.ndarray) -> ShardedRows:
    return ShardedRows.of(ngrams, figures.n_shards)


def _partition_contexts(figures: ModelStats, ngrams: np.ndarray) -> ShardedRows:
    """Concatenate all token contexts in order of increasing length and partition them by shard."""
    lengths = range(2, figures.order + 1)
    contexts = [
        ngram_contexts(ngrams[:, -length:], figures.order) for length in lengths
    ]
    return ShardedRows.of(np.concatenate(contexts), figures.n_shards)


def _build_lookup_requests(
    figures: ModelStats, deal: _Partitioner, batches: Batches
) -> Iterator[Columns]:
    for block in unpack_blocks(batches, figures.n_documents):
        yield deal(figures, block.ngrams(figures.order)).cells(block.number)


def _look_up_counts(
    figures: ModelStats, shard: pa.RecordBatch, questions: Batches
) -> Iterator[Columns]:
    """Look up the counts of each n-gram's suffixes of two or more words; 0 if unseen."""
    levels = unpack_ngram_levels(shard["ngrams"], figures.order)
    for batch in rebatch(questions, "cell", _LOOKUP_BATCH_BYTES):
        lookup_keys, bounds = arrays.unpack(batch["cell"], figures.order)
        counts = [
            np.append(level.counts, 0)[
                arrays.find_rows(level.ngrams, lookup_keys[:, -length:])
            ]
            for length, level in enumerate(levels, start=2)
        ]
        packed = arrays.pack(np.column_stack(counts), bounds)
        yield {"shard": batch["shard"], "block": batch["block"], "counts": packed}


def _look_up_weights(
    figures: ModelStats, shard: pa.RecordBatch, questions: Batches
) -> Iterator[Columns]:
    """Look up each context's total and backoff weight. Unseen contexts back off with no penalty."""
    contexts = shard["context"].flatten().to_numpy().reshape(-1, figures.order - 1)
    totals = np.append(shard["total"], 1)
    backoffs = np.append(shard["backoff"], 0.0)
    for batch in rebatch(questions, "cell", _LOOKUP_BATCH_BYTES):
        lookup_keys, bounds = arrays.unpack(batch["cell"], figures.order - 1)
        indices = arrays.find_rows(contexts, lookup_keys)
        yield {
            "shard": batch["shard"],
            "block": batch["block"],
            "totals": arrays.pack(totals[indices], bounds),
            "backoffs": arrays.list_array(backoffs[indices], bounds),
        }


def _score_block(
    figures: ModelStats, answers: pa.RecordBatch, blocks: Batches
) -> Iterator[Columns]:
    (block,) = unpack_blocks(blocks, figures.n_documents)
    answers = answers.sort_by("shard")
    ngrams = block.ngrams(figures.order)
    ngram_indices = _partition_ngrams(figures, ngrams).places
    context_indices = _partition_contexts(figures, ngrams).places.reshape(
        figures.order - 1, -1
    )
    ngram_counts = arrays.unpack(answers["counts"], figures.order - 1)[0]
    totals = arrays.unpack(answers["totals"])[0].ravel()
    backoffs = answers["backoffs"].flatten().to_numpy()

    def compute_log_probs(length: int) -> np.ndarray:
        if length == 1:
            discounted_counts = block.counts - figures.given_up(1, block.counts)
            discounted_counts[block.counts == 0] = figures.unknown_mass
            return np.log10(discounted_counts / figures.unigram_total)
        log_probs = compute_log_probs(length - 1)
        counts = ngram_counts[:, length - 2][ngram_indices]
        contexts = context_indices[length - 2]
        log_probs += backoffs[contexts]
        seen = np.flatnonzero(counts)
        discounted_counts = counts[seen] - figures.given_up(length, counts[seen])
        log_probs[seen] = np.log10(discounted_counts / totals[contexts[seen]])
        return log_probs

    doc_starts = arrays.lengths_to_offsets(block.lengths)[:-1]
    add_one_probs = (block.counts + 1) / (figures.n_tokens + figures.n_distinct + 1)
    yield {
        "doc_id": block.doc_ids,
        "trained_on": block.training,
        "n_tokens": block.lengths,
        "n_known": np.add.reduceat(block.counts > 0, doc_starts, dtype=np.int64),
        "unigram_score": np.add.reduceat(np.log10(add_one_probs), doc_starts),
        "score": np.add.reduceat(compute_log_probs(figures.order), doc_starts),
    }
