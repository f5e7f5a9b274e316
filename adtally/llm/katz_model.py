"""Katz backoff model tables and their estimation from token blocks.

Based on Katz, "Estimation of Probabilities from Sparse Data for the Language Model Component of a
Speech Recognizer" (1987). The probability of a word seen after a context is its Good-Turing
discounted count divided by the context's total. Other words back off to their lower-order
probability, scaled by a weight that normalizes the context's probabilities to exactly one. The mass
discounted from unigrams is assigned to the unknown word. No n-grams are pruned.
"""

from __future__ import annotations

import dataclasses
import functools
import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.support import arrays
from adtally.llm.support.scratch import ScratchSpace, store, write_table
from adtally.llm.support.tasks import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    rebatch,
    iter_single_rows,
)
from adtally.llm.token_blocks import ANY, CELLS_SCHEMA, ShardedRows, unpack_blocks
from adtally.operators.skew import salted_join
from adtally.operators.stacking import union_by_name

# Higher counts are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5

_TABLES = ("vocabulary", "ngrams", "contexts")


@dataclass(frozen=True)
class ModelStats:
    """Model summary statistics. `discounts[n - 1][r]` is subtracted from an n-gram count of r."""

    order: int
    n_shards: int
    n_documents: int
    n_tokens: int
    n_distinct: int = 0
    unigram_total: int = 1
    unknown_mass: float = 1.0
    discounts: Sequence[Sequence[float]] = ()

    def given_up(self, length: int, counts: np.ndarray) -> np.ndarray:
        """Return the discount to subtract from each count, for n-grams of the given length."""
        return np.array([*self.discounts[length - 1], 0.0]).take(counts, mode="clip")


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff model stored as three tables, each hash-partitioned by `shard`.

    `vocabulary` has each word's id and count. `ngrams` has one row per shard, packing the ids,
    last-word count and count of each highest-order n-gram; lower orders are aggregated from these.
    `contexts` has the `total` and the log10 `backoff` weight of every context of every length.
    """

    figures: ModelStats
    vocabulary: DataFrame
    ngrams: DataFrame
    contexts: DataFrame

    def save(self, path: str) -> None:
        for name in _TABLES:
            write_table(getattr(self, name), f"{path}/{name}")
        one_row = self.ngrams.sparkSession.range(1, numPartitions=1)
        stats_json = F.lit(json.dumps(dataclasses.asdict(self.figures)))
        one_row.select(stats_json).write.text(f"{path}/figures")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KatzModel:
        stats = ModelStats(**json.loads(spark.read.text(f"{path}/figures").first()[0]))
        return cls(stats, *(spark.read.parquet(f"{path}/{name}") for name in _TABLES))


@dataclass(frozen=True)
class NgramLevel:
    """A shard's distinct n-grams of one length, with their counts and their suffixes' counts."""

    ngrams: np.ndarray
    counts: np.ndarray
    shorter_counts: np.ndarray


def unpack_ngram_levels(packed: pa.Array, order: int) -> list[NgramLevel]:
    """Unpack a stored shard into one level for each n-gram length from 2 to `order`."""
    rows = arrays.unpack(packed, order + 2)[0]
    lower_order_counts = rows[:, order]
    counts = rows[:, order + 1]
    levels = []
    for length in range(2, order):
        suffixes = rows[:, order - length : order]
        unique_idx, group_ids = arrays.distinct_rows(suffixes)
        levels.append(
            NgramLevel(
                suffixes[unique_idx],
                arrays.sum_by(group_ids, counts),
                lower_order_counts[unique_idx],
            )
        )
        lower_order_counts = levels[-1].counts[group_ids]
    return [*levels, NgramLevel(rows[:, :order], counts, lower_order_counts)]


def ngram_contexts(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Drop each n-gram's last id and left-pad with `ANY` to the maximum context length."""
    contexts = np.full((len(ngrams), order - 1), ANY)
    contexts[:, order - ngrams.shape[1] :] = ngrams[:, :-1]
    return contexts


def good_turing_discounts(frequencies: Sequence[int]) -> list[float]:
    """Return discounts indexed by count, given that `frequencies[r]` n-grams were seen r times.

    Small or repetitive corpora can produce ratios outside (0, 1]. In that case the discount cutoff
    is lowered, and if no cutoff is valid, nothing is discounted.
    """
    for cutoff in range(MAX_DISCOUNTED_COUNT, 1, -1):
        if not all(frequencies[1 : cutoff + 1]):
            continue
        correction = (cutoff + 1) * frequencies[cutoff + 1] / frequencies[1]
        if correction >= 1:
            continue
        counts = range(1, cutoff + 1)
        turing_ratios = [
            (r + 1) * frequencies[r + 1] / (r * frequencies[r]) for r in counts
        ]
        ratios = [(ratio - correction) / (1 - correction) for ratio in turing_ratios]
        if all(0 < ratio <= 1 for ratio in ratios):
            return [0.0, *(r * (1 - ratio) for r, ratio in zip(counts, ratios))]
    return [0.0]


def estimate_model(
    blocks: DataFrame, vocabulary: DataFrame, figures: ModelStats
) -> KatzModel:
    """Estimate a model from the training documents in `blocks`, given their totals in `figures`."""
    partial_counts = map_batches(
        blocks, functools.partial(_count_in_blocks, figures), CELLS_SCHEMA
    )
    merge_fn = functools.partial(_merge_counts, figures.order)
    schema = "shard bigint, ngrams binary, frequencies array<bigint>"
    ngrams = store(
        map_groups(partial_counts.drop("block"), "shard", merge_fn, schema), "ngrams"
    )
    figures = _with_discounts(figures, vocabulary, ngrams)
    ngrams = ngrams.drop("frequencies")
    return KatzModel(figures, vocabulary, ngrams, _backoff_weights(ngrams, figures))


def _count_in_blocks(figures: ModelStats, batches: Batches) -> Iterator[Columns]:
    for block in unpack_blocks(batches, figures.n_documents):
        train_mask = np.repeat(block.training, block.lengths)
        sharded = ShardedRows.of(
            block.ngrams(figures.order).compress(train_mask, axis=0), figures.n_shards
        )
        word_counts = block.counts[train_mask][sharded.examples]
        yield sharded.cells(block.number, word_counts, np.bincount(sharded.places))


def _merge_counts(order: int, cells: Batches) -> Iterator[Columns]:
    rows = np.empty((0, order + 2), np.int64)
    for batch in rebatch(cells, "cell", 8 << 20):
        rows = np.concatenate([rows, arrays.unpack(batch["cell"], order + 2)[0]])
        unique_idx, group_ids = arrays.distinct_rows(rows[:, :order])
        counts = arrays.sum_by(group_ids, rows[:, -1])
        rows = rows.take(unique_idx, axis=0)
        rows[:, -1] = counts
    suffix_group_ids = (
        arrays.factorize_rows(rows.T[order - length : order])
        for length in range(2, order)
    )
    counts = [
        *(arrays.sum_by(group_ids, rows[:, -1]) for group_ids in suffix_group_ids),
        rows[:, -1],
    ]
    n_bins = MAX_DISCOUNTED_COUNT + 2
    frequencies = [
        np.bincount(level[level < n_bins], minlength=n_bins) for level in counts
    ]
    yield {
        "shard": batch["shard"][:1],
        "ngrams": arrays.pack(rows),
        "frequencies": arrays.list_array(np.concatenate(frequencies)),
    }


def _with_discounts(
    figures: ModelStats, vocabulary: DataFrame, ngrams: DataFrame
) -> ModelStats:
    n_bins = MAX_DISCOUNTED_COUNT + 2
    unigram_hist = np.zeros(n_bins + 1, np.int64)
    for count, frequency in (
        vocabulary.groupBy(F.least("count", F.lit(n_bins))).count().collect()
    ):
        unigram_hist[count] = frequency
    unigram_hist[min(figures.n_documents, n_bins)] += figures.n_documents > 0
    ngram_hists = np.zeros((figures.order - 1, n_bins), np.int64)
    bin_totals = ngrams.select(F.posexplode("frequencies")).groupBy("pos").sum("col")
    for pos, frequency in bin_totals.collect():
        ngram_hists.flat[pos] = frequency
    discounts = [
        good_turing_discounts(hist.tolist()) for hist in (unigram_hist, *ngram_hists)
    ]
    leftover_mass = float(np.dot(discounts[0], unigram_hist[: len(discounts[0])]))
    return dataclasses.replace(
        figures,
        n_distinct=int(unigram_hist.sum()),
        unigram_total=figures.n_tokens + (leftover_mass == 0),
        unknown_mass=leftover_mass or 1.0,
        discounts=discounts,
    )


def _backoff_weights(ngrams: DataFrame, figures: ModelStats) -> DataFrame:
    """Compute each context's backoff weight: leftover mass over the lower-order mass of unseen words.

    A context whose counts are all too high to be discounted would leave no mass for unseen words,
    so it gets a pseudocount of one unseen event.
    """
    schema = "shard bigint, context array<bigint>, total bigint, freed double, shorter_seen double"
    is_undiscounted = F.sum("freed") == 0
    context_sums = (
        map_batches(ngrams, functools.partial(_sum_by_context, figures), schema)
        .groupBy("shard", "context")
        .agg(
            (F.sum("total") + is_undiscounted.cast("bigint")).alias("total"),
            F.when(is_undiscounted, 1.0).otherwise(F.sum("freed")).alias("freed"),
            F.sum("shorter_seen").alias("shorter_seen"),
        )
    )
    with ScratchSpace(ngrams.sparkSession, "contexts") as scratch:
        lower_order_total = F.lit(figures.unigram_total)
        if figures.order > 2:
            context_sums = _with_shorter_totals(scratch.store(context_sums))
            lower_order_total = F.coalesce("shorter_total", lower_order_total)
        unseen_mass = (lower_order_total - F.col("shorter_seen")) / lower_order_total
        backoff = F.log10(F.col("freed") / F.col("total") / unseen_mass)
        return store(
            context_sums.select("shard", "context", "total", backoff.alias("backoff")),
            "contexts",
        )


def _with_shorter_totals(context_sums: DataFrame) -> DataFrame:
    """Add the total of each context's suffix (first word dropped); null for one-word contexts."""
    context_sums = context_sums.withColumn("words", F.array_remove("context", ANY))
    length = F.size("words")
    suffix_totals = context_sums.select(
        F.col("words").alias("ending"), F.col("total").alias("shorter_total")
    )
    multiword = context_sums.where(length > 1).withColumn(
        "ending", F.slice("words", 2, length)
    )
    return union_by_name(
        salted_join(multiword, suffix_totals, ["ending"]),
        context_sums.where(length == 1),
    )


def _sum_by_context(figures: ModelStats, batches: Batches) -> Iterator[Columns]:
    for shard in iter_single_rows(batches):
        for length, level in enumerate(
            unpack_ngram_levels(shard["ngrams"], figures.order), start=2
        ):
            sharded = ShardedRows.of(
                ngram_contexts(level.ngrams, figures.order), figures.n_shards
            )
            discounted_suffix_counts = level.shorter_counts - figures.given_up(
                length - 1, level.shorter_counts
            )
            bounds = np.arange(len(sharded.rows) + 1) * (figures.order - 1)
            yield {
                "shard": sharded.shards,
                "context": arrays.list_array(sharded.rows.ravel(), bounds),
                "total": arrays.sum_by(sharded.places, level.counts),
                "freed": arrays.sum_by(
                    sharded.places, figures.given_up(length, level.counts)
                ),
                "shorter_seen": arrays.sum_by(sharded.places, discounted_suffix_counts),
            }
