"""Resample sources to target weights, rounding copy counts with pivotal sampling.

A source's target implies a fractional copy count for each of its documents. Rounding these
independently would add variance to the total. Pivotal sampling (Deville and Tille, 1998) randomly
transfers probability mass between two undecided documents until one has an integer count, while
preserving their expected copy counts and total words. Sampling runs as a tree reduction: each node
of a few hundred documents passes at most one undecided document to its parent, so a skewed source
is never processed in a single task.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.support import frames
from adtally.llm.support.arrays import run_offsets
from adtally.llm.support.scratch import ScratchSpace, store
from adtally.llm.support.tasks import Columns, map_small_groups
from adtally.operators.skew import salted_join

# Fixed-point scale for fractional word counts, so that sums stay exact.
_UNITS_PER_WORD = 1 << 20
_RANDOM_BITS = 53


@dataclass(frozen=True)
class MixConfig:
    """Settings for splitting a budget of `total_share` times the corpus word count across sources.

    `weights` is either a mapping from source name to weight (unlisted sources get 0) or a sequence
    assigned round-robin to the sources in code point order, nulls last. Each source is capped at
    `most_copies` times its word count, and the excess is redistributed by weight. `seed` makes the
    sampling reproducible, and `fan_in` is the node size of the reduction tree.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    most_copies: int = 2
    seed: int = 0
    fan_in: int = 256

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=-1) < 0 or self.total_share < 0:
            raise ValueError(
                "a mix needs weights, and neither they nor its share can be negative"
            )
        if self.most_copies < 1 or self.fan_in < 2:
            raise ValueError(
                "a mix allows at least one copy, and its nodes join at least two"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the number of copies to sample for each row of `docs` (doc_id, text, source).

    Returns `doc_id`, `size` (word count, split on ASCII whitespace), the source's `source_size` and
    `target`, `taken` (sampled words), `copies` and `source`. `copies` is the source's sampling rate
    after unbiased rounding, and each source deviates from its target by less than one document.
    The result is independent of row order and partitioning.

    Null text has size 0, and documents of size 0 are never sampled. Null is treated as a separate
    source. Rows with the same id, source and text are each counted, but are rounded together as
    one document. Other columns are ignored, and empty input returns no rows.
    """
    sizes_df = _document_sizes(docs)
    plan_df = sizes_df.join(_round_copies(sizes_df, config), "unit")
    return plan_df.select(
        "unit.doc.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "copies",
        "unit.origin.source",
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row of `docs` by its `plan_mix` copy count, keeping its id and all columns."""
    copies_df = (
        _round_copies(_document_sizes(docs), config)
        .where("copies > 0")
        .select("unit", "copies")
    )
    joined_df, lookup_col = frames.attach(docs, _sampling_key(), copies_df, "inner")
    copy_index = F.explode(F.sequence(F.lit(1), F.col(lookup_col).copies))
    return joined_df.withColumn(lookup_col, copy_index).drop(lookup_col)


def with_source_targets(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Add a `target` word count to a table of distinct sources (`origin.source`, `source_size`).

    Uses water-filling: each target is a common scale factor times the source's weight, up to its
    cap. The factor grows as more sources reach their caps; each iteration runs one aggregation.
    """
    weighted_df = _with_weights(sources_df, config.weights)
    weight = F.col("weight")
    cap = F.col("source_size") * config.most_copies
    scale, prev_n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (cap <= scale * weight)
        total_words, n_capped, capped_words, uncapped_weight = weighted_df.agg(
            F.zeroifnull(F.sum("source_size")),
            F.count_if(is_capped),
            F.zeroifnull(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, weight.cast("decimal(38, 18)"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return weighted_df.withColumn(
                "target", F.least(cap.cast("double"), scale * weight)
            )
        scale = max(
            scale,
            (config.total_share * total_words - capped_words) / float(uncapped_weight),
        )
        prev_n_capped = n_capped


def _sampling_key() -> Column:
    """Build the key shared by rows that are rounded together. Structs make the join null-safe."""
    origin = F.struct(F.col("source").cast("string").alias("source"))
    return F.struct(frames.doc_key().alias("doc"), origin.alias("origin"))


def _with_weights(sources_df: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    source = F.col("origin.source")
    if isinstance(weights, Mapping):
        cases = [
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources_df.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    ranked_df = frames.with_running_total(
        sources_df, [source.asc_nulls_last()], F.lit(1), "rank"
    )
    round_robin_weight = F.lit(list(map(float, weights)))[F.col("rank") % len(weights)]
    return ranked_df.withColumn("weight", round_robin_weight).drop("rank")


def _document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each row's `unit` and `size`, since later steps do not need the text."""
    size = F.regexp_count(frames.text_or_empty(), F.lit(r"\S+")).cast("bigint")
    return store(
        docs.select(_sampling_key().alias("unit"), size.alias("size")), "sizes"
    )


def _round_copies(sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute `source_size`, `target` and the rounded `copies` for each sampling `unit`.

    During sampling, `held` / `full` is the unit's probability of getting one extra copy.
    """
    with ScratchSpace(sizes_df.sparkSession, "mix") as scratch:
        units_df = scratch.store(
            sizes_df.groupBy("unit", "size").agg(F.count("*").alias("rows"))
        )
        n_words = F.col("size") * F.col("rows")
        sources_df = scratch.store(
            units_df.groupBy("unit.origin").agg(
                F.sum(n_words).alias("source_size"),
                F.ceil(F.count("*") / config.fan_in).alias("leaves"),
            )
        )
        rate = F.when(n_words > 0, F.try_divide("target", "source_size")).otherwise(0.0)
        targets_df = scratch.store(with_source_targets(sources_df, config))
        fractional_df = salted_join(
            units_df.select("*", "unit.origin"), targets_df, ["origin"]
        ).select(
            "unit",
            "source_size",
            "target",
            F.floor(rate).alias("copies"),
            (n_words * _UNITS_PER_WORD).alias("full"),
            F.round((rate - F.floor(rate)) * n_words * _UNITS_PER_WORD)
            .cast("bigint")
            .alias("held"),
            F.pmod(_deterministic_random(config, "leaf"), F.col("leaves")).alias(
                "node"
            ),
        )
        max_leaves = sources_df.agg(F.max("leaves")).first()[0] or 1
        sampled_df = _hierarchical_pivotal_sample(
            fractional_df, max_leaves, config, scratch
        )
        # Only the last document at each root can still be fractional; use a Bernoulli draw for it.
        has_extra_copy = _deterministic_random(
            config, "root"
        ) / 2**_RANDOM_BITS < F.zeroifnull(F.try_divide("held", "full"))
        rounded_df = sampled_df.withColumn(
            "copies", F.col("copies") + has_extra_copy.cast("bigint")
        )
        return store(rounded_df.drop("full", "held", "node"), "copies")


def _hierarchical_pivotal_sample(
    units_df: DataFrame, max_leaves: int, config: MixConfig, scratch: ScratchSpace
) -> DataFrame:
    is_undecided = (F.col("held") > 0) & (F.col("held") < F.col("full"))
    decided_dfs = []
    for level in itertools.count():
        keyed_df = units_df.withColumns(
            {
                "meeting": F.xxhash64(
                    "unit.origin.source", F.isnull("unit.origin.source"), "node"
                ),
                "seat": _deterministic_random(config, "seat"),
                "draw": _deterministic_random(config, f"level {level}"),
            }
        )
        sampled_df = scratch.store(
            map_small_groups(
                keyed_df,
                "meeting",
                _pivotal_sample,
                units_df.schema,
                1 << 16,
                ["seat", "unit"],
            )
        )
        if config.fan_in**level >= max_leaves:
            return functools.reduce(DataFrame.unionByName, decided_dfs, sampled_df)
        decided_dfs.append(sampled_df.where(~is_undecided))
        units_df = sampled_df.where(is_undecided).withColumn(
            "node", F.expr(f"node DIV {config.fan_in}")
        )


def _deterministic_random(config: MixConfig, salt: str) -> Column:
    """Hash the unit, salt and seed to a pseudorandom integer of `_RANDOM_BITS` bits."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(f"{config.seed} {salt}"), "unit"), 64 - _RANDOM_BITS
    )


def _pivotal_sample(nodes: pa.RecordBatch) -> Columns:
    """Run sequential pivotal sampling within each node, leaving at most one unit undecided."""
    mass, capacity, draws = (
        nodes[name].to_pylist() for name in ("held", "full", "draw")
    )
    for start, stop in itertools.pairwise(run_offsets(nodes["meeting"].to_numpy())):
        pivot = None
        for current in (
            unit for unit in range(start, stop) if 0 < mass[unit] < capacity[unit]
        ):
            if pivot is not None:
                gain = min(capacity[pivot] - mass[pivot], mass[current])
                loss = min(mass[pivot], capacity[current] - mass[current])
                delta = (
                    gain
                    if draws[current] * (gain + loss) < loss << _RANDOM_BITS
                    else -loss
                )
                mass[pivot] += delta
                mass[current] -= delta
                if 0 < mass[pivot] < capacity[pivot]:
                    continue
            pivot = current if 0 < mass[current] < capacity[current] else None
    return {**dict(zip(nodes.column_names, nodes.columns)), "held": mass}
