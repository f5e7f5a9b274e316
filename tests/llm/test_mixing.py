from __future__ import annotations

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from adtally.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.llm.corpus import (
    make_edge_case_documents,
    extract_original_rows,
    side_by_side,
    table,
    words_of,
)
from tests.support import to_multiset

MIX = MixConfig((3, 1, 2), total_share=1.5, most_copies=2, fan_in=4)
ROWS = make_edge_case_documents() + [
    *((1000 + n, "w " * (50 + 7 * n % 90), None, "hot") for n in range(60)),
    (2000, None, None, "wordless"),
]


def brute_force_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sources)}
    targets, excess = dict.fromkeys(sources, 0), Fraction(3, 2) * sizes.total()
    while excess:
        sources_below_cap = [
            source for source in sources if targets[source] < 2 * sizes[source]
        ]
        for source in sources_below_cap:
            targets[source] += (
                excess * weights[source] / sum(map(weights.get, sources_below_cap))
            )
        excess = sum(max(targets[source] - 2 * sizes[source], 0) for source in sources)
        targets = {
            source: min(targets[source], 2 * sizes[source]) for source in sources
        }
    return targets


@pytest.fixture(scope="module")
def results(spark):
    """Return the mix plan, the plan for the reordered input, and the mixed documents."""
    docs = table(spark, "documents", ROWS)
    reordered = table(spark, "documents", ROWS[::-1])
    steps = [
        lambda: plan_mix(docs, MIX).collect(),
        lambda: plan_mix(reordered.coalesce(1), MIX).collect(),
        lambda: extract_original_rows(mix_documents(docs, MIX)),
    ]
    return side_by_side(lambda step: step(), steps)


def test_each_source_is_within_one_document_of_target(results):
    plan, sizes = results[0], Counter()
    for _, text, _, source in ROWS:
        sizes[source] += len(words_of(text))
    expected = [(row[0], len(words_of(row[1])), sizes[row[3]], row[3]) for row in ROWS]
    assert to_multiset([(*row[:3], row.source) for row in plan]) == to_multiset(
        expected
    )

    targets = brute_force_targets(sizes)
    assert {0 < target < 2 * sizes[source] for source, target in targets.items()} == {
        True,
        False,
    }
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
        for row in source_rows:
            assert row.taken == row.size * row.copies
            assert (
                abs(row.copies - target / sizes[source]) < 1
                if row.size
                else row.copies == 0
            )


def test_plan_is_independent_of_row_order_and_partitioning(results):
    assert to_multiset(results[0]) == to_multiset(results[1])


def test_mixed_documents_match_plan(results):
    plan, _, mixed = results
    expected = [
        (row.doc_id, row.size, row.source) for row in plan for _ in range(row.copies)
    ]
    assert to_multiset(
        [(row[0], len(words_of(row[1])), row[3]) for row in mixed]
    ) == to_multiset(expected)


def test_deep_tree_rounding_is_accurate_and_unbiased_by_size(spark):
    docs = spark.range(12_000).select(
        F.col("id").alias("doc_id"),
        F.repeat(F.lit("w "), F.when(F.col("id") % 2 == 0, 1).otherwise(20)).alias(
            "text"
        ),
        F.when(F.col("id") >= 2000, "hot")
        .when(F.col("id") >= 1000, "unnamed")
        .alias("source"),
    )
    config = MixConfig({"hot": 3, None: 1}, total_share=1 / 3, fan_in=16)
    plan = plan_mix(docs, config).collect()
    for source, target in (("hot", 31_500), (None, 10_500), ("unnamed", 0)):
        assert abs(sum(row.taken for row in plan if row.source == source) - target) < 20
    for size in (1, 20):
        copies = [row.copies for row in plan if (row.source, row.size) == ("hot", size)]
        assert sum(copies) / len(copies) == pytest.approx(0.3, abs=0.025)


@pytest.mark.parametrize(
    "faulty", [{"weights": ()}, {"weights": (1, -1)}, {"most_copies": 0}]
)
def test_rejects_invalid_mix_config(faulty):
    with pytest.raises(ValueError):
        MixConfig(**{"weights": (1,), **faulty})
