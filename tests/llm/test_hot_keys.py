"""With broadcast joins disabled, the operators salt their hot keys and return the same results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adtally.llm.chat import rotate_perspectives
from adtally.llm.decontamination import find_contamination
from adtally.llm.katz import TrainingConfig, train_and_score
from adtally.llm.mixing import MixConfig, plan_mix
from adtally.llm.phrase_index import PhraseIndex
from adtally.llm.repeats import remove_repeats
from adtally.llm.simhash import cluster_near_duplicates
from adtally.llm.support import frames
from adtally.operators import skew
from tests.llm.corpus import generate_text, side_by_side, table
from tests.support import to_multiset, settings

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def operators(spark):
    """Return each operator bound to synthetic rows, half of which share a text, source or conversation."""
    shared_text = generate_text(0, 10)
    texts = [
        shared_text if i % 2 else generate_text(i + 1, 12).replace(" ", " the ")
        for i in range(60)
    ]
    rows = [
        (i, text, "en", None if i % 2 else f"s{i % 3}") for i, text in enumerate(texts)
    ]
    docs = table(spark, "documents", rows)
    benchmark = table(
        spark, "benchmark", [(1, shared_text), (2, shared_text), (3, "the")]
    )
    turn_rows = [
        (None if i % 2 else i, i // 40, "abc"[i % 3], f"line {i}") for i in range(60)
    ]
    turns = table(spark, "conversations", turn_rows)

    def compute_trigram_scores():
        _, scores = train_and_score(docs, F.lit(True), TrainingConfig(order=3))
        return scores.select("doc_id", F.round("score", 6))

    return [
        compute_trigram_scores,
        lambda: cluster_near_duplicates(docs),
        lambda: plan_mix(docs, MixConfig((3, 1, 2), 1.5)),
        lambda: remove_repeats(docs, window=len(shared_text)),
        lambda: find_contamination(PhraseIndex.build(docs), benchmark),
        lambda: rotate_perspectives(turns, part_messages=4),
    ]


def test_salting_preserves_results(spark, operators, monkeypatch):
    def run_operators():
        return side_by_side(
            lambda run: to_multiset(run().select(F.to_json(F.struct("*")))), operators
        )

    def find_hot_keys_with_min_threshold(df, key_lists, _hot_rows):
        detected = find_hot_keys(df, key_lists, 1)
        salted_keys.update(" ".join(hot_keys.keys) for hot_keys in detected if hot_keys)
        return detected

    expected = run_operators()
    salted_keys = set()
    find_hot_keys = skew.find_hot_keys
    monkeypatch.setattr(frames, "BROADCAST_ENTRIES", 0)
    monkeypatch.setattr(skew, "find_hot_keys", find_hot_keys_with_min_threshold)
    with settings(spark, NO_BROADCASTS):
        assert run_operators() == expected
    assert salted_keys == {
        *("conversation", "conversation place", "digest", "ending"),
        *("fingerprint", "origin", "phrase", "term"),
    }


def test_large_duplicate_cluster_is_spread_across_partitions(spark):
    duplicates_df = spark.range(40_000, numPartitions=8).selectExpr(
        "id AS doc_id", "'one text' AS text"
    )
    with settings(spark, {**NO_BROADCASTS, "spark.sql.adaptive.enabled": "false"}):
        clusters_df = cluster_near_duplicates(duplicates_df).withColumn(
            "task", F.spark_partition_id()
        )
        partition_counts = clusters_df.groupBy("component_id", "task").count().collect()
    assert {row.component_id for row in partition_counts} == {0}
    assert sum(row["count"] for row in partition_counts) == 40_000
    assert max(row["count"] for row in partition_counts) <= 20_000
