from __future__ import annotations

import itertools
import random
import re
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adtally.llm.support import arrays, frames
from adtally.llm.support.scratch import ScratchSpace
from adtally.llm.support.tasks import map_small_groups, rebatch
from adtally.llm.support.words import (
    PRESERVE_CASE,
    LETTERS_AND_DIGITS,
    LOWER_CASE,
    split_words,
)
from tests.llm.corpus import lower, words_of
from tests.support import to_multiset, make_df
from tests.support import settings as spark_settings

examples = settings(database=None, deadline=None, derandomize=True)


@examples
@given(st.lists(st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1))))
def test_pack_unpack_round_trip(lists):
    values = np.array(list(itertools.chain(*lists)), np.int64)
    offsets = arrays.lengths_to_offsets(np.array(list(map(len, lists)), np.int64))
    unpacked, unpacked_offsets = arrays.unpack(arrays.pack(values, offsets))
    assert unpacked.ravel().tolist() == values.tolist()
    assert unpacked_offsets.tolist() == offsets.tolist()


@examples
@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 2**31, 2**62, 2**63 - 1])] * 3)))
def test_factorize_rows_has_no_collisions_for_large_values(rows):
    distinct_rows = list(dict.fromkeys(rows))
    codes = arrays.factorize_rows(np.array(rows, np.int64).reshape(-1, 3).T)
    assert codes.tolist() == [distinct_rows.index(row) for row in rows]


@examples
@given(st.lists(st.none() | st.text("aZ9é_ \t\n\x0b\x1c .\x00")))
def test_split_words_matches_regex(texts):
    splitters = {
        PRESERVE_CASE: words_of,
        LOWER_CASE: lambda text: words_of(lower(text)),
        LETTERS_AND_DIGITS: lambda text: re.findall(
            r"[^\x00-/:-`{-\x7f]+", lower(text)
        ),
    }
    for alphabet, split in splitters.items():
        words = split_words(pa.array(["skipped", *texts], pa.string())[1:], alphabet)
        flat_words = [
            word.decode() for word in words.distinct.take(words.codes).to_pylist()
        ]
        actual = [
            flat_words[start:stop] for start, stop in itertools.pairwise(words.bounds)
        ]
        assert actual == list(map(split, texts))


def test_rebatch_limits_batch_size_and_preserves_rows():
    texts = ["x" * size for size in (10, 5000, 0, 300, 300, 300, 300, 1)]
    batches = list(rebatch([pa.record_batch({"text": texts})] * 2, "text", 1000))
    assert [
        text for batch in batches for text in batch["text"].to_pylist()
    ] == texts * 2
    for batch in batches:
        assert len(batch) == 1 or sum(map(len, batch["text"].to_pylist())) <= 1000


def test_small_groups_are_not_split_across_batches(spark):
    def count_by_key(batch):
        keys, counts = np.unique(batch["key"], return_counts=True)
        return {"key": keys, "rows": counts}

    df = spark.range(2000).select(F.floor(F.sqrt("id")).alias("key"))
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        actual = to_multiset(
            map_small_groups(df, "key", count_by_key, "key bigint, rows bigint", 40)
        )
    assert actual == to_multiset(df.groupBy("key").count())


def test_running_total_accumulates_across_partitions(spark):
    totals = frames.with_running_total(
        spark.range(500), [F.desc("id")], F.col("id"), "before"
    )
    assert to_multiset(totals) == to_multiset(
        [(i, sum(range(i + 1, 500))) for i in range(500)]
    )


def test_merge_spans_preserves_covered_positions(spark):
    rng = random.Random(1)
    starts = [(key, rng.randrange(80)) for key in range(20) for _ in range(15)]
    rows = [(key, start, start + rng.randint(1, 9)) for key, start in starts]
    merged = frames.merge_spans(
        make_df(spark, "k int, start bigint, end bigint", rows), "k"
    )
    for key, spans in merged.collect():
        positions = {
            pos
            for row_key, start, end in rows
            if row_key == key
            for pos in range(start, end)
        }
        assert [pos for span in spans for pos in range(*span)] == sorted(positions)
        assert all(
            previous.end < current.start
            for previous, current in itertools.pairwise(spans)
        )


def test_broadcast_if_small_respects_threshold(spark, capsys):
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for extra_rows in (0, 1):
            lookup = frames.broadcast_if_small(
                spark.range(frames.BROADCAST_ENTRIES + extra_rows)
            )
            joined, _ = frames.attach(spark.range(5), F.col("id"), lookup, "left")
            joined.explain()
            assert ("BroadcastHashJoin" in capsys.readouterr().out) == (not extra_rows)


def test_scratch_space_deletes_its_tables_on_exit(spark):
    with ScratchSpace(spark, "test") as scratch:
        files = [
            Path(urlparse(uri).path)
            for uri in scratch.store(spark.range(3)).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
