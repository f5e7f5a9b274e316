from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from adtally.llm.anchors import split_into_segments
from adtally.llm.repeats import remove_repeats
from adtally.llm.suffix_array import permuted_lcp, suffix_array
from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    side_by_side,
    table,
)
from tests.support import to_multiset

examples = settings(database=None, deadline=None, derandomize=True, max_examples=200)


def fibonacci_word(min_length: int) -> list[int]:
    """Build a Fibonacci word, the worst case for recursion depth in induced sorting."""
    previous, word = [1], [1, 2]
    while len(word) < min_length:
        previous, word = word, word + previous
    return word


@examples
@example(fibonacci_word(900))
@example([5] * 300)
@given(st.lists(st.integers(1, 3), max_size=200) | st.lists(st.integers(1, 257)))
def test_suffix_array_and_lcp_match_brute_force(symbols):
    text = [*symbols, 0]
    suffixes = suffix_array(np.array(text, np.int16))
    assert suffixes.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    predecessors, lcp = permuted_lcp(np.array(text, np.int16), suffixes)
    for previous, start in zip(suffixes, suffixes[1:]):
        common_prefix = os.path.commonprefix([text[previous:], text[start:]])
        assert (predecessors[start], lcp[start]) == (previous, len(common_prefix))


@examples
@example(["".join(random.Random(1).choices("ab", k=70_000))], 20, 5)
@given(st.lists(st.text("ab", max_size=90)), st.integers(8, 20), st.integers(1, 8))
def test_segments_cover_each_window_once_and_equal_windows_share_anchor(
    texts, window, width
):
    anchors_by_window = defaultdict(list)
    positions = []
    weights = Counter()
    segments = split_into_segments(pa.array(texts, pa.string()), window, width)
    for text_idx, start, length, anchor, is_repeated in zip(*segments):
        assert window <= length < 2 * window
        weights[anchor] += 1 + is_repeated
        for offset in range(start, start + length - window + 1):
            anchors_by_window[texts[text_idx][offset : offset + window]].append(anchor)
            positions.append((text_idx, offset))
    counts = [len(text) - window + 1 for text in texts]
    assert positions == [
        (text_idx, offset)
        for text_idx, count in enumerate(counts)
        for offset in range(count)
    ]
    assert all(len(set(anchors)) == 1 for anchors in anchors_by_window.values())
    assert all(
        weights[anchors[0]] > 1
        for anchors in anchors_by_window.values()
        if len(anchors) > 1
    )


def brute_force_repeats(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(row[1] or "").encode() for row in rows]
    ngrams = [
        [text[offset : offset + window] for offset in range(len(text) - window + 1)]
        for text in texts
    ]
    counts = Counter(ngram for text_ngrams in ngrams for ngram in text_ngrams)
    result = []
    for row, text, text_ngrams in zip(rows, texts, ngrams):
        mask = bytearray(len(text))
        for offset, ngram in enumerate(text_ngrams):
            if counts[ngram] > 1:
                mask[offset : offset + window] = b"x" * window
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        deduplicated = bytes(
            byte for byte, is_masked in zip(text, mask) if not is_masked
        )
        result.append((row[0], len(text), spans, deduplicated))
    return result


def test_remove_repeats_matches_brute_force(spark):
    rng = random.Random(2)
    shared_text = generate_text(7, 200)
    boundary_texts = [
        *(f"{marker}{shared_text[:400]}{marker}" for marker in "12"),
        *(f"{marker}{shared_text[500:899]}{marker}" for marker in "34"),
        generate_text(8, 200)[:300],
        generate_text(8, 200)[300:600],
        generate_text(8, 200)[:600],
        "y" * 400,
        "z" * 401,
        *(f"{prefix}{'語' * 133}{suffix}" for prefix, suffix in ("éé", "©è")),
    ]
    # Embed one passage in many different contexts so its anchors are hot keys at every length.
    skewed_texts = [
        "".join([*rng.choices("ab", k=12), shared_text[:34], *rng.choices("ab", k=12)])
        for _ in range(150)
    ]
    cases = [
        (
            make_edge_case_documents()
            + [(1000, text, None, None) for text in boundary_texts],
            400,
            1000,
        ),
        (
            [(doc_id, text, None, None) for doc_id, text in enumerate(skewed_texts)],
            40,
            3,
        ),
    ]

    def check_case(case: tuple) -> None:
        rows, window, segments_per_shard = case
        result = remove_repeats(
            table(spark, "documents", rows), window, segments_per_shard
        ).collect()
        actual = [
            (*row[:2], tuple(map(tuple, row.removed)), bytes(row.kept))
            for row in result
        ]
        assert to_multiset(actual) == to_multiset(brute_force_repeats(rows, window))

    side_by_side(check_case, cases)
