from __future__ import annotations

import random
import re

import pytest

from adtally.llm.decontamination import (
    benchmark_windows,
    drop_contaminated,
    find_contamination,
)
from adtally.llm.phrase_index import PhraseIndex
from tests.llm.corpus import (
    documents,
    lower,
    make_edge_case_documents,
    extract_original_rows,
    generate_text,
    side_by_side,
    table,
)
from tests.support import to_multiset, make_df

ITEM = [f"q{i}" for i in range(14)]
ROWS = make_edge_case_documents() + [
    (900, " ".join(ITEM[:9]), None, None),
    (901, " ".join(ITEM[9:]), None, None),
    (902, "Before: " + "_\n".join(ITEM[2:12]).upper() + ", after", None, None),
    (902, " ".join(ITEM * 2), None, None),
    (None, " ".join(ITEM), None, None),
    (903, " ".join([*ITEM[:7], "inserted", *ITEM[7:]]), None, None),
]
ITEMS = [
    *[(10, " ".join(ITEM))] * 2,
    (9, " ".join(ITEM[:10])),
    (2, generate_text(100, 120)[:200]),
    (3, "two; words"),
    (4, "a " * 12),
    (5, "É"),
    (6, None),
    (7, "?!"),
    (None, "one"),
]


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def brute_force_contamination(text: str | None) -> tuple:
    words = terms(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_terms in (
        (item_id, terms(item_text)) for item_id, item_text in ITEMS if terms(item_text)
    ):
        ngram_size = min(len(item_terms), 10)
        ngrams = {
            tuple(item_terms[pos : pos + ngram_size])
            for pos in range(len(item_terms) - ngram_size + 1)
        }
        for pos in range(len(words)):
            if tuple(words[pos : pos + ngram_size]) in ngrams:
                hit_positions.update(range(pos, pos + ngram_size))
                matched_ids.add(item_id)
    return len(words), tuple(sorted(hit_positions)), tuple(sorted(matched_ids - {None}))


def test_hits_and_item_ids_match_brute_force(spark, tmp_path):
    path = str(tmp_path / "index")
    PhraseIndex.build(table(spark, "documents", ROWS), path, segment_bytes=5000)
    contamination_df = find_contamination(
        PhraseIndex.load(spark, path), table(spark, "benchmark", ITEMS)
    )
    actual = [
        (
            *row[:2],
            tuple(pos for span in row.hits for pos in range(*span)),
            tuple(row.item_ids),
        )
        for row in contamination_df.collect()
    ]
    assert to_multiset(actual) == to_multiset(
        [(row[0], *brute_force_contamination(row[1])) for row in ROWS]
    )


@pytest.mark.parametrize("items", [ITEMS, []], ids=["benchmark", "no benchmark"])
def test_drops_only_contaminated_rows(spark, items):
    clean_df = drop_contaminated(
        table(spark, "documents", ROWS), table(spark, "benchmark", items)
    )
    expected = [
        row for row in ROWS if not (items and brute_force_contamination(row[1])[1])
    ]
    assert to_multiset(extract_original_rows(clean_df)) == to_multiset(expected)


def test_phrase_and_proximity_search_match_brute_force(spark):
    rng = random.Random(3)
    tokenized_docs = [
        rng.choices("abcd", [8, 4, 2, 1], k=rng.randrange(40)) for _ in range(60)
    ]
    phrases = {" ".join(rng.choices("abcde", k=rng.randint(1, 5))) for _ in range(80)}
    index = PhraseIndex.build(
        documents(spark, list(map(" ".join, tokenized_docs))), segment_bytes=1000
    )
    phrases_df = make_df(
        spark, "phrase string", [(phrase,) for phrase in [*phrases, None, ""]]
    )

    def find_match_end(
        words: list[str], phrase: list[str], start: int, slop: int
    ) -> int | None:
        remaining = list(phrase)
        for pos, word in enumerate(words[start : start + len(phrase) + slop], start):
            if word == remaining[0] and words[start] == phrase[0]:
                remaining.pop(0)
            if not remaining:
                return pos + 1
        return None

    def assert_matches_brute_force(slop: int) -> None:
        expected = [
            (phrase, doc_id, start, end)
            for phrase in phrases
            for doc_id, words in enumerate(tokenized_docs)
            for start in range(len(words))
            if (end := find_match_end(words, phrase.split(), start, slop))
        ]
        matches_df = index.search(phrases_df, slop).select(
            "phrase", "doc.doc_id", "start", "end"
        )
        assert to_multiset(matches_df) == to_multiset(expected)

    side_by_side(assert_matches_brute_force, [0, 1, 3])


def test_long_benchmark_item_yields_all_ngrams(spark):
    words = [f"w{i}" for i in range(60_000)]
    ngrams_df = benchmark_windows(table(spark, "benchmark", [(1, " ".join(words))]), 3)
    expected = [(1, " ".join(words[pos : pos + 3])) for pos in range(len(words) - 2)]
    assert to_multiset(ngrams_df) == to_multiset(expected)
