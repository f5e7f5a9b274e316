from __future__ import annotations

import functools
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from adtally.llm.katz import (
    TrainingConfig,
    score_documents,
    train_and_score,
    train_model,
)
from adtally.llm.katz_model import KatzModel, good_turing_discounts
from tests.llm.corpus import (
    documents,
    lower,
    make_edge_case_documents,
    side_by_side,
    table,
    words_of,
)

START, END, UNKNOWN = " start", " end", " unknown"


def tokens(text: str | None) -> list[str]:
    return [*words_of(lower(text)), END]


class ReferenceKatz:
    """Dictionary-based reference implementation of the standard Katz backoff recursion."""

    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for history, word in self.events(text):
                for start in range(order):
                    self.followers[history[start:]][word] += 1
        frequencies = [Counter() for _ in range(order)]
        for history, counts in self.followers.items():
            frequencies[len(history)].update(counts.values())
        self.discounts = [
            good_turing_discounts([histogram[r] for r in range(7)])
            for histogram in frequencies
        ]
        self.seen = functools.cache(self.seen)
        self.backoff = functools.cache(self.backoff)

    def events(self, text: str | None) -> list[tuple]:
        padded = (*[START] * (self.order - 1), *tokens(text))
        return [
            (padded[i : i + self.order - 1], word)
            for i, word in enumerate(tokens(text))
        ]

    def seen(self, history: tuple) -> dict[str, float]:
        counts = self.followers[history]
        discounts = dict(enumerate(self.discounts[len(history)]))
        total = counts.total() + (
            not any(discounts.get(count) for count in counts.values())
        )
        return {
            word: (count - discounts.get(count, 0)) / total
            for word, count in counts.items()
        }

    def backoff(self, history: tuple) -> float:
        seen_probs = self.seen(history)
        lower_order_mass = (
            sum(self.chance(history[1:], word) for word in seen_probs) if history else 0
        )
        return (1 - sum(seen_probs.values())) / (1 - lower_order_mass)

    def chance(self, history: tuple, word: str) -> float:
        if word in self.seen(history):
            return self.seen(history)[word]
        return self.backoff(history) * (
            self.chance(history[1:], word) if history else 1
        )

    def scores(self, text: str | None) -> tuple:
        counts = self.followers[()]
        token_counts = [counts[word] for word in tokens(text)]
        smoothed_total = counts.total() + len(counts) + 1
        unigram_score = sum(
            math.log10((count + 1) / smoothed_total) for count in token_counts
        )
        score = sum(math.log10(self.chance(*event)) for event in self.events(text))
        return len(token_counts), sum(map(bool, token_counts)), unigram_score, score


def assert_scores(rows: list, expected: list[tuple]) -> None:
    def sort_key(row: tuple) -> tuple:
        return row[0] is None, row[0] or 0, *row[1:]

    for row, expected_row in zip(
        sorted(rows, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert (row[:-2], row[-2:]) == (
            expected_row[:-2],
            pytest.approx(expected_row[-2:], rel=1e-9),
        )


def generate_markov_text(seed: int) -> str:
    """Generate text in which each word depends on the previous word."""
    rng, words = random.Random(seed), [0]
    for _ in range(150):
        words.append((7 * words[-1] + int(rng.paretovariate(0.8))) % 300)
    return " ".join(f"w{word}" for word in words)


def test_total_discount_equals_singleton_mass():
    frequencies = [0, 1000, 300, 140, 80, 50, 35]
    discounts = good_turing_discounts(frequencies)
    assert discounts[1] == pytest.approx(1 - (0.6 - 0.21) / (1 - 0.21))
    assert sum(
        n * discount for n, discount in zip(frequencies, discounts)
    ) == pytest.approx(1000)
    assert len(good_turing_discounts([0, 1000, 300, 140, 80, 500, 35])) < len(discounts)
    assert good_turing_discounts([0, 0, 5, 0, 0, 0, 0]) == [0.0]


def test_reference_probabilities_sum_to_one_per_context():
    model = ReferenceKatz(
        [generate_markov_text(seed) for seed in range(40)] + ["always together"] * 9, 3
    )
    words = [*model.followers[()], UNKNOWN]
    for history in [*list(model.followers)[::50], (START, "always"), ("never", "seen")]:
        assert sum(model.chance(history, word) for word in words) == pytest.approx(
            1, abs=1e-12
        )


def test_scores_match_reference_model(spark):
    rows = make_edge_case_documents() + [
        (1000 + seed, generate_markov_text(seed), "en", None) for seed in range(40)
    ]
    docs = table(spark, "documents", rows)

    def check_case(case: tuple) -> None:
        order, language = case
        reference = ReferenceKatz([row[1] for row in rows if row[2] == language], order)
        config = TrainingConfig(order, block_bytes=20_000, shard_tokens=500)
        _, scores = train_and_score(docs, F.col("lang") == language, config)
        expected = [
            (row[0], row[2] == language, *reference.scores(row[1])) for row in rows
        ]
        assert_scores(scores.collect(), expected)

    side_by_side(check_case, [(2, "en"), (4, "en"), (2, "no such language")])


def test_saved_model_scores_held_out_text_above_shuffled_text(spark, tmp_path):
    training_texts = [generate_markov_text(seed) for seed in range(200)]
    train_model(documents(spark, training_texts), TrainingConfig(order=3)).save(
        str(tmp_path)
    )
    held_out = [generate_markov_text(seed) for seed in range(200, 210)]
    shuffled = [
        " ".join(random.Random(1).sample(text.split(), 151)) for text in held_out
    ]
    texts = [*held_out, *shuffled]
    scores = score_documents(
        KatzModel.load(spark, str(tmp_path)), documents(spark, texts)
    )

    rows = sorted(scores.collect())
    reference = ReferenceKatz(training_texts, 3)
    assert_scores(
        rows, [(doc_id, *reference.scores(text)) for doc_id, text in enumerate(texts)]
    )
    assert all(row.score > row.unigram_score for row in rows[:10])
    assert all(row.score < row.unigram_score for row in rows[10:])
