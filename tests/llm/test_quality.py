from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace

import sentencepiece

from adtally.llm.quality import (
    QualityThresholds,
    QualityRules,
    fit_thresholds,
    evaluate_quality,
    filter_by_quality,
)
from adtally.llm.recipe import quality_rules
from adtally.llm.support.vocabularies import vocabulary_path
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    extract_original_rows,
    generate_text,
    table,
    words_of,
)
from tests.support import to_multiset

# Synthetic sample sentences, one per script.
SENTENCES = {
    "latin": "The ferry leaves the harbour at dawn, and by noon most travellers have reached "
    "the northern islands, where fishermen sell their catch beside a small wooden church.",
    "cyrillic": "Паром выходит из гавани на рассвете, и к полудню большинство пассажиров "
    "добирается до северных островов, где рыбаки продают улов возле деревянной церкви.",
    "greek": "Το πλοίο φεύγει από το λιμάνι την αυγή και μέχρι το μεσημέρι οι περισσότεροι "
    "ταξιδιώτες φτάνουν στα βόρεια νησιά, όπου οι ψαράδες πουλούν την ψαριά τους.",
    "arabic": "تغادر العبارة الميناء عند الفجر وبحلول الظهر يصل معظم المسافرين إلى الجزر "
    "الشمالية حيث يبيع الصيادون صيدهم بجانب كنيسة خشبية صغيرة.",
    "hebrew": "המעבורת יוצאת מהנמל עם שחר ועד הצהריים רוב הנוסעים מגיעים לאיים הצפוניים "
    "שם הדייגים מוכרים את שללם ליד כנסיית עץ קטנה.",
    "indic": "नौका भोर में बंदरगाह से निकलती है और दोपहर तक अधिकांश यात्री उत्तरी द्वीपों पर "
    "पहुँच जाते हैं जहाँ मछुआरे अपनी मछलियाँ बेचते हैं।",
    "thai": "เรือข้ามฟากออกจากท่าเรือตอนรุ่งสาง "
    "และเมื่อถึงเที่ยงผู้โดยสารส่วนใหญ่ก็ไปถึงเกาะทางเหนือ",
    "cjk": "渡轮在黎明时分离开港口，到中午大多数旅客已经抵达北方的岛屿，渔民在小教堂旁边卖鱼。",
    "hangul": "여객선은 새벽에 항구를 떠나고 정오가 되면 대부분의 여행자가 북쪽 섬에 도착한다.",
}


def brute_force_metrics(
    text: str | None, tokenizer: sentencepiece.SentencePieceProcessor
) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_chars = sum(map(len, words))
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    base_metrics = (
        len(words),
        n_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )
    if not words:
        return (*base_metrics, None, None, None)
    ids = tokenizer.encode(" ".join(words))
    entropy = -sum(
        n / len(ids) * math.log2(n / len(ids)) for n in Counter(ids).values()
    )
    token_metrics = (
        n_chars / len(ids),
        sum(map(tokenizer.is_byte, ids)) / len(ids),
        entropy,
    )
    return (*base_metrics, *(round(value, 8) for value in token_metrics))


def test_metrics_match_brute_force(spark):
    path = vocabulary_path("piece_bpe_32k.model")
    rows = make_edge_case_documents()
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    evaluated = evaluate_quality(
        table(spark, "documents", rows), QualityRules([path])
    ).collect()
    actual = [
        (*row[:7], *(value and round(value, 8) for value in row[-3:]))
        for row in evaluated
    ]
    assert to_multiset(actual) == to_multiset(
        [(row[0], *brute_force_metrics(row[1], tokenizer)) for row in rows]
    )
    assert not any(row.kept and row.base_failed for row in evaluated)


def test_base_rules_at_boundary_values(spark):
    distinct = [f"word{i}" for i in range(50)]
    texts = [
        distinct[:49],
        distinct,
        distinct + ["again"] * 50,
        distinct + ["again"] * 51,
    ]
    evaluated_df = evaluate_quality(
        documents(spark, list(map(" ".join, texts))), quality_rules()
    )
    assert [row.base_failed for row in sorted(evaluated_df.collect())] == [
        True,
        False,
        False,
        True,
    ]


def test_accepts_clean_text_in_every_script_and_rejects_noise(spark):
    rng = random.Random(1)
    # Deliberately corrupted texts, keyed by expected rejection reason.
    noise = {
        "byte_fallback": " ".join(
            f"at{chr(rng.randrange(0x13000, 0x13400))}" for _ in range(60)
        ),
        "short_tokens": " ".join(rng.choices("qzxjkvwy", k=200)),
        "long_tokens": "international understanding responsibility administration " * 9,
        "low_entropy": "buy now today " * 30,
    }
    rules = replace(quality_rules(), least_words=1, most_repeat_percent=100)
    docs = documents(spark, [*SENTENCES.values(), *noise.values()])
    evaluated = sorted(evaluate_quality(docs.drop("lang"), rules).collect())
    assert [row.script for row in evaluated[: len(SENTENCES)]] == list(SENTENCES)
    assert [row.reason for row in evaluated] == [None] * len(SENTENCES) + list(noise)


def test_threshold_override_applies_only_to_matching_language_and_script(spark):
    thresholds = {("fr", "latin"): QualityThresholds(6.0, 7.0, 0.0)}
    rules = replace(quality_rules(), least_words=1, language_bands=thresholds)
    cases = [("latin", "fr"), ("latin", "en"), ("latin", None), ("greek", "fr")]
    rows = [
        (doc_id, SENTENCES[script], lang, None)
        for doc_id, (script, lang) in enumerate(cases)
    ]
    assert to_multiset(
        extract_original_rows(filter_by_quality(table(spark, "documents", rows), rules))
    ) == to_multiset(rows[1:])


def test_fitted_thresholds_reject_only_the_outlier(spark):
    texts = [generate_text(seed, 300) for seed in range(40)]
    docs = documents(spark, [*texts, texts[0].replace(" ", " | ")])
    thresholds = fit_thresholds(evaluate_quality(docs, quality_rules()))
    evaluated_df = evaluate_quality(
        docs, replace(quality_rules(), language_bands=thresholds)
    )
    assert list(thresholds) == [("en", "latin")]
    assert to_multiset(evaluated_df.where("NOT kept").select("doc_id")) == to_multiset(
        [(40,)]
    )
