"""Rejecting documents by how public tokenizers take to them.

A vocabulary learned from good text cuts good text into few, varied tokens. Garbled encodings,
symbol noise and random strings need many short tokens or raw bytes, and boilerplate needs the same
few again and again. What is usual depends on the script and language, so each has its own band.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.support.arrays import (
    count_per_list,
    flat_bytes,
    factorize_rows,
    parent_indices,
)
from adtally.llm.support.frames import doc_id, text_bytes, temp_column_name
from adtally.llm.support.scratch import store
from adtally.llm.support.tasks import Columns, rebatch, ship_package
from adtally.llm.support.vocabularies import Vocabulary, load_vocabularies
from adtally.llm.support.words import PRESERVE_CASE, EncodedWords, split_words


@dataclass(frozen=True)
class QualityThresholds:
    """What a document may measure. Entropy is in bits per token."""

    least_chars_per_token: float
    most_chars_per_token: float
    most_fallback_share: float
    least_entropy: float = 4.0


SCRIPT_THRESHOLDS = {
    "latin": QualityThresholds(1.3, 7.0, 0.25),
    "greek": QualityThresholds(0.8, 5.0, 0.15),
    "cyrillic": QualityThresholds(1.2, 6.0, 0.15),
    "hebrew": QualityThresholds(0.7, 5.0, 0.25),
    "arabic": QualityThresholds(0.7, 5.0, 0.25),
    "indic": QualityThresholds(0.3, 4.0, 0.95, 3.0),
    "thai": QualityThresholds(0.5, 4.0, 0.5),
    "cjk": QualityThresholds(0.5, 3.0, 0.6),
    "hangul": QualityThresholds(0.5, 3.0, 0.6),
    "other": QualityThresholds(0.3, 7.0, 1.0, 3.0),
}

# The vocabularies know these languages well, so their text can be held to more.
LANGUAGE_THRESHOLDS = {
    ("de", "latin"): QualityThresholds(1.9, 7.0, 0.05),
    ("en", "latin"): QualityThresholds(1.9, 7.0, 0.05),
    ("es", "latin"): QualityThresholds(1.75, 7.0, 0.05),
    ("fr", "latin"): QualityThresholds(1.75, 7.0, 0.05),
}

# The first code point of each stretch of Unicode blocks, with its script; None is not letters.
_SCRIPT_STARTS = (
    (0x0080, None),
    (0x00C0, "latin"),
    (0x02B0, None),
    (0x0370, "greek"),
    (0x0400, "cyrillic"),
    (0x0530, "other"),
    (0x0590, "hebrew"),
    (0x0600, "arabic"),
    (0x0700, "other"),
    (0x0900, "indic"),
    (0x0E00, "thai"),
    (0x0E80, "other"),
    (0x1E00, "latin"),
    (0x1F00, "greek"),
    (0x2000, None),
    (0x3040, "cjk"),
    (0xA000, "other"),
    (0xAC00, "hangul"),
    (0xD800, None),
)
_SCRIPTS = (*SCRIPT_THRESHOLDS, None)

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_BATCH_BYTES = 2 << 20

# Most documents of a language may share one value, such as no fallback token at all.
_MIN_IQR = 0.01

_METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    script string, chars_per_token double, fallback_share double, token_entropy double
"""


@dataclass(frozen=True)
class QualityRules:
    """`vocabularies` are paths that every executor can read; their measures are averaged.

    A document fails at once with fewer than `least_words`, or with more than `most_repeat_percent`
    of them in repeated three-word windows. Otherwise the band of its language and script decides,
    or without one the band of its script. A script without a band has no limits.
    """

    vocabularies: Sequence[str]
    least_words: int = 50
    most_repeat_percent: int = 50
    script_bands: Mapping[str, QualityThresholds] = field(
        default_factory=SCRIPT_THRESHOLDS.copy
    )
    language_bands: Mapping[tuple[str, str], QualityThresholds] = field(
        default_factory=LANGUAGE_THRESHOLDS.copy
    )


def evaluate_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Measures and verdict for every row of `docs` (doc_id, text, optionally lang); no shuffle.

    Words are runs between ASCII white space. `word_chars` counts their code points, `n_symbols`
    the characters #*$%&|<>, and `n_dup_lines` the lines with a word that equal an earlier line.
    `script` is that of most letters, latin if there are none. `reason` names the first rule that
    a document breaks, and `kept` says that it breaks none.

    A null or empty text has no words, null token measures and fails. A null language leaves the
    choice to the script. Rows are judged one by one, so null and repeated ids stay as they are.
    Other columns are ignored, and an empty table gives no rows.
    """
    measures = F.col("measures")
    measured = docs.select(
        doc_id(),
        _language(docs).alias("lang"),
        _metrics_column(docs, rules).alias("measures"),
    )
    reason = _rejection_reason(measures, F.col("lang"), rules)
    columns = [
        f"measures.{name}" for name in measured.schema["measures"].dataType.names
    ]
    return measured.select(
        "doc_id",
        *columns[:5],
        _base_rejection_reason(measures, rules).isNotNull().alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("reason"),
        "lang",
        *columns[5:],
    )


def filter_by_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """The rows of `docs` that `judge_quality` keeps, with all their columns."""
    name = temp_column_name()
    measured = docs.withColumn(name, _metrics_column(docs, rules))
    return measured.where(
        _rejection_reason(F.col(name), _language(docs), rules).isNull()
    ).drop(name)


def fit_thresholds(
    judged: DataFrame, spreads: float = 4.0, least_share: float = 0.001
) -> dict[tuple[str, str], QualityThresholds]:
    """Language bands for other vocabularies or corpora, from a result of `judge_quality`.

    A band reaches `spreads` interquartile ranges beyond the quartiles of all documents that pass
    the base rules. Only languages with `least_share` of those get one, which bounds the result.
    """
    names = ("chars_per_token", "fallback_share", "token_entropy")
    quartiles = [F.percentile_approx(name, [0.25, 0.75]).alias(name) for name in names]
    usable = judged.where(~F.col("base_failed") & F.col("lang").isNotNull())
    groups = usable.groupBy("lang", "script").agg(
        F.count("*").alias("rows"), *quartiles
    )
    groups = store(groups, "quartiles")
    common = groups.where(
        F.col("rows") >= least_share * groups.agg(F.sum("rows")).scalar()
    )

    def fences(low: float, high: float) -> tuple[float, float]:
        margin = spreads * max(high - low, _MIN_IQR)
        return low - margin, high + margin

    return {
        (lang, script): QualityThresholds(
            *fences(*length), fences(*fallback)[1], fences(*entropy)[0]
        )
        for lang, script, _, length, fallback, entropy in common.collect()
    }


def _language(docs: DataFrame) -> Column:
    return (F.col("lang") if "lang" in docs.columns else F.lit(None)).cast("string")


def _base_rejection_reason(measures: Column, rules: QualityRules) -> Column:
    repetitive = (
        100 * measures.n_repeat_words > rules.most_repeat_percent * measures.n_words
    )
    return F.when(measures.n_words < rules.least_words, "few_words").when(
        repetitive, "repeats"
    )


def _rejection_reason(
    measures: Column, language: Column, rules: QualityRules
) -> Column:
    def outside(band: QualityThresholds) -> Column:
        return (
            F.when(measures.fallback_share > band.most_fallback_share, "byte_fallback")
            .when(measures.chars_per_token < band.least_chars_per_token, "short_tokens")
            .when(measures.chars_per_token > band.most_chars_per_token, "long_tokens")
            .when(measures.token_entropy < band.least_entropy, "low_entropy")
        )

    base = _base_rejection_reason(measures, rules)
    reason = F.when(base.isNotNull(), base)
    for (name, script), band in rules.language_bands.items():
        reason = reason.when(
            (language == name) & (measures.script == script), outside(band)
        )
    for script, band in rules.script_bands.items():
        reason = reason.when(measures.script == script, outside(band))
    return reason


def _metrics_column(docs: DataFrame, rules: QualityRules) -> Column:
    if not rules.vocabularies:
        raise ValueError("the rules need at least one vocabulary")
    ship_package(docs.sparkSession)
    measure = functools.partial(_compute_metrics, tuple(rules.vocabularies))

    @F.arrow_udf(_METRICS_SCHEMA)
    def measure_texts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            parts = rebatch([pa.record_batch({"text": texts})], "text", _BATCH_BYTES)
            measured = [pa.record_batch(measure(part["text"])) for part in parts]
            yield pa.concat_batches(measured).to_struct_array()

    # So marked, the call is not repeated for a filter on its result.
    return measure_texts.asNondeterministic()(text_bytes())


def _compute_metrics(paths: Sequence[str], texts: pa.Array) -> Columns:
    data, bounds = flat_bytes(texts)
    words = split_words(texts, PRESERVE_CASE)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    word_chars = np.diff(bounds) - count_per_list(
        is_space | (data & 0xC0 == 0x80), bounds
    )
    vocabularies = load_vocabularies(*paths)
    fertility = np.mean(
        [_fertility_metrics(each, words, word_chars) for each in vocabularies], axis=0
    )
    wordless = words.lengths == 0
    chars_per_token, fallback, entropy = (
        pa.array(row, mask=wordless) for row in fertility
    )
    return {
        "n_words": words.lengths,
        "word_chars": word_chars,
        "n_symbols": count_per_list(_IS_SYMBOL[data], bounds),
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts.to_pylist()],
        "n_repeat_words": _count_repeated_words(words),
        "script": pa.array(_SCRIPTS).take(_dominant_scripts(data, bounds)),
        "chars_per_token": chars_per_token,
        "fallback_share": fallback,
        "token_entropy": entropy,
    }


def _fertility_metrics(
    vocabulary: Vocabulary, words: EncodedWords, word_chars: np.ndarray
) -> list[np.ndarray]:
    """Per text: characters per token, the share of raw-byte tokens, and the tokens' entropy."""
    ids, bounds = vocabulary.encode_words(words)
    lengths = np.diff(bounds)
    tokens = np.maximum(lengths, 1)
    pairs, counts = np.unique(
        parent_indices(lengths) * vocabulary.size + ids, return_counts=True
    )
    texts = pairs // vocabulary.size
    shares = counts / tokens[texts]
    entropy = np.bincount(texts, -shares * np.log2(shares), len(lengths))
    fallbacks = count_per_list(vocabulary.is_fallback[ids], bounds)
    return [word_chars / tokens, fallbacks / tokens, entropy]


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _count_repeated_words(words: EncodedWords) -> np.ndarray:
    """Per text, the words inside a three-word window that the text has more than once."""
    texts = parent_indices(words.lengths)
    starts = np.flatnonzero(texts[:-2] == texts[2:])
    windows = factorize_rows(
        [texts[starts], *(words.codes[starts + step] for step in range(3))]
    )
    repeated = starts[np.bincount(windows)[windows] > 1]
    inside = np.zeros(len(texts), bool)
    for step in range(3):
        inside[repeated + step] = True
    return count_per_list(inside, words.bounds)


def _dominant_scripts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text, the index in `_SCRIPTS` of the script that has the most characters."""
    leads = np.flatnonzero((data >= 0xC2) & (data < 0xF0))
    first, second, third = data.take(leads + np.arange(3)[:, None], mode="clip").astype(
        np.int32
    )
    two_bytes = (first & 0x1F) << 6 | second & 0x3F
    code_points = np.where(first < 0xE0, two_bytes, two_bytes << 6 | third & 0x3F)
    stretches = (
        np.searchsorted([start for start, _ in _SCRIPT_STARTS], code_points, "right")
        - 1
    )
    scripts = np.array([_SCRIPTS.index(script) for _, script in _SCRIPT_STARTS])[
        stretches
    ]
    counts = np.zeros((len(bounds) - 1, len(_SCRIPTS)), np.int64)
    np.add.at(counts, (np.searchsorted(bounds, leads, "right") - 1, scripts), 1)
    lower = data | 0x20
    no_letter = (lower < ord("a")) | (lower > ord("z"))
    counts[:, _SCRIPTS.index("latin")] += np.diff(bounds) - count_per_list(
        no_letter, bounds
    )
    return counts[:, :-1].argmax(axis=1)
