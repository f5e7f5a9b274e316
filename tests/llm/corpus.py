"""Synthetic test documents covering the edge cases that operators must handle."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import count, cycle
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import Rows, make_arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    *"anchor copies count doc fingerprint kept measures origin page part payload row".split(),
    *"size spans speaker start training unit with.dot".split(),
)

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = (
    "the and ing tion er re on at en or st ly ble con pro ment al is it ou".split()
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic text with a word frequency distribution resembling natural language."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 2, 3])))
        for _ in range(n_words)
    ]
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ".\n"]) for word in words
    ).strip()


def lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_documents() -> list[tuple]:
    """Build rows with exact and near duplicates, shared passages, unusual text and nulls."""
    passage = generate_text(100, 120)
    original = generate_text(101, 900)
    texts = [
        *(generate_text(seed, 60 + 25 * seed) for seed in range(12)),
        *[original] * 3,
        original.upper(),
        f"{original} more",
        f"{generate_text(20, 70)} {passage} {generate_text(21, 30)}",
        f"{passage}\n{generate_text(22, 90)}\n{passage}",
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "Two WORDS",
        "É é ß İ \x00 \x1c   😀😀 é <|endoftext|> #*$%&|<>",
        "line\nline\n\n \nline\r\nline",
        "a " * 700,
        "x" * 30_000,
        generate_text(23, 30_000),
    ]
    rows = zip(
        count(-50, 10),
        texts,
        cycle([None, "en", "fr"]),
        cycle([None, "b", "a", "B", "é"]),
    )
    duplicate_row = (7, generate_text(24, 150), "en", "a")
    return [
        *rows,
        *[duplicate_row] * 2,
        (7, generate_text(25, 150), "en", "a"),
        (None, generate_text(26, 150), "en", "a"),
        (None, original, "en", "a"),
        (2**63 - 1, generate_text(27, 80), "en", "b"),
        (None, None, None, None),
    ]


def table(spark: SparkSession, name: str, rows: Rows) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that test for name collisions."""
    conflicting_columns = {column: F.lit(column) for column in CONFLICTING_COLUMN_NAMES}
    return (
        make_df(spark, SCHEMAS[name], rows)
        .repartition(3)
        .withColumns(conflicting_columns)
    )


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    rows = [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    return table(spark, "documents", rows)


def extract_original_rows(result_df: DataFrame) -> list[tuple]:
    """Assert that all columns from `table` are preserved, then return the document fields."""
    assert result_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        *CONFLICTING_COLUMN_NAMES,
    ]
    rows = result_df.collect()
    assert all(row[4:] == CONFLICTING_COLUMN_NAMES for row in rows)
    return [row[:4] for row in rows]


def write_corpus(folder: Path, **tables: Rows) -> str:
    """Write all four tables as Parquet and return the folder path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        arrow_table = make_arrow_table(StructType.fromDDL(schema), tables.get(name, []))
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def side_by_side(function: Callable, cases: Sequence) -> list:
    """Apply `function` to the cases concurrently, since small Spark jobs leave most cores idle."""
    with ThreadPoolExecutor(6) as pool:
        return list(pool.map(function, cases))
