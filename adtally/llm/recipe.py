"""Configuration and pipeline stages for corpus preparation.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last return input rows with every column preserved, regardless of how extra columns are
named. Text is never truncated, and empty input returns no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.decontamination import drop_contaminated
from adtally.llm.mixing import MixConfig, mix_documents
from adtally.llm.quality import QualityRules, filter_by_quality
from adtally.llm.simhash import SimHashConfig, drop_near_duplicates
from adtally.llm.support.vocabularies import vocabulary_path
from adtally.llm.token_files import EncodingConfig, read_token_files, write_token_files
from adtally.session import new_scratch_path

NEAR_DUPLICATE_CONFIG = SimHashConfig(shingle_words=3, radius=2, seed=42)
BENCHMARK_WINDOW_WORDS = 10
MIX = MixConfig(weights=(3, 1, 2), total_share=1.5, most_copies=2)


def quality_rules(tokenizer_dir: str | None = None) -> QualityRules:
    filenames = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
    return QualityRules([vocabulary_path(name, tokenizer_dir) for name in filenames])


def token_encoding(tokenizer_dir: str | None = None) -> EncodingConfig:
    path = vocabulary_path("word_bpe_49k.json", tokenizer_dir)
    return EncodingConfig(path, end_id=1, match_special_tokens=True)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or outside the fertility thresholds.

    Null and empty texts count as too short. A null id, language or source does not cause a row to
    be dropped, and duplicate rows get the same result.
    """
    return filter_by_quality(docs, quality_rules())


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Duplicate rows collapse to one, null ids rank last, and texts without words form one cluster.
    """
    return drop_near_duplicates(docs, NEAR_DUPLICATE_CONFIG)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with the `benchmark` table.

    Only the row's own text is checked, so null or empty text, a null id or a duplicate row never
    causes a drop.
    """
    return drop_contaminated(
        docs, read_table(spark, data_dir, "benchmark"), BENCHMARK_WINDOW_WORDS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Copies keep the original id.

    Null is treated as a separate source, texts without words are dropped, and duplicate rows each
    get the same number of copies.
    """
    return mix_documents(docs, MIX)


def export_tokens(
    spark: SparkSession, docs: DataFrame, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token files (by default to a scratch directory) and return a per-document manifest.

    Every row is written, so copies of a document are stored consecutively. Null ids sort last, and
    null or empty text is encoded as just the end-of-document token.
    """
    folder = folder or new_scratch_path(spark, "tokens")
    write_token_files(docs, folder, token_encoding())
    tokens_df = read_token_files(spark, folder)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
