"""Queries that run each corpus operator on a full table, replacing large outputs with digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm import recipe
from adtally.llm.chat import rotate_perspectives
from adtally.llm.credentials import scan_secrets
from adtally.llm.decontamination import find_contamination
from adtally.llm.katz import train_and_score
from adtally.llm.mixing import plan_mix
from adtally.llm.phrase_index import PhraseIndex
from adtally.llm.quality import evaluate_quality
from adtally.llm.recipe import read_table
from adtally.llm.repeats import remove_repeats
from adtally.llm.simhash import cluster_near_duplicates
from adtally.llm.support.frames import total_span_length
from adtally.llm.warc import resolve_captures, read_archives, write_archives
from adtally.session import new_scratch_path


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read back, verify and return each page's record."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return resolve_captures(
        read_archives(spark, archive_dir, with_payloads=False)
    ).drop("url")


def fertility_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, tokenizer metrics and quality filter result."""
    return evaluate_quality(
        read_table(spark, data_dir, "documents"), recipe.quality_rules()
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 400-byte substrings and hash the remaining text."""
    return remove_repeats(read_table(spark, data_dir, "documents"), window=400).select(
        "doc_id",
        "n_bytes",
        total_span_length("removed").alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    clusters_df = cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), recipe.NEAR_DUPLICATE_CONFIG
    )
    return clusters_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation from each participant's perspective, with loss spans."""
    perspectives_df = rotate_perspectives(read_table(spark, data_dir, "conversations"))
    return perspectives_df.select(
        "conv_id",
        "perspective",
        "part",
        F.size("messages").cast("bigint").alias("n_messages"),
        "text",
        _format_structs("loss_spans", "start", "end").alias("loss_spans"),
        total_span_length("loss_spans").alias("n_trained_chars"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a mix 1.5 times the corpus size."""
    return plan_mix(read_table(spark, data_dir, "documents"), recipe.MIX)


def token_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and return each document's offset and checksum."""
    return recipe.export_tokens(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark n-grams and summarize the matching items."""
    index = PhraseIndex.build(read_table(spark, data_dir, "documents"))
    benchmark_df = read_table(spark, data_dir, "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(
        index, benchmark_df, recipe.BENCHMARK_WINDOW_WORDS
    ).select(
        "doc_id",
        "n_words",
        total_span_length("hits").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz model trained on 6/7 of the corpus."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model, scores_df = train_and_score(
        read_table(spark, data_dir, "documents"), ~is_held_out
    )
    return scores_df.select(
        "doc_id",
        (~F.col("trained_on")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.figures.n_tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's high-confidence secret counts and digest, and all finding spans."""

    def count_findings(kind: str) -> Column:
        matching_findings = F.filter("findings", lambda finding: finding.kind == kind)
        return F.size(matching_findings).cast("bigint").alias(f"n_{kind}")

    strong_findings = F.filter("findings", lambda finding: ~finding.weak)
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_findings, ("assign", "access", "hex")),
        F.sha2(_format_structs(strong_findings, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_structs("findings", "kind", "start", "end").alias("spans"),
    )


def _format_structs(structs: Column | str, *fields: str) -> Column:
    """Format an array of structs as a string, joining fields by colons and structs by commas."""
    formatted = F.transform(
        structs, lambda struct: F.concat_ws(":", *(struct[name] for name in fields))
    )
    return F.array_join(formatted, ",")
