"""Build token files from raw documents: filter, deduplicate, decontaminate, mix and tokenize."""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from adtally.llm import recipe
from adtally.llm.support.scratch import store
from adtally.session import build_session

STAGES = [
    ("quality_rules", recipe.filter_quality),
    ("simhash_near_dedup", recipe.drop_near_copies),
    ("benchmark_decontamination", recipe.decontaminate),
    ("source_mixing", recipe.mix_sources),
    ("token_output", recipe.export_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return each sampled copy's location in the token files.

    Each stage's output is materialized as Parquet in the shared directory, so executor loss never
    triggers recomputation of earlier stages. Token files are also written there by default.
    """
    *transform_stages, (export_name, export_fn) = STAGES
    docs_df = recipe.read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in transform_stages:
        docs_df = store(stage_fn(spark, docs_df, sf_dir), stage_name)
    return store(export_fn(spark, docs_df, sf_dir, token_folder), export_name)


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("tokens", help="a new folder for the token files")
    options = parser.parse_args()
    written = run(build_session(), options.data, options.tokens)
    written.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
