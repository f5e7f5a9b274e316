"""End-to-end tests for the built-in corpus queries and the pipeline stages."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

import corpus_pipeline
from adtally.catalog import equivalent_sql, discover_queries
from adtally.llm import queries
from adtally.llm.__main__ import main
from adtally.llm.support import scratch
from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    side_by_side,
    table,
    write_corpus,
)
from tests.support import assert_matches_sql, to_multiset, connect_duckdb

QUERIES = list(discover_queries(["llm"]).values())


@pytest.mark.parametrize("query", [queries.warc_round_trip, queries.benchmark_overlap])
def test_query_matches_equivalent_sql(spark, medium_dir, query):
    assert_matches_sql(query(spark, medium_dir), equivalent_sql(query), medium_dir)


def test_cli_writes_query_result(spark, small_dir, tmp_path):
    main(["warc_round_trip", small_dir, "--output", str(tmp_path / "result")], spark)
    output_df = spark.read.parquet(str(tmp_path / "result"))
    assert_matches_sql(output_df, equivalent_sql(queries.warc_round_trip), small_dir)


def test_empty_tables_return_no_rows(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    entry_points = [corpus_pipeline.run, *QUERIES]
    assert (
        side_by_side(lambda query: query(spark, data_dir).collect(), entry_points)
        == [[]] * 11
    )


@pytest.mark.parametrize("query", [queries.chat_perspectives, queries.secret_spans])
def test_native_operators_use_no_python_udfs(
    spark, small_dir, monkeypatch, capsys, query
):
    write_table = scratch.write_table

    def explain_and_write(df: DataFrame, path: str) -> DataFrame:
        df.explain()
        return write_table(df, path)

    monkeypatch.setattr(scratch, "write_table", explain_and_write)
    query(spark, small_dir).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 1
    assert not re.findall("Python|Arrow|Pandas|Cartesian|NestedLoop", plans)


def test_quality_rules_keep_documents_labelled_good(spark, medium_dir):
    labels = dict(
        connect_duckdb(medium_dir).sql("SELECT doc_id, quality FROM labels").fetchall()
    )
    evaluated = (
        queries.fertility_quality(spark, medium_dir).where("NOT base_failed").collect()
    )
    good_kept, bad_kept = (
        [row.kept for row in evaluated if labels.get(row.doc_id) == label]
        for label in (1, 0)
    )
    assert sum(good_kept) >= 0.99 * len(good_kept) and not all(bad_kept)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_rows = [
        (doc_id, generate_text(doc_id, 200), "en", "ab"[doc_id % 2])
        for doc_id in range(20)
    ]
    question = generate_text(90, 15)
    bad_rows = [
        (100, "too short", "en", "a"),
        (101, " ".join(f"{i:b}" for i in range(200)), "en", "a"),
        (102, clean_rows[3][1].replace(" ", "  "), "en", "a"),
        (103, f"{generate_text(91, 100)} {question}", "en", "a"),
    ]
    data_dir = write_corpus(
        tmp_path, documents=bad_rows + clean_rows, benchmark=[(1, question)]
    )
    rows = sorted(
        corpus_pipeline.run(spark, data_dir).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in rows] == sorted([*range(20), *range(0, 20, 2)])
    assert [row.start for row in rows] == [
        0,
        *(row.start + row.n_tokens for row in rows[:-1]),
    ]


def test_stages_handle_edge_case_rows_and_preserve_extra_columns(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, benchmark=[(1, generate_text(100, 120)[:200]), (None, None)]
    )
    input_df = docs = table(spark, "documents", make_edge_case_documents())
    *filters, (_, export) = corpus_pipeline.STAGES
    for name, stage in filters:
        before = to_multiset(docs)
        docs = scratch.store(stage(spark, docs, data_dir), name)
        assert docs.dtypes == input_df.dtypes
        assert to_multiset(docs) != before and set(to_multiset(docs)) <= set(before)
    assert to_multiset(export(spark, docs, data_dir).select("doc_id")) == to_multiset(
        docs.select("doc_id")
    )
