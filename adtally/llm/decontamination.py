"""Detect and remove training documents that contain benchmark passages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.phrase_index import PhraseIndex, extract_terms
from adtally.llm.support import frames
from adtally.llm.support.scratch import ScratchSpace, store
from adtally.operators.skew import salted_join


def benchmark_windows(benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """Extract sliding windows of `window_words` terms from `benchmark` (item_id, text).

    Returns distinct (`item_id`, `phrase`) rows. An item shorter than the window size yields one
    window. An item with no terms, such as one with null text, yields none.
    """
    if window_words < 1:
        raise ValueError("a window needs a word")

    def phrase_at(start: Column) -> Column:
        # Inside a lambda, `slice` would copy all of an item's terms for each of its windows.
        return F.concat_ws(
            " ", *(F.get("terms", start + offset) for offset in range(window_words))
        )

    items = benchmark.select(
        "item_id", extract_terms(frames.text_or_empty()).alias("terms")
    )
    starts = F.sequence(F.lit(0), F.greatest(F.size("terms") - window_words, F.lit(0)))
    windows = items.select(
        "item_id", F.explode(F.transform(starts, phrase_at)).alias("phrase")
    )
    return windows.where(F.col("phrase") != "").distinct()


def find_contamination(
    index: PhraseIndex, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Locate benchmark windows in every document that `index` was built from.

    The result has `doc_id`, `n_words`, the merged [start, end) word spans of all matches as `hits`,
    and the sorted `item_ids` they come from. `slop` is the maximum number of inserted words allowed
    in a match.

    Null and empty texts have no words and no hits. Rows with null or duplicate document ids are
    preserved and matched on their own text. Benchmark rows with the same id count as one item;
    items with a null id produce hits but are omitted from `item_ids`. Other columns are ignored,
    and an empty index returns no rows.
    """
    windows = store(benchmark_windows(benchmark, window_words), "windows")
    matches = index.search(windows, slop)
    items_by_doc = (
        salted_join(matches.select("doc", "phrase").distinct(), windows, ["phrase"])
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    findings = frames.merge_spans(matches, "doc").join(items_by_doc, "doc")
    empty_item_ids = F.array().cast(items_by_doc.schema["item_ids"].dataType)
    return (
        index.documents()
        .join(findings, "doc", "left")
        .select(
            "doc.doc_id",
            "n_words",
            frames.spans_or_empty(F.col("spans")).alias("hits"),
            F.coalesce("item_ids", empty_item_ids).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Drop the rows of `docs` that contain a benchmark window, preserving all columns.

    Returns the rows that have no hits in `find_contamination`. An empty benchmark drops nothing.
    """
    with ScratchSpace(docs.sparkSession, "phrase-index") as scratch:
        index = PhraseIndex.build(docs, scratch.new_path())
        matches = index.search(benchmark_windows(benchmark, window_words), slop)
    contaminated = frames.broadcast_if_small(
        store(matches.select("doc").distinct(), "leaks")
    )
    return frames.attach(docs, frames.doc_key(), contaminated, "left_anti")[0]
