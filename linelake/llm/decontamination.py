"""Benchmark decontamination: find documents containing benchmark passages by phrase search over an inverted index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
    struct,
)

from linelake.llm.corpus import deduplicate_by_id, exclude_doc_ids
from linelake.llm.inverted_index import get_document_lengths, find_matches, write_index
from linelake.sources.storage import ScratchFolder, materialize


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    threshold_pct: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Build a temporary index of the corpus and run `detect_contamination_in_index` on it.

    Null or empty text has no words and is never contaminated. Long texts are searched in full. Null and
    duplicate IDs are handled as in `deduplicate_by_id`, extra columns are ignored, and an empty table
    gives an empty result.
    """
    with ScratchFolder(docs.sparkSession, "postings") as path:
        return materialize(
            detect_contamination_in_index(
                write_index(docs, path), benchmark, window, threshold_pct, slop
            )
        )


def detect_contamination_in_index(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    threshold_pct: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_words`, `n_hit`, `item_ids`, `spans` and `contaminated`.

    `n_hit` counts the words covered by a span from `find_matches`. A document is contaminated if at least
    `threshold_pct` percent of its words, and at least one, are covered. `item_ids` is deduplicated and
    sorted as strings; an item with a null ID counts toward `n_hit` but isn't listed.
    An empty benchmark produces no matches.
    """
    matches_by_doc = find_matches(index, benchmark, window, slop).groupBy("doc_id")
    hits = matches_by_doc.agg(
        collect_set("item_id").alias("item_ids"),
        collect_set(struct("start", "end")).alias("spans"),
    )
    joined = get_document_lengths(index).join(hits, "doc_id", "left")
    sorted_hits = joined.withColumns(
        {name: coalesce(sort_array(name), array()) for name in ("item_ids", "spans")}
    )
    coverage = sorted_hits.select(
        "doc_id",
        "n_words",
        _count_covered_words(col("spans")).alias("n_hit"),
        "item_ids",
        "spans",
    )
    n_hit = col("n_hit")
    return coverage.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= threshold_pct * col("n_words"))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, threshold_pct: int = 5
) -> DataFrame:
    """Deduplicate documents by ID and drop those flagged by `detect_contamination`, keeping all columns."""
    return exclude_doc_ids(
        deduplicate_by_id(docs),
        detect_contamination(docs, benchmark, window, threshold_pct).filter(
            "contaminated"
        ),
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of `spans`, which must be sorted."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        word_count = acc["words"] + max_end - greatest(acc["reach"], span["start"])
        return struct(max_end.alias("reach"), word_count.alias("words"))

    initial = struct(lit(0).alias("reach"), lit(0).cast("bigint").alias("words"))
    return aggregate(spans, initial, merge_span)["words"]
