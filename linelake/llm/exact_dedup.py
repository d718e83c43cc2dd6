"""Exact deduplication by distributed most-significant-digit radix partitioning.

All documents start in one group. Each pass splits every group by the next bytes of its texts, the
*digit*. A document in a singleton bucket is unique and skips later passes; documents that end in the
same bucket are duplicates. Bytes are compared directly, so no hash collision can merge two texts.

The digit width grows with each pass, so the number of passes is logarithmic in the longest common
prefix, and each pass processes only the remaining bytes of the unresolved documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, substr, substring

from linelake.llm.corpus import collapse_whitespace, get_texts_by_id
from linelake.operators.fences import with_pushdown_barrier
from linelake.operators.joins import null_safe_join
from linelake.sources.storage import materialize, scratch_tables

_DIGIT_GROWTH_FACTOR = 8
# Digits are grouping keys, which should stay far below the size of a memory page.
_MAX_DIGIT_BYTES = 1 << 20


def find_exact_duplicates(docs: DataFrame, first_digit_bytes: int = 256) -> DataFrame:
    """Group exact duplicates and return `doc_id`, `keep_id`, `group_size` and `kept` for each document.

    Texts are compared in full after collapsing each run of ASCII whitespace to one space. Each group
    keeps the document with the smallest id, given by `keep_id`. Null texts are treated as empty, and
    empty texts are duplicates of each other. Null and duplicate ids are handled as in
    `deduplicate_by_id`, other columns are ignored, and empty input produces an empty result.
    """
    texts = get_texts_by_id(docs)
    with scratch_tables(docs.sparkSession, "radix") as save:
        text_bytes = collapse_whitespace(col("text")).cast("binary")
        unresolved = with_pushdown_barrier(texts, unread=text_bytes).select(
            "doc_id", lit(0).cast("bigint").alias("group"), "unread"
        )
        width, duplicate_dfs = first_digit_bytes, []
        while not duplicate_dfs or not unresolved.isEmpty():
            candidates = save(_refine_groups(unresolved, width))
            duplicate_dfs.append(
                candidates.filter("ended").select("doc_id", "group", "size")
            )
            unresolved = candidates.filter(~col("ended"))
            width = min(width * _DIGIT_GROWTH_FACTOR, _MAX_DIGIT_BYTES)
        duplicate_groups = materialize(reduce(DataFrame.union, duplicate_dfs))

    keep_id = coalesce("group", "doc_id")
    return null_safe_join(texts.select("doc_id"), duplicate_groups, ["doc_id"]).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
    )


def _refine_groups(unresolved: DataFrame, width: int) -> DataFrame:
    """Split groups by their next digit, drop singletons, and label each new group with its minimum id.

    Digit counts are partially aggregated before the shuffle, and AQE handles join skew from large groups.
    """
    digits = unresolved.select(
        "doc_id",
        "group",
        substring("unread", 1, width).alias("digit"),
        substr("unread", lit(width + 1)).alias("unread"),
    )
    buckets = digits.groupBy("group", "digit").agg(
        F.min("doc_id").alias("least"), count("*").alias("size")
    )
    return null_safe_join(
        digits, buckets.filter(col("size") > 1), ["group", "digit"], "inner"
    ).select(
        "doc_id",
        col("least").alias("group"),
        "size",
        (length("digit") < width).alias("ended"),
        "unread",
    )
