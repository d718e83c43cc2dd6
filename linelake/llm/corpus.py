"""Input requirements for document tables, and DataFrame transformations shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    desc,
    lit,
    regexp_replace,
    row_number,
    struct,
)

from linelake.operators.joins import broadcast_if_small, row_hash
from linelake.operators.ordered import OrderedGroups, SlicedWindowFunction

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches any whitespace run except a single space, which is by far the most common and needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"\s(?:\s+|(?<! ))"


def text_or_empty() -> Column:
    return coalesce(col("text"), lit("")).alias("text")


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    return regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a document is in `fold`, assigned by the CRC-32 of its ID string modulo `num_folds`."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, for operators whose output identifies documents by ID.

    Rows with a null ID are dropped. Among duplicates, the row whose text sorts last is kept.
    IDs are checked first to avoid shuffling the text when there are no duplicates.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter(col("count") > 1).count() == 0:
        return docs
    rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("text"), row_hash(docs))
    )
    return (
        docs.select(struct("*").alias("row"), rank.alias("rank"))
        .filter(col("rank") == 1)
        .select("row.*")
    )


def get_texts_by_id(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replace null text with an empty string, and apply `deduplicate_by_id`."""
    return deduplicate_by_id(docs.select(col("doc_id").cast("bigint"), text_or_empty()))


def exclude_doc_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join `docs` with `excluded` on `doc_id`. `docs` is shuffled only if the IDs are too large to broadcast."""
    excluded_ids = broadcast_if_small(excluded.select("doc_id"))
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


def compute_running_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **window_funcs: SlicedWindowFunction,
) -> DataFrame:
    """Compute running values per group, or over the whole table if `keys` is empty. Large groups are sliced."""
    keyed = df.withColumn("_all", lit(0))
    return (
        OrderedGroups(keyed, [*keys, "_all"], order_by)
        .scan(**window_funcs)
        .drop("_all")
    )
