"""Joins that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    lit,
    octet_length,
    struct,
    when,
)

from linelake.functions.times import shift_timestamp
from linelake.operators.cleaning import filter_required
from linelake.operators.ordered import OrderedGroups, last_before

# Maximum estimated size of a table that `broadcast_if_small` will broadcast.
BROADCAST_THRESHOLD_BYTES = 16 * 1024 * 1024


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join `left` to `right` on null-safe key equality and the optional `where` condition.

    No broadcast hint is applied: Spark broadcasts `right` only if it finds it small enough. Otherwise
    adaptive query execution splits the skewed partitions. That requires the join to share no shuffle
    with an upstream or downstream aggregation, which the null-safe join keys ensure.
    """
    renamed = right.withColumnsRenamed({key: f"_table_{key}" for key in keys})
    conditions = [col(key).eqNullSafe(col(f"_table_{key}")) for key in keys]
    joined = left.join(
        renamed, conditions if where is None else [*conditions, where], how
    )
    return joined.drop(*[f"_table_{key}" for key in keys])


def broadcast_if_small(df: DataFrame, measured: DataFrame | None = None) -> DataFrame:
    """Add a broadcast hint if the data fits the size threshold; otherwise return `df` unchanged.

    Spark overestimates the output of joins and aggregations, and would shuffle the large side before
    learning the actual size. `measured` is an optional proxy of similar size that is cheaper to compute.
    """
    measured = df if measured is None else measured
    string_cols = [name for name, dtype in measured.dtypes if dtype == "string"]
    row_bytes = octet_length(concat_ws("", *string_cols)) + 8 * len(measured.columns)
    size_bytes = measured.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(df) if size_bytes <= BROADCAST_THRESHOLD_BYTES else df


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    max_age: timedelta | None = None,
    has_duplicates: bool = False,
) -> DataFrame:
    """Add `match`: the timestamp and `value_cols` of the key's latest `history` row at or before `time_col`.

    `order_cols` starts with the timestamp column of `history`; the rest are tiebreakers. Key matching
    is null-safe. Both sides are unioned and sorted into one timeline per key, which avoids generating
    row pairs, and a hot key's timeline is split across tasks. Duplicate history rows can't be split,
    so they are deduplicated first if `has_duplicates` is set and any timeline needs splitting.
    """
    history_time_col, *tiebreakers = order_cols
    tiebreaker_aliases = [f"_tie_{name}" for name in tiebreakers]
    history_rows = filter_required(history, [history_time_col]).select(
        *keys,
        col(history_time_col).alias(time_col),
        lit(False).alias("_asks"),
        *[
            col(name).alias(alias)
            for name, alias in zip(tiebreakers, tiebreaker_aliases)
        ],
        struct(history_time_col, *value_cols).alias("_entry"),
    )
    # Salt with a row hash so that rows with the same key and timestamp can also be split across slices.
    probe_rows = df.withColumns({"_asks": lit(True), "_spread": row_hash(df)})
    timeline = probe_rows.unionByName(history_rows, allowMissingColumns=True)
    groups = OrderedGroups(
        timeline, keys, [time_col, "_asks", *tiebreaker_aliases, "_spread"]
    )
    if has_duplicates and groups.is_sliced:
        timeline = probe_rows.unionByName(
            history_rows.distinct(), allowMissingColumns=True
        )
    match = col("_match")
    if max_age is not None:
        match = when(
            match[history_time_col] >= shift_timestamp(time_col, -max_age), match
        )
    result = groups.scan(timeline, _match=last_before("_entry")).filter("_asks")
    return result.select(*df.columns, match.alias("match"))


def row_hash(df: DataFrame) -> Column:
    """Return a row hash for salting that, unlike a random number, is stable across task retries."""
    return F.hash(
        *[
            name
            for name, dtype in df.dtypes
            if "map<" not in dtype and "variant" not in dtype
        ]
    )
