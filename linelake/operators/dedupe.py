"""Deduplication that keeps the latest version of each update.

Versions are ordered by event_ts, then ingest_ts, then source_offset. The remaining columns break
ties, so the result is deterministic regardless of input order. Nulls sort lowest in every column.

Each task reduces its rows to one per key before the shuffle, so a heavily duplicated key
shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, row_number, struct

from linelake.schemas import ODDS_UPDATE

_VERSION_COLUMNS = ("event_ts", "ingest_ts", "source_offset")
RECENCY_ORDER = (
    *_VERSION_COLUMNS,
    *(name for name in ODDS_UPDATE.names if name not in _VERSION_COLUMNS),
)
BUSINESS_KEY = ("game_id", "event_uid", "model_version")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in the given order. Null keys are treated as equal."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def dedupe_latest(
    updates: DataFrame,
    keys: Sequence[str] = ("event_uid",),
    then: Sequence[Column | str] = (),
) -> DataFrame:
    """Return the latest row per key. Ties between identical updates go to the first row ordered by `then`."""
    recency = [
        desc_nulls_last(name)
        for name in RECENCY_ORDER
        if name in updates.columns and name not in keys
    ]
    return first_per_key(updates, keys, [*recency, *then])


def dedupe_business_key(
    updates: DataFrame, keys: Sequence[str] = BUSINESS_KEY
) -> DataFrame:
    """Return the latest row per game, event and model, so that each model's price is retained."""
    return dedupe_latest(updates, keys)


def dedupe_latest_with_aggregates(
    updates: DataFrame, **aggregates: Column
) -> DataFrame:
    """Return the latest row per event_uid with aggregates over all of its versions, in a single shuffle.

    Ties between identical updates go to the row with the greatest values in the extra columns.
    """
    extra_columns = [name for name in updates.columns if name not in RECENCY_ORDER]
    version = struct(
        *[name for name in RECENCY_ORDER if name != "event_uid"], *extra_columns
    )
    summary = updates.groupBy("event_uid").agg(
        F.max(version).alias("_newest"),
        *[agg_expr.alias(name) for name, agg_expr in aggregates.items()],
    )
    return summary.select("event_uid", "_newest.*", *aggregates).select(
        *updates.columns, *aggregates
    )
