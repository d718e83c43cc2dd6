"""Hot state tables: the latest price per market and the current scoreboard per game.

Both are streaming aggregations that keep the latest row in event order, so late and duplicate
records can't overwrite newer state. Partial aggregation before the shuffle keeps hot keys cheap.
Each micro-batch writes only the keys that it changed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from linelake.operators.cleaning import lowercase_categories
from linelake.operators.stages import PUBLIC
from linelake.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    SERIES_KEYS,
    STRING,
    TIMESTAMP,
    table_schema,
)
from linelake.sources.batch_table import BatchTable
from linelake.sources.topics import TopicStore
from linelake.streaming.runner import parse_batch_id, start_batches

# Sort order for the records in a series, independent of arrival order.
RECORD_ORDER = ("event_ts", "ingest_ts", "record_offset", "record_partition", "topic")

_LATEST_PRICES_SCHEMA = table_schema(
    **dict.fromkeys(SERIES_KEYS, STRING),
    event_uid=STRING,
    event_ts=TIMESTAMP,
    ingest_ts=TIMESTAMP,
    odds=DOUBLE,
    model_version=STRING,
)
STATE_WRITES_SCHEMA = table_schema(
    game_id=STRING,
    state_id=BIGINT,
    state_ts=TIMESTAMP,
    status=STRING,
    home_score=INT,
    away_score=INT,
)


def latest_prices_table(spark: SparkSession, root: str) -> BatchTable:
    return BatchTable(spark, root, _LATEST_PRICES_SCHEMA, SERIES_KEYS)


def scoreboard_table(spark: SparkSession, root: str) -> BatchTable:
    return BatchTable(spark, root, STATE_WRITES_SCHEMA, ("game_id",))


def start_latest_prices(
    spark: SparkSession,
    source: TopicStore,
    root: str,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain the latest valid price for each series in the table at `root`."""
    prices = lowercase_categories(
        PUBLIC.valid(source.stream(spark, PUBLIC.source.leagues)), ["market"]
    )
    latest = get_latest_state(
        prices, SERIES_KEYS, RECORD_ORDER, ["event_uid", "odds", "model_version"]
    )
    return start_upserts(latest, latest_prices_table(spark, root), checkpoint, every)


def start_scoreboard(
    writes: DataFrame, root: str, checkpoint: str, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain each game's state from a stream of writes. Partial writes never null out known values."""

    def get_latest_write(condition: Column, *columns: str) -> Column:
        return F.max(when(condition, struct("state_ts", "state_id", *columns)))

    has_score = col("home_score").isNotNull() & col("away_score").isNotNull()
    games = writes.groupBy("game_id").agg(
        get_latest_write(lit(True)).alias("any"),
        get_latest_write(col("status").isNotNull(), "status").alias("with_status"),
        get_latest_write(has_score, "home_score", "away_score").alias("with_score"),
    )
    scoreboard = games.select(
        "game_id",
        "any.*",
        "with_status.status",
        "with_score.home_score",
        "with_score.away_score",
    )
    return start_upserts(
        scoreboard, scoreboard_table(writes.sparkSession, root), checkpoint, every
    )


def get_latest_state(
    stream: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return `order_cols` and `value_cols` from the latest row for each key."""
    return (
        stream.groupBy(*keys)
        .agg(F.max(struct(*order_cols, *value_cols)).alias("latest"))
        .select(*keys, "latest.*")
    )


def start_upserts(
    aggregated: DataFrame,
    table: BatchTable,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Upsert the changed groups of a streaming aggregation after each micro-batch."""

    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        table.put(batch_df, parse_batch_id(batch_name))

    return start_batches(aggregated, upsert_batch, checkpoint, every, "update")
