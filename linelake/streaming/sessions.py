"""Sessionize each game's vendor feed to expose gaps in activity.

`session_window` either drops records behind the watermark or emits all sessions in every batch.
This module uses the sessions table as its state instead: each batch is merged into nearby stored
sessions, so a late record can still merge two of them.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from linelake.functions.times import DAY, MINUTE, shift_timestamp, slot_index
from linelake.operators.joins import null_safe_join
from linelake.operators.records import drop_context_headers
from linelake.operators.stages import INGEST
from linelake.schemas import BIGINT, STRING, TIMESTAMP, table_schema
from linelake.sources.folder_table import PartitionedTable
from linelake.sources.storage import staged
from linelake.sources.topics import TopicStore
from linelake.streaming.redelivery import deduplicate_records
from linelake.streaming.runner import start_staged_batches

SESSION_GAP = 10 * MINUTE

# `batch` is the last micro-batch to update the session. `days` holds the epoch days of its first and last records.
_SESSIONS_SCHEMA = table_schema(
    game_id=STRING,
    first_ts=TIMESTAMP,
    last_ts=TIMESTAMP,
    records=BIGINT,
    quotes=BIGINT,
    batch=STRING,
    days=STRING,
)


def sessions_table(spark: SparkSession, root: str) -> PartitionedTable:
    return PartitionedTable(spark, root, _SESSIONS_SCHEMA, ("days",))


def start_game_sessions(
    spark: SparkSession,
    source: TopicStore,
    root: str,
    checkpoint: str,
    every: timedelta | None = None,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Maintain the sessions table at `root`. A session ends after more than `gap` of inactivity in event time."""
    events_df = INGEST.valid(
        drop_context_headers(source.stream(spark, INGEST.source.leagues))
    )
    deduplicated_df = deduplicate_records(
        events_df, ["game_id", "event_ts", "event_type"]
    )
    table = sessions_table(spark, root)
    return start_staged_batches(
        deduplicated_df,
        lambda batch_df, batch_name: add_to_sessions(table, batch_df, batch_name, gap),
        checkpoint,
        every,
    )


def add_to_sessions(
    table: PartitionedTable,
    events_df: DataFrame,
    batch_name: str,
    gap: timedelta = SESSION_GAP,
) -> None:
    """Merge a batch of events into the sessions table, skipping the batch if it was already applied."""
    table.recover()
    days_within_gap = sequence(
        slot_index(shift_timestamp("event_ts", -gap), DAY),
        slot_index(shift_timestamp("event_ts", gap), DAY),
    )
    affected_days = [
        day
        for (day,) in events_df.select(explode(days_within_gap)).distinct().collect()
    ]

    def overlaps_affected_days(day_range: str) -> bool:
        first_day, last_day = map(int, day_range.split("_"))
        return any(first_day <= day <= last_day for day in affected_days)

    stored_df = table.read_where("days", overlaps_affected_days)
    if not affected_days or not stored_df.filter(col("batch") == batch_name).isEmpty():
        return

    # Events in the same gap-sized time bucket always share a session, so pre-aggregate to one row per game and bucket.
    partial_sessions_df = events_df.groupBy("game_id", slot_index("event_ts", gap)).agg(
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        count("*").alias("records"),
        count_if(col("event_type") == "quote").alias("quotes"),
    )
    lower_bounds_df = events_df.groupBy("game_id").agg(
        shift_timestamp(F.min("event_ts"), -gap).alias("reach")
    )
    affected_df = null_safe_join(
        stored_df,
        lower_bounds_df,
        ["game_id"],
        "left_semi",
        where=col("last_ts") >= col("reach"),
    )
    columns = ["game_id", "first_ts", "last_ts", "records", "quotes"]
    merged_df = _merge_partial_sessions(
        partial_sessions_df.select(columns).unionByName(affected_df.select(columns)),
        gap,
    )
    day_range = concat_ws("_", slot_index("first_ts", DAY), slot_index("last_ts", DAY))
    with staged(
        merged_df.withColumns({"batch": lit(batch_name), "days": day_range})
    ) as sessions_df:
        table.replace_rows(affected_df, sessions_df, ["game_id", "first_ts"])


def _merge_partial_sessions(
    partial_sessions_df: DataFrame, gap: timedelta
) -> DataFrame:
    game_window = Window.partitionBy("game_id").orderBy("first_ts")
    previous_end = F.max("last_ts").over(
        game_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = partial_sessions_df.withColumn(
        "opens", col("first_ts") > shift_timestamp(previous_end, gap)
    )
    numbered_df = flagged_df.withColumn("session", count_if("opens").over(game_window))
    sessions_df = numbered_df.groupBy("game_id", "session").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("records").alias("records"),
        F.sum("quotes").alias("quotes"),
    )
    return sessions_df.drop("session")
