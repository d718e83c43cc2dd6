"""Streaming monitors for latency and dead-letter rate, windowed by record timestamp.

Windows are never closed, so a late record still updates its window. This costs one state row per
topic and window, regardless of traffic. Only the windows that changed are written.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, unix_millis
from pyspark.sql.streaming import StreamingQuery

from linelake.functions.times import MINUTE, floor_time, shift_timestamp
from linelake.monitoring.latency import TARGET_MS
from linelake.operators.records import (
    MALFORMED,
    MISSING_FIELD,
    MISTYPED,
    drop_context_headers,
)
from linelake.operators.stages import INGEST, PUBLIC
from linelake.schemas import BIGINT, BOOLEAN, DOUBLE, STRING, TIMESTAMP, table_schema
from linelake.sources.batch_table import BatchTable
from linelake.sources.topics import TopicStore
from linelake.streaming.hot_state import start_upserts
from linelake.streaming.redelivery import deduplicate_records

LATENCY_WINDOW, LATENCY_SLIDE = 5 * MINUTE, MINUTE
DEAD_LETTER_WINDOW = 15 * MINUTE

_DEAD_LETTER_REASONS = (MALFORMED, MISTYPED, MISSING_FIELD)
_WINDOW_KEY = ("topic", "window_start")
_WINDOW_SCHEMA = table_schema(topic=STRING, window_start=TIMESTAMP, records=BIGINT)


def latency_windows_table(spark: SparkSession, root: str) -> BatchTable:
    schema = table_schema(
        _WINDOW_SCHEMA, slow=BIGINT, max_latency_ms=BIGINT, breached=BOOLEAN
    )
    return BatchTable(spark, root, schema, _WINDOW_KEY)


def dead_letter_windows_table(spark: SparkSession, root: str) -> BatchTable:
    schema = table_schema(
        _WINDOW_SCHEMA, **dict.fromkeys(_DEAD_LETTER_REASONS, BIGINT), dead_share=DOUBLE
    )
    return BatchTable(spark, root, schema, _WINDOW_KEY)


def start_latency_watch(
    spark: SparkSession,
    source: TopicStore,
    root: str,
    checkpoint: str,
    every: timedelta | None = None,
    target_ms: int = TARGET_MS,
) -> StreamingQuery:
    """Count slow price records in sliding windows. The P99 target is breached when over 1% are slow."""
    prices = PUBLIC.valid(source.stream(spark, PUBLIC.source.leagues))
    latency = unix_millis("record_ts") - unix_millis("event_ts")
    metrics = (
        deduplicate_records(prices, ["topic", "record_ts", latency.alias("latency_ms")])
        .withColumn(
            "window_start",
            explode(_sliding_window_starts("record_ts", LATENCY_WINDOW, LATENCY_SLIDE)),
        )
        .groupBy(*_WINDOW_KEY)
        .agg(
            count("*").alias("records"),
            count_if(col("latency_ms") >= target_ms).alias("slow"),
            F.max("latency_ms").alias("max_latency_ms"),
        )
        .withColumn("breached", 100 * col("slow") > col("records"))
    )
    return start_upserts(metrics, latency_windows_table(spark, root), checkpoint, every)


def start_dead_letter_watch(
    spark: SparkSession,
    source: TopicStore,
    root: str,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Count the vendor records that fail validation, by topic, 15-minute window and reason."""
    validated = INGEST.checked(
        drop_context_headers(source.stream(spark, INGEST.source.leagues))
    )
    metrics = (
        deduplicate_records(validated, ["topic", "record_ts", "reason"])
        .groupBy(
            "topic", floor_time("record_ts", DEAD_LETTER_WINDOW).alias("window_start")
        )
        .agg(
            count("*").alias("records"),
            *[
                count_if(col("reason") == reason).alias(reason)
                for reason in _DEAD_LETTER_REASONS
            ],
            (count("reason") / count("*")).alias("dead_share"),
        )
    )
    return start_upserts(
        metrics, dead_letter_windows_table(spark, root), checkpoint, every
    )


def _sliding_window_starts(
    ts_col: str, duration: timedelta, slide: timedelta
) -> Column:
    latest_start = floor_time(ts_col, slide)
    return array(
        *[
            shift_timestamp(latest_start, -step * slide)
            for step in range(duration // slide)
        ]
    )
