"""Latency metrics measured against the feed's target of a P99 under five seconds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx, when

from linelake.functions.times import HOUR, MILLISECOND, elapsed, floor_time
from linelake.operators.cleaning import filter_required
from linelake.operators.percentiles import exact_percentiles
from linelake.operators.stages import INGEST, PUBLIC

TARGET_MS = 5000


def compute_hourly_latency(
    updates: DataFrame,
    keys: Sequence[str] = ("league",),
    start_col: str = "event_ts",
    end_col: str = "ingest_ts",
    target_ms: int = TARGET_MS,
) -> DataFrame:
    """Compute the exact P50 and P99 latency from `start_col` to `end_col`, per key and hour of `start_col`."""
    latencies = _with_latency(updates, start_col, end_col).withColumn(
        "hour_start", floor_time(start_col, HOUR)
    )
    report = exact_percentiles(
        latencies,
        [*keys, "hour_start"],
        "latency_ms",
        {"p50_ms": 0.5, "p99_ms": 0.99},
        updates=F.sum("occurrences"),
        max_ms=F.max("latency_ms"),
    )
    meets_target = (F.round("p99_ms", 6) < target_ms).alias("meets_target")
    return report.select(
        *keys, "hour_start", "updates", "p50_ms", "p99_ms", "max_ms", meets_target
    )


def estimate_latency_percentiles(
    updates: DataFrame,
    keys: Sequence[str] = ("league", "model_version"),
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate latency percentiles in a single pass with one small sketch per key, for data too large to sort."""
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    estimates = percentile_approx(
        "latency_ms", list(quantiles.values()), int(1 / rank_error)
    )
    groups = _with_latency(updates, "event_ts", "ingest_ts").groupBy(*keys)
    return groups.agg(
        count("*").alias("updates"),
        *[estimates[i].alias(name) for i, name in enumerate(quantiles)],
    )


def compute_event_to_price_latency(
    vendor: DataFrame, internal: DataFrame, target_ms: int = TARGET_MS
) -> DataFrame:
    """Compute the hourly latency from a vendor quote's first record to the first price with the same event_id.

    Both inputs are unioned and aggregated by event, so retries on either side cannot cause join fan-out.
    """
    events = INGEST.valid(vendor)
    quotes = events.filter(col("event_type") == "quote").select(
        "event_id", col("record_ts").alias("sent")
    )
    prices = PUBLIC.valid(internal).select("event_id", col("record_ts").alias("priced"))
    combined = filter_required(
        quotes.unionByName(prices, allowMissingColumns=True), ["event_id"]
    )
    first_seen = combined.groupBy("event_id").agg(
        F.min("sent").alias("sent"), F.min("priced").alias("priced")
    )
    latencies = filter_required(first_seen, ["sent"]).select(
        floor_time("sent", HOUR).alias("hour_start"),
        elapsed("sent", "priced", MILLISECOND).alias("latency_ms"),
    )
    latency = col("latency_ms")
    occurrences = col("occurrences")
    report = exact_percentiles(
        latencies,
        ["hour_start"],
        "latency_ms",
        {"p99_ms": 0.99},
        events=F.sum(occurrences),
        priced=F.sum(when(latency.isNotNull(), occurrences).otherwise(0)),
        on_time=F.sum(when(latency < target_ms, occurrences).otherwise(0)),
        max_ms=F.max(latency),
    )
    return report.select(
        "hour_start", "events", "priced", "on_time", "p99_ms", "max_ms"
    )


def _with_latency(updates: DataFrame, start_col: str, end_col: str) -> DataFrame:
    return filter_required(updates, [start_col, end_col]).withColumn(
        "latency_ms", elapsed(start_col, end_col, MILLISECOND)
    )
