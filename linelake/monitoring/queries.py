"""Queries that run the monitoring reports on a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linelake.monitoring import anomalies, counters, lag, latency, partitions, volume
from linelake.sources.storage import new_scratch_path
from linelake.sources.tables import (
    TOPICS_WINDOW,
    read_all_records,
    read_feeds,
    read_for_parsing,
    read_table,
)


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the offset lag per consumer group and topic against the scaling threshold."""
    return lag.compute_current_lag(*_read_records_and_commits(spark, tables_dir))


def consumer_lag_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each consumer group's lag and desired worker count at five-minute intervals."""
    return lag.compute_lag_timeline(
        *_read_records_and_commits(spark, tables_dir), TOPICS_WINDOW
    )


def consume_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how long records waited to be consumed by each consumer group."""
    return lag.compute_wait_times(
        *_read_records_and_commits(spark, tables_dir), now=TOPICS_WINDOW.end
    )


def latency_p99(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report exact latency percentiles per league and hour against the target."""
    return latency.compute_hourly_latency(read_table(spark, tables_dir, "silver_odds"))


def latency_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate latency percentiles per league and model over the full history."""
    return latency.estimate_latency_percentiles(
        read_table(spark, tables_dir, "silver_odds")
    )


def event_to_price_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the hourly latency from vendor quote to internal price."""
    return latency.compute_event_to_price_latency(*read_feeds(spark, tables_dir))


def counter_rate_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report whether each container's memory failure counter increased in each five-minute window."""
    return counters.detect_counter_increases(
        read_table(spark, tables_dir, "metric_samples"),
        counters.is_memory_failure_count(),
    )


def cpu_utilization_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the pricing service's CPU utilization per cluster and five-minute window against its scaling target."""
    return counters.compute_cpu_utilization(
        read_table(spark, tables_dir, "metric_samples")
    )


def partition_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report partition skew in the internal topics, with each partition's most frequent key."""
    return partitions.compute_partition_skew(
        read_table(spark, tables_dir, "internal_records")
    )


def out_of_order_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report out-of-order events and their lateness for each internal topic partition."""
    return partitions.compute_out_of_order_stats(
        read_for_parsing(spark, tables_dir, "internal_records")
    )


def distinct_updates_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate distinct id counts per hour, per day and overall from stored hourly sketches."""
    sketches = volume.id_sketches_table(spark, new_scratch_path(spark, "id-sketches"))
    volume.update_id_sketches(sketches, read_table(spark, tables_dir, "bronze_odds"))
    return volume.distinct_ids(sketches.read())


def hot_games_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate which games account for at least 1% of a day's Bronze rows."""
    return volume.find_hot_games(read_table(spark, tables_dir, "bronze_odds"))


def feed_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report volume, error rate, latency and lag anomalies with their severity, per topic and 15-minute window."""
    commits = read_table(spark, tables_dir, "consumer_commits")
    games = read_table(spark, tables_dir, "games")
    return anomalies.detect_feed_anomalies(
        *read_feeds(spark, tables_dir), commits, games
    )


def _read_records_and_commits(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_all_records(spark, tables_dir), read_table(
        spark, tables_dir, "consumer_commits"
    )
