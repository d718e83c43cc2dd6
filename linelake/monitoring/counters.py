"""Alerts on container counters, which increase monotonically and reset to zero on restart."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, when

from linelake.functions.casts import is_finite
from linelake.functions.times import MINUTE, SECOND, elapsed, floor_time
from linelake.operators.cleaning import filter_required
from linelake.operators.ordered import OrderedGroups, previous

PERIOD = 5 * MINUTE

# The pricing service's container name, CPU request in cores, and target utilization for autoscaling.
PRICING_CONTAINER = "odds-compute"
REQUESTED_CORES = 0.2
CPU_TARGET = 0.7


def is_memory_failure_count() -> Column:
    """Match the series that count how often a workload's container hit its memory limit."""
    is_workload = ~col("container_name").isin("", "prometheus")
    return (
        (col("metric") == "container_memory_failcnt")
        & (col("job") == "kubernetes-nodes")
        & is_workload
    )


def compute_counter_deltas(samples: DataFrame, *labels: str) -> DataFrame:
    """Return finite samples with the delta (`rise`) and `seconds` since the previous one; both null for a series' first."""
    finite_samples = samples.filter(is_finite("sample_value")).select(
        "series_id", "sample_ts", "sample_value", *labels
    )
    series = OrderedGroups(finite_samples, ["series_id"], ["sample_ts"])
    with_previous = series.scan(
        finite_samples.distinct(), before=previous("sample_ts", "sample_value")
    )
    value = col("sample_value")
    previous_value = col("before.sample_value")
    return with_previous.select(
        *finite_samples.columns,
        when(value < previous_value, value)
        .otherwise(value - previous_value)
        .alias("rise"),
        elapsed("before.sample_ts", "sample_ts", SECOND).alias("seconds"),
    )


def detect_counter_increases(
    samples: DataFrame, selector: Column, period: timedelta = PERIOD
) -> DataFrame:
    """Compute each selected series' increase and rate per period, without extrapolation. Any increase fires an alert."""
    increase = coalesce(F.sum("rise"), lit(0.0))
    return (
        compute_counter_deltas(samples.filter(selector))
        .groupBy("series_id", floor_time("sample_ts", period).alias("window_start"))
        .agg(
            increase.alias("increase"),
            (increase / period.total_seconds()).alias("rate"),
            (increase > 0).alias("firing"),
        )
    )


def compute_cpu_utilization(
    samples: DataFrame,
    container: str = PRICING_CONTAINER,
    requested_cores: float = REQUESTED_CORES,
    target: float = CPU_TARGET,
    period: timedelta = PERIOD,
) -> DataFrame:
    """Compute a service's CPU usage as a fraction of its CPU request, per cluster and period."""
    is_cpu_time = col("metric") == "container_cpu_usage_seconds_total"
    usage = samples.filter(is_cpu_time & (col("container_name") == container))
    return (
        filter_required(compute_counter_deltas(usage, "cluster_name"), ["seconds"])
        .groupBy("cluster_name", floor_time("sample_ts", period).alias("window_start"))
        .agg(
            count_distinct("series_id").alias("containers"),
            (F.sum("rise") / (requested_cores * F.sum("seconds"))).alias("utilization"),
        )
        .withColumn("over_target", F.round("utilization", 9) > target)
    )
