"""Skew and out-of-order event metrics for topic partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    octet_length,
    struct,
    when,
)

from linelake.functions.times import HOUR, MILLISECOND, MINUTE, elapsed_floor
from linelake.operators.ordered import OrderedGroups, max_before
from linelake.operators.stages import PUBLIC
from linelake.schemas import POSITION_COLUMNS
from linelake.sources.storage import materialize

_PARTITION_KEYS = ("topic", "record_partition")


def compute_partition_skew(records: DataFrame) -> DataFrame:
    """Compute each partition's load relative to its topic's mean, and find its most frequent key."""
    value_bytes = coalesce(octet_length("record_value"), lit(0)).alias("bytes")
    key_stats = (
        records.select(*POSITION_COLUMNS, "record_key", value_bytes)
        .distinct()
        .groupBy(*_PARTITION_KEYS, "record_key")
        .agg(count("*").alias("records"), F.sum("bytes").alias("bytes"))
    )
    key_rank = when(
        col("record_key").isNotNull(),
        struct((-col("records")).alias("rank"), "record_key"),
    )
    partition_stats = key_stats.groupBy(*_PARTITION_KEYS).agg(
        F.sum("records").alias("records"),
        F.sum("bytes").alias("value_bytes"),
        count("record_key").alias("distinct_keys"),
        F.min(key_rank).alias("top"),
    )
    return partition_stats.select(
        *_PARTITION_KEYS,
        "records",
        "value_bytes",
        (col("records") / avg("records").over(Window.partitionBy("topic"))).alias(
            "load_ratio"
        ),
        "distinct_keys",
        F.hex("top.record_key").alias("top_key_hex"),
        coalesce(-col("top.rank"), lit(0)).alias("top_key_records"),
    )


def compute_out_of_order_stats(internal: DataFrame) -> DataFrame:
    """Summarize the lateness of valid price records per partition, relative to the latest event time at a lower offset."""
    # A topic partition is always a large group, which is scanned twice. Materialize so records are parsed only once.
    event_times = materialize(
        PUBLIC.valid(internal).select(*POSITION_COLUMNS, "event_ts").distinct()
    )
    with_latest_ts = OrderedGroups(
        event_times, _PARTITION_KEYS, ["record_offset"]
    ).scan(latest=max_before("event_ts"))
    lateness = greatest(elapsed_floor("event_ts", "latest", MILLISECOND), lit(0))
    return with_latest_ts.groupBy(*_PARTITION_KEYS).agg(
        count("*").alias("records"),
        count_if(lateness > 0).alias("out_of_order"),
        count_if(lateness > MINUTE // MILLISECOND).alias("over_minute"),
        count_if(lateness > HOUR // MILLISECOND).alias("over_hour"),
        F.max(lateness).alias("max_lateness_ms"),
    )
