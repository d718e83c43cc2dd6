"""Expire records according to each topic's retention policy."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    try_multiply,
    unix_micros,
    when,
)

from linelake.functions.times import instant
from linelake.operators.dedupe import first_per_key
from linelake.operators.joins import null_safe_join
from linelake.schemas import POSITION_COLUMNS
from linelake.sources.storage import encode_partition_values
from linelake.windows import as_utc


def with_retention_flag(
    records: DataFrame, policies: DataFrame, now: datetime | str
) -> DataFrame:
    """Add an `is_kept` flag. Topics with no policy, or with a null or negative retention, retain all records."""
    finite_policies = policies.filter(col("retention_ms") >= 0).select(
        "topic", "retention_ms"
    )
    age_micros = unix_micros(instant(as_utc(now))) - unix_micros("record_ts")
    is_retained = coalesce(
        age_micros <= try_multiply("retention_ms", lit(1000)), lit(True)
    )
    return (
        null_safe_join(records, finite_policies, ["topic"])
        .withColumn("is_kept", is_retained)
        .drop("retention_ms")
    )


def expire_records(
    records: DataFrame, policies: DataFrame, now: datetime | str, output_root: str
) -> DataFrame:
    """Write retained records to a new directory, partitioned by topic, and return statistics per topic partition.

    Expired records are filtered out before the deduplication shuffle, and the statistics are
    computed without reading record values.
    """
    retained = (
        with_retention_flag(records, policies, now).filter("is_kept").drop("is_kept")
    )
    output_df = encode_partition_values(
        first_per_key(retained, POSITION_COLUMNS, ["record_ts"]), ["topic"]
    )
    output_df.write.parquet(output_root, partitionBy="topic", compression="zstd")

    positions = records.groupBy(*POSITION_COLUMNS).agg(
        F.min("record_ts").alias("record_ts")
    )
    is_retained = col("is_kept")
    return (
        with_retention_flag(positions, policies, now)
        .groupBy("topic", "record_partition")
        .agg(
            count_if(is_retained).alias("kept"),
            count_if(~is_retained).alias("expired"),
            F.min(when(is_retained, col("record_offset"))).alias("first_kept_offset"),
            F.min(when(is_retained, col("record_ts"))).alias("oldest_kept_ts"),
        )
    )
