"""Audits of topic delivery guarantees: exactly-once delivery and per-key ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, try_subtract, unhex

from linelake.functions.times import SECOND, elapsed
from linelake.operators.cleaning import filter_required
from linelake.operators.ordered import OrderedGroups, previous
from linelake.operators.records import filter_tombstones
from linelake.schemas import POSITION_COLUMNS

_ASSIGNMENT_KEY = ("consumer_group", "topic", "record_partition")


def summarize_redeliveries(records: DataFrame) -> DataFrame:
    """Count non-tombstone records, repeated reads and producer retries per topic.

    A retry has the same partition and payload as another record. The longest interval between such duplicates
    is the state retention a stream needs to deduplicate them. Payloads are hashed so only digests are shuffled.
    """
    hashed_records = filter_tombstones(records).withColumn(
        "digest", unhex(sha2("record_value", 256))
    )
    read_counts = hashed_records.groupBy(*POSITION_COLUMNS, "record_ts", "digest").agg(
        count("*").alias("reads")
    )
    payload_stats = read_counts.groupBy("topic", "record_partition", "digest").agg(
        count("*").alias("records"),
        F.sum("reads").alias("reads"),
        elapsed(F.min("record_ts"), F.max("record_ts"), SECOND).alias("seconds"),
    )
    return payload_stats.groupBy("topic").agg(
        F.sum("records").alias("records"),
        (F.sum("reads") - F.sum("records")).alias("repeated_reads"),
        (F.sum("records") - count("*")).alias("retries"),
        F.max("seconds").alias("longest_retry_seconds"),
    )


def find_split_keys(records: DataFrame) -> DataFrame:
    """Find keys that span multiple partitions of a topic, and count records outside each key's most common partition."""
    keyed_records = (
        filter_required(records, ["record_key"])
        .select(*POSITION_COLUMNS, "record_key")
        .distinct()
    )
    key_stats = (
        keyed_records.groupBy("topic", "record_key", "record_partition")
        .count()
        .groupBy("topic", F.hex("record_key").alias("key_hex"))
        .agg(
            count("*").alias("partitions"),
            F.sum("count").alias("records"),
            (F.sum("count") - F.max("count")).alias("stray_records"),
        )
    )
    return key_stats.filter(col("partitions") > 1)


def find_offset_rewinds(commits: DataFrame) -> DataFrame:
    """Find commits with a lower offset than the previous commit. Timestamp ties resolve to the highest offset."""
    committed_offsets = commits.groupBy(*_ASSIGNMENT_KEY, "commit_ts").agg(
        F.max("next_offset").alias("next_offset")
    )
    with_previous = OrderedGroups(commits, _ASSIGNMENT_KEY, ["commit_ts"]).scan(
        committed_offsets, before=previous("next_offset")
    )
    previous_offset = col("before.next_offset")
    current_offset = col("next_offset")
    return with_previous.filter(current_offset < previous_offset).select(
        *_ASSIGNMENT_KEY,
        "commit_ts",
        previous_offset.alias("from_offset"),
        current_offset.alias("to_offset"),
        try_subtract(previous_offset, current_offset).alias("read_again"),
    )
