"""Rebuild the internal price topics from Silver for consumers that need history beyond topic retention."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    current_timestamp,
    lit,
    pmod,
    sha2,
    struct,
    unhex,
    unix_millis,
)

from linelake.functions.casts import is_finite
from linelake.functions.payloads import to_json_bytes
from linelake.operators.cleaning import filter_required
from linelake.operators.dedupe import dedupe_latest
from linelake.operators.joins import null_safe_join
from linelake.operators.ordered import OrderedGroups, sum_before
from linelake.operators.records import headers_from_value, key_from_value
from linelake.operators.stages import UPDATE_HEADERS
from linelake.schemas import RECORD_ENVELOPE, ODDS_UPDATE
from linelake.sources.storage import empty_dataframe, staged
from linelake.sources.topics import INTERNAL_TOPICS, FolderTopics, Subscription

PRICE_TOPICS = Subscription(prefix=INTERNAL_TOPICS.topic(""))

_PARTITION_KEYS = ["topic", "record_partition"]


def republish_updates(
    silver: DataFrame, target: FolderTopics, num_partitions: int = 12
) -> int:
    """Publish the latest row of each update to its league's topic, keyed by game, and return the number published.

    Rows without a league, game, market or finite price are skipped. Each game maps to a single
    partition, where offsets are ordered by event time in milliseconds and then by ID. Records that
    are already published are not sent again, and later runs append after the existing offsets.
    """
    published = target.read(silver.sparkSession, PRICE_TOPICS)
    publishable = _get_publishable_updates(silver).withColumn(
        "digest", _digest(_payload())
    )
    unpublished = null_safe_join(
        publishable,
        published.select(_digest("record_value").alias("digest")),
        ["digest"],
        "left_anti",
    )
    observation = Observation()
    with staged(
        unpublished.drop("digest").observe(observation, count("*").alias("rows"))
    ) as updates:
        row_count = observation.get["rows"]
        routed = _assign_topic_partitions(updates, num_partitions)
        numbered = OrderedGroups(
            routed, _PARTITION_KEYS, ["event_ts", "event_uid"], row_count
        ).scan(place=sum_before(lit(1)))
        # Avoid rereading the topics for their end offsets when there is nothing to publish.
        existing = (
            published
            if row_count
            else empty_dataframe(silver.sparkSession, RECORD_ENVELOPE)
        )
        end_offsets = existing.groupBy(_PARTITION_KEYS).agg(
            (F.max("record_offset") + 1).alias("end")
        )
        records = _to_records(null_safe_join(numbered, end_offsets, _PARTITION_KEYS))
        offset = coalesce("end", lit(0)) + col("place")
        output_records = records.withColumns(
            {"record_offset": offset, "record_ts": current_timestamp()}
        )
        target.publish(output_records, f"republished-{uuid.uuid4().hex}")
    return row_count


def _get_publishable_updates(silver: DataFrame) -> DataFrame:
    """Return the latest row of each update if it is publishable, with timestamps in epoch milliseconds."""
    latest = filter_required(
        dedupe_latest(silver.select(ODDS_UPDATE.names)), ["game_id", "market"]
    )
    publishable = latest.filter((col("league") != "") & is_finite(col("odds")))
    return publishable.withColumns(
        {name: unix_millis(name) for name in ("event_ts", "ingest_ts")}
    )


def _assign_topic_partitions(updates: DataFrame, num_partitions: int) -> DataFrame:
    topic = concat(lit(PRICE_TOPICS.prefix), "league")
    return updates.withColumns(
        {
            "topic": topic,
            "record_partition": pmod(F.hash("game_id"), lit(num_partitions)),
        }
    )


def _to_records(updates: DataFrame) -> DataFrame:
    """Add the record value, key and headers. Call after the last shuffle, as they are much larger than the row."""
    records = updates.withColumns(
        {
            "record_value": _payload(),
            "headers": lit(None).cast(RECORD_ENVELOPE["headers"].dataType),
            "reason": lit(None).cast("string"),
        }
    )
    return headers_from_value(key_from_value(records), UPDATE_HEADERS)


def _payload() -> Column:
    return to_json_bytes(struct(*ODDS_UPDATE.names))


def _digest(value: Column | str) -> Column:
    return unhex(sha2(value, 256))
