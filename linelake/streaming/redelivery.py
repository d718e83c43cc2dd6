"""Streaming deduplication that handles arbitrarily late duplicates without dropping late data.

Record positions are tracked in compact offset bitmaps. Other keys each need an on-disk state entry
that never expires by default. If source retention limits how late a duplicate can be read, set
`DEDUP_RETENTION_SETTING` to expire those entries. Expiry uses processing time, because an
event-time watermark would drop late records.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, sha2, unhex
from pyspark.sql.streaming import StreamingQuery

from linelake.functions.headers import origin_position
from linelake.operators.stages import PUBLIC
from linelake.schemas import RECORD_ENVELOPE, POSITION_COLUMNS
from linelake.sources.topics import TopicStore
from linelake.streaming.offsets import deduplicate_by_offset
from linelake.streaming.runner import start_batches, with_read_time

# Session config for how long a key stays in state after it is first read, such as "7 days".
DEDUP_RETENTION_SETTING = "spark.linelake.copyMemory"


def deduplicate_by_key(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key."""
    stream, retention = deduplicate_within_batches(
        stream, keys
    ), stream.sparkSession.conf.get(DEDUP_RETENTION_SETTING, None)
    if retention is None:
        return stream.dropDuplicates(list(keys))
    watermarked_df = with_read_time(stream).withWatermark("read_at", retention)
    return watermarked_df.dropDuplicatesWithinWatermark(list(keys)).drop("read_at")


def deduplicate_within_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop duplicates within each Arrow batch, before the shuffle.

    Streaming deduplication has no map-side step, so a retry storm would be shuffled to a single task.
    """
    key_columns = list(keys)

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_columns)).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(
                key_columns, use_threads=False
            ).aggregate([("_row", "min")])["_row_min"]
            yield (
                batch
                if len(first_indices) == len(batch)
                else batch.take(first_indices.combine_chunks())
            )

    return df.mapInArrow(keep_first_per_key, df.schema)


def deduplicate_records(
    records_df: DataFrame, columns: Sequence[Column | str] = ("*",)
) -> DataFrame:
    """Deduplicate records that were read twice or republished at a new offset by a retry, and select `columns`.

    Within a topic, the deduplication key is the record's origin position, falling back to its own position.
    """
    origin_topic, *origin_columns = origin_position()
    partition, offset = (
        coalesce(origin, fallback)
        for origin, fallback in zip(origin_columns, POSITION_COLUMNS[1:])
    )
    return deduplicate_by_offset(
        records_df, [col("topic"), origin_topic, partition], offset, columns
    )


def value_digest() -> Column:
    return sha2("record_value", 256)


def start_redelivery_filter(
    spark: SparkSession,
    source: TopicStore,
    target: TopicStore,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Deduplicate valid price records by topic, partition and payload digest, and publish them unchanged.

    A producer retry has a new offset but the same payload. A correction has a different payload and is kept.
    """
    valid_df = PUBLIC.valid(source.stream(spark, PUBLIC.source.leagues))
    hashed_df = valid_df.select(
        *RECORD_ENVELOPE.names, unhex(value_digest()).alias("digest")
    )
    deduplicated_df = deduplicate_by_key(
        hashed_df, ["topic", "record_partition", "digest"]
    ).drop("digest")
    return start_batches(deduplicated_df, target.publish, checkpoint, every)
