"""Kafka and file-based topic stores, and topic subscriptions.

Both stores read and write the `schemas.RECORD_ENVELOPE` schema, so every job runs on either.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from os.path import commonprefix
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from linelake.schemas import RECORD_ENVELOPE, STRING, table_schema
from linelake.sources import storage

# Payloads compress well and are costly to parse. Small row groups let several tasks split a high-volume topic's file.
_PARQUET_OPTIONS = {
    "parquet.block.size": 4 * 1024 * 1024,
    "parquet.enable.dictionary#record_value": False,
}
# Partition columns come last, matching where a stream started on an empty directory will later discover them.
_STORED_ENVELOPE = table_schema(
    StructType([column for column in RECORD_ENVELOPE if column.name != "topic"]),
    topic_in_full=STRING,
    topic=STRING,
    batch=STRING,
)
# Default micro-batch size limits when processing a backlog. The source's options can override them.
_BATCH_BYTES, _BATCH_RECORDS = 4 << 30, 20_000_000
# The columns of Spark's Kafka source, in envelope schema order.
_KAFKA_COLUMNS = (
    "topic",
    "partition",
    "offset",
    "timestamp",
    "key",
    "value",
    "headers",
)


@dataclass(frozen=True)
class Subscription:
    """Selects the topics in `names`, or else those that fully match `pattern`. All of them start with `prefix`."""

    pattern: str = "(?s).*"
    prefix: str = ""
    names: tuple[str, ...] | None = None

    @classmethod
    def to(cls, *names: str) -> Subscription:
        return cls(prefix=commonprefix(names), names=names)

    def matches(self) -> Column:
        topic = col("topic")
        return (
            topic.rlike(rf"\A(?:{self.pattern})\z")
            if self.names is None
            else topic.isin(list(self.names))
        )


ALL_TOPICS = Subscription()


@dataclass(frozen=True)
class TopicFamily:
    """One topic per league, `<prefix>.<league>`, and a dead-letter queue (DLQ), `<prefix>.dlq`."""

    prefix: str

    def topic(self, league: str) -> str:
        return f"{self.prefix}.{league}"

    @property
    def dead_letters(self) -> str:
        return self.topic("dlq")

    @property
    def leagues(self) -> Subscription:
        """All topics in the family except the DLQ. The pattern's first capture group is the league."""
        return Subscription(
            rf"(?s){re.escape(self.prefix)}\.(?!dlq\z)(.+)", self.prefix
        )


VENDOR_TOPICS = TopicFamily("vendor.raw.events")
RAW_TOPICS = TopicFamily("raw.events")
INTERNAL_TOPICS = TopicFamily("odds.updates.internal")
PUBLIC_TOPICS = TopicFamily("odds.updates.public")


class TopicStore(Protocol):
    def stream(
        self, spark: SparkSession, topics: Subscription = ALL_TOPICS
    ) -> DataFrame:
        """Read the topics as a stream, starting from the earliest record."""

    def read(self, spark: SparkSession, topics: Subscription = ALL_TOPICS) -> DataFrame:
        """Read the records currently in the topics as a batch DataFrame."""

    def publish(self, records: DataFrame, batch_name: str) -> None:
        """Publish each record to the topic in its `topic` column. `batch_name` is stable across retries."""


@dataclass(frozen=True)
class FolderTopics:
    """Stores topics as Parquet in `<root>/topic=<name>/batch=<batch_name>`. Republishing a batch overwrites it.

    There is no broker to assign offsets, so each record keeps its original partition and offset.
    `options` are passed to Spark's file stream source, where maxBytesPerTrigger limits the micro-batch size.
    """

    root: str
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(
        self, spark: SparkSession, topics: Subscription = ALL_TOPICS
    ) -> DataFrame:
        storage.make_folder(spark, self.root)
        limit = (
            {}
            if "maxfilespertrigger" in map(str.lower, self.options)
            else {"maxBytesPerTrigger": _BATCH_BYTES}
        )
        reader = (
            spark.readStream.schema(_STORED_ENVELOPE)
            .options(basePath=self.root, **limit)
            .options(**self.options)
        )
        return _filter_subscribed_topics(
            reader.parquet(
                f"{storage.literal_glob(self.root)}/{_topic_partition_glob(topics)}"
            ),
            topics,
        )

    def read(self, spark: SparkSession, topics: Subscription = ALL_TOPICS) -> DataFrame:
        paths = storage.glob_paths(spark, self.root, _topic_partition_glob(topics))
        return _filter_subscribed_topics(
            storage.read_partitions(spark, self.root, paths, _STORED_ENVELOPE), topics
        )

    def publish(self, records: DataFrame, batch_name: str) -> None:
        encoded = storage.encode_partition_values(
            records.select(*RECORD_ENVELOPE.names, lit(batch_name).alias("batch")),
            ["topic"],
        )
        writer = encoded.write.partitionBy("topic", "batch")
        writer.options(partitionOverwriteMode="dynamic", **_PARQUET_OPTIONS).parquet(
            self.root, mode="overwrite"
        )


def _filter_subscribed_topics(df: DataFrame, topics: Subscription) -> DataFrame:
    """Filter to the subscribed topics. Partition pruning keeps surrogate values, so filter again after decoding."""
    candidates = df.filter(topics.matches() | storage.may_be_surrogate("topic"))
    return (
        storage.decode_partition_values(candidates)
        .filter(topics.matches())
        .select(RECORD_ENVELOPE.names)
    )


def _topic_partition_glob(topics: Subscription) -> str:
    """Build a glob that limits listing to the subscription's prefix, so a stage isn't triggered by its own output."""
    return f"topic={re.match(storage.STAND_IN_PREFIX, topics.prefix)[0]}*"


@dataclass(frozen=True)
class KafkaTopics:
    """Reads and writes Kafka topics through the spark-sql-kafka connector, which receives `options`.

    Writes are at-least-once: a retried batch is published again at new offsets.
    """

    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream(
        self, spark: SparkSession, topics: Subscription = ALL_TOPICS
    ) -> DataFrame:
        return from_kafka(
            spark.readStream.format("kafka")
            .options(**self.reader_options(topics))
            .load()
        )

    def read(self, spark: SparkSession, topics: Subscription = ALL_TOPICS) -> DataFrame:
        return from_kafka(
            spark.read.format("kafka").options(**self.reader_options(topics)).load()
        )

    def publish(self, records: DataFrame, batch_name: str) -> None:
        to_kafka(records).write.format("kafka").options(**self.writer_options()).save()

    def reader_options(self, topics: Subscription) -> dict[str, str]:
        topic_options = (
            {"subscribePattern": topics.pattern}
            if topics.names is None
            else {"subscribe": ",".join(topics.names)}
        )
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "includeHeaders": "true",
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(_BATCH_RECORDS),
            **topic_options,
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        """Return options for an idempotent producer with acks=all, 128 KB batches and a 10 ms linger."""
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            "kafka.linger.ms": "10",
            "kafka.batch.size": "131072",
            **self.options,
        }


def from_kafka(records: DataFrame) -> DataFrame:
    return records.select(*_KAFKA_COLUMNS).toDF(*RECORD_ENVELOPE.names)


def to_kafka(records: DataFrame) -> DataFrame:
    """Select the Kafka sink columns, omitting the partition so the producer derives it from the key."""
    return records.select(
        "topic",
        col("record_key").alias("key"),
        col("record_value").alias("value"),
        "headers",
    )


def topic_store(address: str, options: Mapping[str, str] | None = None) -> TopicStore:
    """Return a Kafka store for `kafka://host:port[,host:port]`, or a file-based store for any other address."""
    if address.startswith("kafka://"):
        return KafkaTopics(address.removeprefix("kafka://"), options or {})
    return FolderTopics(address, options or {})
