"""Helpers for starting streaming queries.

Each job takes a `checkpoint` directory to resume from and a trigger interval, `every`.
With `every=None`, the job processes all available data and then stops.
"""

from __future__ import annotations

import re
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from linelake.functions.times import format_interval
from linelake.session import is_local, set_defaults
from linelake.sources.storage import qualify_path, staged

# Takes a micro-batch and its name, which is unique to the query and stable across retries.
BatchHandler = Callable[[DataFrame, str], None]

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
# Query defaults, applied unless the session overrides them.
_STREAM_DEFAULTS = {
    # Keep state on disk rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # None of these jobs emit output just because the watermark advances.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Spark rejects aggregation after a stateful function because rows could be dropped as late. Those jobs use no watermark.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
    # With an isolated class loader, a restarted query would recompile all of its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}
# A task passes its records through several Python workers, and each holds a few copies of its batch.
# Sessions may configure smaller batches. Larger ones would make worker memory grow with the backlog.
_ARROW_BATCH_LIMITS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": 2 << 20,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 10_000,
}
# On a mounted file system a plain rename is atomic, and Hadoop already writes its own checksums.
_MOUNTED_FS_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}
_query_start_lock = threading.Lock()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    every: timedelta | None,
) -> StreamingQuery:
    writer = (
        writer.trigger(availableNow=True)
        if every is None
        else writer.trigger(processingTime=format_interval(every))
    )
    with _query_start_lock, _with_conf_defaults(
        spark, _stream_settings(spark, checkpoint)
    ), _with_conf_limits(spark, _ARROW_BATCH_LIMITS):
        return writer.option("checkpointLocation", checkpoint).start()


def start_batches(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    every: timedelta | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a `foreachBatch` query for a handler that reads each micro-batch once."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"{query_id}-{batch_id}")

    return start(
        stream.sparkSession,
        stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        checkpoint,
        every,
    )


def start_staged_batches(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    every: timedelta | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that stages each micro-batch to storage, for a handler that joins or rereads it.

    The staged copy uses the caller's session, because a stateful stream's session disables adaptive
    query execution, and with it the splitting of skewed keys and large partitions.
    """

    def process_staged_batch(batch_df: DataFrame, batch_name: str) -> None:
        with staged(batch_df, stream.sparkSession) as staged_df:
            handler(staged_df, batch_name)

    return start_batches(stream, process_staged_batch, checkpoint, every, output_mode)


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Yield the query and stop it on exit."""
    try:
        yield query
    finally:
        query.stop()


def catch_up(query: StreamingQuery) -> None:
    """Block until a running query has processed all available data.

    Waits twice, because the first call may return based on a source poll that began before the latest data arrived.
    """
    query.processAllAvailable()
    query.processAllAvailable()


def parse_batch_id(batch_name: str) -> int:
    """Extract the zero-based batch ID from a micro-batch name."""
    return int(batch_name.rpartition("-")[2])


def with_read_time(stream: DataFrame) -> DataFrame:
    """Add `read_at`, the micro-batch timestamp. It is checkpointed, so it is stable across retries."""
    return stream.withColumn("read_at", current_timestamp())


def _stream_settings(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    """Build the default config for a streaming query.

    The state partition count is fixed on first start, and Spark's default of 200 suits neither
    a single machine nor a large cluster.
    """
    cores = spark.sparkContext.defaultParallelism
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(
            cores if is_local(spark) else max(cores, 200)
        )
    }
    is_mounted = qualify_path(spark, checkpoint).startswith("file:")
    return (
        _STREAM_DEFAULTS
        | shuffle_settings
        | (_MOUNTED_FS_DEFAULTS if is_mounted else {})
    )


@contextmanager
def _with_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply config defaults. A query copies the session config on start, so they can be unset afterwards."""
    applied_keys = set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def _with_conf_limits(spark: SparkSession, limits: Mapping[str, int]) -> Iterator[None]:
    """Like `_with_conf_defaults`, but also cap session values above the limits. Spark treats 0 or less as unlimited."""
    original_values = {key: spark.conf.get(key, None) for key in limits}
    overridden_values = {
        key: value
        for key, value in original_values.items()
        if value is None or not 0 < _size(value) <= limits[key]
    }
    for key in overridden_values:
        spark.conf.set(key, limits[key])
    try:
        yield
    finally:
        for key, value in overridden_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _size(value: str) -> int:
    """Parse a size setting such as "10000", "512k" or "64MB" into an integer."""
    number, unit = re.match(r"\s*([+-]?\d+)([kmgtp]?)", value.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
