"""Streaming jobs for the analytics path: from the internal topics to Bronze, Silver and the SQL catalog."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, floor, lower
from pyspark.sql.streaming import StreamingQuery

from linelake.config import CurationConfig
from linelake.functions.casts import empty_to_null
from linelake.functions.headers import header_text
from linelake.operators.cleaning import derive_partition_columns, lowercase_categories
from linelake.operators.records import attach_lineage, filter_tombstones, parse_payloads
from linelake.operators.stages import PUBLIC
from linelake.plans.curation import append_updates, dedupe_per_partition, rebuild_window
from linelake.schemas import LANDED_BRONZE, ODDS_UPDATE, PRICE_UPDATE
from linelake.sources import storage
from linelake.sources.bronze import LANDED_LAYOUT
from linelake.sources.catalog import SILVER_TABLE, register_external_table
from linelake.sources.folder_table import PartitionedTable
from linelake.sources.silver import with_event_partitions, nullify_empty_league
from linelake.sources.topics import INTERNAL_TOPICS, Subscription, TopicStore
from linelake.streaming.redelivery import deduplicate_records
from linelake.streaming.runner import start_batches
from linelake.windows import DEFAULT_SINCE

LANDED_TOPICS = tuple(INTERNAL_TOPICS.topic(league) for league in ("nba", "nfl", "mlb"))

# Bronze files roll over at this record count or after this interval.
ROLL_RECORDS = 10_000
ROLL_INTERVAL = timedelta(seconds=60)


def bronze_rows(records: DataFrame) -> DataFrame:
    """Convert records to Bronze rows. Invalid records are kept, with unparseable fields set to null."""
    parsed = attach_lineage(parse_payloads(filter_tombstones(records), PRICE_UPDATE))
    rows = parsed.withColumn(
        "league", empty_to_null(lower(coalesce(header_text("league"), "league")))
    )
    with_partitions = derive_partition_columns(
        rows, coalesce("event_ts", "record_ts"), LANDED_LAYOUT.folder_columns
    )
    return with_partitions.select(LANDED_BRONZE.names)


def start_bronze_landing(
    spark: SparkSession,
    source: TopicStore,
    bronze_root: str,
    checkpoint: str,
    every: timedelta | None = ROLL_INTERVAL,
    topics: Sequence[str] = LANDED_TOPICS,
    max_records: int = ROLL_RECORDS,
) -> StreamingQuery:
    """Append topic records to Bronze exactly once. Every micro-batch closes the files it opened.

    Rows are repartitioned by partition columns and offset range, so a low-volume hour produces a
    single file while the write parallelism of a high-volume hour scales with its record count.
    """
    rows = bronze_rows(
        deduplicate_records(source.stream(spark, Subscription.to(*topics)))
    )
    if storage.exists(spark, f"{bronze_root}/_spark_metadata"):
        raise ValueError(
            f"{bronze_root} belongs to a file sink, whose log would hide new files; land in a new root"
        )
    partition_cols = LANDED_LAYOUT.folder_columns
    repartitioned = storage.encode_partition_values(rows, partition_cols).repartition(
        *partition_cols, floor(col("source_offset") / max_records)
    )

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        writer = batch_df.write.partitionBy(*partition_cols).option(
            "maxRecordsPerFile", max_records
        )
        if not storage.append_idempotent(spark, writer, bronze_root, batch_name):
            # Streaming state only advances if the batch is evaluated, so force evaluation with a no-op write.
            batch_df.write.format("noop").save(mode="append")

    return start_batches(repartitioned, write_batch, checkpoint, every)


def run_analytics_path(
    spark: SparkSession,
    source: TopicStore,
    bronze_root: str,
    silver_root: str,
    checkpoint: str,
    since: str = DEFAULT_SINCE,
    now: datetime | str | None = None,
    table: str = SILVER_TABLE,
) -> None:
    """Land all available records, curate one time window, and register Silver as an external table.

    The window is rebuilt rather than merged, so earlier runs on partial data don't affect the result.
    """
    start_bronze_landing(
        spark, source, bronze_root, checkpoint, every=None
    ).awaitTermination()
    rebuild_window(
        spark,
        bronze_root,
        silver_root,
        since,
        now,
        CurationConfig(bronze=LANDED_LAYOUT),
    )
    register_external_table(spark, silver_root, table)


def start_continuous_silver(
    source: TopicStore,
    silver: PartitionedTable,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Merge valid price records directly into Silver.

    The latest version is kept regardless of arrival order or duplicates, so the table is the only state needed.
    """
    valid = attach_lineage(
        PUBLIC.valid(source.stream(silver.spark, PUBLIC.source.leagues))
    )
    updates = with_event_partitions(
        nullify_empty_league(lowercase_categories(valid.select(ODDS_UPDATE.names))),
        silver,
    )

    def merge_batch(batch_df: DataFrame, _: str) -> None:
        append_updates(silver, dedupe_per_partition(silver, batch_df))

    return start_batches(updates, merge_batch, checkpoint, every)
