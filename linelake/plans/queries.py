"""Batch jobs that run on a directory of tables. Each returns its output, read back from storage, or a report."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_distinct, lit

from linelake.config import CurationConfig
from linelake.functions.headers import origin_position
from linelake.functions.payloads import field_names
from linelake.functions.times import HOUR
from linelake.operators.bloom import probe_bloom_filter, save_bloom_filter
from linelake.operators.cleaning import filter_required
from linelake.operators.joins import null_safe_join
from linelake.operators.ordered import OrderedGroups, sum_before
from linelake.operators.records import drop_context_headers, parse_payloads
from linelake.operators.stages import INGEST, PricingContext, ingested
from linelake.plans.compaction import compact, export_files, compute_file_stats
from linelake.plans.corrections import (
    create_latest_view,
    get_latest_across_generations,
    upsert_updates,
)
from linelake.plans.curation import (
    backfill_hours,
    clean_updates,
    curate,
    curated_rows,
    merge_updates,
)
from linelake.plans.drills import InterruptedTable, WriteInterrupted
from linelake.plans.replay import margin_model, replay_dead_letters, reprice
from linelake.plans.republish import PRICE_TOPICS, republish_updates
from linelake.plans.retention import expire_records
from linelake.schemas import POSITION_COLUMNS, PRICE_UPDATE
from linelake.sources.bronze import (
    LEGACY_LAYOUT,
    TEXT_LAYOUT,
    in_window_partitions,
    scan_bronze,
)
from linelake.sources.silver import (
    SILVER_PARTITION_COLUMNS,
    silver_table,
    with_event_partitions,
)
from linelake.sources.storage import materialize, new_scratch_path, staged
from linelake.sources.tables import (
    BRONZE_SINCE,
    BRONZE_UNTIL,
    BRONZE_WINDOW,
    TOPICS_UNTIL,
    bronze_folders,
    write_silver_layout,
    write_small_files_layout,
    read_all_records,
    read_for_parsing,
    read_table,
    read_tables,
)
from linelake.sources.topics import FolderTopics
from linelake.windows import TimeWindow, as_utc

_HOURLY_CONFIG = CurationConfig(bronze=TEXT_LAYOUT)
_DAILY_CONFIG = CurationConfig(bronze=LEGACY_LAYOUT)


def curate_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curate three days of hourly Bronze in a single run."""
    with bronze_folders(read_table(spark, tables_dir, "bronze_odds")) as bronze_root:
        return curate(
            spark,
            bronze_root,
            new_scratch_path(spark, "silver"),
            BRONZE_SINCE,
            BRONZE_UNTIL,
            _HOURLY_CONFIG,
        ).read()


def curate_silver_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build Silver as hourly runs would: backfill all Bronze hours, then rerun the last hour on its own."""
    bronze = read_table(spark, tables_dir, "bronze_odds")
    silver_root = new_scratch_path(spark, "silver")
    hour = concat_ws("T", "dt", "hour")
    first_hour, last_hour = bronze.agg(F.min(hour), F.max(hour)).first()
    if first_hour is not None:
        now = as_utc(last_hour) + HOUR
        with bronze_folders(bronze) as bronze_root:
            backfill_hours(
                spark, bronze_root, silver_root, first_hour, now, _HOURLY_CONFIG
            )
            curate(spark, bronze_root, silver_root, now=now, config=_HOURLY_CONFIG)
    return silver_table(spark, silver_root).read()


def curate_silver_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curate four full days of legacy Bronze, which has daily partitions, epoch timestamps and fewer columns."""
    with bronze_folders(
        read_table(spark, tables_dir, "bronze_legacy"), LEGACY_LAYOUT
    ) as bronze_root:
        return curate(
            spark,
            bronze_root,
            new_scratch_path(spark, "silver"),
            "day-4",
            "2025-09-12T06:30:00Z",
            _DAILY_CONFIG,
        ).read()


def curate_silver_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run three daily curations with a 36-hour lookback, interrupting the second mid-write and restarting it."""
    since, (first_run_at, second_run_at, third_run_at) = "hour-36", (
        f"2025-09-{day:02}T12:00:00Z" for day in (9, 10, 11)
    )
    with bronze_folders(read_table(spark, tables_dir, "bronze_odds")) as bronze_root:
        silver = curate(
            spark,
            bronze_root,
            new_scratch_path(spark, "silver"),
            since,
            first_run_at,
            _HOURLY_CONFIG,
        )
        window = TimeWindow.since(since, second_run_at)
        updates = curated_rows(
            scan_bronze(spark, bronze_root, window, TEXT_LAYOUT), window
        )
        with suppress(WriteInterrupted):
            merge_updates(InterruptedTable.over(silver), updates)
        for now in (second_run_at, third_run_at):
            curate(spark, bronze_root, silver.root, since, now, _HOURLY_CONFIG)
    return silver.read()


def merge_into_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill Silver by merging in Bronze since the first of the month, including late-arriving rows."""
    silver = write_silver_layout(read_table(spark, tables_dir, "silver_odds"))
    merge_updates(
        silver,
        _read_curated_bronze(
            spark, tables_dir, TimeWindow.between("2025-09-01", BRONZE_UNTIL)
        ),
    )
    return silver.read()


def upsert_moved_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert all of Bronze into the existing Silver table, leaving one row per ID across all partitions."""
    silver = write_silver_layout(read_table(spark, tables_dir, "silver_odds"))
    upsert_updates(
        silver,
        with_event_partitions(
            clean_updates(read_table(spark, tables_dir, "bronze_odds"))
        ),
    )
    return silver.read()


def overwrite_silver_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite the Silver partitions present in curated Bronze and return statistics for every partition."""
    silver = write_silver_layout(read_table(spark, tables_dir, "silver_odds"))
    with staged(_read_curated_bronze(spark, tables_dir, BRONZE_WINDOW)) as incoming:
        silver.overwrite_folders(incoming)
        replaced = materialize(incoming.groupBy(*SILVER_PARTITION_COLUMNS).count())
    partition_stats = null_safe_join(
        silver.read().groupBy(*SILVER_PARTITION_COLUMNS).agg(*_partition_aggregates()),
        replaced,
        SILVER_PARTITION_COLUMNS,
    )
    is_replaced = col("count").isNotNull().alias("replaced")
    return partition_stats.select(
        *SILVER_PARTITION_COLUMNS,
        is_replaced,
        "row_count",
        "games",
        "first_ts",
        "last_ts",
    )


def compact_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact Silver from one file per partition and hour. Return partition stats and before/after file counts."""
    silver = write_small_files_layout(read_table(spark, tables_dir, "silver_odds"))
    files_before = materialize(
        compute_file_stats(silver).select(
            *SILVER_PARTITION_COLUMNS, col("files").alias("files_before")
        )
    )
    compact(silver)
    files_after = compute_file_stats(silver).select(
        *SILVER_PARTITION_COLUMNS, col("files").alias("files_after")
    )
    partition_stats = (
        silver.read().groupBy(*SILVER_PARTITION_COLUMNS).agg(*_partition_aggregates())
    )
    return null_safe_join(
        null_safe_join(partition_stats, files_before, SILVER_PARTITION_COLUMNS),
        files_after,
        SILVER_PARTITION_COLUMNS,
    )


def compact_to_file_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export Silver to at most 16 files and return each row with its file name."""
    silver = read_table(spark, tables_dir, "silver_odds")
    export_dir = new_scratch_path(spark, "export")
    export_files(silver, export_dir, max_files=16)
    return (
        spark.read.schema(silver.schema)
        .parquet(export_dir)
        .select(*silver.columns, "_metadata.file_name")
    )


def silver_latest_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a view of the latest row per update across all Silver partitions."""
    return create_latest_view(read_table(spark, tables_dir, "silver_odds"))


def read_evolved_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest version of each update across current and legacy Bronze."""
    return get_latest_across_generations(
        *read_tables(spark, tables_dir, "bronze_odds", "bronze_legacy")
    )


def known_uid_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag Bronze IDs that may already exist in Silver, using a persisted Bloom filter of Silver IDs."""
    filter_root = new_scratch_path(spark, "known-ids")
    save_bloom_filter(
        read_table(spark, tables_dir, "silver_odds"), "event_uid", filter_root
    )
    bronze = filter_required(
        read_table(spark, tables_dir, "bronze_odds"), ["event_uid"]
    )
    id_counts = bronze.groupBy("event_uid").agg(count("*").alias("bronze_rows"))
    return probe_bloom_filter(id_counts, "event_uid", filter_root, into="maybe_known")


def expire_by_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply retention as of the end of the extract and report retained and expired records per topic partition."""
    policies = read_table(spark, tables_dir, "topic_configs")
    return expire_records(
        read_all_records(spark, tables_dir),
        policies,
        TOPICS_UNTIL,
        new_scratch_path(spark, "kept"),
    )


def dead_letter_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish, repair and replay the ingest stage's dead letters, and return the outcome for each."""
    topics = FolderTopics(new_scratch_path(spark, "topics"))
    outgoing = ingested(
        drop_context_headers(read_for_parsing(spark, tables_dir, "vendor_records"))
    )
    topics.publish(outgoing.filter(col("topic") == INGEST.dead_letters), INGEST.name)
    replay_results = replay_dead_letters(spark, topics)
    published = parse_payloads(
        topics.read(spark, INGEST.target.leagues), INGEST.schema
    ).select(*origin_position(), col("topic").alias("out_topic"), "game_id", "event_ts")
    return null_safe_join(replay_results, published, POSITION_COLUMNS).fillna(
        {"out_topic": INGEST.dead_letters}
    )


def reprice_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reprice all stored vendor quotes with the example margin model, using point-in-time game state."""
    context = PricingContext.of(
        *read_tables(spark, tables_dir, "games", "rosters", "game_states")
    )
    return reprice(
        read_for_parsing(spark, tables_dir, "vendor_records"),
        context,
        margin_model(),
        "margin-1",
    )


def republish_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the republish job twice and return each update's published record, or nulls if it was skipped."""
    silver = read_table(spark, tables_dir, "silver_odds")
    topics = FolderTopics(new_scratch_path(spark, "topics"))
    published_count = sum(republish_updates(silver, topics) for _ in range(2))
    published = topics.read(spark, PRICE_TOPICS)
    parsed = parse_payloads(published, PRICE_UPDATE).withColumn(
        "field_names", field_names(col("document"))
    )
    projected = parsed.select(
        *POSITION_COLUMNS, "record_key", "event_uid", "event_ts", "odds", "field_names"
    )
    by_game = OrderedGroups(
        published, ["topic", "record_key"], ["record_offset"], row_count=published_count
    )
    numbered = by_game.scan(projected, published, place=sum_before(lit(1)))
    records = numbered.select(
        "event_uid",
        col("topic").alias("out_topic"),
        col("record_key").cast("string").alias("out_key"),
        *("record_partition", "record_offset"),
        (col("place") + 1).alias("game_seq"),
        *("event_ts", "odds", "field_names"),
    )
    return null_safe_join(silver.select("event_uid").distinct(), records, ["event_uid"])


def _read_curated_bronze(
    spark: SparkSession, tables_dir: str, window: TimeWindow
) -> DataFrame:
    return curated_rows(
        read_table(spark, tables_dir, "bronze_odds").filter(
            in_window_partitions(window)
        ),
        window,
    )


def _partition_aggregates() -> list[Column]:
    return [
        count("*").alias("row_count"),
        count_distinct("game_id").alias("games"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    ]
