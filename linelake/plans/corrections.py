"""Keep one current row per update, even when a correction changes its league or day.

A merge only reads the partitions it writes to, so such a correction leaves a stale row in another
partition. Readers can filter out stale rows with a view, or an upsert can delete them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number, when

from linelake.config import CurationConfig
from linelake.operators.cleaning import normalize
from linelake.operators.dedupe import (
    RECENCY_ORDER,
    dedupe_latest,
    dedupe_latest_with_aggregates,
)
from linelake.operators.joins import null_safe_join
from linelake.plans.curation import DEFAULT_CONFIG, clean_updates
from linelake.sources.bronze import scan_bronze
from linelake.sources.folder_table import PartitionedTable
from linelake.sources.silver import with_event_partitions
from linelake.sources.storage import staged, decode_partition_values
from linelake.windows import DEFAULT_SINCE, TimeWindow

LATEST_VIEW = "odds_silver_latest"


def create_latest_view(silver: DataFrame, name: str = LATEST_VIEW) -> DataFrame:
    """Create and return a temp view of the latest row per event_uid, with its stored version count."""
    dedupe_latest_with_aggregates(
        decode_partition_values(silver), stored_versions=count("*")
    ).createOrReplaceTempView(name)
    return silver.sparkSession.table(name)


def upsert_window(
    spark: SparkSession,
    bronze_root: str | None = None,
    silver_root: str | None = None,
    since: str = DEFAULT_SINCE,
    now: datetime | str | None = None,
    config: CurationConfig = DEFAULT_CONFIG,
) -> PartitionedTable:
    """Upsert the window's Bronze partitions, including all late-arriving rows, and return the Silver table."""
    config = config.with_roots(bronze_root, silver_root)
    silver = config.silver_table(spark)
    scanned = scan_bronze(
        spark, config.bronze_root, TimeWindow.since(since, now), config.bronze
    )
    upsert_updates(
        silver, with_event_partitions(clean_updates(scanned, config), silver)
    )
    return silver


def upsert_updates(silver: PartitionedTable, updates: DataFrame) -> None:
    """Upsert updates, keeping only the latest row per event_uid across all partitions.

    The full-table scan reads only IDs, and only rows with conflicting IDs are compared. A
    partition is rewritten only if a row is added to it or removed from it.
    """
    silver.recover()
    with (
        staged(dedupe_latest(updates).select(silver.schema.names)) as incoming,
        staged(_find_conflicting_ids(silver.read(), incoming)) as ids,
        staged(
            _find_superseded_rows(
                _read_conflicting_rows(silver, ids),
                null_safe_join(incoming, ids, ["event_uid"], "left_semi"),
            )
        ) as superseded,
    ):
        to_insert = null_safe_join(
            incoming,
            superseded.filter("is_new").select("event_uid"),
            ["event_uid"],
            "left_anti",
        )
        silver.replace_rows(
            superseded.filter(~col("is_new")),
            to_insert,
            ["event_uid", *silver.folder_columns],
        )


def get_latest_across_generations(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Return the latest valid row per event_uid across current and legacy Bronze, with `generation` and `in_both`."""
    current_rows = normalize(current).withColumn("is_current", lit(True))
    legacy_rows = normalize(legacy).withColumn("is_current", lit(False))
    latest = dedupe_latest_with_aggregates(
        current_rows.unionByName(legacy_rows),
        in_both=F.min("is_current") != F.max("is_current"),
    )
    generation = when(col("is_current"), "current").otherwise("legacy")
    return latest.withColumn("is_current", generation).withColumnRenamed(
        "is_current", "generation"
    )


def _read_conflicting_rows(silver: PartitionedTable, ids: DataFrame) -> DataFrame:
    """Read the existing rows with these IDs from only the partitions that contain them."""
    partitions = silver.folders_of(
        null_safe_join(silver.read(), ids, ["event_uid"], "left_semi")
    )
    return null_safe_join(silver.read(partitions), ids, ["event_uid"], "left_semi")


def _find_conflicting_ids(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the IDs that occur more than once across the existing and incoming rows."""
    ids = existing.select("event_uid").unionByName(incoming.select("event_uid"))
    return ids.groupBy("event_uid").count().filter(col("count") > 1).drop("count")


def _find_superseded_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return all but the latest row per ID. Existing rows win ties. Assumes IDs are unique within a partition."""
    candidates = existing.withColumn("is_new", lit(False)).unionByName(
        incoming.withColumn("is_new", lit(True))
    )
    rank = row_number().over(
        Window.partitionBy("event_uid").orderBy(*map(desc, RECENCY_ORDER), "is_new")
    )
    return candidates.withColumn("rank", rank).filter(col("rank") > 1).drop("rank")
