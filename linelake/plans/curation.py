"""Curate Bronze into Silver: scan a window, normalize, keep the latest version, merge into daily partitions.

Each run merges into the affected partitions instead of overwriting them, because an hourly run
would otherwise erase the day's earlier hours. Runs are therefore idempotent and may overlap or
run out of order. Use overlapping windows to pick up late-arriving rows.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, lit

from linelake.config import CurationConfig
from linelake.functions.times import DAY, HOUR, floor_time, folder_start
from linelake.operators.cleaning import (
    filter_event_window,
    filter_required,
    in_window,
    normalize,
    cast_to_updates,
    trim_ids,
)
from linelake.operators.dedupe import dedupe_latest
from linelake.operators.joins import null_safe_join
from linelake.operators.ordered import OrderedGroups
from linelake.sources.bronze import scan_bronze
from linelake.sources.folder_table import PartitionedTable
from linelake.sources.silver import with_event_partitions, nullify_empty_league
from linelake.sources.storage import staged
from linelake.windows import DEFAULT_SINCE, TimeWindow, as_utc

log = logging.getLogger(__name__)

DEFAULT_CONFIG = CurationConfig()


def curate(
    spark: SparkSession,
    bronze_root: str | None = None,
    silver_root: str | None = None,
    since: str = DEFAULT_SINCE,
    now: datetime | str | None = None,
    config: CurationConfig = DEFAULT_CONFIG,
) -> PartitionedTable:
    """Curate one window and return the Silver table. Explicit root paths override those in `config`."""
    return _run_curation(
        spark,
        config.with_roots(bronze_root, silver_root),
        TimeWindow.since(since, now),
        curated_rows,
    )


def backfill_hours(
    spark: SparkSession,
    bronze_root: str | None = None,
    silver_root: str | None = None,
    since: str = DEFAULT_SINCE,
    now: datetime | str | None = None,
    config: CurationConfig = DEFAULT_CONFIG,
) -> PartitionedTable:
    """Backfill the window in one scan and one write, with the same result as a separate run per hour."""
    if not config.bronze.is_hourly:
        raise ValueError(
            "catching up hour by hour needs a Bronze layout with hour folders"
        )
    return _run_curation(
        spark,
        config.with_roots(bronze_root, silver_root),
        TimeWindow.since(since, now),
        hourly_rows,
    )


def rebuild_window(
    spark: SparkSession,
    bronze_root: str | None = None,
    silver_root: str | None = None,
    since: str = DEFAULT_SINCE,
    now: datetime | str | None = None,
    config: CurationConfig = DEFAULT_CONFIG,
) -> PartitionedTable:
    """Curate a window and replace all Silver rows in that window with the result.

    Unlike `curate`, this removes stale rows left by corrections that changed the league or day.
    Intended for Bronze tables partitioned by event time, as written by the landing stream, where
    the window's partitions contain every row in the window.
    """
    config = config.with_roots(bronze_root, silver_root)
    window = TimeWindow.since(since, now)
    return _run_curation(
        spark, config, window, curated_rows, partial(replace_window, window=window)
    )


def clean_updates(
    raw: DataFrame, config: CurationConfig = DEFAULT_CONFIG, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the valid Bronze rows, with their values normalized for Silver."""
    updates = nullify_empty_league(normalize(raw, keep, config.epoch_unit))
    return trim_ids(updates) if config.trim_ids else updates


def curated_rows(
    scanned: DataFrame,
    window: TimeWindow,
    config: CurationConfig = DEFAULT_CONFIG,
    silver: PartitionedTable | None = None,
) -> DataFrame:
    """Return the latest version of each update if it is in the window, with no fallback to older versions."""
    return with_event_partitions(
        filter_event_window(dedupe_latest(clean_updates(scanned, config)), window),
        silver,
    )


def hourly_rows(
    scanned: DataFrame,
    window: TimeWindow,
    config: CurationConfig,
    silver: PartitionedTable,
) -> DataFrame:
    """Return the rows that separate runs would keep, each reading one hourly partition with that hour as its window.

    A single shuffle by ID serves deduplication both within and across runs. It has no map-side
    aggregation, so skewed IDs are first reduced to one row per hour.
    """
    run_key = ("event_uid", "dt", "hour")
    # Late rows are never kept and never supersede a kept row. Rows from a later hour can, so they must be included.
    updates = clean_updates(scanned, config, keep=("dt", "hour")).filter(
        col("event_ts") >= folder_start()
    )
    id_groups = _group_by_event_uid(scanned, config)
    if id_groups.is_sliced:
        updates = updates.filter(~id_groups.is_large).unionByName(
            dedupe_latest(updates.filter(id_groups.is_large), run_key)
        )
    latest_per_run = dedupe_latest(updates.repartition("event_uid"), run_key)
    on_time = filter_event_window(
        latest_per_run.filter(floor_time("event_ts", HOUR) == folder_start()), window
    )
    return dedupe_per_partition(silver, on_time)


def dedupe_per_partition(silver: PartitionedTable, updates: DataFrame) -> DataFrame:
    return dedupe_latest(updates, ("event_uid", *silver.folder_columns))


def merge_updates(silver: PartitionedTable, updates: DataFrame) -> None:
    """Merge updates, which must be unique per ID and partition. A stale version never replaces a newer row."""
    with (
        staged(updates, silver.spark) if silver.exists() else nullcontext(updates)
    ) as incoming:
        silver.merge(
            incoming,
            lambda old, new: dedupe_per_partition(silver, old.unionByName(new)),
        )


def append_updates(silver: PartitionedTable, updates: DataFrame) -> None:
    """Like `merge_updates`, but for frequent small batches: rewrite only partitions with superseded rows.

    Other affected partitions get one new file, which `compact` merges later. Duplicates and stale versions are skipped.
    """
    silver.recover()
    if not silver.exists():
        silver.publish(updates)
        return
    keys = ("event_uid", *silver.folder_columns)
    with staged(updates.select(silver.schema.names), silver.spark) as incoming:
        existing = null_safe_join(
            silver.read(silver.folders_of(incoming)),
            incoming.select(*keys),
            keys,
            "left_semi",
        )
        candidates = existing.withColumn("is_new", lit(False)).unionByName(
            incoming.withColumn("is_new", lit(True))
        )
        flagged = candidates.withColumn(
            "supersedes", count("*").over(Window.partitionBy(*keys)) > 1
        )
        with staged(
            dedupe_latest(flagged, keys, then=["is_new"]).filter("is_new")
        ) as changes:
            if partitions_to_rewrite := silver.folders_of(changes.filter("supersedes")):
                partition_keys = (
                    changes.filter("supersedes")
                    .select(*silver.folder_columns, "is_new")
                    .distinct()
                )
                to_merge = null_safe_join(
                    changes, partition_keys, partition_keys.columns, "left_semi"
                ).select(silver.schema.names)
                silver.rewrite(
                    dedupe_per_partition(
                        silver, silver.read(partitions_to_rewrite).unionByName(to_merge)
                    )
                )
                changes = null_safe_join(
                    changes, partition_keys, partition_keys.columns, "left_anti"
                )
            silver.append(changes)


def replace_window(
    silver: PartitionedTable, updates: DataFrame, window: TimeWindow
) -> None:
    """Merge updates into Silver after dropping existing rows whose event time is in the window."""
    silver.recover()
    if not silver.exists():
        silver.publish(updates)
        return
    with staged(updates.select(silver.schema.names), silver.spark) as incoming:
        is_date_partitioned = "dt" in silver.folder_columns
        existing = (
            silver.read_where("dt", lambda day: window.overlaps(as_utc(day), DAY))
            if is_date_partitioned
            else silver.read()
        )
        stale = existing.filter(in_window(window))
        affected_partitions = silver.folders_of(stale.unionByName(incoming))
        outside_window = silver.read(affected_partitions).filter(~in_window(window))
        silver.rewrite(
            dedupe_per_partition(silver, outside_window.unionByName(incoming)),
            covering=affected_partitions,
        )


def _group_by_event_uid(scanned: DataFrame, config: CurationConfig) -> OrderedGroups:
    """Group Bronze rows by normalized event_uid. Sampling the groups does not parse timestamps or prices."""
    df = filter_required(
        cast_to_updates(scanned, ("dt", "hour"), config.epoch_unit), ["event_uid"]
    )
    return OrderedGroups(
        trim_ids(df) if config.trim_ids else df, ["event_uid"], ["dt", "hour"]
    )


def _run_curation(
    spark: SparkSession,
    config: CurationConfig,
    window: TimeWindow,
    transform: Callable[
        [DataFrame, TimeWindow, CurationConfig, PartitionedTable], DataFrame
    ],
    write: Callable[[PartitionedTable, DataFrame], None] = merge_updates,
) -> PartitionedTable:
    silver = config.silver_table(spark)
    scanned = scan_bronze(spark, config.bronze_root, window, config.bronze)
    if scanned.isEmpty():
        silver.recover()
        log.info("No Bronze rows from %s to %s", window.start, window.end)
    else:
        write(silver, transform(scanned, window, config, silver))
        log.info("Curated %s to %s into %s", window.start, window.end, silver.root)
    return silver
