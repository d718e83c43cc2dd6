"""Commands that build and maintain data lake tables."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from linelake.cli.options import (
    BRONZE,
    NOW,
    SILVER,
    SINCE,
    Command,
    option,
    settings_option,
)
from linelake.plans import compaction, corrections, curation
from linelake.sources.jdbc import Database, load_reference_snapshots


def curate(spark: SparkSession, args: Namespace) -> None:
    """Curate one window of Bronze into Silver."""
    curation.curate(spark, args.bronze, args.silver, args.since, args.now, args.config)


def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Backfill missed hourly runs in a single pass."""
    curation.backfill_hours(
        spark, args.bronze, args.silver, args.since, args.now, args.config
    )


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Reprocess a window of landed Bronze data and overwrite that window in Silver."""
    curation.rebuild_window(
        spark, args.bronze, args.silver, args.since, args.now, args.config
    )


def upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert a window of Bronze into Silver, deduplicating by ID across the whole table."""
    corrections.upsert_window(
        spark, args.bronze, args.silver, args.since, args.now, args.config
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in Silver."""
    compaction.compact(args.config.silver_table(spark, args.silver), args.file_bytes)


def export(spark: SparkSession, args: Namespace) -> None:
    """Export the full Silver table to a single directory for downstream consumers."""
    compaction.export_files(
        args.config.silver_table(spark, args.silver).read(), args.to, args.max_files
    )


def load_reference(spark: SparkSession, args: Namespace) -> None:
    """Snapshot the games and rosters tables from a relational database."""
    database = Database(args.url, dict(args.property))
    load_reference_snapshots(
        spark, database, args.to, args.games_table, args.rosters_table
    )


_WINDOW_OPTIONS = (BRONZE, SILVER, SINCE, NOW)
_DESTINATION_OPTION = option(
    "--to", "the folder to write", required=True, metavar="PATH"
)
_FILE_BYTES_OPTION = option(
    "--file-bytes",
    "the file size to aim for",
    type=int,
    default=compaction.TARGET_FILE_BYTES,
)
_MAX_FILES_OPTION = option(
    "--max-files", "the most files to write (default: no cap)", type=int, default=0
)
_JDBC_OPTIONS = (
    option("--url", "the store's JDBC address", required=True),
    settings_option("--property", "a JDBC connection property"),
    option("--games-table", "the table of games", default="games"),
    option("--rosters-table", "the table of rosters", default="rosters"),
)

COMMANDS = (
    Command("curate", curate, _WINDOW_OPTIONS),
    Command("catch-up", catch_up, _WINDOW_OPTIONS),
    Command("rebuild", rebuild, _WINDOW_OPTIONS),
    Command("upsert", upsert, _WINDOW_OPTIONS),
    Command("compact", compact, (SILVER, _FILE_BYTES_OPTION)),
    Command("export", export, (SILVER, _DESTINATION_OPTION, _MAX_FILES_OPTION)),
    Command("load-reference", load_reference, (*_JDBC_OPTIONS, _DESTINATION_OPTION)),
)
