"""Queries that run each batch source and sink against a full table from the tables directory."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from linelake.functions.times import instant
from linelake.sources import bronze
from linelake.sources.catalog import (
    SILVER_TABLE,
    query_external_table,
    register_external_table,
)
from linelake.sources.silver import silver_table, nullify_empty_league
from linelake.sources.storage import new_scratch_path
from linelake.sources.tables import (
    BRONZE_WINDOW,
    write_bronze_layout,
    write_silver_layout,
    read_table,
    read_tables,
    table_path,
)
from linelake.windows import TimeWindow


def scan_bronze_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan a time window of Bronze partitioned by league/dt/hour."""
    root = write_bronze_layout(read_table(spark, tables_dir, "bronze_odds"))
    return bronze.scan_bronze(spark, root, BRONZE_WINDOW, bronze.TEXT_LAYOUT)


def scan_bronze_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan a time window of legacy Bronze partitioned by league/dt."""
    root = write_bronze_layout(
        read_table(spark, tables_dir, "bronze_legacy"), bronze.LEGACY_LAYOUT
    )
    return bronze.scan_bronze(spark, root, BRONZE_WINDOW, bronze.LEGACY_LAYOUT)


def scan_since_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count rows per overlapping Bronze dt/hour partition for five relative and absolute time windows."""
    root = write_bronze_layout(read_table(spark, tables_dir, "bronze_odds"))

    def scan_window(since: str) -> DataFrame:
        window = TimeWindow.since(since, now="2025-09-11T11:10:00Z")
        bounds = instant(window.start).alias("window_start"), instant(window.end).alias(
            "window_end"
        )
        bronze_df = bronze.scan_bronze(spark, root, window, bronze.TEXT_LAYOUT)
        return bronze_df.select(lit(since).alias("since"), "dt", "hour", *bounds)

    scans = map(
        scan_window,
        ["hour-1", "hour-12", "day-1", "day-3", "2025-09-08T14:30:00+02:00"],
    )
    df = reduce(DataFrame.unionByName, scans)
    return df.groupBy(df.columns).agg(count("*").alias("row_count"))


def read_evolved_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read current and legacy Bronze with a common schema. Rows that predate `model_version` default to 'v0'."""
    roots = [table_path(tables_dir, name) for name in ("bronze_odds", "bronze_legacy")]
    return bronze.read_evolved_schema(spark, roots, defaults={"model_version": "v0"})


def sink_silver_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write Silver with a custom partition order (dt, then league) and read it back."""
    table = silver_table(
        spark, new_scratch_path(spark, "silver"), folder_columns=("dt", "league")
    )
    table.overwrite_folders(
        nullify_empty_league(read_table(spark, tables_dir, "silver_odds"))
    )
    return table.read()


def silver_external_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate updates by league, day and market using SQL on an external Silver table.

    The last day is appended after the table is registered.
    """
    df = nullify_empty_league(read_table(spark, tables_dir, "silver_odds"))
    is_last_day = col("dt") == df.agg(F.max("dt")).first()[0]
    silver = write_silver_layout(df.filter(~is_last_day))
    register_external_table(spark, silver.root)
    silver.append(df.filter(is_last_day))
    return query_external_table(
        spark,
        f"""SELECT league, dt, market, count(*) AS updates, count(DISTINCT game_id) AS games,
                   min(event_ts) AS first_ts, max(event_ts) AS last_ts
            FROM {SILVER_TABLE}
            GROUP BY league, dt, market""",
    )
