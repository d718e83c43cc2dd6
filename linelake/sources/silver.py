"""Silver: normalized updates partitioned by league/dt, with event_uid unique within each partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from linelake.functions.casts import empty_to_null
from linelake.operators.cleaning import derive_partition_columns
from linelake.schemas import SILVER, STRING, table_schema
from linelake.sources.folder_table import PartitionedTable

SILVER_PARTITION_COLUMNS = ("league", "dt")


def silver_table(
    spark: SparkSession,
    root: str,
    folder_columns: Sequence[str] = SILVER_PARTITION_COLUMNS,
    max_files: int = 0,
) -> PartitionedTable:
    """Return the Silver table at `root`. It can be partitioned by any of its columns, as well as by `hour`."""
    schema = table_schema(SILVER, hour=STRING) if "hour" in folder_columns else SILVER
    if unknown_columns := set(folder_columns) - set(schema.names):
        raise ValueError(
            f"Silver has no columns {sorted(unknown_columns)} to make folders of"
        )
    return PartitionedTable(spark, root, schema, tuple(folder_columns), max_files)


def nullify_empty_league(updates: DataFrame) -> DataFrame:
    """Convert an empty league to null. Both map to the same partition, so comparisons must treat them as equal."""
    return updates.withColumn("league", empty_to_null("league"))


def with_event_partitions(
    updates: DataFrame, table: PartitionedTable | None = None
) -> DataFrame:
    """Derive the dt partition column, and hour if the table has it, from the event time."""
    return derive_partition_columns(
        updates, "event_ts", (table.schema if table else SILVER).names
    )
