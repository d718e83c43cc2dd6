"""Compact small files into fewer, larger files without changing the data."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, pmod

from linelake.operators.joins import null_safe_join, row_hash
from linelake.sources import storage
from linelake.sources.folder_table import PartitionValues, PartitionedTable

TARGET_FILE_BYTES = 256 * 1024 * 1024

# File and directory names that Spark creates in an unpartitioned write.
_EXPORT_ENTRY = re.compile(r"\.?(_SUCCESS|part-.*\.parquet)(\.crc)?|_temporary")


def compute_file_stats(
    table: PartitionedTable, partitions: Iterable[PartitionValues] = ((),)
) -> DataFrame:
    """Return the file count and total size in bytes of each partition."""
    by_partition = table.files(partitions).groupBy(*table.folder_columns)
    return by_partition.agg(count("*").alias("files"), F.sum("length").alias("bytes"))


def compact(
    table: PartitionedTable, target_file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Rewrite only the partitions that have more files than their size requires.

    Compaction reduces a partition's size, so partitions rewritten as multiple files are checked
    again until the file count stops decreasing.
    """
    table.recover()
    previous_file_count, partitions = math.inf, {()}
    while True:
        stats = compute_file_stats(table, partitions).withColumn(
            "wanted", ceil(col("bytes") / target_file_bytes)
        )
        with storage.staged(stats.filter(col("files") > col("wanted"))) as fragmented:
            file_count, total_target_files, max_target_files = fragmented.agg(
                F.sum("files"), F.sum("wanted"), F.max("wanted")
            ).first()
            if not total_target_files or file_count >= previous_file_count:
                return
            partitions = table.folders_of(fragmented)
            _compact_partitions(table, partitions, fragmented, total_target_files)
        if max_target_files == 1:
            return
        previous_file_count = file_count


def export_files(df: DataFrame, folder: str, max_files: int = 0) -> None:
    """Write `df` as at most `max_files` zstd Parquet files (0 for no limit), overwriting any previous export.

    Raises ValueError if the folder contains anything else, so a wrong path cannot overwrite a table.
    """
    entries = [
        path.rpartition("/")[2]
        for path in storage.glob_paths(df.sparkSession, folder, "*")
    ]
    if unexpected := [name for name in entries if not _EXPORT_ENTRY.fullmatch(name)]:
        raise ValueError(f"{folder} is not an earlier export: it holds {unexpected[0]}")
    output_df = df.coalesce(max_files) if max_files > 0 else df
    output_df.write.option("maxRecordsPerFile", 0).parquet(
        folder, mode="overwrite", compression="zstd"
    )


def _compact_partitions(
    table: PartitionedTable,
    partitions: set[PartitionValues],
    stats: DataFrame,
    total_target_files: int,
) -> None:
    """Rewrite each partition, distributing its rows by hash across its target number of files."""

    def repartition_for_write(df: DataFrame) -> DataFrame:
        with_targets = null_safe_join(
            df, stats.select(*table.folder_columns, "wanted"), table.folder_columns
        )
        return with_targets.repartition(
            2 * total_target_files, *table.folder_columns, pmod(row_hash(df), "wanted")
        )

    table.rewrite(table.read(partitions), arrange=repartition_for_write)
