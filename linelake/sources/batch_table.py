"""A table written by a single stream, with write cost proportional to micro-batch size rather than table size.

Each batch writes its own directory, and compaction is tiered: every 16th batch also merges the
previous 15 batches, every 256th also merges the previous 15 compacted directories, and so on. This
keeps write amplification low and leaves few directories to read. A directory is reused only after
its rows have been compacted into another, so failed writes lose no data and retries are idempotent.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from linelake.operators.dedupe import first_per_key
from linelake.operators.joins import null_safe_join
from linelake.schemas import BIGINT, table_schema
from linelake.sources import storage

# Highest compaction level, which bounds the work done by any single batch.
_MAX_LEVEL = 3


@dataclass(frozen=True)
class BatchTable:
    """A keyed table in which later batches supersede earlier ones. `period` names a day or hour partition column."""

    spark: SparkSession
    root: str
    schema: StructType
    keys: tuple[str, ...]
    period: str | None = None
    fold: int = 16

    def read(
        self,
        periods: Collection[str] | None = None,
        among: DataFrame | None = None,
        before: int | None = None,
    ) -> DataFrame:
        """Return the latest row per key, optionally limited to `periods` and to rows that match `among`.

        All rows for a key must have the same period and the same values in the columns of `among`.
        When deriving a batch from the result, pass its ID as `before` to exclude the directory it will overwrite.
        """
        period_glob = (
            "" if periods is None else f"/{self.period}={{{','.join(periods)}}}"
        )
        paths = (
            storage.glob_paths(self.spark, self.root, f"fold=*{period_glob}")
            if periods is None or periods
            else []
        )
        if before is not None:
            paths = [
                path
                for path in paths
                if self._folder(before)[1] not in path.split("/")[-2:]
            ]
        df = self._stored(paths)
        filtered_df = (
            df
            if among is None
            else null_safe_join(df, among, among.columns, "left_semi")
        )
        return self._latest(filtered_df).drop("batch")

    def periods_of(self, df: DataFrame) -> set[str]:
        return {period for (period,) in df.select(self.period).distinct().collect()}

    def folds_at(self, batch_id: int) -> bool:
        return (batch_id + 1) % self.fold == 0

    def put(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch. IDs increase from 0, and those that trigger compaction (`folds_at`) must not be skipped."""
        level, dir_name = self._folder(batch_id)
        df = df.select(*self.schema.names, lit(batch_id).cast("bigint").alias("batch"))
        if level:
            lower_levels_df = self._stored(
                storage.glob_paths(self.spark, self.root, f"fold=[0-{level - 1}]_*")
            )
            df = self._latest(
                df.unionByName(
                    lower_levels_df.filter(col("batch") > batch_id - self.fold**level)
                )
            )
        partition_cols = [self.period] if self.period else []
        output_df = (
            df.hint("rebalance", *partition_cols).sortWithinPartitions(
                *partition_cols, *self.keys
            )
            if partition_cols
            else df
        )
        writer = output_df.write.options(
            partitionOverwriteMode="static", compression="zstd"
        )
        writer.parquet(
            f"{self.root}/{dir_name}", mode="overwrite", partitionBy=partition_cols
        )

    def _folder(self, batch_id: int) -> tuple[int, str]:
        """Return the compaction level and directory name for a batch."""
        level, slot = 0, batch_id + 1
        while slot % self.fold == 0 and level < _MAX_LEVEL:
            level, slot = level + 1, slot // self.fold
        return (
            level,
            f"fold={level}_{slot if level == _MAX_LEVEL else slot % self.fold}",
        )

    def _stored(self, paths: list[str]) -> DataFrame:
        return storage.read_partitions(
            self.spark, self.root, paths, table_schema(self.schema, batch=BIGINT)
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self.keys, [desc("batch")])
