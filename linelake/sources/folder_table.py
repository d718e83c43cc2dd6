"""A zstd-compressed Parquet table with Hive-style partitioning, updated one partition at a time.

Spark's dynamic partition overwrite deletes a partition before moving its replacement in, so a crash
between the two steps loses data. A rewrite therefore first stages the new partition contents in a
write-ahead journal that is hidden from readers. The next writer completes any interrupted rewrite
it finds there. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from linelake.functions.casts import empty_to_null
from linelake.operators.joins import null_safe_join
from linelake.sources import storage

# The partition column values that identify a partition. A prefix identifies a parent directory.
PartitionValues = tuple[str | None, ...]
# Distributes rows across write tasks, which determines which rows share a file.
LayoutTransform = Callable[[DataFrame], DataFrame]

# Schema of Spark's binaryFile source.
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class PartitionedTable:
    """A partitioned Parquet table. `max_files` limits write tasks, and thus files per partition (0 means no limit)."""

    spark: SparkSession
    root: str
    schema: StructType
    folder_columns: tuple[str, ...]
    max_files: int = 0

    def read(self, partitions: Iterable[PartitionValues] = ((),)) -> DataFrame:
        """Read the whole table or only the given partitions. Missing partitions are treated as empty."""
        paths = [self.path_of(partition) for partition in self._existing(partitions)]
        return storage.read_partitions(
            self.spark, self.root, paths, self.schema, self.folder_columns
        )

    def read_where(self, column: str, predicate: Callable[[str], bool]) -> DataFrame:
        """Read the partitions whose path value for `column` satisfies `predicate`, without listing files in others."""
        pattern = "/".join(
            f"{name}=*"
            for name in self.folder_columns[: self.folder_columns.index(column) + 1]
        )
        paths = [
            path
            for path in storage.glob_paths(self.spark, self.root, pattern)
            if predicate(path.rpartition("=")[2])
        ]
        return storage.read_partitions(
            self.spark, self.root, paths, self.schema, self.folder_columns
        )

    def files(self, partitions: Iterable[PartitionValues] = ((),)) -> DataFrame:
        """List data files with their partition columns, `path` and `length` in bytes, without opening them."""
        schema = StructType(
            [
                *StructType.fromDDL(_FILE_LISTING_SCHEMA),
                *(self.schema[name] for name in self.folder_columns),
            ]
        )
        paths = [
            storage.literal_glob(self.path_of(partition))
            for partition in self._existing(partitions)
        ]
        if paths and storage.glob_paths(self.spark, self.root, "[!_.]*"):
            files_df = self.spark.read.load(
                paths, "binaryFile", schema, basePath=self.root
            )
        else:
            files_df = storage.empty_dataframe(self.spark, schema)
        return files_df.select(*self.folder_columns, "path", "length")

    def path_of(self, folder: PartitionValues) -> str:
        escaped = [
            storage.escape_partition_value(value or storage.NULL_PARTITION)
            for value in folder
        ]
        return "/".join(
            [
                self.root,
                *(
                    f"{column}={value}"
                    for column, value in zip(self.folder_columns, escaped)
                ),
            ]
        )

    def folders_of(self, df: DataFrame) -> set[PartitionValues]:
        """Return the partitions that `df` maps to. Collects one entry per partition, as Spark does on commit."""
        values_df = df.select(
            [
                empty_to_null(storage.safe_partition_value(name))
                for name in self.folder_columns
            ]
        )
        return {tuple(row) for row in values_df.distinct().collect()}

    def append(self, df: DataFrame) -> None:
        self.recover()
        self._writer(self._clustered(df)).mode("append").parquet(self.root)

    def overwrite_folders(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, discarding their existing rows. Other partitions are unchanged."""
        self.recover()
        self.publish(df)

    def merge(
        self, df: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Replace the partitions present in `df` with `combine(existing_rows, df)`.

        `df` is evaluated twice unless the table is new.
        """
        self.recover()
        if not self.exists():
            self.publish(df)
        elif affected_partitions := self.folders_of(df):
            if self._existing(affected_partitions):
                self.rewrite(
                    combine(
                        self.read(affected_partitions), df.select(self.schema.names)
                    )
                )
            else:
                self.publish(df)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Update or insert rows by key. An updated row must be in the same partition as the row it replaces."""
        self.merge(
            df,
            lambda old, new: null_safe_join(
                old, new.select(*keys), keys, "left_anti"
            ).unionByName(new),
        )

    def replace_rows(
        self, deletes_df: DataFrame, inserts_df: DataFrame, keys: Sequence[str]
    ) -> None:
        """Delete the rows that match `deletes_df` by key and insert `inserts_df` in a single rewrite."""
        self.recover()
        deletes_df = deletes_df.select(self.schema.names)
        inserts_df = inserts_df.select(self.schema.names)
        affected_partitions = (
            self.folders_of(deletes_df.unionByName(inserts_df))
            if self.exists()
            else set()
        )
        retained_df = null_safe_join(
            self.read(affected_partitions), deletes_df.select(*keys), keys, "left_anti"
        )
        self.rewrite(retained_df.unionByName(inserts_df), covering=affected_partitions)

    def rewrite(
        self,
        df: DataFrame,
        covering: Collection[PartitionValues] = (),
        arrange: LayoutTransform | None = None,
    ) -> None:
        """Overwrite partitions with `df`, which may be derived from them. Call `recover` before deriving `df`.

        Partitions in `covering` that receive no rows are truncated.
        """
        covering = self._existing(covering)
        entry = storage.ScratchFolder(self.spark, "rewrite", parent=self._journal)
        ready_marker = storage.ScratchFolder(self.spark, "ready", parent=entry.path)
        try:
            staged_df = storage.materialize(
                df.select(self.schema.names), f"{entry.path}/rows"
            )
            to_truncate = (
                set(covering) - self.folders_of(staged_df) if covering else set()
            )
            storage.write_text(
                self.spark, f"{entry.path}/emptied.json", json.dumps(list(to_truncate))
            )
        except Exception:
            entry.remove()
            raise
        storage.make_folder(self.spark, ready_marker.path)
        self.publish(staged_df, to_truncate, arrange)
        # Remove the marker first so that a partially deleted journal entry never appears ready.
        ready_marker.remove()
        entry.remove()

    def recover(self) -> None:
        """Complete interrupted rewrites. Other runs own these journal entries, so they are marked done, not deleted."""
        for marker_path in storage.glob_paths(
            self.spark, self._journal, "rewrite-*/ready-*"
        ):
            entry_path = marker_path.rpartition("/")[0]
            if not storage.exists(self.spark, f"{entry_path}/done"):
                staged_df = self.spark.read.schema(self.schema).parquet(
                    storage.literal_glob(f"{entry_path}/rows")
                )
                self.publish(
                    staged_df,
                    json.loads(
                        storage.read_text(self.spark, f"{entry_path}/emptied.json")
                    ),
                )
                storage.write_text(self.spark, f"{entry_path}/done")

    def publish(
        self,
        df: DataFrame,
        to_truncate: Iterable[PartitionValues] = (),
        arrange: LayoutTransform | None = None,
    ) -> None:
        """Overwrite and truncate partitions, making the changes visible to readers. This step is idempotent."""
        writer = self._writer((arrange or self._clustered)(df))
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.root
        )
        for partition in to_truncate:
            empty_df = storage.empty_dataframe(self.spark, self.schema).drop(
                *self.folder_columns
            )
            empty_df.write.parquet(
                self.path_of(partition), mode="overwrite", compression="zstd"
            )

    def exists(self) -> bool:
        return storage.exists(self.spark, self.root)

    @property
    def _journal(self) -> str:
        """The journal path, hidden from readers by its leading underscore.

        An unpartitioned table is overwritten in full, so its journal is stored outside the table root.
        """
        return (
            f"{self.root}/_journal"
            if self.folder_columns
            else f"{self.root.rstrip('/')}_journal"
        )

    def _existing(self, partitions: Iterable[PartitionValues]) -> list[PartitionValues]:
        return [
            partition
            for partition in partitions
            if storage.exists(self.spark, self.path_of(partition))
        ]

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance so that each small partition gets one task and one file. Adaptive execution splits large ones."""
        df = df.hint("rebalance", *self.folder_columns)
        return df.coalesce(self.max_files) if self.max_files else df

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        encoded_df = storage.encode_partition_values(
            df.select(self.schema.names), self.folder_columns
        )
        return encoded_df.write.partitionBy(*self.folder_columns).option(
            "compression", "zstd"
        )
