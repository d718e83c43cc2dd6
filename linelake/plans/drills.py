"""Fault injection for recovery drills: interrupt a table write to verify that a restart loses no data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from linelake.operators.joins import null_safe_join
from linelake.sources.folder_table import (
    LayoutTransform,
    PartitionValues,
    PartitionedTable,
)


class WriteInterrupted(Exception):
    """Raised to simulate a failure partway through a write."""


class InterruptedTable(PartitionedTable):
    """A table that publishes the first partition of a write and then fails, leaving the others unchanged."""

    @classmethod
    def over(cls, table: PartitionedTable) -> InterruptedTable:
        return cls(
            table.spark, table.root, table.schema, table.folder_columns, table.max_files
        )

    def publish(
        self,
        df: DataFrame,
        emptied: Iterable[PartitionValues] = (),
        arrange: LayoutTransform | None = None,
    ) -> None:
        first_partition = (
            df.select(*self.folder_columns).orderBy(*self.folder_columns).limit(1)
        )
        super().publish(
            null_safe_join(df, first_partition, self.folder_columns, "left_semi")
        )
        raise WriteInterrupted(f"stopped while writing {self.root}")
