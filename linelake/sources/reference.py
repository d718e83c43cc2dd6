"""Game and roster reference data that long-running jobs can refresh without a restart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linelake.operators.enrichment import roster_timeline
from linelake.sources import storage
from linelake.sources.tables import read_tables


class ReferenceData:
    """Loads the latest complete snapshot subdirectory by name order, or `root` itself if there is none."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark, self._root = spark, root
        self._loaded: dict[str, tuple[DataFrame, DataFrame]] = {}

    def current(self) -> tuple[DataFrame, DataFrame]:
        """Return the games and the `roster_timeline`. Overlapping roster intervals are resolved once per snapshot."""
        marker = "rosters.parquet/_SUCCESS"
        snapshots = [
            path.removesuffix(f"/{marker}")
            for path in storage.glob_paths(self._spark, self._root, f"*/{marker}")
        ]
        latest_snapshot = max(snapshots, default=self._root)
        if latest_snapshot not in self._loaded:
            games, rosters = read_tables(
                self._spark, latest_snapshot, "games", "rosters"
            )
            self._loaded = {
                latest_snapshot: (games, storage.materialize(roster_timeline(rosters)))
            }
        return self._loaded[latest_snapshot]
