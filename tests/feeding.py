"""Test harness that publishes synthetic records to a streaming job and exercises restarts and batch replay."""

from __future__ import annotations

from linelake.sources.topics import FolderTopics
from tests.building import records


class StreamHarness:
    """Manages the source topics, checkpoint and output directory of a streaming job under test."""

    def __init__(self, spark, folder) -> None:
        self._spark = spark
        self._commits = folder / "checkpoint" / "commits"
        self._deliveries = 0
        self.topics = FolderTopics(str(folder / "source"))
        self.checkpoint = str(folder / "checkpoint")
        self.out = str(folder / "out")

    def deliver(self, *rows: dict) -> None:
        self._deliveries += 1
        self.topics.publish(records(self._spark, rows), str(self._deliveries))

    def play(self, start_query, *batches: list[dict]) -> None:
        """Run the job after publishing each batch, then delete the last commit and restart to replay that batch."""
        for rows in batches:
            self.deliver(*rows)
            start_query().awaitTermination()
        last_batch_id = max(
            int(path.name) for path in self._commits.iterdir() if path.name.isdigit()
        )
        for path in self._commits.glob(f"*{last_batch_id}*"):
            path.unlink()
        start_query().awaitTermination()
