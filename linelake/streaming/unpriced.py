"""Alert on vendor quotes that were not priced in time.

A stream-stream outer join would drop late records and never emit the final unmatched quotes.
Instead, unmatched quotes are stored in a table, where late-arriving prices can still match them.
They become alerts when `settle` is called with a time up to which both streams are complete. A matching
price read after that retracts the alert, so the final alerts do not depend on when records arrive.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from linelake.functions.times import (
    EPOCH,
    MICROSECOND,
    MILLISECOND,
    instant,
    shift_timestamp,
    slot_index,
    utc_date,
    utc_date_hour,
)
from linelake.monitoring.latency import TARGET_MS
from linelake.operators.cleaning import derive_partition_columns, filter_required
from linelake.operators.joins import null_safe_join
from linelake.operators.stages import INGEST, PUBLIC
from linelake.schemas import (
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    STRING,
    TIMESTAMP,
    table_schema,
)
from linelake.sources.batch_table import BatchTable
from linelake.sources.folder_table import PartitionedTable
from linelake.sources.storage import empty_dataframe
from linelake.sources.topics import TopicStore
from linelake.streaming.runner import parse_batch_id, start_staged_batches

_QUOTES_SCHEMA = table_schema(
    POSITION_SCHEMA, event_id=STRING, game_id=STRING, sent_ts=TIMESTAMP, dt=STRING
)
_PRICED_EVENTS_SCHEMA = table_schema(event_id=STRING, sent_ts=TIMESTAMP, hour=STRING)


@dataclass(frozen=True)
class UnpricedQuoteDetector:
    """Detects quotes whose event was not priced before the `within` timeout. Its tables are stored under `root`."""

    spark: SparkSession
    root: str
    within: timedelta = TARGET_MS * MILLISECOND

    def __post_init__(self) -> None:
        if self.within > timedelta(hours=1):
            raise ValueError("`within` may be an hour at most")

    @property
    def alerts(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.root}/alerts", _QUOTES_SCHEMA, ("dt",)
        )

    @property
    def waiting(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.root}/waiting", _QUOTES_SCHEMA, ("dt",)
        )

    @property
    def answers(self) -> BatchTable:
        return BatchTable(
            self.spark,
            f"{self.root}/answers",
            _PRICED_EVENTS_SCHEMA,
            ("event_id", "sent_ts"),
            "hour",
        )

    def start(
        self,
        vendor_topics: TopicStore,
        internal_topics: TopicStore,
        checkpoint: str,
        every: timedelta | None = None,
        allowed_lateness: timedelta | None = None,
    ) -> StreamingQuery:
        """Start matching quotes to prices.

        If `allowed_lateness` is set, each batch also calls `settle` with its latest timestamp minus that duration.
        """
        events_df = INGEST.valid(
            vendor_topics.stream(self.spark, INGEST.source.leagues)
        )
        prices_df = PUBLIC.valid(
            internal_topics.stream(self.spark, PUBLIC.source.leagues)
        )

        def tag_records(df: DataFrame, is_quote: bool) -> DataFrame:
            tagged_df = df.withColumns(
                {"sent_ts": col("record_ts"), "asks": lit(is_quote)}
            )
            return filter_required(tagged_df, ["event_id"]).select(
                *POSITION_COLUMNS, "event_id", "game_id", "sent_ts", "asks"
            )

        combined_df = tag_records(
            events_df.filter(col("event_type") == "quote"), is_quote=True
        ).unionByName(tag_records(prices_df, is_quote=False))

        def process_batch(batch: DataFrame, batch_name: str) -> None:
            self.add(batch, batch_name)
            if allowed_lateness is not None:
                self._settle_behind(batch, allowed_lateness)

        return start_staged_batches(
            derive_partition_columns(combined_df, "sent_ts"),
            process_batch,
            checkpoint,
            every,
        )

    def add(self, records_df: DataFrame, batch: str) -> None:
        """Apply a batch of quotes and prices to the tables. This operation is idempotent."""
        self.waiting.recover()
        self.alerts.recover()
        quotes_df = records_df.filter("asks").select(_QUOTES_SCHEMA.names)
        prices_df = records_df.filter(~col("asks"))
        self.answers.put(
            prices_df.withColumn("hour", utc_date_hour("sent_ts")),
            parse_batch_id(batch),
        )
        affected_dates = array(
            utc_date("sent_ts"), utc_date(shift_timestamp("sent_ts", -self.within))
        )
        partitions = self.waiting.folders_of(
            records_df.select(explode(affected_dates).alias("dt"))
        )
        if not partitions:
            return
        # Look up stored prices only for the new quotes' hours. Older quotes only need checking against the new prices.
        candidate_hours = array(
            utc_date_hour("sent_ts"),
            utc_date_hour(shift_timestamp("sent_ts", self.within)),
        )
        hours = self.answers.periods_of(
            quotes_df.select(explode(candidate_hours).alias("hour"))
        )
        stored_prices_df = self.answers.read(hours, among=quotes_df.select("event_id"))
        candidate_prices_df = stored_prices_df.unionByName(
            prices_df, allowMissingColumns=True
        )
        self.waiting.rewrite(
            self._unanswered(
                self.waiting.read(partitions).union(quotes_df).distinct(),
                candidate_prices_df,
            ),
            covering=partitions,
        )
        if self.alerts.exists():
            self.alerts.rewrite(
                self._unanswered(self.alerts.read(partitions), prices_df),
                covering=partitions,
            )

    def settle(self, complete_until: datetime | None = None) -> None:
        """Alert once on each pending quote that timed out by `complete_until`. None means the streams have ended."""
        self.waiting.recover()
        expired_df = self.waiting.read()
        if complete_until is not None:
            expired_df = expired_df.filter(
                col("sent_ts") <= instant(complete_until - self.within)
            )
        if partitions := self.waiting.folders_of(expired_df):
            self.alerts.append(
                null_safe_join(
                    expired_df,
                    self.alerts.read(partitions).select(*POSITION_COLUMNS),
                    POSITION_COLUMNS,
                    "left_anti",
                )
            )
            self.waiting.replace_rows(
                expired_df,
                empty_dataframe(self.spark, _QUOTES_SCHEMA),
                POSITION_COLUMNS,
            )

    def _settle_behind(self, batch: DataFrame, allowed_lateness: timedelta) -> None:
        """Call `settle` with the batch's latest timestamp minus `allowed_lateness`.

        The timestamp is capped at wall-clock time so that producer clock skew cannot push the cutoff into the future.
        """
        latest_micros = batch.agg(F.max(unix_micros("sent_ts"))).first()[0]
        if latest_micros is not None:
            self.settle(
                min(EPOCH + latest_micros * MICROSECOND, datetime.now(UTC))
                - allowed_lateness
            )

    def _unanswered(self, quotes_df: DataFrame, prices_df: DataFrame) -> DataFrame:
        """Return the quotes with no matching price before the timeout.

        It is enough to check the last price in the quote's time bucket and the first in the next, so
        each quote is compared with at most two timestamps, however many prices its event has.
        """
        bucket = slot_index("sent_ts", self.within)
        bucket_offset = col("step")
        sent_ts = col("sent_ts")
        candidates_df = (
            prices_df.withColumn("step", explode(lit([0, 1])))
            .groupBy("event_id", (bucket - bucket_offset).alias("slot"))
            .agg(
                F.max(when(bucket_offset == 0, sent_ts)).alias("last_here"),
                F.min(when(bucket_offset == 1, sent_ts)).alias("first_next"),
            )
        )
        is_priced_in_time = (col("last_here") >= sent_ts) | (
            col("first_next") < shift_timestamp(sent_ts, self.within)
        )
        return null_safe_join(
            quotes_df.withColumn("slot", bucket),
            candidates_df,
            ["event_id", "slot"],
            "left_anti",
            is_priced_in_time,
        )
