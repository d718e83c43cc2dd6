"""Alerts on sudden jumps in a market's implied probability.

A late price that falls between two others can raise two alerts and invalidate one. Prices are therefore
stored in a history table partitioned by event hour, and each batch recomputes alerts for the affected
time slots of each series. The alerts are the same regardless of how the prices were batched.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from linelake.functions.prices import (
    round_probability,
    implied_probability,
    is_valid_american_odds,
)
from linelake.functions.times import (
    MINUTE,
    shift_timestamp,
    slot_index,
    slot_start,
    utc_date,
    utc_date_hour,
)
from linelake.operators.cleaning import lowercase_categories
from linelake.operators.joins import null_safe_join
from linelake.operators.ordered import OrderedGroups, previous
from linelake.operators.stages import PUBLIC
from linelake.schemas import (
    BIGINT,
    DOUBLE,
    POSITION_SCHEMA,
    SERIES_KEYS,
    STRING,
    TIMESTAMP,
    table_schema,
)
from linelake.sources.batch_table import BatchTable
from linelake.sources.folder_table import PartitionedTable
from linelake.sources.storage import staged
from linelake.sources.topics import TopicStore
from linelake.streaming.hot_state import RECORD_ORDER
from linelake.streaming.runner import parse_batch_id, start_staged_batches

_PRICE_SCHEMA = table_schema(
    POSITION_SCHEMA, **dict.fromkeys(SERIES_KEYS, STRING), event_ts=TIMESTAMP
)
_TICKS_SCHEMA = table_schema(
    _PRICE_SCHEMA, ingest_ts=TIMESTAMP, odds=DOUBLE, slot=BIGINT, hour=STRING
)
_SERIES_SLOT_KEY = (*SERIES_KEYS, "slot")


def start_price_jumps(
    spark: SparkSession,
    source: TopicStore,
    root: str,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start price jump detection with the default thresholds, writing alerts under `root`."""
    return PriceJumpDetector(spark, root).start(source, checkpoint, every)


@dataclass(frozen=True)
class PriceJumpDetector:
    """Detects implied probability changes of at least `size` between consecutive prices at most `within` apart.

    Alerts and price history are stored in tables under `root`.
    """

    spark: SparkSession
    root: str
    size: float = 0.1
    within: timedelta = 5 * MINUTE

    def __post_init__(self) -> None:
        if timedelta(days=1) % self.within:
            raise ValueError("a day must be a whole multiple of `within`")

    @property
    def alerts(self) -> PartitionedTable:
        schema = table_schema(
            _PRICE_SCHEMA, previous_odds=DOUBLE, odds=DOUBLE, dt=STRING
        )
        return PartitionedTable(self.spark, f"{self.root}/alerts", schema, ("dt",))

    @property
    def history(self) -> BatchTable:
        return BatchTable(
            self.spark,
            f"{self.root}/history",
            _TICKS_SCHEMA,
            (*SERIES_KEYS, *RECORD_ORDER),
            "hour",
        )

    def start(
        self, source: TopicStore, checkpoint: str, every: timedelta | None = None
    ) -> StreamingQuery:
        prices = PUBLIC.valid(source.stream(self.spark, PUBLIC.source.leagues)).filter(
            is_valid_american_odds(col("odds"))
        )
        with_slots = prices.withColumns(
            {
                "slot": slot_index("event_ts", self.within),
                "hour": utc_date_hour("event_ts"),
            }
        )
        ticks = lowercase_categories(with_slots, ["market"]).select(_TICKS_SCHEMA.names)
        return start_staged_batches(ticks, self.add, checkpoint, every)

    def add(self, ticks: DataFrame, batch: str) -> None:
        """Idempotently upsert a batch of prices and recompute the affected alerts."""
        self.alerts.recover()
        self.history.put(ticks, parse_batch_id(batch))
        # A new price affects its own slot and the next. Recomputing them also requires the previous slot.
        slot, step = col("slot"), col("step")
        expanded = ticks.withColumn("step", explode(lit([-1, 0, 1]))).withColumn(
            "slot", slot + step
        )
        hours = self.history.periods_of(
            expanded.withColumn("hour", utc_date_hour(slot_start(slot, self.within)))
        )
        days = {(hour.rpartition("-")[0],) for hour in hours}
        affected_slots = expanded.filter(step >= 0).select(*_SERIES_SLOT_KEY).distinct()

        existing_alerts = self.alerts.read(days).withColumn(
            "slot", slot_index("event_ts", self.within)
        )
        unaffected_alerts = null_safe_join(
            existing_alerts, affected_slots, _SERIES_SLOT_KEY, "left_anti"
        ).drop("slot")
        with staged(
            self.history.read(
                hours, among=expanded.select(*_SERIES_SLOT_KEY).distinct()
            )
        ) as nearby_ticks:
            jumps = null_safe_join(
                self._jumps(nearby_ticks), affected_slots, _SERIES_SLOT_KEY, "left_semi"
            )
            self.alerts.rewrite(
                unaffected_alerts.unionByName(jumps.select(unaffected_alerts.columns)),
                covering=days,
            )

    def _jumps(self, ticks: DataFrame) -> DataFrame:
        with_previous = OrderedGroups(ticks, SERIES_KEYS, RECORD_ORDER).scan(
            before=previous("event_ts", "odds")
        )
        probability_delta = implied_probability(col("odds")) - implied_probability(
            col("before.odds")
        )
        is_within_interval = col("event_ts") <= shift_timestamp(
            "before.event_ts", self.within
        )
        jumps = with_previous.filter(
            is_within_interval
            & (F.abs(round_probability(probability_delta)) >= self.size)
        )
        return jumps.withColumns(
            {"previous_odds": col("before.odds"), "dt": utc_date("event_ts")}
        )
