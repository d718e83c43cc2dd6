"""Game state store for pricing quotes, with a lookup cost that doesn't grow with the history.

`hot` has one row per game with the few writes that determine its current state. It serves every quote
at or after the game's latest write. `history` is read only for late quotes, and only for the date
partitions in which the game has writes, so late quotes still get the exact point-in-time state.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    isnotnull,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from linelake.functions.times import utc_date
from linelake.operators.cleaning import conform_missing_columns, filter_required
from linelake.operators.joins import null_safe_join
from linelake.operators.ordered import OrderedGroups, last_before
from linelake.schemas import BIGINT, DOUBLE, INT, STRING, TIMESTAMP, table_schema
from linelake.sources.batch_table import BatchTable

# A game's writes are ordered by (state_ts, state_id).
_STATE_WRITE_SCHEMA = table_schema(
    state_ts=TIMESTAMP,
    state_id=BIGINT,
    status=STRING,
    period_no=INT,
    share_left=DOUBLE,
    home_score=INT,
    away_score=INT,
)
GAME_STATES_SCHEMA = table_schema(_STATE_WRITE_SCHEMA, game_id=STRING)


@dataclass(frozen=True)
class GameStates:
    spark: SparkSession
    root: str

    @property
    def hot(self) -> BatchTable:
        """Current state per game. `writes` holds the latest write overall, with a status, and with a score."""
        schema = table_schema(
            game_id=STRING,
            writes=ArrayType(_STATE_WRITE_SCHEMA),
            days=ArrayType(STRING),
        )
        return BatchTable(self.spark, f"{self.root}/hot", schema, ("game_id",))

    @property
    def history(self) -> BatchTable:
        schema = table_schema(GAME_STATES_SCHEMA, dt=STRING)
        keys = ("game_id", "state_ts", "state_id")
        return BatchTable(self.spark, f"{self.root}/history", schema, keys, "dt")

    def add(self, writes: DataFrame, batch: int) -> None:
        """Idempotently upsert a batch of state writes, which may be out of order."""
        if not self.hot.folds_at(batch) and writes.isEmpty():
            return
        updates = _cast_to_schema(writes).withColumn("dt", utc_date("state_ts"))
        self.history.put(updates, batch)

        existing = self.hot.read(among=updates.select("game_id"), before=batch)
        days = existing.select("game_id", explode("days").alias("dt"))
        merged = updates.unionByName(
            _explode_writes(existing), allowMissingColumns=True
        ).unionByName(days, allowMissingColumns=True)
        conditions = isnotnull("state_ts"), isnotnull("status"), _has_score()
        latest = array_compact(
            array(
                *[
                    F.max(when(cond, struct(*_STATE_WRITE_SCHEMA.names)))
                    for cond in conditions
                ]
            )
        )
        self.hot.put(
            merged.groupBy("game_id").agg(
                latest.alias("writes"), collect_set("dt").alias("days")
            ),
            batch,
        )

    def writes_for(
        self, events: DataFrame, pending: DataFrame | None = None
    ) -> DataFrame:
        """Return a superset of the writes needed to determine each event's game state as of its `event_ts`.

        `pending` writes are included as if already stored, so pricing doesn't wait for them to be persisted.
        """
        time_ranges = events.groupBy("game_id").agg(
            F.min("event_ts").alias("first"), F.max("event_ts").alias("last")
        )
        games = self.hot.read(among=events.select("game_id"))
        late = null_safe_join(games, time_ranges, ["game_id"], "inner").filter(
            col("first") < col("writes")[0]["state_ts"]
        )
        days = late.withColumn("dt", explode("days")).filter(
            col("dt").cast("date") <= utc_date("last").cast("date")
        )
        historical = self.history.read(
            self.history.periods_of(days), among=events.select("game_id")
        )
        stored = _explode_writes(games).unionByName(historical.drop("dt"))
        return (
            stored if pending is None else stored.unionByName(_cast_to_schema(pending))
        )


def scoreboards(writes: DataFrame) -> DataFrame:
    """Forward-fill status and score within each game, so partial writes don't null out known values."""
    score = when(_has_score(), struct("home_score", "away_score"))
    ordered = OrderedGroups(writes, ["game_id"], ["state_ts", "state_id"])
    scanned = ordered.scan(
        last_status=last_before("status"), last_score=last_before(score)
    )
    scores = {
        side: coalesce(score, "last_score")[side]
        for side in ("home_score", "away_score")
    }
    return scanned.withColumns(
        {"status": coalesce("status", "last_status"), **scores}
    ).select(writes.columns)


def _cast_to_schema(writes: DataFrame) -> DataFrame:
    conformed = conform_missing_columns(
        filter_required(writes, ["game_id", "state_ts"]), GAME_STATES_SCHEMA
    )
    return conformed.select(
        [col(field.name).cast(field.dataType) for field in GAME_STATES_SCHEMA]
    )


def _explode_writes(games: DataFrame) -> DataFrame:
    return games.select("game_id", inline("writes"))


def _has_score() -> Column:
    return col("home_score").isNotNull() & col("away_score").isNotNull()
