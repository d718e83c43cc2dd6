"""Record transforms for the streaming pipeline stages: ingestion, pricing and the partner feed.

    vendor.raw.events.X -> raw.events.X -> odds.updates.internal.X -> odds.updates.public.X

Every output record carries headers with the topic, partition and offset at which it entered the pipeline.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lower,
    shiftrightunsigned,
    struct,
    unix_millis,
    when,
)

from linelake.functions.payloads import PayloadSchema, to_json_bytes
from linelake.operators import enrichment
from linelake.operators import records as steps
from linelake.operators.schema_versions import SchemaVersion, enforce_schema_version
from linelake.schemas import (
    RECORD_ENVELOPE,
    INTERNAL_FIELDS,
    POSITION_COLUMNS,
    PRICE_UPDATE,
    VENDOR_EVENT,
)
from linelake.sources.storage import materialize
from linelake.sources.topics import (
    INTERNAL_TOPICS,
    PUBLIC_TOPICS,
    RAW_TOPICS,
    VENDOR_TOPICS,
    TopicFamily,
)

RAW_HEADERS = ("league", "game_id", "event_id", "model_version")
UPDATE_HEADERS = ("league", "game_id", "player_id", "model_version")


@dataclass(frozen=True)
class Stage:
    """A pipeline stage's source topics, payload schema, target topics and dead-letter topic."""

    name: str
    source: TopicFamily
    schema: PayloadSchema
    target: TopicFamily
    dead_letters: str

    def taken(self, records: DataFrame) -> DataFrame:
        return records.filter(self.source.leagues.matches())

    def checked(
        self, records: DataFrame, version: SchemaVersion | None = None
    ) -> DataFrame:
        """Validate records from the source topics, adding the payload fields and a failure `reason` as columns.

        Uses the registered schema `version` if given, otherwise the stage's own schema.
        """
        if version is None:
            return steps.validate_schema(self.taken(records), self.schema)
        return enforce_schema_version(
            steps.parse_payloads(self.taken(records), self.schema), version
        )

    def valid(self, records: DataFrame) -> DataFrame:
        """Return the records that pass validation, with the parsed `document` and its fields as columns."""
        return self.checked(records).filter(steps.is_valid()).drop("members", "reason")

    def mirrored(self, validated: DataFrame) -> DataFrame:
        """Route each record to the target topic for the same league as its source topic."""
        return steps.route_topic_regex(
            validated, self.source.leagues.pattern, self.target.topic("$1")
        )

    def outgoing(self, routed: DataFrame) -> DataFrame:
        """Return the record envelopes to publish, routing failed records to the dead-letter topic."""
        with_error_headers = steps.add_error_headers(routed, self.name)
        return steps.route_dead_letters(with_error_headers, self.dead_letters).select(
            RECORD_ENVELOPE.names
        )


INGEST = Stage(
    "ingest", VENDOR_TOPICS, VENDOR_EVENT, RAW_TOPICS, RAW_TOPICS.dead_letters
)
PRICING = Stage(
    "pricing", RAW_TOPICS, VENDOR_EVENT, INTERNAL_TOPICS, RAW_TOPICS.dead_letters
)
PUBLIC = Stage(
    "public", INTERNAL_TOPICS, PRICE_UPDATE, PUBLIC_TOPICS, PUBLIC_TOPICS.dead_letters
)


@dataclass(frozen=True)
class PricingContext:
    """Lookup tables used to enrich quotes."""

    games: DataFrame
    roster_timeline: DataFrame
    states: DataFrame

    @classmethod
    def of(
        cls, games: DataFrame, rosters: DataFrame, states: DataFrame
    ) -> PricingContext:
        """Build a context, resolving overlapping roster intervals once rather than in every micro-batch."""
        return cls(games, materialize(enrichment.roster_timeline(rosters)), states)


def prepare_raw_records(validated: DataFrame) -> DataFrame:
    """Route validated vendor records to the raw topics. Valid records are keyed by game and get routing headers."""
    return INGEST.mirrored(
        steps.headers_from_value(
            steps.key_from_value(steps.add_origin_headers(validated)), RAW_HEADERS
        )
    )


def ingested(records: DataFrame, version: SchemaVersion | None = None) -> DataFrame:
    """Convert vendor records to raw records or dead letters, leaving their values unchanged."""
    return INGEST.outgoing(prepare_raw_records(INGEST.checked(records, version)))


def filter_priceable_quotes(events: DataFrame) -> DataFrame:
    """Filter valid events to quotes with a market and a probability strictly between 0 and 1."""
    prob = col("prob")
    return events.filter(
        (col("event_type") == "quote")
        & col("market").isNotNull()
        & (prob > 0)
        & (prob < 1)
    )


def enrich_priceable_quotes(events: DataFrame, context: PricingContext) -> DataFrame:
    """Return the priceable quotes, enriched with game, roster entry and game state as of their event time."""
    quotes = filter_priceable_quotes(events)
    quotes = enrichment.enrich_hot_state(
        quotes, context.states, (*enrichment.STATE_COLUMNS, "period_no", "share_left")
    )
    quotes = enrichment.with_game(quotes, context.games, *enrichment.GAME_COLUMNS)
    return enrichment.with_roster_entry(quotes, context.roster_timeline).withColumn(
        "league", lower("league")
    )


def priced(events: DataFrame, context: PricingContext, price: Column) -> DataFrame:
    """Convert valid raw events to internal price records. `price` may use any column of `enrich_priceable_quotes`."""
    update = struct(
        col("event_id").alias("event_uid"),
        "event_id",
        unix_millis("event_ts").alias("event_ts"),
        unix_millis("record_ts").alias("ingest_ts"),
        *("league", "game_id", "team_id", "player_id", "market", "model_version"),
        price.cast("double").alias("odds"),
        *("venue", "player_name", "state_id", "status", "home_score", "away_score"),
    )
    quotes = steps.add_origin_headers(enrich_priceable_quotes(events, context))
    updates = quotes.withColumns(
        {"record_value": to_json_bytes(update), "reason": lit(None).cast("string")}
    )
    # FolderTopics preserves partition and offset, so a record that changes league could collide with another record.
    is_same_league = col("topic") == concat(lit(PRICING.source.topic("")), "league")
    partition = when(is_same_league, col("record_partition")).otherwise(
        shiftrightunsigned(F.hash(*POSITION_COLUMNS[:2]), 1)
    )
    routed = steps.route_topic_by_league(
        updates.withColumn("record_partition", partition), PRICING.target.prefix
    )
    return PRICING.outgoing(
        steps.headers_from_value(steps.key_from_value(routed), UPDATE_HEADERS)
    )


def to_public_records(
    records: DataFrame,
    internal_fields: Sequence[str] = INTERNAL_FIELDS,
    version: SchemaVersion | None = None,
) -> DataFrame:
    """Convert internal records to partner records. Dead-letter payloads are removed because partners can read them."""
    validated = steps.add_origin_headers(PUBLIC.checked(records, version))
    sanitized = steps.strip_internal_fields(
        validated, internal_fields, only=steps.is_valid()
    )
    return PUBLIC.outgoing(PUBLIC.mirrored(steps.redact_dead_letters(sanitized)))
