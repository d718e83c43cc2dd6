"""Reprocess stored records: replay repaired dead letters and reprice historical quotes with a new model."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_replace,
    struct,
    unix_millis,
    when,
)

from linelake.functions import headers
from linelake.functions.payloads import (
    FieldType,
    is_present,
    typed_value,
    upsert_fields,
)
from linelake.functions.prices import (
    american_odds,
    implied_probability,
    is_valid_american_odds,
)
from linelake.operators.joins import null_safe_join
from linelake.operators.records import drop_context_headers, parse_documents
from linelake.operators.stages import (
    INGEST,
    PricingContext,
    enrich_priceable_quotes,
    ingested,
    filter_priceable_quotes,
)
from linelake.schemas import (
    RECORD_ENVELOPE,
    POSITION_COLUMNS,
    SERIES_KEYS,
    VENDOR_EVENT,
)
from linelake.sources.storage import materialize
from linelake.sources.topics import Subscription, TopicStore


def replay_dead_letters(spark: SparkSession, topics: TopicStore) -> DataFrame:
    """Repair the ingest stage's dead letters and publish those that are now valid. The rest stay dead-lettered.

    Records that an earlier replay published to the raw topics are skipped, so it is safe to rerun
    after a failure or with improved repair logic. Returns the origin position, `old_reason` and
    `new_reason` of every dead letter.
    """
    dead_letters = topics.read(spark, Subscription.to(INGEST.dead_letters))
    reprocessed = materialize(
        ingested(repair_values(_restore_vendor_records(dead_letters)))
    )
    origin = struct(*headers.origin_position()).alias("origin")
    published = topics.read(spark, INGEST.target.leagues).filter(
        headers.has_header(headers.REPAIRED_FROM)
    )
    repaired = reprocessed.filter(col("topic") != INGEST.dead_letters).select(
        "*", origin
    )
    unpublished = null_safe_join(
        repaired, published.select(origin), ["origin"], "left_anti"
    )
    topics.publish(unpublished, f"replay-{uuid.uuid4().hex}")
    return reprocessed.select(
        *headers.origin_position(),
        headers.header_text(headers.REPAIRED_FROM).alias("old_reason"),
        headers.header_text(headers.ERROR_REASON).alias("new_reason"),
    )


def repair_values(records: DataFrame) -> DataFrame:
    """Unquote numeric event_ts and prob strings and fill a missing event_ts from record_ts. Nothing else changes."""
    document = col("document")
    is_event_ts_missing = document.isNotNull() & ~is_present(document["event_ts"])
    fallback_ts = when(is_event_ts_missing, unix_millis("record_ts").cast("string"))
    repairs = {
        "event_ts": coalesce(
            fallback_ts, _unquote_number(document, "event_ts", r"[0-9]+")
        ),
        "prob": _unquote_number(document, "prob", r"[0-9]+(\.[0-9]+)?"),
    }
    repaired = upsert_fields(col("record_value"), repairs)
    return (
        parse_documents(records)
        .withColumn("record_value", repaired)
        .select(records.columns)
    )


def reprice(
    records: DataFrame, context: PricingContext, price: Column, model_version: str
) -> DataFrame:
    """Reprice stored vendor quotes with another model, using point-in-time rosters and game state.

    Returns one row per quote, with the vendor's fair odds, the new odds and the implied probability shift.
    """
    events = (
        filter_priceable_quotes(INGEST.valid(records))
        .select(*POSITION_COLUMNS, "record_ts", *VENDOR_EVENT.fields)
        .distinct()
    )
    quotes = enrich_priceable_quotes(materialize(events), context).withColumn(
        "odds", price.cast("double")
    )
    odds = col("odds")
    return quotes.select(
        *POSITION_COLUMNS,
        col("event_id").alias("event_uid"),
        "event_ts",
        "league",
        *SERIES_KEYS,
        *("venue", "player_role", "status", "home_score", "away_score"),
        col("model_version").alias("previous_model_version"),
        lit(model_version).alias("model_version"),
        american_odds(col("prob")).alias("fair_odds"),
        "odds",
        when(
            is_valid_american_odds(odds), implied_probability(odds) - col("prob")
        ).alias("p_shift"),
    )


def margin_model(
    base_margin: float = 0.02, live_margin: float = 0.02, doubtful_margin: float = 0.03
) -> Column:
    """Return odds from an example pricing model that applies a risk-based margin to the vendor's probability.

    The margin increases towards the end of a live game, and for players who are injured or not on a roster.
    """
    is_live = col("status") == "live"
    fraction_played = 1 - when(
        col("share_left").between(0, 1), col("share_left")
    ).otherwise(0.5)
    is_doubtful = col("player_id").isNotNull() & (
        col("player_role").isNull() | (col("player_role") == "injured")
    )
    margin = (
        base_margin
        + when(is_live, live_margin * fraction_played).otherwise(0)
        + when(is_doubtful, doubtful_margin).otherwise(0)
    )
    ratio = col("prob") / (1 - col("prob")) * (0.5 + margin) / (0.5 - margin)
    return american_odds(ratio / (1 + ratio))


def _restore_vendor_records(dead_letters: DataFrame) -> DataFrame:
    """Restore the ingest stage's dead letters to the origin positions in their headers and deduplicate them."""
    ingest_failures = dead_letters.filter(
        headers.header_text(headers.ERROR_STAGE) == INGEST.name
    )
    restored = ingest_failures.select(
        *headers.origin_position(),
        *[name for name in RECORD_ENVELOPE.names if name not in POSITION_COLUMNS],
        headers.header_text(headers.ERROR_REASON).alias("old_reason"),
    )
    updated_headers = headers.upsert_headers({headers.REPAIRED_FROM: col("old_reason")})
    return (
        drop_context_headers(restored.dropDuplicates(list(POSITION_COLUMNS)))
        .withColumn("headers", updated_headers)
        .drop("old_reason")
    )


def _unquote_number(document: Column, field: str, pattern: str) -> Column:
    """Convert a numeric string field to a JSON number literal, stripping the leading zeros that JSON forbids."""
    text = typed_value(document[field], FieldType.STRING)
    return when(
        text.rlike(rf"\A{pattern}\z"), regexp_replace(text, r"\A0+(?=[0-9])", "")
    )
