"""Streaming jobs for the live path, from vendor topics to published prices, with per-record outcome tracking.

An invalid record never stops a stream. It is published to the dead-letter queue in the same write as valid records.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    get,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from linelake.functions.headers import ERROR_STAGE, header_text, origin_position
from linelake.operators.dedupe import first_per_key
from linelake.operators.records import drop_context_headers, is_valid, parse_payloads
from linelake.operators.schema_versions import SchemaVersion
from linelake.operators.stages import (
    INGEST,
    PRICING,
    PUBLIC,
    PricingContext,
    prepare_raw_records,
    ingested,
    to_public_records,
    filter_priceable_quotes,
    priced,
)
from linelake.schemas import INTERNAL_FIELDS, POSITION_COLUMNS, PRICE_UPDATE
from linelake.sources.reference import ReferenceData
from linelake.sources.topics import Subscription, TopicStore
from linelake.streaming.game_states import GameStates, scoreboards
from linelake.streaming.redelivery import deduplicate_records
from linelake.streaming.runner import (
    parse_batch_id,
    start_batches,
    start_staged_batches,
)


def start_mirror(
    spark: SparkSession,
    source: TopicStore,
    target: TopicStore,
    topics: Subscription,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Mirror topics from one store to another, deduplicating records and preserving keys, values and headers."""
    return start_batches(
        deduplicate_records(source.stream(spark, topics)),
        target.publish,
        checkpoint,
        every,
    )


def start_vendor_ingest(
    spark: SparkSession,
    source: TopicStore,
    target: TopicStore,
    checkpoint: str,
    every: timedelta | None = None,
    version: SchemaVersion | None = None,
) -> StreamingQuery:
    """Mirror vendor topics into keyed raw topics, validated by the stage's rules or a registered schema `version`."""
    records = deduplicate_records(
        drop_context_headers(source.stream(spark, INGEST.source.leagues))
    )
    return start_batches(ingested(records, version), target.publish, checkpoint, every)


def start_pricing(
    source: TopicStore,
    target: TopicStore,
    reference: ReferenceData,
    states: GameStates,
    price: Column,
    checkpoint: str,
    every: timedelta | None = None,
    writes: DataFrame | None = None,
) -> StreamingQuery:
    """Enrich the quotes on the raw topics, price them with `price`, and publish them by league.

    Each quote uses its game's latest state write as of its event time, without forward-filling. Each micro-batch
    uses the latest reference data and everything received on the `writes` stream, which it adds to `states`.
    """
    events = PRICING.valid(source.stream(states.spark, PRICING.source.leagues))
    return _start_pricing(
        events,
        writes,
        target,
        reference,
        states,
        lambda df: df,
        price,
        checkpoint,
        every,
    )


def start_live_pricing(
    source: TopicStore,
    target: TopicStore,
    reference: ReferenceData,
    states: GameStates,
    price: Column,
    checkpoint: str,
    every: timedelta | None = None,
    writes: DataFrame | None = None,
) -> StreamingQuery:
    """Like `start_pricing`, but read the vendor topics directly to save a hop, and price from the game's scoreboard.

    The scoreboard is forward-filled: a write missing the status or either score keeps the last known values.
    """
    validated = INGEST.checked(
        drop_context_headers(source.stream(states.spark, INGEST.source.leagues))
    )
    events = prepare_raw_records(validated.filter(is_valid()))
    return _start_pricing(
        events, writes, target, reference, states, scoreboards, price, checkpoint, every
    )


def start_public_feed(
    spark: SparkSession,
    source: TopicStore,
    target: TopicStore,
    checkpoint: str,
    every: timedelta | None = None,
    internal_fields: Sequence[str] = INTERNAL_FIELDS,
    version: SchemaVersion | None = None,
) -> StreamingQuery:
    """Mirror the internal price topics into the partner feed, without the internal fields."""
    records = deduplicate_records(source.stream(spark, PUBLIC.source.leagues))
    return start_batches(
        to_public_records(records, internal_fields, version),
        target.publish,
        checkpoint,
        every,
    )


def run_live_path(
    spark: SparkSession,
    vendor: TopicStore,
    core: TopicStore,
    edge: TopicStore,
    reference: ReferenceData,
    states: GameStates,
    price: Column,
    checkpoint: str,
) -> None:
    """Process all available vendor records through the three stages, each with its own checkpoint."""
    start_vendor_ingest(
        spark, vendor, core, f"{checkpoint}/{INGEST.name}"
    ).awaitTermination()
    start_pricing(
        core, core, reference, states, price, f"{checkpoint}/{PRICING.name}"
    ).awaitTermination()
    start_public_feed(
        spark, core, edge, f"{checkpoint}/{PUBLIC.name}"
    ).awaitTermination()


def get_record_outcomes(core_records: DataFrame, edge_records: DataFrame) -> DataFrame:
    """Return the furthest stage each vendor record reached, based on the origin headers of the stages' output.

    The `fate` column is `invalid`, `not_priced`, `no_league`, `public_rejected` or `published`, or
    `priced` for a record that the partner feed has not consumed yet.
    """
    error_stage = header_text(ERROR_STAGE)
    outcomes = {
        "invalid": error_stage == INGEST.name,
        "not_priced": INGEST.target.leagues.matches(),
        "no_league": error_stage == PRICING.name,
        "priced": col("topic").startswith(PRICING.target.prefix),
        "public_rejected": error_stage == PUBLIC.name,
        "published": PUBLIC.target.leagues.matches(),
    }
    progress = coalesce(
        *[when(condition, step) for step, condition in enumerate(outcomes.values())]
    )
    lineage_cols = [
        *origin_position(),
        progress.alias("progress"),
        col("topic").alias("last_topic"),
    ]
    price_cols = ["event_uid", "game_id", "odds"]
    public = parse_payloads(edge_records, PRICE_UPDATE).select(
        *lineage_cols, *price_cols
    )
    lineage = public.unionByName(
        core_records.select(lineage_cols), allowMissingColumns=True
    )
    return first_per_key(lineage, POSITION_COLUMNS, [desc("progress")]).select(
        *POSITION_COLUMNS,
        get(lit(list(outcomes)), "progress").alias("fate"),
        "last_topic",
        *price_cols,
    )


def _start_pricing(
    events: DataFrame,
    writes: DataFrame | None,
    target: TopicStore,
    reference: ReferenceData,
    states: GameStates,
    build_states: Callable[[DataFrame], DataFrame],
    price: Column,
    checkpoint: str,
    every: timedelta | None,
) -> StreamingQuery:
    stream = deduplicate_records(
        filter_priceable_quotes(events),
        [*POSITION_COLUMNS, "record_ts", "headers", *PRICING.schema.fields],
    )
    if writes is not None:
        stream = stream.unionByName(
            writes.select(struct("*").alias("write")), allowMissingColumns=True
        )

    def publish_prices(batch_df: DataFrame, batch_name: str) -> None:
        quotes = batch_df.filter(isnotnull("topic")).drop("write")
        pending = (
            None
            if writes is None
            else batch_df.filter(isnull("topic")).select("write.*")
        )
        if pending is None or not quotes.isEmpty():
            context = PricingContext(
                *reference.current(), build_states(states.writes_for(quotes, pending))
            )
            target.publish(priced(quotes, context, price), batch_name)
        if pending is not None:
            states.add(pending, parse_batch_id(batch_name))

    return start_staged_batches(stream, publish_prices, checkpoint, every)
