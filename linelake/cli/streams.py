"""Commands that process topics. Streams run indefinitely with `--every`; otherwise they stop once caught up."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from linelake.cli.options import (
    NOW,
    OUT,
    SILVER,
    Command,
    Option,
    deliver,
    option,
    settings_option,
)
from linelake.operators.schema_versions import (
    Compatibility,
    SchemaVersion,
    resolve_schema_version,
)
from linelake.plans.replay import replay_dead_letters
from linelake.plans.republish import republish_updates
from linelake.plans.retention import expire_records
from linelake.sources.reference import ReferenceData
from linelake.sources.topics import FolderTopics, TopicStore, topic_store
from linelake.streaming import (
    health,
    hot_state,
    jumps,
    landing,
    live_path,
    redelivery,
    sessions,
)
from linelake.streaming.game_states import GAME_STATES_SCHEMA, GameStates
from linelake.streaming.unpriced import UnpricedQuoteDetector

# Streaming jobs that each maintain one table from one set of topics.
_STATEFUL_JOBS = {
    "latest-prices": hot_state.start_latest_prices,
    "latency-windows": health.start_latency_watch,
    "dead-letter-windows": health.start_dead_letter_watch,
    "game-sessions": sessions.start_game_sessions,
    "price-jumps": jumps.start_price_jumps,
}


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Mirror the vendor topics into keyed, validated raw topics."""
    version = _resolve_schema_version(spark, args, "vendor")
    live_path.start_vendor_ingest(
        spark,
        *_build_source_and_target_stores(args),
        args.checkpoint,
        args.every,
        version,
    ).awaitTermination()


def price(spark: SparkSession, args: Namespace) -> None:
    """Enrich and price the raw quotes, and publish them to the internal topics."""
    _run_pricing_stream(spark, args, live_path.start_pricing)


def price_live(spark: SparkSession, args: Namespace) -> None:
    """Price quotes directly from the vendor topics using each game's scoreboard."""
    _run_pricing_stream(spark, args, live_path.start_live_pricing)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Mirror the internal topics into the sanitized partner feed."""
    version = _resolve_schema_version(spark, args, "internal")
    live_path.start_public_feed(
        spark,
        *_build_source_and_target_stores(args),
        args.checkpoint,
        args.every,
        version=version,
    ).awaitTermination()


def republish(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the internal topics from Silver, preserving per-game ordering."""
    republish_updates(
        args.config.silver_table(spark, args.silver).read(), FolderTopics(args.root)
    )


def drop_copies(spark: SparkSession, args: Namespace) -> None:
    """Forward the internal topics, dropping duplicates caused by retries."""
    redelivery.start_redelivery_filter(
        spark, *_build_source_and_target_stores(args), args.checkpoint, args.every
    ).awaitTermination()


def land(spark: SparkSession, args: Namespace) -> None:
    """Append the internal topics to Bronze."""
    source = _build_topic_store(args, "source")
    query = landing.start_bronze_landing(
        spark, source, args.bronze, args.checkpoint, args.every, args.topics
    )
    query.awaitTermination()


def keep_silver(spark: SparkSession, args: Namespace) -> None:
    """Merge the internal topics directly into Silver."""
    silver = args.config.silver_table(spark, args.silver)
    landing.start_continuous_silver(
        _build_topic_store(args, "source"), silver, args.checkpoint, args.every
    ).awaitTermination()


def keep(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of live state, windowed aggregates or alerts."""
    _STATEFUL_JOBS[args.table](
        spark,
        _build_topic_store(args, "source"),
        args.root,
        args.checkpoint,
        args.every,
    ).awaitTermination()


def keep_scoreboard(spark: SparkSession, args: Namespace) -> None:
    """Maintain each game's scoreboard from a directory of state updates."""
    state_updates_df = spark.readStream.schema(hot_state.STATE_WRITES_SCHEMA).parquet(
        args.states
    )
    hot_state.start_scoreboard(
        state_updates_df, args.root, args.checkpoint, args.every
    ).awaitTermination()


def find_unpriced(spark: SparkSession, args: Namespace) -> None:
    """Alert on vendor quotes that are not priced within the timeout."""
    topic_stores = _build_topic_store(args, "vendor"), _build_topic_store(
        args, "internal"
    )
    UnpricedQuoteDetector(spark, args.root).start(
        *topic_stores, args.checkpoint, args.every, args.patience
    ).awaitTermination()


def replay(spark: SparkSession, args: Namespace) -> None:
    """Repair dead letters from ingestion and publish those that are now valid."""
    deliver(replay_dead_letters(spark, _build_topic_store(args, "source")), args)


def expire(spark: SparkSession, args: Namespace) -> None:
    """Copy records within their topic's retention period to a new directory."""
    records_df = _build_topic_store(args, "source").read(spark)
    policies_df = spark.read.parquet(args.policies)
    deliver(
        expire_records(
            records_df, policies_df, args.now or datetime.now(UTC), args.root
        ),
        args,
    )


def _run_pricing_stream(
    spark: SparkSession, args: Namespace, start_query: Callable[..., StreamingQuery]
) -> None:
    enrichment_sources = ReferenceData(spark, args.snapshots), GameStates(
        spark, f"{args.checkpoint}/game-states"
    )
    state_updates_df = spark.readStream.schema(GAME_STATES_SCHEMA).parquet(args.states)
    start_query(
        *_build_source_and_target_stores(args),
        *enrichment_sources,
        expr(args.formula),
        args.checkpoint,
        args.every,
        state_updates_df,
    ).awaitTermination()


def _resolve_schema_version(
    spark: SparkSession, args: Namespace, subject: str
) -> SchemaVersion | None:
    if args.registry is None:
        return None
    return resolve_schema_version(
        spark.read.parquet(args.registry),
        subject,
        args.compatibility,
        args.schema_version,
    )


def _build_topic_store(args: Namespace, name: str) -> TopicStore:
    return topic_store(getattr(args, name), dict(getattr(args, f"{name}_option")))


def _build_source_and_target_stores(args: Namespace) -> tuple[TopicStore, TopicStore]:
    return _build_topic_store(args, "source"), _build_topic_store(args, "target")


def _store_options(name: str) -> tuple[Option, Option]:
    return (
        option(
            f"--{name}",
            f"the {name} topics: kafka://HOST:PORT or a folder",
            required=True,
            metavar="ADDRESS",
        ),
        settings_option(
            f"--{name}-option", "an option of Spark's Kafka or file source for them"
        ),
    )


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


_SOURCE = _store_options("source")
_TARGET = _store_options("target")
_STREAM_OPTIONS = (
    option(
        "--checkpoint",
        "the folder from which the job resumes",
        required=True,
        metavar="PATH",
    ),
    option(
        "--every",
        "seconds between micro-batches (default: catch up and stop)",
        type=_parse_seconds,
        metavar="SECONDS",
    ),
)
_STAGE_OPTIONS = (*_SOURCE, *_TARGET, *_STREAM_OPTIONS)
_ROOT_OPTION = option("--root", "the folder to write", required=True, metavar="PATH")
_STATES_OPTION = option(
    "--states", "the Parquet folder of game state writes", required=True, metavar="PATH"
)
_PRICING_OPTIONS = (
    option(
        "--snapshots",
        "a folder from load-reference, or one of such folders",
        required=True,
        metavar="PATH",
    ),
    _STATES_OPTION,
    option(
        "--formula",
        "a SQL expression for the odds, over prob and the enriched columns",
        required=True,
    ),
)
_LANDING_OPTIONS = (
    option("--bronze", "the root of the Bronze table", required=True, metavar="PATH"),
    option(
        "--topics",
        "the topics to land (default: nba, nfl and mlb)",
        nargs="+",
        default=landing.LANDED_TOPICS,
    ),
)
_MATCHING_OPTIONS = (
    *_store_options("vendor"),
    *_store_options("internal"),
    option(
        "--patience",
        "seconds before an alert, which a later price withdraws",
        type=_parse_seconds,
        default="60",
    ),
)
_REGISTRY_OPTIONS = (
    option(
        "--registry",
        "a Parquet table of schema fields to enforce, in place of the stage's own",
        metavar="PATH",
    ),
    option(
        "--compatibility",
        "BACKWARD (the default) or FULL",
        type=Compatibility,
        default="BACKWARD",
    ),
    option(
        "--schema-version",
        "the version to enforce (default: the newest compatible one)",
        type=int,
    ),
)
_POLICIES_OPTION = option(
    "--policies",
    "a Parquet table of topic and retention_ms",
    required=True,
    metavar="PATH",
)

COMMANDS = (
    Command("ingest", ingest, (*_STAGE_OPTIONS, *_REGISTRY_OPTIONS)),
    Command("price", price, (*_STAGE_OPTIONS, *_PRICING_OPTIONS)),
    Command("price-live", price_live, (*_STAGE_OPTIONS, *_PRICING_OPTIONS)),
    Command("publish", publish, (*_STAGE_OPTIONS, *_REGISTRY_OPTIONS)),
    Command("republish", republish, (SILVER, _ROOT_OPTION)),
    Command("drop-copies", drop_copies, _STAGE_OPTIONS),
    Command("land", land, (*_SOURCE, *_LANDING_OPTIONS, *_STREAM_OPTIONS)),
    Command("keep-silver", keep_silver, (*_SOURCE, SILVER, *_STREAM_OPTIONS)),
    Command(
        "keep",
        keep,
        (
            option("table", "what to keep", choices=_STATEFUL_JOBS),
            *_SOURCE,
            _ROOT_OPTION,
            *_STREAM_OPTIONS,
        ),
    ),
    Command(
        "keep-scoreboard",
        keep_scoreboard,
        (_STATES_OPTION, _ROOT_OPTION, *_STREAM_OPTIONS),
    ),
    Command(
        "find-unpriced",
        find_unpriced,
        (*_MATCHING_OPTIONS, _ROOT_OPTION, *_STREAM_OPTIONS),
    ),
    Command("replay", replay, (*_SOURCE, OUT)),
    Command("expire", expire, (*_SOURCE, _POLICIES_OPTION, _ROOT_OPTION, NOW, OUT)),
)
