"""Run the streaming jobs against a directory of tables and read back each job's output.

The input is split into several deliveries, and the job restarts from its checkpoint between them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, when
from pyspark.sql.streaming import StreamingQuery

from linelake.functions.headers import (
    ERROR_FIELDS,
    ERROR_REASON,
    SCHEMA_VERSION,
    header_text,
    origin_position,
)
from linelake.functions.payloads import FieldType, PayloadSchema, field_names
from linelake.functions.prices import american_odds
from linelake.functions.times import MILLISECOND, instant
from linelake.operators.records import drop_context_headers, parse_payloads
from linelake.operators.schema_versions import resolve_schema_version
from linelake.operators.stages import RAW_HEADERS, ingested
from linelake.plans.replay import margin_model
from linelake.schemas import LANDED_BRONZE, POSITION_COLUMNS, PRICE_UPDATE
from linelake.sources.bronze import LANDED_LAYOUT
from linelake.sources.catalog import query_external_table
from linelake.sources.reference import ReferenceData
from linelake.sources.silver import silver_table
from linelake.sources.storage import ScratchFolder, new_scratch_path, read_partitions
from linelake.sources.tables import (
    BRONZE_UNTIL,
    TOPICS_UNTIL,
    split_into_arrival_batches,
    simulate_deliveries,
    read_table,
    read_tables,
    repartition_for_parsing,
)
from linelake.sources.topics import (
    ALL_TOPICS,
    VENDOR_TOPICS,
    FolderTopics,
    Subscription,
)
from linelake.streaming import (
    health,
    hot_state,
    jumps,
    landing,
    live_path,
    redelivery,
    sessions,
)
from linelake.streaming.game_states import GameStates
from linelake.streaming.runner import catch_up, running
from linelake.streaming.unpriced import UnpricedQuoteDetector
from linelake.windows import as_utc

# Stateful jobs get one more delivery than stateless jobs.
_STATEFUL_DELIVERIES = 3
_SECOND_PHASE = as_utc("2025-09-12T12:00:00Z")
_LIVE_INTERVAL = 100 * MILLISECOND

_ENRICHED_UPDATE_SCHEMA = PayloadSchema(
    {
        **PRICE_UPDATE.fields,
        "venue": FieldType.STRING,
        "player_name": FieldType.STRING,
        "state_id": FieldType.NUMBER,
        "status": FieldType.STRING,
        "home_score": FieldType.NUMBER,
        "away_score": FieldType.NUMBER,
    }
)


def vendor_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each vendor record's output topic with its key and routing headers, or its dead-letter reason."""
    raw_topics = FolderTopics(new_scratch_path(spark, "raw"))
    for delivery in simulate_deliveries(
        read_table(spark, tables_dir, "vendor_records")
    ):
        live_path.start_vendor_ingest(
            spark, delivery.topics, raw_topics, delivery.checkpoint
        ).awaitTermination()
    routing_columns = {"out_key": col("record_key").cast("string")} | {
        f"header_{n}": header_text(n) for n in RAW_HEADERS
    }
    is_valid = header_text(ERROR_REASON).isNull()
    return raw_topics.read(spark).select(
        *_outcome_columns(),
        *[
            when(is_valid, column).alias(name)
            for name, column in routing_columns.items()
        ],
    )


def enrich_and_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the enriched updates published for the ingested quotes, priced at the vendor's fair probability."""
    internal_topics = FolderTopics(new_scratch_path(spark, "core"))
    context = _load_pricing_context(spark, tables_dir)
    price = _fair_price()
    vendor_df = read_table(spark, tables_dir, "vendor_records")
    for delivery in simulate_deliveries(
        vendor_df,
        upstream=lambda df: ingested(drop_context_headers(repartition_for_parsing(df))),
    ):
        live_path.start_pricing(
            delivery.topics, internal_topics, *context, price, delivery.checkpoint
        ).awaitTermination()
    return parse_payloads(internal_topics.read(spark), _ENRICHED_UPDATE_SCHEMA).select(
        *origin_position(),
        col("topic").alias("out_topic"),
        *(
            "event_uid",
            "event_ts",
            "league",
            "game_id",
            "team_id",
            "player_id",
            "market",
            "model_version",
        ),
        *("odds", "venue", "player_name"),
        *[col(name).cast("int") for name in ("home_score", "away_score")],
    )


def public_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each internal record's partner feed topic, price and field names, or its dead-letter reason."""
    public_topics = FolderTopics(new_scratch_path(spark, "edge"))
    for delivery in simulate_deliveries(
        read_table(spark, tables_dir, "internal_records")
    ):
        live_path.start_public_feed(
            spark, delivery.topics, public_topics, delivery.checkpoint
        ).awaitTermination()
    published_df = parse_payloads(public_topics.read(spark), PRICE_UPDATE)
    return published_df.select(
        *_outcome_columns(),
        "event_uid",
        "odds",
        field_names(col("document")).alias("field_names"),
    )


def vendor_to_public(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the outcome of each vendor record across ingestion, pricing and the partner feed."""
    internal_topics = FolderTopics(new_scratch_path(spark, "core"))
    public_topics = FolderTopics(new_scratch_path(spark, "edge"))
    context = _load_pricing_context(spark, tables_dir)
    price = _fair_price()
    for delivery in simulate_deliveries(
        read_table(spark, tables_dir, "vendor_records")
    ):
        live_path.run_live_path(
            spark,
            delivery.topics,
            internal_topics,
            public_topics,
            *context,
            price,
            delivery.checkpoint,
        )
    return live_path.get_record_outcomes(
        internal_topics.read(spark), public_topics.read(spark)
    )


def live_pricing_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the quotes priced by a single live job from its hot state, using the example margin model.

    Games, rosters, state updates and records arrive in two phases. The job is restarted during
    the first phase, and the second phase arrives while it is running.
    """
    records_df, state_updates_df, games_df, rosters_df = read_tables(
        spark, tables_dir, "vendor_records", "game_states", "games", "rosters"
    )
    internal_topics = FolderTopics(new_scratch_path(spark, "core"))

    def get_phase(ts_column: str) -> Column:
        return when(col(ts_column) < instant(_SECOND_PHASE), 1).otherwise(2)

    with ScratchFolder(spark, "live") as root:
        vendor_topics = FolderTopics(f"{root}/vendor")
        states = GameStates(spark, f"{root}/states")
        reference = ReferenceData(spark, f"{root}/reference")

        def write_phase_inputs(phase: int) -> None:
            games_df.filter(get_phase("start_ts") <= phase).write.parquet(
                f"{root}/reference/{phase}/games.parquet"
            )
            rosters_df.filter(get_phase("valid_from") <= phase).write.parquet(
                f"{root}/reference/{phase}/rosters.parquet"
            )
            state_updates_df.filter(get_phase("state_ts") == phase).write.parquet(
                f"{root}/writes", mode="append"
            )

        def start_query() -> StreamingQuery:
            state_stream = spark.readStream.schema(state_updates_df.schema).parquet(
                f"{root}/writes"
            )
            job_args = (
                vendor_topics,
                internal_topics,
                reference,
                states,
                margin_model(),
                f"{root}/checkpoint",
            )
            return live_path.start_live_pricing(
                *job_args, every=_LIVE_INTERVAL, writes=state_stream
            )

        early_df, late_df = split_into_arrival_batches(
            records_df.filter(get_phase("record_ts") == 1), "record_ts", 2
        )
        write_phase_inputs(1)
        vendor_topics.publish(early_df, "early")
        with running(start_query()) as query:
            catch_up(query)
        vendor_topics.publish(late_df, "late")
        with running(start_query()) as query:
            catch_up(query)
            write_phase_inputs(2)
            catch_up(query)
            vendor_topics.publish(
                records_df.filter(get_phase("record_ts") == 2), "second"
            )
            catch_up(query)
    return parse_payloads(internal_topics.read(spark), _ENRICHED_UPDATE_SCHEMA).select(
        *origin_position(),
        col("topic").alias("out_topic"),
        *("event_uid", "event_ts", "game_id", "venue", "player_name"),
        col("members.state_id").cast("bigint").alias("state_id"),
        "status",
        *[col(name).cast("int") for name in ("home_score", "away_score")],
        "odds",
    )


def registry_enforcement_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each record's validation result in both mirror stages, using the latest backward-compatible schema."""
    registry_df = read_table(spark, tables_dir, "schema_fields")

    def enforce_schema(
        subject: str, start_query: Callable[..., StreamingQuery]
    ) -> DataFrame:
        target = FolderTopics(new_scratch_path(spark, subject))
        version = resolve_schema_version(registry_df, subject)
        for delivery in simulate_deliveries(
            read_table(spark, tables_dir, f"{subject}_records")
        ):
            start_query(
                spark, delivery.topics, target, delivery.checkpoint, version=version
            ).awaitTermination()
        return target.read(spark).select(
            lit(subject).alias("subject"),
            *origin_position(),
            header_text(SCHEMA_VERSION).cast("int").alias("schema_version"),
            header_text(ERROR_REASON).alias("reason"),
            header_text(ERROR_FIELDS).alias("bad_fields"),
            col("topic").alias("out_topic"),
        )

    return enforce_schema("vendor", live_path.start_vendor_ingest).union(
        enforce_schema("internal", live_path.start_public_feed)
    )


def bronze_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the internal topics in Bronze and return the landed rows."""
    root = _land_to_bronze(spark, tables_dir, landing.ROLL_RECORDS)
    return read_partitions(
        spark, root, [root], LANDED_BRONZE, LANDED_LAYOUT.folder_columns
    )


def sink_file_rolling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each Bronze partition's row count and whether all its files are within the 500-record roll size."""
    max_records = 500
    partition_columns = ("league", "dt", "hour")
    bronze_df = spark.read.schema(LANDED_BRONZE).parquet(
        _land_to_bronze(spark, tables_dir, max_records)
    )
    rows_per_file_df = bronze_df.groupBy(
        *partition_columns, "_metadata.file_path"
    ).count()
    return rows_per_file_df.groupBy(*partition_columns).agg(
        F.sum("count").alias("row_count"),
        (F.max("count") <= max_records).alias("files_within_size"),
    )


def stream_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land and curate the internal topics, then query Silver with SQL. The first run stops after landing in Bronze."""
    bronze_root = new_scratch_path(spark, "bronze")
    silver_root = new_scratch_path(spark, "silver")
    table_name = "odds_streamed_ext"
    for delivery in simulate_deliveries(
        read_table(spark, tables_dir, "internal_records")
    ):
        if delivery.is_last:
            landing.run_analytics_path(
                spark,
                delivery.topics,
                bronze_root,
                silver_root,
                delivery.checkpoint,
                since=BRONZE_UNTIL,
                now=TOPICS_UNTIL,
                table=table_name,
            )
        else:
            landing.start_bronze_landing(
                spark, delivery.topics, bronze_root, delivery.checkpoint, every=None
            ).awaitTermination()
    return query_external_table(
        spark,
        f"""SELECT event_uid, event_ts, ingest_ts, coalesce(league_in_full, league) AS league, game_id, team_id,
                   player_id, market, odds, model_version, source_topic, source_partition, source_offset, dt
            FROM {table_name}""",
        table_name,
    )


def continuous_silver_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the Silver table maintained directly from the internal stream."""
    silver = silver_table(spark, new_scratch_path(spark, "silver"))
    for delivery in simulate_deliveries(
        read_table(spark, tables_dir, "internal_records"), count=_STATEFUL_DELIVERIES
    ):
        landing.start_continuous_silver(
            delivery.topics, silver, delivery.checkpoint
        ).awaitTermination()
    return silver.read()


def dedupe_redelivery_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the internal records after removing duplicates from producer retries and repeated reads."""
    deduplicated_topics = FolderTopics(new_scratch_path(spark, "passed"))
    for delivery in simulate_deliveries(
        read_table(spark, tables_dir, "internal_records"), count=_STATEFUL_DELIVERIES
    ):
        redelivery.start_redelivery_filter(
            spark, delivery.topics, deduplicated_topics, delivery.checkpoint
        ).awaitTermination()
    digest = redelivery.value_digest().alias("value_sha256")
    prices_df = parse_payloads(deduplicated_topics.read(spark), PRICE_UPDATE)
    return prices_df.select(
        "topic",
        "record_partition",
        digest,
        "record_offset",
        "event_uid",
        "event_ts",
        "odds",
    )


def latest_price_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest price for each market."""
    root = _run_table_job(
        spark, tables_dir, "internal_records", hot_state.start_latest_prices
    )
    return hot_state.latest_prices_table(spark, root).read()


def hot_state_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each game's scoreboard. Partial updates do not overwrite existing values with nulls."""
    root = new_scratch_path(spark, "scoreboard")
    checkpoint = new_scratch_path(spark, "checkpoint")
    for state_stream in _deliver_state_writes(spark, tables_dir):
        hot_state.start_scoreboard(state_stream, root, checkpoint).awaitTermination()
    return hot_state.scoreboard_table(spark, root).read()


def latest_state_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each game's latest state update. An update replaces the whole row, as in a key-value cache."""
    table = hot_state.scoreboard_table(spark, new_scratch_path(spark, "cache"))
    checkpoint = new_scratch_path(spark, "checkpoint")
    key_columns = ["game_id"]
    order_columns = ["state_ts", "state_id"]
    value_columns = ["status", "home_score", "away_score"]
    for state_stream in _deliver_state_writes(spark, tables_dir):
        latest_df = hot_state.get_latest_state(
            state_stream, key_columns, order_columns, value_columns
        )
        hot_state.start_upserts(latest_df, table, checkpoint).awaitTermination()
    return table.read()


def latency_target_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return slow record counts per internal topic and five-minute sliding window."""
    root = _run_table_job(
        spark, tables_dir, "internal_records", health.start_latency_watch
    )
    return health.latency_windows_table(spark, root).read()


def dead_letter_rate_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return dead-letter counts per vendor topic and 15-minute window."""
    root = _run_table_job(
        spark, tables_dir, "vendor_records", health.start_dead_letter_watch
    )
    return health.dead_letter_windows_table(spark, root).read()


def game_sessions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the vendor activity sessions for each game."""
    root = _run_table_job(
        spark, tables_dir, "vendor_records", sessions.start_game_sessions
    )
    return sessions.sessions_table(spark, root).read().drop("batch", "days")


def price_jump_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the prices that jumped by ten points or more within five minutes."""
    root = _run_table_job(
        spark, tables_dir, "internal_records", jumps.start_price_jumps
    )
    return jumps.PriceJumpDetector(spark, root).alerts.read().drop("dt")


def unpriced_events_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the vendor quotes that were not priced within five seconds."""
    detector = UnpricedQuoteDetector(spark, new_scratch_path(spark, "unpriced"))
    feeds = read_tables(spark, tables_dir, "vendor_records", "internal_records")
    for vendor_delivery, internal_delivery in zip(
        *[simulate_deliveries(feed, count=_STATEFUL_DELIVERIES) for feed in feeds],
        strict=True,
    ):
        detector.start(
            vendor_delivery.topics, internal_delivery.topics, vendor_delivery.checkpoint
        ).awaitTermination()
    detector.settle()
    return detector.alerts.read().drop("dt")


def source_topic_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the records selected from all topics by a subscription to the vendor's league topics."""
    return _mirror_topics(spark, tables_dir, VENDOR_TOPICS.leagues).select(
        *POSITION_COLUMNS, "record_ts"
    )


def source_topic_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the records selected from all topics by a subscription to the three landed topics."""
    return _mirror_topics(
        spark, tables_dir, Subscription.to(*landing.LANDED_TOPICS)
    ).select(*POSITION_COLUMNS, "record_ts")


def sink_topic_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish each record to the topic in its `topic` column and return its key, value digest and header names."""
    return _mirror_topics(spark, tables_dir, ALL_TOPICS).select(
        *POSITION_COLUMNS,
        F.hex("record_key").alias("key_hex"),
        redelivery.value_digest().alias("value_sha256"),
        concat_ws(",", "headers.key").alias("header_names"),
    )


def _outcome_columns() -> list[Column]:
    return [
        *origin_position(),
        col("topic").alias("out_topic"),
        header_text(ERROR_REASON).alias("reason"),
    ]


def _fair_price() -> Column:
    return american_odds(col("prob"))


def _load_pricing_context(
    spark: SparkSession, tables_dir: str
) -> tuple[ReferenceData, GameStates]:
    states = GameStates(spark, new_scratch_path(spark, "states"))
    states.add(read_table(spark, tables_dir, "game_states"), batch=0)
    return ReferenceData(spark, tables_dir), states


def _land_to_bronze(spark: SparkSession, tables_dir: str, max_records: int) -> str:
    root = new_scratch_path(spark, "bronze")
    for delivery in simulate_deliveries(
        read_table(spark, tables_dir, "internal_records")
    ):
        query = landing.start_bronze_landing(
            spark,
            delivery.topics,
            root,
            delivery.checkpoint,
            None,
            max_records=max_records,
        )
        query.awaitTermination()
    return root


def _mirror_topics(
    spark: SparkSession, tables_dir: str, subscription: Subscription
) -> DataFrame:
    target = FolderTopics(new_scratch_path(spark, "mirror"))
    for delivery in simulate_deliveries(
        *read_tables(spark, tables_dir, "vendor_records", "internal_records")
    ):
        live_path.start_mirror(
            spark, delivery.topics, target, subscription, delivery.checkpoint
        ).awaitTermination()
    return target.read(spark)


def _run_table_job(
    spark: SparkSession,
    tables_dir: str,
    table_name: str,
    start_query: Callable[..., StreamingQuery],
) -> str:
    """Stream an input table through a job and return the root path of the job's output table."""
    root = new_scratch_path(spark, "table")
    for delivery in simulate_deliveries(
        read_table(spark, tables_dir, table_name), count=_STATEFUL_DELIVERIES
    ):
        start_query(
            spark, delivery.topics, root, delivery.checkpoint
        ).awaitTermination()
    return root


def _deliver_state_writes(spark: SparkSession, tables_dir: str) -> Iterator[DataFrame]:
    """Append game state updates to a source directory in batches, yielding the stream after each batch."""
    states_df = read_table(spark, tables_dir, "game_states")
    with ScratchFolder(spark, "states") as source_dir:
        for batch_df in split_into_arrival_batches(
            states_df, "state_ts", _STATEFUL_DELIVERIES
        ):
            batch_df.write.parquet(source_dir, mode="append")
            yield spark.readStream.schema(states_df.schema).parquet(source_dir)
