"""Tests that a stream's Python workers process a backlog a few megabytes at a time. All records are synthetic."""

from __future__ import annotations

import weakref

import pytest
from pyspark.sql.functions import col, lit, md5, repeat, struct

from linelake.functions.payloads import to_json_bytes
from linelake.operators.schema_versions import SchemaVersion
from linelake.sources.reference import ReferenceData
from linelake.sources.topics import FolderTopics, Subscription
from linelake.streaming import landing, live_path
from linelake.streaming.game_states import GameStates
from linelake.streaming.offsets import OFFSETS_PER_BLOCK, _mark_new, _unpack_new
from linelake.streaming.runner import start_batches
from tests.building import (
    GAMES_SCHEMA,
    INTERNAL_NBA,
    ROSTERS_SCHEMA,
    VENDOR_NBA,
    at,
    millis,
    make_record,
    records,
    collect_rows,
    collect_values,
    write_tables,
)

BACKLOG_BYTES = 16 << 20
BLOCKS = 32
RECORDS = 1024
SMALL_SIZE_BYTES = 4 << 20
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture
def most_bytes_held(spark, configure, monkeypatch, tmp_path):
    """Route all blocks to one task and return a callable giving the peak bytes of serialized rows held by a worker."""
    configure("spark.sql.shuffle.partitions", 1)
    configure(
        batch_bytes_key := "spark.sql.execution.arrow.maxBytesPerBatch", BACKLOG_BYTES
    )
    spark.conf.unset(batch_bytes_key)
    log_path = tmp_path / "bytes_held"
    tracked_frames = []

    def log_size(size):
        with log_path.open("a") as log_file:
            print(size, file=log_file)

    def mark_new_spy(block, batches, state):
        for frame in _mark_new(block, batches, state):
            tracked_frames.append(
                (weakref.ref(frame), sum(map(len, frame["rows"].dropna())))
            )
            log_size(
                sum(
                    size
                    for frame_ref, size in tracked_frames
                    if frame_ref() is not None
                )
            )
            yield frame

    def unpack_new_spy(batches, layout):
        for batch in batches:
            log_size(batch.nbytes)
            yield from _unpack_new([batch], layout)

    monkeypatch.setattr("linelake.streaming.offsets._mark_new", mark_new_spy)
    monkeypatch.setattr("linelake.streaming.offsets._unpack_new", unpack_new_spy)
    return lambda: max(map(int, log_path.read_text().split()))


def deliver_backlog(spark, feed, topic, count=RECORDS):
    """Publish quotes that are valid at every stage, spread evenly over the first `BLOCKS` offset blocks."""
    base = {
        "event_type": "quote",
        "league": "nba",
        "game_id": "G1",
        "market": "moneyline",
        "prob": 0.5,
        "odds": 100,
    }
    ids = dict.fromkeys(("event_id", "event_uid"), col("id").cast("string"))
    fields = {
        **base,
        **ids,
        "event_ts": millis(),
        "comment": repeat(lit("x"), BACKLOG_BYTES // count),
    }
    payload = to_json_bytes(
        struct(*[lit(value).alias(name) for name, value in fields.items()])
    )
    offsets_df = spark.range(
        0, BLOCKS * OFFSETS_PER_BLOCK, BLOCKS * OFFSETS_PER_BLOCK // count
    )
    backlog_df = offsets_df.select(
        col("id").alias("record_offset"), payload.alias("record_value")
    )
    envelope_df = records(spark, [make_record(topic, 0, None)]).drop(
        *backlog_df.columns
    )
    feed.topics.publish(backlog_df.crossJoin(envelope_df), "backlog")


def published(spark, root):
    return dict(collect_rows(FolderTopics(root).read(spark).groupBy("topic").count()))


@pytest.mark.parametrize(
    ("start", "source", "target", "count"),
    [
        (live_path.start_vendor_ingest, VENDOR_NBA, "raw.events.nba", BLOCKS),
        (live_path.start_public_feed, INTERNAL_NBA, "odds.updates.public.nba", RECORDS),
    ],
)
def test_schema_enforcement_memory_is_bounded(
    spark, feed, most_bytes_held, start, source, target, count
):
    deliver_backlog(spark, feed, source, count)
    version = SchemaVersion(
        1, {"event_ts": "integer", "comment": "string"}, frozenset({"comment"})
    )
    start(
        spark, feed.topics, FolderTopics(feed.out), feed.checkpoint, version=version
    ).awaitTermination()
    assert published(spark, feed.out) == {target: count}
    assert most_bytes_held() < SMALL_SIZE_BYTES


def test_ingestion_memory_is_bounded_and_payloads_are_unchanged(
    spark, feed, most_bytes_held
):
    deliver_backlog(spark, feed, VENDOR_NBA)
    raw_topics = FolderTopics(feed.out)
    digest_cols = ("record_offset", md5("record_value"))
    live_path.start_vendor_ingest(
        spark, feed.topics, raw_topics, feed.checkpoint
    ).awaitTermination()
    assert published(spark, feed.out) == {"raw.events.nba": RECORDS}
    assert collect_rows(raw_topics.read(spark), *digest_cols) == collect_rows(
        feed.topics.read(spark), *digest_cols
    )
    assert most_bytes_held() < SMALL_SIZE_BYTES


def test_live_path_memory_is_bounded(spark, feed, most_bytes_held, tmp_path):
    deliver_backlog(spark, feed, VENDOR_NBA)
    write_tables(
        tmp_path / "tables",
        {"games": (GAMES_SCHEMA, []), "rosters": (ROSTERS_SCHEMA, [])},
    )
    lookups = ReferenceData(spark, str(tmp_path / "tables")), GameStates(
        spark, str(tmp_path / "states")
    )
    core = FolderTopics(str(tmp_path / "core"))
    edge = FolderTopics(feed.out)
    live_path.run_live_path(
        spark, feed.topics, core, edge, *lookups, lit(100), feed.checkpoint
    )
    assert published(spark, feed.out) == {"odds.updates.public.nba": RECORDS}
    assert most_bytes_held() < SMALL_SIZE_BYTES


def test_mirror_memory_is_bounded_and_processed_offsets_are_skipped(
    spark, feed, most_bytes_held
):
    mirror_args = (
        spark,
        feed.topics,
        FolderTopics(feed.out),
        Subscription.to(INTERNAL_NBA),
        feed.checkpoint,
    )
    feed.deliver(make_record(INTERNAL_NBA, 0, b"{}"), make_record(VENDOR_NBA, 0, b"{}"))
    live_path.start_mirror(*mirror_args).awaitTermination()
    deliver_backlog(spark, feed, INTERNAL_NBA)
    live_path.start_mirror(*mirror_args).awaitTermination()
    assert published(spark, feed.out) == {INTERNAL_NBA: RECORDS}
    assert most_bytes_held() < SMALL_SIZE_BYTES


def test_analytics_path_memory_is_bounded(spark, feed, most_bytes_held, tmp_path):
    deliver_backlog(spark, feed, INTERNAL_NBA)
    bronze = str(tmp_path / "bronze")
    table_name = "backlog_ext"
    landing.run_analytics_path(
        spark,
        feed.topics,
        bronze,
        feed.out,
        feed.checkpoint,
        now=at(3600),
        table=table_name,
    )
    assert collect_values(spark.table(table_name), "source_offset") == collect_values(
        feed.topics.read(spark), "record_offset"
    )
    assert most_bytes_held() < SMALL_SIZE_BYTES


@pytest.fixture
def large_batches(most_bytes_held, configure):
    """Raise the session's Arrow batch limits so that the whole backlog fits in one batch."""
    configure(BATCH_BYTES, "64m")
    configure(BATCH_ROWS, 100_000)


def test_ingestion_memory_is_bounded_with_large_arrow_batches(
    spark, feed, most_bytes_held, large_batches
):
    deliver_backlog(spark, feed, VENDOR_NBA)
    live_path.start_vendor_ingest(
        spark, feed.topics, FolderTopics(feed.out), feed.checkpoint
    ).awaitTermination()
    assert published(spark, feed.out) == {"raw.events.nba": RECORDS}
    assert most_bytes_held() < SMALL_SIZE_BYTES


@pytest.mark.parametrize(
    ("asked", "used"),
    [(("1GB", "-1"), ("2097152", "10000")), (("512k", "100"), ("512k", "100"))],
)
def test_stream_caps_arrow_batch_limits_without_changing_session_config(
    spark, feed, configure, asked, used
):
    feed.deliver(make_record(VENDOR_NBA, 0, b"{}"))
    configure(BATCH_BYTES, asked[0])
    configure(BATCH_ROWS, asked[1])
    original_conf = spark.conf.getAll
    observed_limits = []

    def capture_limits(batch_df, _):
        observed_limits.append(
            tuple(map(batch_df.sparkSession.conf.get, (BATCH_BYTES, BATCH_ROWS)))
        )

    start_batches(
        feed.topics.stream(spark), capture_limits, feed.checkpoint, None
    ).awaitTermination()
    assert observed_limits == [used]
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    ("setting", "size"), [(BATCH_BYTES, 8 << 20), (BATCH_ROWS, 100_000)]
)
def test_mirror_memory_is_bounded_with_either_limit_raised(
    spark, feed, most_bytes_held, configure, setting, size
):
    configure(setting, size)
    deliver_backlog(spark, feed, INTERNAL_NBA)
    mirror_args = (
        spark,
        feed.topics,
        FolderTopics(feed.out),
        Subscription.to(INTERNAL_NBA),
        feed.checkpoint,
    )
    live_path.start_mirror(*mirror_args).awaitTermination()
    assert published(spark, feed.out) == {INTERNAL_NBA: RECORDS}
    assert most_bytes_held() < SMALL_SIZE_BYTES


def test_live_path_memory_is_bounded_with_large_arrow_batches(
    spark, feed, most_bytes_held, large_batches, tmp_path
):
    deliver_backlog(spark, feed, VENDOR_NBA)
    write_tables(
        tmp_path / "tables",
        {"games": (GAMES_SCHEMA, []), "rosters": (ROSTERS_SCHEMA, [])},
    )
    lookups = ReferenceData(spark, str(tmp_path / "tables")), GameStates(
        spark, str(tmp_path / "states")
    )
    core = FolderTopics(str(tmp_path / "core"))
    edge = FolderTopics(feed.out)
    live_path.run_live_path(
        spark, feed.topics, core, edge, *lookups, lit(100), feed.checkpoint
    )
    assert (
        collect_values(
            live_path.get_record_outcomes(core.read(spark), edge.read(spark)), "fate"
        )
        == ["published"] * RECORDS
    )
    assert most_bytes_held() < SMALL_SIZE_BYTES


def test_analytics_path_memory_is_bounded_with_large_arrow_batches(
    spark, feed, most_bytes_held, large_batches, tmp_path
):
    deliver_backlog(spark, feed, INTERNAL_NBA)
    bronze = str(tmp_path / "bronze")
    table_name = "large_batches_ext"
    landing.run_analytics_path(
        spark,
        feed.topics,
        bronze,
        feed.out,
        feed.checkpoint,
        now=at(3600),
        table=table_name,
    )
    assert collect_values(spark.table(table_name), "source_offset") == collect_values(
        feed.topics.read(spark), "record_offset"
    )
    assert most_bytes_held() < SMALL_SIZE_BYTES
