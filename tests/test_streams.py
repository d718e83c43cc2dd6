"""Tests for streaming jobs under restarts, failed batches, replayed batches and late-arriving records.

All records are synthetic, and some are intentionally malformed.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, col, isnull, lit, when

from linelake.operators.stages import INGEST, ingested, to_public_records
from linelake.plans.drills import InterruptedTable, WriteInterrupted
from linelake.plans.replay import replay_dead_letters
from linelake.plans.republish import republish_updates
from linelake.plans.retention import expire_records
from linelake.schemas import BIGINT, SILVER, table_schema
from linelake.sources import storage
from linelake.sources.batch_table import BatchTable
from linelake.sources.bronze import LANDED_LAYOUT, scan_bronze
from linelake.sources.silver import silver_table
from linelake.sources.topics import FolderTopics
from linelake.streaming import (
    health,
    hot_state,
    landing,
    live_path,
    redelivery,
    sessions,
)
from linelake.streaming.jumps import PriceJumpDetector
from linelake.streaming.unpriced import UnpricedQuoteDetector
from linelake.windows import TimeWindow
from tests.building import (
    DAY_SECONDS,
    INTERNAL_NBA,
    VENDOR_NBA,
    at,
    list_data_files,
    millis,
    price,
    quote,
    make_record,
    records,
    collect_rows,
    table,
    update,
    collect_values,
)

MONTH = 30 * DAY_SECONDS
MIDNIGHT = DAY_SECONDS // 2


@dataclass(frozen=True)
class FailingTopics(FolderTopics):
    def publish(self, records: DataFrame, batch: str) -> None:
        super().publish(records, batch)
        raise ConnectionError("lost before the acknowledgement")


def test_batch_that_fails_after_publishing_is_not_published_twice(spark, feed):
    feed.deliver(quote(1), quote(1), quote(2))
    with pytest.raises(StreamingQueryException):
        live_path.start_vendor_ingest(
            spark, feed.topics, FailingTopics(feed.out), feed.checkpoint
        ).awaitTermination()
    feed.deliver(quote(2), quote(3, -MONTH))
    live_path.start_vendor_ingest(
        spark, feed.topics, FolderTopics(feed.out), feed.checkpoint
    ).awaitTermination()
    assert collect_values(FolderTopics(feed.out).read(spark), "record_offset") == [
        1,
        2,
        3,
    ]


def test_backlog_is_processed_in_bounded_batches(spark, feed):
    for offset in (1, 2, 1):
        feed.deliver(price(offset))
    source = FolderTopics(feed.topics.root, {"maxFilesPerTrigger": "1"})
    target = FolderTopics(feed.out)
    query = live_path.start_public_feed(spark, source, target, feed.checkpoint)
    query.awaitTermination()
    assert len(query.recentProgress) == 3 and collect_values(
        target.read(spark), "record_offset"
    ) == [1, 2]


def test_stage_is_not_triggered_by_its_own_output(spark, feed):
    feed.deliver(quote(1))
    for _ in range(2):
        query = live_path.start_vendor_ingest(
            spark, feed.topics, feed.topics, feed.checkpoint
        )
        query.awaitTermination()
    assert [path.name for path in Path(feed.checkpoint, "commits").glob("[0-9]")] == [
        "0"
    ]


def test_starting_stream_preserves_session_config(spark, feed):
    original_conf = spark.conf.getAll
    live_path.start_public_feed(
        spark, feed.topics, FolderTopics(feed.out), feed.checkpoint
    ).awaitTermination()
    assert spark.conf.getAll == original_conf


def test_bronze_landing_respects_max_records_per_file(spark, feed):
    interval = timedelta(milliseconds=200)
    query = landing.start_bronze_landing(
        spark, feed.topics, feed.out, feed.checkpoint, interval, max_records=2
    )
    try:
        feed.deliver(*[price(offset) for offset in (0, 1, 2, 3, 4, 4)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_values(spark.read.parquet(feed.out), "source_offset") == [
        0,
        1,
        2,
        3,
        4,
    ]
    assert len(list_data_files(feed.out)) == 3


def test_bronze_landing_partitions_by_hour_and_writes_replayed_batch_once(spark, feed):
    feed.play(
        lambda: landing.start_bronze_landing(
            spark, feed.topics, feed.out, feed.checkpoint, every=None
        ),
        [price(hour, 3600 * hour) for hour in range(4)],
        [price(9, 3600), price(1, 3600)],
    )
    bronze_df = scan_bronze(
        spark, feed.out, TimeWindow(at(3600), at(7200)), LANDED_LAYOUT
    )
    assert collect_values(bronze_df, "source_offset") == [1, 9]
    assert [file.split("/")[-2] for file in bronze_df.inputFiles()] == ["hour=13"] * 2


def test_failed_append_is_not_visible_and_interrupted_append_completes_on_retry(
    spark, feed, monkeypatch
):
    def append(check) -> bool:
        df = spark.range(4, numPartitions=4).withColumns(
            {"half": col("id") % 2, "check": check.cast("int")}
        )
        return storage.append_idempotent(
            spark, df.write.partitionBy("half"), feed.out, "query-0"
        )

    with pytest.raises(Exception, match="lost"):
        append(assert_true(col("id") < 3, "lost"))
    with monkeypatch.context() as patched, pytest.raises(TypeError):
        patched.setattr(storage, "_move_files", None)
        append(lit(0))
    assert not list_data_files(feed.out)
    assert [append(lit(1)), append(lit(2))] == [False, False]
    assert collect_rows(spark.read.parquet(feed.out), "id", "check") == [
        (row_id, 0) for row_id in range(4)
    ]


@pytest.mark.parametrize("stored", [30, 300])
@pytest.mark.parametrize("job", ["latest prices", "silver", "jumps"])
def test_one_new_record_writes_one_row_regardless_of_table_size(
    spark, feed, job, stored
):
    start_query = {
        "latest prices": lambda: hot_state.start_latest_prices(
            spark, feed.topics, feed.out, feed.checkpoint
        ),
        "silver": lambda: landing.start_continuous_silver(
            feed.topics, silver_table(spark, feed.out), feed.checkpoint
        ),
        "jumps": lambda: PriceJumpDetector(spark, feed.out).start(
            feed.topics, feed.checkpoint
        ),
    }[job]
    for offsets in (range(stored), [stored]):
        old_files = list_data_files(feed.out)
        feed.deliver(*[price(offset, game_id=f"G{offset}") for offset in offsets])
        start_query().awaitTermination()
    assert (
        sum(
            pq.read_metadata(f"{feed.out}/{name}").num_rows
            for name in list_data_files(feed.out) - old_files
        )
        == 1
    )


def test_compaction_keeps_latest_row_per_key_and_limits_directory_count(spark, feed):
    target = BatchTable(
        spark, feed.out, table_schema(key=BIGINT, value=BIGINT), ("key",), fold=2
    )
    expected = {}
    for batch_id in [0, 1, 2, 3, 3, *range(4, 19)]:
        changes = {batch_id % 3: batch_id, 100 + batch_id: batch_id}
        target.put(table(spark, target.schema, changes.items()).coalesce(1), batch_id)
        expected |= changes
    assert collect_rows(target.read()) == sorted(expected.items())
    assert len(list(Path(feed.out).iterdir())) == 5


def test_dedup_state_expires_only_when_retention_is_configured(spark, feed, configure):
    def get_state_operator_name(checkpoint_name: str) -> str:
        checkpoint = f"{feed.checkpoint}/{checkpoint_name}"
        query = redelivery.start_redelivery_filter(
            spark, feed.topics, FolderTopics(feed.out), checkpoint
        )
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].operatorName

    feed.deliver(price(1))
    assert get_state_operator_name("for good") == "dedupe"
    configure(redelivery.DEDUP_RETENTION_SETTING, "7 days")
    assert get_state_operator_name("for a week") == "dedupeWithinWatermark"


def test_scoreboard_handles_late_and_duplicate_writes(spark, tmp_path, feed):
    def start_query():
        writes_df = spark.readStream.schema(hot_state.STATE_WRITES_SCHEMA).parquet(
            f"{tmp_path}/writes"
        )
        return hot_state.start_scoreboard(writes_df, feed.out, feed.checkpoint)

    latest_write = ("G1", 1, at(30), None, 9, None)
    late_writes = [("G1", 3, at(20), None, 2, 0), ("G1", 4, at(), "scheduled", 0, 0)]
    for rows in (
        [latest_write, ("G1", 2, at(10), "live", 1, 0)],
        [latest_write, *late_writes],
    ):
        table(spark, hot_state.STATE_WRITES_SCHEMA, rows).write.parquet(
            f"{tmp_path}/writes", mode="append"
        )
        start_query().awaitTermination()
    feed.play(start_query)
    assert collect_rows(hot_state.scoreboard_table(spark, feed.out).read()) == [
        ("G1", 1, at(30), "live", 2, 0)
    ]


def test_latency_watch_counts_replayed_batch_once(spark, feed):
    feed.play(
        lambda: health.start_latency_watch(
            spark, feed.topics, feed.out, feed.checkpoint
        ),
        [price(1, event_ts=millis(-4.999))],
        [price(1, event_ts=millis(-4.999)), price(2, event_ts=millis(-5))],
    )
    assert (
        collect_rows(
            health.latency_windows_table(spark, feed.out).read(), "records", "slow"
        )
        == [(2, 1)] * 5
    )


def test_republish_appends_only_new_updates_after_existing_offsets(spark, feed):
    rows = [update("b", 0.0001), update("a", 0.0009), update("held", odds=float("nan"))]
    for silver_rows in (rows, [*rows, update("earlier", -5)]):
        republish_updates(table(spark, SILVER, silver_rows), feed.topics)
    published = feed.topics.read(spark).orderBy("record_offset").collect()
    ids = [
        (row.record_offset, json.loads(row.record_value)["event_uid"])
        for row in published
    ]
    assert ids == [(0, "a"), (1, "b"), (2, "earlier")]
    assert dict(published[0].headers) == {"league": b"nba", "game_id": b"G1"}


def test_redelivery_filter_drops_retries_across_restart_and_keeps_corrections(
    spark, feed
):
    target = FolderTopics(feed.out)
    retry = {**price(1), "record_offset": 2}
    feed.play(
        lambda: redelivery.start_redelivery_filter(
            spark, feed.topics, target, feed.checkpoint
        ),
        [price(1)],
        [retry, price(3, event_uid="u1", odds=120), price(4, -MONTH)],
    )
    assert collect_values(target.read(spark), "record_offset") == [1, 3, 4]


def test_skewed_key_is_deduplicated_before_shuffle(spark):
    df = spark.range(0, 30_000, numPartitions=3).withColumn(
        "key", when(col("id") % 3 > 0, col("id"))
    )
    deduplicated_df = redelivery.deduplicate_within_batches(df, ["key"])
    assert collect_rows(deduplicated_df.groupBy(isnull("key")).count()) == [
        (False, 20_000),
        (True, 3),
    ]


def test_analytics_path_removes_stale_row_when_correction_changes_partition(
    spark, feed
):
    initial_rows = [
        price(1, event_uid="moves"),
        price(2, event_uid="stays", league="mlb"),
    ]
    for rows in (initial_rows, [price(3, 5, event_uid="moves", league="nfl")]):
        feed.deliver(*rows)
        roots = f"{feed.out}/bronze", f"{feed.out}/silver"
        landing.run_analytics_path(
            spark, feed.topics, *roots, feed.checkpoint, now=at(3600), table="moved"
        )
    assert collect_rows(spark.table("moved"), "event_uid", "league") == [
        ("moves", "nfl"),
        ("stays", "mlb"),
    ]


def test_record_outcome_reflects_last_stage_reached(spark):
    raw = ingested(records(spark, [quote(1), quote(2), quote(3)]))
    priced = raw.filter("record_offset < 3").withColumn("topic", lit(INTERNAL_NBA))
    outcomes = live_path.get_record_outcomes(
        raw.union(priced), to_public_records(priced.filter("record_offset < 2"))
    )
    assert collect_rows(outcomes, "record_offset", "fate", "last_topic") == [
        (1, "public_rejected", "odds.updates.public.dlq"),
        (2, "priced", INTERNAL_NBA),
        (3, "not_priced", "raw.events.nba"),
    ]


def test_out_of_order_price_does_not_overwrite_newer_price(spark, feed):
    feed.play(
        lambda: hot_state.start_latest_prices(
            spark, feed.topics, feed.out, feed.checkpoint
        ),
        [price(1, 10), price(2, 10, market="Total")],
        [price(3, 5), price(4, 20, market="TOTAL")],
    )
    latest_df = hot_state.latest_prices_table(spark, feed.out).read()
    assert collect_rows(latest_df, "market", "event_uid") == [
        ("moneyline", "u1"),
        ("total", "u4"),
    ]


def test_continuous_silver_keeps_latest_version_per_partition(spark, feed):
    silver = silver_table(spark, feed.out)
    feed.play(
        lambda: landing.start_continuous_silver(feed.topics, silver, feed.checkpoint),
        [price(1, 10, event_uid="a"), price(2, 10, event_uid="b")],
        [
            price(3, 5, event_uid="a"),
            price(4, 20, event_uid="b"),
            price(5, -MONTH, event_uid="a"),
        ],
    )
    assert collect_rows(silver.read(), "event_uid", "source_offset") == [
        ("a", 1),
        ("a", 5),
        ("b", 4),
    ]


def test_late_record_updates_its_window(spark, feed):
    feed.play(
        lambda: health.start_dead_letter_watch(
            spark, feed.topics, feed.out, feed.checkpoint
        ),
        [quote(1), quote(2, MONTH)],
        [quote(1), make_record(VENDOR_NBA, 3, b"{cut", seconds=899)],
    )
    windows_df = health.dead_letter_windows_table(spark, feed.out).read()
    assert collect_rows(windows_df, "window_start", "records", "dead_share") == [
        (at(), 2, 0.5),
        (at(MONTH), 1, 0.0),
    ]


def test_late_record_merges_two_sessions_across_midnight(spark, feed):
    feed.play(
        lambda: sessions.start_game_sessions(
            spark, feed.topics, feed.out, feed.checkpoint
        ),
        [
            quote(1, MIDNIGHT - 600),
            quote(2, MIDNIGHT + 600),
            quote(3, MIDNIGHT + 1200.001),
        ],
        [quote(1, MIDNIGHT - 600), quote(4, MIDNIGHT, event_type="foul")],
    )
    actual = collect_rows(
        sessions.sessions_table(spark, feed.out).read(),
        "first_ts",
        "last_ts",
        "records",
        "quotes",
    )
    isolated_ts = at(MIDNIGHT + 1200.001)
    assert actual == [
        (at(MIDNIGHT - 600), at(MIDNIGHT + 600), 3, 2),
        (isolated_ts, isolated_ts, 1, 1),
    ]


def test_sessions_recover_from_interrupted_first_write(spark, feed):
    target = sessions.sessions_table(spark, feed.out)
    events_df = INGEST.valid(records(spark, [quote(1), quote(2, MONTH)]))
    with pytest.raises(WriteInterrupted):
        sessions.add_to_sessions(InterruptedTable.over(target), events_df, "first")
    sessions.add_to_sessions(target, events_df, "first")
    assert collect_rows(target.read(), "first_ts", "records") == [
        (at(), 1),
        (at(MONTH), 1),
    ]


def test_late_prices_retract_stale_jump_alert_and_raise_new_alerts(spark, feed):
    detector = PriceJumpDetector(spark, feed.out)
    start = MIDNIGHT - 100
    jump_prices = [price(1, start, odds=100), price(2, start + 200, odds=-170)]
    stable_prices = [
        price(3, start, odds=100, game_id="G2"),
        price(4, start + 600, odds=100, game_id="G2"),
    ]
    late_prices = [
        price(5, start + 90, odds=-130),
        price(6, start + 300, odds=-150, game_id="G2"),
    ]
    feed.play(
        lambda: detector.start(feed.topics, feed.checkpoint),
        jump_prices + stable_prices,
        late_prices,
    )
    assert collect_rows(detector.alerts.read(), "record_offset", "previous_odds") == [
        (4, -150),
        (6, 100),
    ]


def test_unpriced_quote_detector_matches_late_prices_and_alerts_once(spark, feed):
    detector = UnpricedQuoteDetector(spark, feed.out)
    early_price = price(1, 101, event_id="v5")
    late_prices = [
        price(2, 4.999, event_id="v1"),
        price(3, 5, event_id="v2"),
        price(4, -0.001, event_id="v3"),
    ]
    feed.play(
        lambda: detector.start(feed.topics, feed.topics, feed.checkpoint),
        [quote(1), quote(2), quote(3), quote(4, 60), early_price],
        [*late_prices, quote(2), quote(5, 100)],
    )
    detector.settle(complete_until=at(64))
    assert collect_values(detector.alerts.read(), "event_id") == ["v2", "v3"]
    detector.settle()
    detector.settle()
    assert collect_values(detector.alerts.read(), "event_id") == ["v2", "v3", "v4"]
    feed.play(
        lambda: detector.start(feed.topics, feed.topics, feed.checkpoint),
        [price(5, 1, event_id="v3")],
    )
    assert collect_values(detector.alerts.read(), "event_id") == ["v2", "v4"]


def test_dead_letter_replay_is_idempotent(spark, feed):
    invalid = [
        quote(1, event_ts=f"00{millis(9)}", prob="0.25"),
        quote(2, 7, event_ts=None),
        quote(3, prob=" 0.5"),
    ]
    invalid += [
        make_record(VENDOR_NBA, 4, b"{cut"),
        quote(5, event_ts=float(millis()), prob="0.5"),
    ]
    feed.topics.publish(ingested(records(spark, invalid)), "ingested")
    for _ in range(2):
        result_df = replay_dead_letters(spark, feed.topics)
    reasons = dict(collect_rows(result_df, "record_offset", "new_reason"))
    assert reasons == {1: None, 2: None, 3: "mistyped", 4: "malformed", 5: "mistyped"}
    published = collect_rows(
        feed.topics.read(spark, INGEST.target.leagues), "record_key", "record_value"
    )
    repaired = [
        (key, json.loads(value)["event_ts"], json.loads(value)["prob"])
        for key, value in published
    ]
    assert repaired == [(b"G1", millis(9), 0.25), (b"G1", millis(7), 0.6)]


def test_expire_records_is_idempotent(spark, tmp_path):
    retained = [price(2, -60), quote(1, -MONTH)]
    policies = table(
        spark,
        "topic string, retention_ms bigint",
        [(INTERNAL_NBA, 60_000), (VENDOR_NBA, -1)],
    )
    expire_records(
        records(spark, [price(1, -60.001), *retained, *retained]),
        policies,
        at(),
        str(tmp_path / "once"),
    )
    remaining_df = spark.read.parquet(str(tmp_path / "once"))
    assert collect_values(remaining_df, "record_value") == sorted(
        row["record_value"] for row in retained
    )
    assert collect_values(
        expire_records(remaining_df, policies, at(), str(tmp_path / "twice")), "expired"
    ) == [0, 0]
