"""Tests for pricing jobs: current and late game state, reference data refresh, retries and league name edge cases."""

from __future__ import annotations

import json

import pytest
from pyspark.sql.functions import lit

from linelake.functions.times import MILLISECOND
from linelake.operators.stages import ingested
from linelake.plans.corrections import create_latest_view
from linelake.sources.reference import ReferenceData
from linelake.sources.silver import silver_table
from linelake.sources.topics import INTERNAL_TOPICS, FolderTopics
from linelake.streaming import health, landing, live_path
from linelake.streaming.game_states import GameStates
from linelake.streaming.runner import catch_up, running
from tests.building import (
    DAY_SECONDS,
    GAMES_SCHEMA,
    ROSTERS_SCHEMA,
    STATES_SCHEMA,
    at,
    price,
    quote,
    records,
    collect_rows,
    table,
    collect_values,
    write_tables,
)


def write_reference_snapshot(root, name: str, *game_ids: str) -> None:
    games = [{"game_id": game_id, "venue": f"{game_id} Park"} for game_id in game_ids]
    write_tables(
        root / name, {"games": (GAMES_SCHEMA, games), "rosters": (ROSTERS_SCHEMA, [])}
    )


def write(
    state_id: int,
    seconds: float,
    home_score: int | None,
    game_id: str = "G1",
    status: str | None = "live",
) -> tuple:
    return state_id, game_id, at(seconds), status, 1, 0.5, home_score, 0


@pytest.fixture
def context(spark, tmp_path) -> tuple[ReferenceData, GameStates]:
    write_reference_snapshot(tmp_path / "reference", "1", "G1")
    return ReferenceData(spark, f"{tmp_path}/reference"), GameStates(
        spark, f"{tmp_path}/states"
    )


def test_history_is_read_only_for_late_quotes_and_pruned_to_game_dates(spark, context):
    _, states = context
    other_game_states = [
        write(100 + day, day * DAY_SECONDS, 1, f"other {day}") for day in range(-9, 3)
    ]
    states.add(
        table(
            spark,
            STATES_SCHEMA,
            [
                write(1, -DAY_SECONDS, 1),
                write(2, 0, 2),
                write(3, DAY_SECONDS, 3),
                *other_game_states,
            ],
        ),
        0,
    )

    def get_scanned_partitions(seconds: float) -> set[str]:
        quotes_df = table(
            spark, "game_id string, event_ts timestamp", [("G1", at(seconds))]
        )
        files = states.writes_for(quotes_df).inputFiles()
        return {file.split("/")[-2] for file in files if "/history/" in file}

    assert get_scanned_partitions(DAY_SECONDS) == set()
    assert get_scanned_partitions(-1) == {"dt=2025-09-07", "dt=2025-09-08"}


def test_running_job_loads_new_games_and_joins_late_quotes_to_state_as_of_event_time(
    spark, tmp_path, feed, context
):
    target = FolderTopics(feed.out)
    states_input_path = f"{tmp_path}/inbox"
    table(
        spark,
        STATES_SCHEMA,
        [write(1, 0, 1), write(3, 20, 3), write(4, 30, None, status=None)],
    ).write.parquet(states_input_path)
    feed.deliver(quote(1, 30), quote(2, game_id="G2"))
    state_updates_df = spark.readStream.schema(STATES_SCHEMA).parquet(states_input_path)
    trigger_interval = 100 * MILLISECOND
    job = live_path.start_live_pricing(
        feed.topics,
        target,
        *context,
        lit(110),
        feed.checkpoint,
        trigger_interval,
        state_updates_df,
    )
    with running(job):
        catch_up(job)
        write_reference_snapshot(tmp_path / "reference", "2", "G1", "G2")
        table(spark, STATES_SCHEMA, [write(5, 10, 2, status="delayed")]).write.parquet(
            states_input_path, mode="append"
        )
        catch_up(job)
        feed.deliver(
            quote(3, 19.999), quote(4, game_id="G2"), quote(5, 31), quote(6, -0.001)
        )
        catch_up(job)
    published = [
        json.loads(value)
        for _, value in collect_rows(
            target.read(spark), "record_offset", "record_value"
        )
    ]
    assert [
        tuple(map(update.get, ("venue", "state_id", "status", "home_score")))
        for update in published
    ] == [
        ("G1 Park", 4, "live", 3),
        (None, None, None, None),
        ("G1 Park", 5, "delayed", 2),
        ("G2 Park", None, None, None),
        ("G1 Park", 4, "live", 3),
        ("G1 Park", None, None, None),
    ]


def test_pricing_deduplicates_republished_quotes_but_not_equal_offsets_across_topics(
    spark, tmp_path, feed, context
):
    quotes = [
        quote(1),
        {**quote(1, event_id="other"), "topic": "vendor.raw.events.nfl"},
    ]
    first, second = ingested(records(spark, quotes)).toArrow().to_pylist()
    core_topics = FolderTopics(feed.out)
    feed.play(
        lambda: live_path.start_pricing(
            feed.topics, core_topics, *context, lit(110), feed.checkpoint
        ),
        [first, second],
        [{**first, "record_offset": 99}],
    )
    positions = collect_rows(
        core_topics.read(spark, INTERNAL_TOPICS.leagues),
        "topic",
        "record_partition",
        "record_offset",
    )
    assert len(set(positions)) == len(positions) == 2
    health.start_latency_watch(
        spark, core_topics, f"{tmp_path}/windows", f"{tmp_path}/watch"
    ).awaitTermination()
    assert (
        collect_values(
            health.latency_windows_table(spark, f"{tmp_path}/windows").read(), "records"
        )
        == [2] * 5
    )


EDGE_CASE_LEAGUES = ["\0", "a/../b", "x" * 300, "x" * 301]


def test_live_path_preserves_edge_case_league_names(spark, tmp_path, feed, context):
    core_topics = FolderTopics(feed.out)
    edge_topics = FolderTopics(f"{tmp_path}/edge")
    feed.deliver(
        *[
            quote(offset, league=league)
            for offset, league in enumerate([*EDGE_CASE_LEAGUES, "DLQ"])
        ]
    )
    live_path.run_live_path(
        spark,
        feed.topics,
        core_topics,
        edge_topics,
        *context,
        lit(110),
        feed.checkpoint,
    )
    outcomes = collect_rows(
        live_path.get_record_outcomes(core_topics.read(spark), edge_topics.read(spark)),
        "record_offset",
        "fate",
        "last_topic",
    )
    expected_published = [
        (n, "published", f"odds.updates.public.{league}")
        for n, league in enumerate(EDGE_CASE_LEAGUES)
    ]
    assert outcomes == [*expected_published, (4, "no_league", "raw.events.dlq")]


def test_bronze_and_silver_preserve_edge_case_league_names(spark, tmp_path, feed):
    roots = (f"{feed.out}/bronze", f"{feed.out}/silver")
    continuous_silver = silver_table(spark, f"{feed.out}/kept")
    for start_offset in (0, 10):
        feed.deliver(
            *[
                price(offset, league=league)
                for offset, league in enumerate(EDGE_CASE_LEAGUES, start_offset)
            ]
        )
        landing.run_analytics_path(
            spark, feed.topics, *roots, feed.checkpoint, now=at(3600), table="awkward"
        )
        landing.start_continuous_silver(
            feed.topics, continuous_silver, f"{tmp_path}/keeping"
        ).awaitTermination()
    for silver_df in (
        silver_table(spark, roots[1]).read(),
        create_latest_view(spark.table("awkward")),
        continuous_silver.read(),
    ):
        assert collect_values(silver_df, "league") == sorted(EDGE_CASE_LEAGUES * 2)
