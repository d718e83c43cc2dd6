"""Tests for scan counts and edge-case rows when republishing. All rows are synthetic."""

from __future__ import annotations

import json

import pytest

from linelake.operators.ordered import SLICE_ROWS_SETTING
from linelake.plans.queries import republish_silver
from linelake.plans.republish import republish_updates
from linelake.schemas import SILVER
from linelake.sources.tables import read_table
from tests.building import collect_rows, table, update, collect_values, write_tables
from tests.metering import metered

ROWS = 600


@pytest.fixture
def busy_game(tmp_path, configure) -> str:
    """Write a silver table with one game large enough to be split into slices, and return the tables root."""
    configure(SLICE_ROWS_SETTING, 10)
    write_tables(
        tmp_path / "tables",
        {"silver_odds": (SILVER, [update(f"u{n:03}", n) for n in range(ROWS)])},
    )
    return str(tmp_path / "tables")


def test_first_run_samples_once_and_rerun_scans_source_and_target_once(
    spark, feed, busy_game
):
    silver_df = read_table(spark, busy_game, "silver_odds")
    for expected_scans in (4, 2):
        with metered(spark) as metrics:
            republish_updates(silver_df, feed.topics)
        assert metrics.rows_read == expected_scans * ROWS
    new_updates_df = table(spark, SILVER, [update(f"v{n:03}", n) for n in range(ROWS)])
    assert republish_updates(silver_df.unionByName(new_updates_df), feed.topics) == ROWS
    assert collect_values(feed.topics.read(spark), "record_offset") == list(
        range(2 * ROWS)
    )


def test_sequencing_skewed_game_parses_payloads_once(spark, busy_game, capsys):
    republished_df = republish_silver(spark, busy_game)
    republished_df.explain()
    plan = capsys.readouterr().out
    assert "_slice" in plan and plan.count("parseJson") == 1
    assert collect_rows(republished_df, "event_uid", "record_offset", "game_seq") == [
        (f"u{n:03}", n, n + 1) for n in range(ROWS)
    ]


def test_edge_case_rows_are_published_once_or_skipped(spark, feed):
    publishable_rows = [
        update(None, 1),
        update(None, 2),
        update("", 3),
        update("copied", 4),
        update("copied", 4),
    ]
    skipped_rows = [
        update("spoilt"),
        update("spoilt", 1, league=""),
        update("a", league=None),
        update("b", game_id=None),
    ]
    for rows in (
        [],
        publishable_rows + skipped_rows,
        publishable_rows + skipped_rows,
        [],
    ):
        republish_updates(table(spark, SILVER, rows), feed.topics)
    published = collect_rows(feed.topics.read(spark), "record_offset", "record_value")
    ids = [(offset, json.loads(value).get("event_uid")) for offset, value in published]
    assert ids == [(0, None), (1, ""), (2, "copied")]
