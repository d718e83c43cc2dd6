"""Tests for backfill shuffle volume and equivalence with separate hourly runs. All rows are synthetic."""

from __future__ import annotations

from dataclasses import replace

import pytest

from linelake.config import CurationConfig
from linelake.operators.ordered import SLICE_ROWS_SETTING
from linelake.plans.curation import backfill_hours
from linelake.schemas import TEXT_BRONZE
from linelake.sources.bronze import TEXT_LAYOUT
from linelake.sources.tables import write_bronze_layout
from tests.building import at, make_raw_update, collect_rows, table
from tests.metering import metered

CONFIG = CurationConfig(bronze=TEXT_LAYOUT)
HOUR = 3600
ROWS = 5000


@pytest.mark.parametrize(
    ("others", "kept"),
    [
        pytest.param(
            [make_raw_update(f"late{n}", n / 2, arrived=HOUR) for n in range(ROWS)],
            0,
            id="late rows",
        ),
        pytest.param(
            [make_raw_update("hot" + " " * (n % 50), n / 2) for n in range(2 * ROWS)],
            1,
            id="hot id",
        ),
    ],
)
def test_backfill_shuffles_output_rows_twice_and_few_dropped_rows(
    spark, tmp_path, configure, others, kept
):
    configure(SLICE_ROWS_SETTING, 500)
    bronze = write_bronze_layout(
        table(
            spark,
            TEXT_BRONZE,
            [*(make_raw_update(f"u{n}", n) for n in range(ROWS)), *others],
        )
    )
    config = replace(CONFIG, trim_ids=True)
    with metered(spark) as metrics:
        silver = backfill_hours(
            spark, bronze, str(tmp_path / "silver"), "hour-2", at(2 * HOUR), config
        )
    assert round(metrics.rows_shuffled / ROWS) == 2
    assert silver.read().count() == ROWS + kept


@pytest.mark.parametrize("slice_rows", [1, 25_000])
def test_backfill_deduplicates_within_each_hour_then_across_hours(
    spark, tmp_path, configure, slice_rows
):
    configure(SLICE_ROWS_SETTING, slice_rows)
    rows = [
        *(make_raw_update(None, 1), make_raw_update("timeless", event_ts=None)),
        *(
            make_raw_update("", 2, league=""),
            make_raw_update("", HOUR, league=None),
            make_raw_update("", HOUR, league=None),
        ),
        *(
            make_raw_update("ahead", 3),
            make_raw_update("ahead", HOUR + 3),
            make_raw_update("ahead", 2 * HOUR, arrived=HOUR),
        ),
        *(
            make_raw_update("behind", HOUR + 4),
            make_raw_update("behind", 4, arrived=HOUR),
        ),
        *(
            make_raw_update("moved", 5, league="mlb"),
            make_raw_update("moved", 6),
            make_raw_update("moved", HOUR, league="nfl"),
        ),
    ]
    bronze = write_bronze_layout(table(spark, TEXT_BRONZE, rows))
    silver = backfill_hours(
        spark, bronze, str(tmp_path / "silver"), "hour-3", at(3 * HOUR), CONFIG
    )
    assert collect_rows(silver.read(), "event_uid", "league", "event_ts") == [
        ("", None, at(HOUR)),
        ("ahead", "nba", at(3)),
        ("behind", "nba", at(HOUR + 4)),
        ("moved", "nba", at(6)),
        ("moved", "nfl", at(HOUR)),
    ]
