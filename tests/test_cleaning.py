"""Tests for normalizing raw Bronze values and deduplicating updates to their latest version."""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime
from decimal import Decimal

import pytest

from linelake.operators import cleaning
from linelake.operators.dedupe import (
    RECENCY_ORDER,
    dedupe_business_key,
    dedupe_latest,
    dedupe_latest_with_aggregates,
)
from linelake.schemas import ODDS_UPDATE, TEXT_BRONZE
from linelake.windows import TimeWindow
from tests.building import (
    NOON,
    at,
    millis,
    make_raw_update,
    collect_rows,
    table,
    update,
    collect_values,
)

TIMESTAMP_PARSE_CASES = {
    "2025-09-08T12:00:00Z": NOON,
    "2025-09-08 12:00:00": NOON,
    " 2025-09-08T14:00:00+02:00 ": NOON,
    "2025-09-08T07:00-0500": NOON,
    "2025-09-08T12": NOON,
    "2025-09-08T12:00:00.250Z": at(0.25),
    "2025-09-08": at(-12 * 3600),
    str(millis()): NOON,
    str(millis() // 1000): NOON,
    f"{millis() // 1000}.5": at(0.5),
    "99999999999": datetime(5138, 11, 16, 9, 46, 39, tzinfo=UTC),
    "100000000000": datetime(1973, 3, 3, 9, 46, 40, tzinfo=UTC),
    **dict.fromkeys(
        [
            "",
            "n/a",
            "12:30",
            "now",
            "2025-02-30",
            "09/08/2025 1:00 PM",
            "9" * 20,
            "253402300800000",
        ]
    ),
}
ODDS_PARSE_CASES = {
    "+105": 105.0,
    " -115.5 ": -115.5,
    "1.25e2": 125.0,
    "0": 0.0,
    "-Infinity": -math.inf,
    **dict.fromkeys(["", "7/4", "EVEN", "−110", "1d", "0x10", "inf", "1e999"]),
}


def test_parses_all_supported_timestamp_formats(spark):
    raw_df = table(
        spark,
        "text string, event_ts string",
        [(text, text) for text in TIMESTAMP_PARSE_CASES],
    )
    assert (
        dict(collect_rows(cleaning.normalize_timestamps(raw_df, ["event_ts"])))
        == TIMESTAMP_PARSE_CASES
    )


def test_parses_odds_as_plain_decimal_numbers(spark):
    raw_df = table(
        spark,
        TEXT_BRONZE,
        [make_raw_update(text, odds=text) for text in ODDS_PARSE_CASES],
    )
    assert (
        dict(collect_rows(cleaning.cast_to_schema(raw_df), "event_uid", "odds"))
        == ODDS_PARSE_CASES
    )


@pytest.mark.parametrize(
    ("unit", "seconds"), [("auto", 5000), ("seconds", 5000), ("millis", 5)]
)
def test_epoch_unit_is_configurable(spark, unit, seconds):
    converted_df = cleaning.normalize_timestamps(
        table(spark, "event_ts bigint", [(5000,)]), ["event_ts"], unit
    )
    assert collect_rows(converted_df) == [(datetime.fromtimestamp(seconds, UTC),)]


def test_normalize_adds_missing_columns_and_drops_extra_columns(spark):
    schema = "event_uid string, event_ts bigint, league string, market string, odds decimal(9,2), writer string"
    df = cleaning.normalize(
        table(
            spark, schema, [("a", millis(), "nFl", "REB_Over", Decimal("101.50"), "x")]
        )
    )
    assert df.schema.simpleString() == ODDS_UPDATE.simpleString()
    assert collect_rows(df) == [
        (
            "a",
            NOON,
            None,
            "nfl",
            None,
            None,
            None,
            "reb_over",
            101.5,
            None,
            None,
            None,
            None,
        )
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_drops_only_rows_missing_id_timestamp_or_odds(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    valid = [
        make_raw_update(""),
        make_raw_update("nan", odds="NaN"),
        make_raw_update("wide", league=None, source_partition=2**40),
    ]
    invalid = [
        make_raw_update(None),
        make_raw_update("time", event_ts="junk"),
        make_raw_update("price", odds="EVEN"),
    ]
    df = cleaning.normalize(table(spark, TEXT_BRONZE, valid + invalid))
    assert collect_rows(df, "event_uid", "source_partition") == [
        ("", None),
        ("nan", None),
        ("wide", None),
    ]


def test_normalize_is_idempotent(spark):
    raw_df = table(
        spark,
        TEXT_BRONZE,
        [make_raw_update(text, event_ts=text) for text in TIMESTAMP_PARSE_CASES],
    )
    normalized_df = cleaning.normalize(raw_df)
    assert collect_rows(cleaning.normalize(normalized_df)) == collect_rows(
        normalized_df
    )


def test_window_includes_start_and_excludes_end(spark):
    df = table(
        spark,
        ODDS_UPDATE,
        [update(str(seconds), seconds) for seconds in (-0.001, 0, 59.999, 60)],
    )
    assert collect_values(
        cleaning.filter_event_window(df, TimeWindow(NOON, at(60))), "event_uid"
    ) == ["0", "59.999"]


def test_dedupe_orders_by_event_time_then_ingest_time_then_offset(spark):
    versions = [
        update("event", 2, ingest_ts=at(5), source_offset=1, odds=1.0),
        update("event", 0, ingest_ts=at(9), source_offset=2),
        update("ingest", ingest_ts=at(3), source_offset=1, odds=1.0),
        update("ingest", ingest_ts=at(1), source_offset=2),
        update("null", ingest_ts=at(1), source_offset=1, odds=1.0),
        update("null", source_offset=2),
        update("offset", ingest_ts=at(3), source_offset=2, odds=1.0),
        update("offset", ingest_ts=at(3), source_offset=1, odds=500.0),
    ]
    assert (
        collect_values(dedupe_latest(table(spark, ODDS_UPDATE, versions)), "odds")
        == [1.0] * 4
    )


def test_business_key_dedupe_keeps_latest_price_per_model_version(spark):
    versions = [
        update("a", seconds, model_version=model)
        for seconds, model in enumerate(["v1", "v1", None, None, ""])
    ]
    deduped_df = dedupe_business_key(table(spark, ODDS_UPDATE, versions))
    assert collect_rows(deduped_df, "model_version", "event_ts") == [
        (None, at(3)),
        ("", at(4)),
        ("v1", at(1)),
    ]


def test_dedupe_matches_brute_force_with_many_ties(spark):
    choice = random.Random(1).choice
    versions = [
        update(
            choice("abc"),
            choice([0, 1]),
            ingest_ts=choice([None, NOON]),
            team_id=choice([None, "Z", "é"]),
            odds=float(n),
        )
        for n in range(200)
    ]

    def sort_key(row: dict) -> list:
        return [(row.get(name) is not None, row.get(name)) for name in RECENCY_ORDER]

    expected = sorted(
        max((row for row in versions if row["event_uid"] == uid), key=sort_key)["odds"]
        for uid in "abc"
    )
    df = table(spark, ODDS_UPDATE, versions).repartition(5)
    assert (
        collect_values(dedupe_latest(df), "odds")
        == collect_values(dedupe_latest_with_aggregates(df), "odds")
        == expected
    )
