"""Tests for time windows, config files and Kafka options. These tests do not require Spark."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from linelake.config import CurationConfig
from linelake.sources.bronze import LEGACY_LAYOUT, BronzeLayout
from linelake.sources.topics import (
    RAW_TOPICS,
    FolderTopics,
    KafkaTopics,
    Subscription,
    topic_store,
)
from linelake.windows import TimeWindow

NOW = "2025-09-11T11:10:00Z"


@pytest.mark.parametrize(
    ("since", "start", "end"),
    [
        ("hour-1", "2025-09-11T10:00", "2025-09-11T11:00"),
        ("hour-36", "2025-09-09T23:00", "2025-09-11T11:00"),
        ("day-2", "2025-09-09", "2025-09-11"),
        ("2025-09-08T14:30:00+02:00", "2025-09-08T12:30", NOW),
        ("2025-09-08T14:30:00", "2025-09-08T14:30Z", NOW),
    ],
)
def test_since_resolves_to_a_utc_window(since, start, end):
    assert TimeWindow.since(since, NOW) == TimeWindow.between(start, end)


@pytest.mark.parametrize(
    "since", ["", "week-1", "hour-", "hour--1", "day-1.5", "yesterday", "day-9999999"]
)
def test_invalid_since_value_is_rejected(since):
    with pytest.raises(ValueError, match="hour-N, day-N or an ISO-8601 instant"):
        TimeWindow.since(since, NOW)


def test_bundled_config_matches_defaults():
    assert (
        CurationConfig.from_file(Path(__file__).parents[1] / "conf" / "curation.yaml")
        == CurationConfig()
    )


def test_arguments_override_config_file(tmp_path):
    path = tmp_path / "settings.json"
    bronze_config = {"partitioning": ["league", "dt"], "schema": "legacy"}
    path.write_text(
        json.dumps(
            {"paths": {"bronze_root": "b", "silver_root": "s"}, "bronze": bronze_config}
        )
    )
    assert CurationConfig.from_file(path).with_roots(None, "other") == CurationConfig(
        "b", "other", LEGACY_LAYOUT
    )


def test_config_errors_identify_invalid_setting():
    with pytest.raises(ValueError, match="silver_root"):
        CurationConfig().with_roots("bronze", None)
    with pytest.raises(ValueError, match="bronze.schema"):
        CurationConfig.from_mapping({"bronze": {"schema": "avro"}})
    with pytest.raises(ValueError, match="dt folders"):
        BronzeLayout(("hour", "dt"))


def test_uri_determines_topic_store_type():
    assert topic_store("kafka://one:9092,two:9092") == KafkaTopics("one:9092,two:9092")
    assert topic_store("/data/topics") == FolderTopics("/data/topics")


def test_kafka_subscribes_by_list_or_by_pattern():
    kafka = KafkaTopics("broker:9092", {"startingOffsets": "latest"})
    assert kafka.reader_options(Subscription.to("a", "b"))["subscribe"] == "a,b"
    pattern_options = kafka.reader_options(RAW_TOPICS.leagues)
    assert pattern_options["subscribePattern"] == RAW_TOPICS.leagues.pattern
    assert pattern_options["startingOffsets"] == "latest"
    assert kafka.writer_options()["kafka.enable.idempotence"] == "true"
