"""Tests for the CLI commands, run in sequence as they would be in a deployment."""

from __future__ import annotations

import json
import shlex

import pytest

from linelake.cli import build_parser, main
from linelake.registry import discover_queries
from linelake.sources.topics import FolderTopics
from tests.building import STATES_SCHEMA, at, price, quote, records, table


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, expanding @ to the test's temporary directory."""
    return lambda command: main(shlex.split(command.replace("@", f"{tmp_path}/")))


@pytest.fixture
def written(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def test_table_maintenance_commands_write_output(spark, tmp_path, run, written):
    later_price = price(1, 300, event_id="another")
    FolderTopics(f"{tmp_path}/core").publish(
        records(spark, [quote(1), later_price, later_price]), "1"
    )
    table(spark, STATES_SCHEMA, [(1, "G1", at(), "live", 1, 0.5, 7, 3)]).write.parquet(
        f"{tmp_path}/states"
    )
    table(spark, "topic string, retention_ms bigint", []).write.parquet(
        f"{tmp_path}/policies"
    )

    run("drop-copies --source @core --target @passed --checkpoint @one")
    run("keep-silver --source @core --silver @silver --checkpoint @two")
    run("keep latest-prices --source @core --root @latest --checkpoint @three")
    run("keep-scoreboard --states @states --root @board --checkpoint @four")
    run(
        "find-unpriced --vendor @core --internal @core --root @unpriced --checkpoint @five"
    )
    run("expire --source @passed --policies @policies --root @kept")
    for name in ("passed", "silver", "latest", "board", "unpriced/alerts", "kept"):
        assert written(name).count() == 1, name


def test_named_queries_are_listed_and_run(run, written, small_tables, capsys):
    with pytest.raises(SystemExit):
        run("query --help")
    assert set(discover_queries()) <= set(capsys.readouterr().out.split())
    run(f"query consumer_lag --tables {small_tables} --out @lag")
    assert written("lag").count() > 0


@pytest.mark.parametrize(
    "line",
    [
        "",
        "ingest --source a",
        "curate --conf no-value",
        "curate --since week-1",
        "query unknown --tables a",
    ],
)
def test_rejects_invalid_arguments(line):
    with pytest.raises(SystemExit):
        build_parser().parse_args(line.split())
