"""Tests for catalog tables, bronze reads and staging in the checkpoint directory."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from linelake.schemas import LEGACY_BRONZE, SILVER
from linelake.sources import storage
from linelake.sources.bronze import LEGACY_LAYOUT, read_evolved_schema, scan_bronze
from linelake.sources.catalog import query_external_table, register_external_table
from linelake.sources.tables import write_bronze_layout, write_silver_layout
from linelake.windows import TimeWindow
from tests.building import (
    DAY_SECONDS,
    at,
    list_data_files,
    collect_rows,
    table,
    update,
    collect_values,
)


@pytest.fixture(scope="module")
def spells() -> list[tuple]:
    """Return roster rows whose validity intervals may overlap, share a start, end before they start or have null bounds."""
    choice = random.Random(1).choice
    timestamps = [None, *map(at, range(0, 20, 2))]
    return [
        (
            n,
            choice("PQRS"),
            choice(["T", "U", None]),
            f"name {n}",
            None,
            choice(timestamps),
            choice(timestamps),
        )
        for n in range(40)
    ]


def interval_contains(interval: tuple, seconds: int) -> bool:
    *_, start, end = interval
    return (
        start is not None
        and start <= at(seconds)
        and (end is None or at(seconds) < end)
    )


def test_external_table_discovers_new_partitions_and_preserves_files_on_drop(spark):
    silver = write_silver_layout(table(spark, SILVER, [update("a")]))
    register_external_table(spark, silver.root, "prices")
    silver.append(table(spark, SILVER, [update("b", DAY_SECONDS, league=None)]))
    files = list_data_files(silver.root)
    result_df = query_external_table(spark, "SELECT league, dt FROM prices", "prices")
    assert collect_rows(result_df) == [(None, "2025-09-09"), ("nba", "2025-09-08")]
    register_external_table(spark, silver.root, "prices")
    spark.sql("DROP TABLE prices")
    assert list_data_files(silver.root) == files


def test_mixed_schema_versions_in_one_root_preserve_stored_values_and_nulls(
    spark, tmp_path
):
    root = f"{tmp_path}/my bronze"
    evolved_rows = [("b", "1", "v7", 42), ("c", "2", None, None)]
    table(spark, "event_uid string, odds string", [("a", "+105")]).write.parquet(
        f"{root}/league=nba/dt=1"
    )
    evolved_schema = (
        "event_uid string, odds string, model_version string, source_offset bigint"
    )
    table(spark, evolved_schema, evolved_rows).write.parquet(f"{root}/league=nba/dt=2")
    table(spark, "event_uid string, odds double", [("d", 3.5)]).write.parquet(
        f"{root}/league=nfl/dt=3"
    )
    result_df = read_evolved_schema(
        spark, [root], defaults={"model_version": "v'0", "source_offset": -1}
    )
    assert collect_rows(
        result_df, "event_uid", "league", "odds", "model_version", "source_offset"
    ) == [
        ("a", "nba", 105, "v'0", -1),
        ("b", "nba", 1, "v7", 42),
        ("c", "nba", 2, None, None),
        ("d", "nfl", 3.5, "v'0", -1),
    ]


def test_daily_scan_prunes_partitions_outside_window(spark):
    rows = [
        {"event_uid": str(day), "league": "nba", "dt": f"2025-09-0{day}"}
        for day in (6, 7, 8, 9)
    ]
    root = write_bronze_layout(table(spark, LEGACY_BRONZE, rows), LEGACY_LAYOUT)
    scanned_df = scan_bronze(
        spark,
        root,
        TimeWindow.between("2025-09-07T23:00:00Z", "2025-09-09"),
        LEGACY_LAYOUT,
    )
    assert (
        collect_values(scanned_df, "event_uid") == ["7", "8"]
        and len(scanned_df.inputFiles()) == 2
    )


def test_managed_table_is_never_replaced(spark, tmp_path):
    spark.range(1).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="not an external table"):
        register_external_table(spark, str(tmp_path), "precious")
    assert spark.table("precious").count() == 1


def test_staged_data_is_written_to_checkpoint_dir_and_deleted_on_exit(spark):
    with storage.staged(spark.range(3).coalesce(1)) as staged_df:
        path = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        ) and collect_values(staged_df, "id") == [0, 1, 2]
    assert not path.parent.exists()
