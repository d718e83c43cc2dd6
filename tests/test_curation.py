"""Tests for how the Silver jobs write partitions and files, including reruns and interrupted runs."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest

from linelake.config import CurationConfig
from linelake.plans.compaction import compact, export_files
from linelake.plans.corrections import upsert_updates
from linelake.plans.curation import backfill_hours, curate, merge_updates
from linelake.plans.drills import InterruptedTable, WriteInterrupted
from linelake.schemas import SILVER, TEXT_BRONZE
from linelake.sources.bronze import TEXT_LAYOUT, scan_bronze
from linelake.sources.silver import silver_table
from linelake.sources.tables import write_bronze_layout, write_silver_layout
from linelake.windows import TimeWindow
from tests.building import (
    DAY_SECONDS,
    at,
    list_data_files,
    make_raw_update,
    collect_rows,
    table,
    update,
    collect_values,
)

CONFIG = CurationConfig(bronze=TEXT_LAYOUT)
HOUR = 3600


@pytest.fixture(scope="module")
def bronze(spark) -> str:
    """Write Bronze hours 12, 13 and 15. `late` arrives an hour after its event; `moved` is corrected into hour 13."""
    rows = [
        make_raw_update("first", 10),
        make_raw_update("first", 10),
        make_raw_update(" first", 5),
        make_raw_update("moved", 20),
        make_raw_update("moved", HOUR + 20, odds="120"),
        make_raw_update("late", 30, arrived=HOUR),
        make_raw_update("second", HOUR + 10, league=""),
        make_raw_update("third", 3 * HOUR, league="nfl"),
    ]
    return write_bronze_layout(table(spark, TEXT_BRONZE, rows))


def make_silver_df(spark, *rows: dict):
    return write_silver_layout(table(spark, SILVER, rows))


def test_hourly_runs_in_any_order_match_backfill(spark, bronze, tmp_path):
    for hours in (2, 1, 4, 3, 2):
        silver = curate(
            spark,
            bronze,
            str(tmp_path / "hourly"),
            now=at(hours * HOUR + 5),
            config=CONFIG,
        )
    backfilled = backfill_hours(
        spark, bronze, str(tmp_path / "at-once"), "hour-4", at(4 * HOUR), CONFIG
    )
    assert collect_values(silver.read(), "event_uid") == [
        " first",
        "first",
        "moved",
        "second",
        "third",
    ]
    assert collect_rows(silver.read()) == collect_rows(backfilled.read())
    files = list_data_files(silver.root)
    assert len(files) == 3 and all(name.endswith(".zstd.parquet") for name in files)


def test_wider_window_includes_late_rows_with_inferred_schema(spark, bronze, tmp_path):
    silver = curate(spark, bronze, str(tmp_path), "hour-2", at(2 * HOUR))
    assert collect_values(silver.read(), "event_uid") == [
        " first",
        "first",
        "late",
        "moved",
        "second",
    ]


def test_drops_stale_version_when_latest_is_outside_window(spark, bronze, tmp_path):
    silver = curate(
        spark, bronze, str(tmp_path), at().isoformat(), at(HOUR + 15), CONFIG
    )
    assert "moved" not in collect_values(silver.read(), "event_uid")


@pytest.mark.parametrize("config", [CONFIG, CurationConfig()])
def test_window_without_data_writes_nothing(spark, bronze, tmp_path, config):
    for root, since in (
        (bronze, "hour-1"),
        (bronze, "hour-0"),
        (str(tmp_path / "absent"), "day-1"),
    ):
        assert (
            curate(spark, root, str(tmp_path / "silver"), since, at(3 * HOUR), config)
            .read()
            .count()
            == 0
        )
    assert not (tmp_path / "silver").exists()


def test_scan_prunes_partitions_outside_window(spark, bronze):
    bronze_df = scan_bronze(
        spark, bronze, TimeWindow(at(HOUR + 1800), at(3 * HOUR + 600)), TEXT_LAYOUT
    )
    assert {Path(name).parent.name for name in bronze_df.inputFiles()} == {
        "hour=13",
        "hour=15",
    }


@pytest.mark.parametrize("folders", [("dt", "hour"), ()])
def test_partitioning_and_id_trimming_are_configurable(
    spark, bronze, tmp_path, folders
):
    config = replace(
        CONFIG, bronze_root=bronze, silver_folders=folders, trim_ids=True, max_files=1
    )
    for _ in range(2):
        silver = curate(
            spark, silver_root=str(tmp_path / "silver"), now=at(HOUR), config=config
        )
    assert collect_values(silver.read(), "event_uid") == ["first", "moved"]
    assert [str(Path(name).parent) for name in list_data_files(silver.root)] == [
        "dt=2025-09-08/hour=12" if folders else "."
    ]


def test_merge_keeps_latest_rows_and_skips_unaffected_partitions(spark):
    silver = make_silver_df(
        spark, update("kept", 9), update("fixed", 1), update("other", league="nfl")
    )
    untouched_files = {
        name for name in list_data_files(silver.root) if "league=nfl" in name
    }
    merge_updates(
        silver,
        table(spark, SILVER, [update("kept", 5), update("fixed", 5), update("new", 5)]),
    )
    merged = dict(collect_rows(silver.read(), "event_uid", "event_ts"))
    assert merged == {"kept": at(9), "fixed": at(5), "new": at(5), "other": at()}
    assert untouched_files < list_data_files(silver.root)


def test_partition_values_support_nulls_and_special_characters(spark):
    leagues = [None, " nba", "a/b", "50%", "x=y", "{*}", "1"]
    silver = make_silver_df(
        spark, *[update("old", league=league) for league in leagues]
    )
    merge_updates(
        silver,
        table(spark, SILVER, [update("new", league=league) for league in leagues]),
    )
    expected = {(league, uid) for league in leagues for uid in ("old", "new")}
    assert set(collect_rows(silver.read(), "league", "event_uid")) == expected


def test_next_write_recovers_partition_lost_by_interrupted_run(spark):
    silver = make_silver_df(spark, update("a", league="mlb"), update("b", league="nfl"))
    updates_df = table(
        spark, SILVER, [update("c", league="mlb"), update("d", league="nfl")]
    )
    with pytest.raises(WriteInterrupted):
        merge_updates(InterruptedTable.over(silver), updates_df)
    # Simulate the worst-case crash: a partition's old files are deleted but its new files are not yet in place.
    for name in list_data_files(silver.root):
        if "league=nfl" in name:
            Path(silver.root, name).unlink()
    assert collect_values(spark.read.parquet(silver.root), "event_uid") == ["a", "c"]

    merge_updates(silver, table(spark, SILVER, [update("e", league="nfl")]))
    silver.recover()
    assert collect_values(silver.read(), "event_uid") == list("abcde")


def test_upsert_moves_row_and_clears_its_old_partition(spark):
    duplicates = [
        update("twice", 1, league="nhl"),
        update("twice", DAY_SECONDS, league="nhl"),
    ]
    silver = make_silver_df(
        spark, update("moves"), update("stays", league="mlb"), *duplicates
    )
    untouched_files = {
        name
        for name in list_data_files(silver.root)
        if "mlb" in name or "nhl/dt=2025-09-09" in name
    }
    updates_df = table(
        spark,
        SILVER,
        [update("moves", 5, league="nfl"), update("stays", -5, league="mlb")],
    )
    upsert_updates(silver, updates_df)
    files_after_upsert = list_data_files(silver.root)
    upsert_updates(silver, updates_df)
    expected = [
        ("moves", "nfl", at(5)),
        ("stays", "mlb", at()),
        ("twice", "nhl", at(DAY_SECONDS)),
    ]
    assert collect_rows(silver.read(), "event_uid", "league", "event_ts") == expected
    assert untouched_files < files_after_upsert == list_data_files(silver.root)


def test_compaction_survives_interruption_and_skips_compacted_partitions(
    spark, tmp_path
):
    df = table(
        spark,
        SILVER,
        [update(f"u{n}", n, league=("nba", "nfl")[n % 2]) for n in range(20)],
    )
    df.repartition(4, "event_uid").write.parquet(
        str(tmp_path / "silver"), partitionBy=["league", "dt"]
    )
    silver = silver_table(spark, str(tmp_path / "silver"))
    with pytest.raises(WriteInterrupted):
        compact(InterruptedTable.over(silver))
    assert collect_rows(silver.read()) == collect_rows(df)

    compact(silver)
    compacted_files = list_data_files(silver.root)
    compact(silver)
    assert len(compacted_files) == 2 and list_data_files(silver.root) == compacted_files
    assert collect_rows(silver.read()) == collect_rows(df)


def test_large_partition_is_compacted_into_multiple_files(spark, tmp_path):
    df = table(spark, SILVER, [update(f"u{n}", n) for n in range(400)])
    df.repartition(12).write.parquet(
        str(tmp_path / "silver"), partitionBy=["league", "dt"]
    )
    silver = silver_table(spark, str(tmp_path / "silver"))
    compact(silver, target_file_bytes=5_000)
    assert 1 < len(list_data_files(silver.root)) < 12
    assert collect_rows(silver.read()) == collect_rows(df)


def test_compaction_terminates_when_max_records_per_file_prevents_merging(
    spark, configure
):
    configure("spark.sql.files.maxRecordsPerFile", 1)
    silver = make_silver_df(spark, *[update(f"u{n}", n) for n in range(6)])
    compact(silver, target_file_bytes=8_000)
    assert len(list_data_files(silver.root)) == silver.read().count() == 6


def test_export_caps_file_count_and_only_overwrites_previous_exports(spark, tmp_path):
    export_dir = str(tmp_path / "export")
    for max_files, expected_files in ((0, 6), (2, 2)):
        export_files(spark.range(0, 60, numPartitions=6), export_dir, max_files)
        assert (
            len(list_data_files(export_dir)) == expected_files
            and spark.read.parquet(export_dir).count() == 60
        )
    with pytest.raises(ValueError, match="not an earlier export"):
        export_files(spark.range(1), str(tmp_path))
