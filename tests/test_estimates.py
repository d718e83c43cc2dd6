"""Test the approximate, sketch-based queries against exact results."""

from __future__ import annotations

import math
from pathlib import Path

from pyspark.sql.functions import col, lit, md5, when

from linelake.monitoring import queries as monitoring
from linelake.monitoring.volume import find_hot_games
from linelake.operators.bloom import probe_bloom_filter, save_bloom_filter
from linelake.plans.queries import known_uid_filter
from tests.building import collect_rows
from tests.comparing import connect_duckdb


def query_exact_rows(tables_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(tables_dir).sql(sql).fetchall()


def test_latency_quantiles_are_within_rank_error(spark, tables):
    sql = """SELECT league, model_version, list_sort(list((epoch_us(ingest_ts) - epoch_us(event_ts)) / 1000))
             FROM silver_odds WHERE ingest_ts IS NOT NULL GROUP BY ALL"""
    latencies = {
        (league, model): values
        for league, model, values in query_exact_rows(tables, sql)
    }
    report = collect_rows(monitoring.latency_quantiles_approx(spark, tables))
    assert {row[:3] for row in report} == {
        (*key, len(values)) for key, values in latencies.items()
    }
    for league, model, count, *estimates in report:
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = math.floor((quantile - 0.001) * count)
            max_rank = math.ceil((quantile + 0.001) * count) + 1
            values = latencies[league, model]
            assert (
                values[max(min_rank, 1) - 1]
                <= estimate
                <= values[min(max_rank, count) - 1]
            )


def test_approx_distinct_counts_are_within_five_percent_at_every_rollup_level(
    spark, tables
):
    sql = """SELECT 2 - grouping(dt) - grouping(hour), dt, hour, count(*), count(DISTINCT event_uid)
             FROM bronze_odds WHERE event_uid IS NOT NULL GROUP BY ROLLUP (dt, hour)"""
    exact_counts = {row[:4]: row[4] for row in query_exact_rows(tables, sql)}
    estimates = {
        row[:4]: row[4]
        for row in collect_rows(monitoring.distinct_updates_approx(spark, tables))
    }
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[key] - count) <= max(0.05 * count, 2)
        for key, count in exact_counts.items()
    )


def test_hot_games_reports_only_heavy_hitters(spark, tables):
    sql = """SELECT dt, game_id, count(*), sum(count(*)) OVER (PARTITION BY dt)
             FROM bronze_odds WHERE game_id IS NOT NULL GROUP BY dt, game_id"""
    reported = {
        row[:2]: row[2:]
        for row in collect_rows(monitoring.hot_games_approx(spark, tables))
    }
    for dt, game_id, count, day_total in query_exact_rows(tables, sql):
        if (dt, game_id) in reported:
            estimate, total = reported[dt, game_id]
            assert (
                total == day_total
                and count >= 0.005 * day_total
                and abs(estimate - count) <= 0.005 * day_total
            )
        else:
            assert count < 0.01 * day_total


def test_hot_games_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    game_id = (
        when(row_id % 100 == 0, "")
        .when(row_id % 205 == 1, "just-quiet")
        .otherwise(row_id.cast("string"))
    )
    df = spark.range(300_000).select(
        lit("2025-09-08").alias("dt"), game_id.alias("game_id")
    )
    ((hot_game_id, estimate),) = collect_rows(
        find_hot_games(df), "game_id", "estimated_rows"
    )
    assert hot_game_id == "" and abs(estimate - 3000) <= 1500


def test_known_uid_filter_has_no_false_negatives(spark, tables):
    sql = """SELECT event_uid, count(*), event_uid IN (SELECT event_uid FROM silver_odds)
             FROM bronze_odds WHERE event_uid IS NOT NULL GROUP BY event_uid"""
    expected = {row[:2]: row[2] for row in query_exact_rows(tables, sql)}
    actual = {row[:2]: row[2] for row in collect_rows(known_uid_filter(spark, tables))}
    assert actual.keys() == expected.keys() and all(
        actual[key] for key, is_known in expected.items() if is_known
    )
    false_positive_flags = [
        actual[key] for key, is_known in expected.items() if not is_known
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 5


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    ids_df = spark.range(200_000).withColumn("uid", md5(col("id").cast("string")))
    save_bloom_filter(ids_df.filter("id < 100000"), "uid", str(tmp_path))
    matched_df = probe_bloom_filter(ids_df, "uid", str(tmp_path), "maybe").filter(
        "maybe"
    )
    hits = dict(collect_rows(matched_df.groupBy(col("id") < 100_000).count()))
    assert hits[True] == 100_000 and hits[False] < 600
    assert (
        sum(path.stat().st_size for path in Path(tmp_path).rglob("*.parquet"))
        < 2.5 * 100_000
    )
