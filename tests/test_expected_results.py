"""Test each registered query that can be expressed in SQL against its reference SQL in DuckDB."""

from __future__ import annotations

import re
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from linelake.expected import get_expected_sql, has_expected_sql
from linelake.operators.ordered import SLICE_ROWS_SETTING
from linelake.registry import discover_queries
from tests.comparing import assert_matches_sql

QUERIES = discover_queries()
# These queries are approximate or have no single correct result. Other modules test them with query-specific checks.
QUERIES_WITHOUT_SQL = {
    "compact_to_file_count",
    "dedupe_redelivery_stream",
    "distinct_updates_approx",
    "feed_anomalies",
    "hot_games_approx",
    "known_uid_filter",
    "latency_quantiles_approx",
    "next_price_model",
    "price_calibration_model",
    "reprice_history",
    "republish_silver",
    "series_clusters",
    "team_ratings",
    "win_probability_model",
}
INPUTS = ("given", "mangled")
WRITING_PACKAGES = ("linelake.sources", "linelake.plans", "linelake.streaming")
ORDERED_QUERIES = (
    "consume_delay",
    "correction_history",
    "counter_rate_alert",
    "latency_p99",
    "line_ladder_violations",
    "offset_gap_audit",
    "out_of_order_report",
    "price_intervals",
    "rolling_volatility",
    "score_reaction",
    "time_weighted_probability",
)


@pytest.fixture(scope="module")
def comparisons(
    request, spark, tables, small_tables, mangled_tables
) -> dict[tuple[str, str], Future]:
    """Return a future for each selected comparison. They run concurrently, as small inputs leave most cores idle."""

    def compare(name: str, tables_dir: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, tables_dir), get_expected_sql(name), tables_dir
        )

    def get_tables_dir(name: str) -> str:
        return (
            small_tables
            if QUERIES[name].__module__.startswith(WRITING_PACKAGES)
            else tables
        )

    selected_params = [
        test.callspec.params
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    futures = {}
    # Process one dataset at a time, since concurrent runs of a query would share its catalog table.
    for dataset in INPUTS:
        with ThreadPoolExecutor(5) as pool:
            for name in [
                params["name"]
                for params in selected_params
                if params["rows"] == dataset
            ]:
                futures[name, dataset] = pool.submit(
                    compare,
                    name,
                    get_tables_dir(name) if dataset == "given" else mangled_tables,
                )
    return futures


def test_every_query_has_expected_sql_unless_exempt():
    assert {
        name for name in QUERIES if not has_expected_sql(name)
    } == QUERIES_WITHOUT_SQL


@pytest.mark.parametrize("sliced", ORDERED_QUERIES)
def test_query_matches_expected_sql_when_groups_are_sliced(
    spark, tables, configure, sliced
):
    configure(SLICE_ROWS_SETTING, 3)
    configure("spark.sql.shuffle.partitions", 200)
    assert_matches_sql(QUERIES[sliced](spark, tables), get_expected_sql(sliced), tables)


def test_redelivered_records_are_deduplicated(spark, small_tables):
    deduplicated_df = QUERIES["dedupe_redelivery_stream"](spark, small_tables).drop(
        "record_offset"
    )
    assert_matches_sql(
        deduplicated_df, get_expected_sql("passed_price_copies"), small_tables
    )


def test_republished_records_have_unique_positions_and_one_partition_per_game(
    spark, tables
):
    result_df = QUERIES["republish_silver"](spark, tables)
    position_cols = ["record_partition", "record_offset"]
    assert_matches_sql(
        result_df.drop(*position_cols), get_expected_sql("republished_updates"), tables
    )
    published = result_df.toPandas().dropna(subset="out_topic")
    assert (
        not published.duplicated(["out_topic", *position_cols]).any()
        and published.record_partition.between(0, 11).all()
    )
    assert (
        published.groupby(["out_topic", "out_key"]).record_partition.nunique() == 1
    ).all()


def test_compaction_preserves_all_rows(spark, tables):
    compacted_df = QUERIES["compact_to_file_count"](spark, tables)
    assert compacted_df.select("file_name").distinct().count() <= 16
    assert_matches_sql(
        compacted_df.drop("file_name"), get_expected_sql("utc_silver"), tables
    )
