"""Boundary tests for the analytics and monitoring queries, using synthetic rows and hand-computed results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linelake.registry import discover_queries
from linelake.schemas import RECORD_ENVELOPE, SILVER
from tests.building import (
    COMMITS_SCHEMA,
    DAY_SECONDS,
    GAMES_SCHEMA,
    STATES_SCHEMA,
    at,
    millis,
    price,
    quote,
    make_record,
    collect_rows,
    update,
    write_tables,
)

SAMPLES_SCHEMA = (
    "series_id bigint, metric string, cluster_name string, job string, pod_name string, container_name string, "
    "sample_ts timestamp, sample_value double"
)
SCHEMAS = {
    "silver_odds": SILVER,
    "games": GAMES_SCHEMA,
    "game_states": STATES_SCHEMA,
    "vendor_records": RECORD_ENVELOPE,
    "internal_records": RECORD_ENVELOPE,
    "consumer_commits": COMMITS_SCHEMA,
    "metric_samples": SAMPLES_SCHEMA,
}
MICROSECOND = 1e-6
# American odds with implied probabilities of 0.25, 0.5 and 0.75.
LOW, EVEN, HIGH = 300.0, 100.0, -300.0
GAME = ("G1", "nba", "H", "A", "Test Arena", at(1000), True)
# Start and end of the two-day period covered by the topics, in seconds.
OPENING = 3 * DAY_SECONDS
CLOSING = 5 * DAY_SECONDS


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name: str, columns: str, **tables: list) -> list[tuple]:
        write_tables(
            tmp_path,
            {name: (schema, tables.get(name, [])) for name, schema in SCHEMAS.items()},
        )
        df = discover_queries()[query_name](spark, str(tmp_path)).select(
            columns.split()
        )
        return collect_rows(
            df,
            *[
                F.round(name, 9) if dtype == "double" else name
                for name, dtype in df.dtypes
            ],
        )

    return run_query


def series(*prices: tuple[float, float], **columns: object) -> list[dict]:
    return [
        update(f"{columns}{seconds}{odds}", seconds, odds=odds, **columns)
        for seconds, odds in prices
    ]


def state(
    state_id: int,
    seconds: float,
    status: str,
    home_score: int | None = 0,
    away_score: int = 0,
    game: str = "G1",
) -> tuple:
    return state_id, game, at(seconds), status, 1, 0.5, home_score, away_score


def test_rollup_distinguishes_null_keys_from_subtotals(run):
    rows = [
        update("a", league=None, market="total_over_1_5"),
        update("b", league=None, market=None, game_id=None),
    ]
    expected = [
        (0, None, 2, 1),
        (1, None, 2, 1),
        (2, None, 2, 1),
        (3, None, 1, 0),
        (3, "total", 1, 1),
    ]
    assert (
        run("market_activity_rollup", "detail family updates games", silver_odds=rows)
        == expected
    )


def test_rollup_returns_grand_total_for_empty_table(run):
    assert run("market_activity_rollup", "detail updates games players") == [
        (0, 0, 0, 0)
    ]


def test_price_bar_end_is_exclusive(run):
    rows = series(
        (0, EVEN), (1, LOW), (300 - MICROSECOND, HIGH), (300, LOW), (301, 99.9)
    )
    actual = run(
        "price_bars", "bar_start open_p low_p close_p quotes", silver_odds=rows
    )
    assert actual == [(at(), 0.5, 0.25, 0.75, 3), (at(300), 0.25, 0.25, 0.25, 1)]


def test_positive_and_negative_even_odds_are_distinct_prices(run):
    rows = series((0, 100.0), (1, 100.0), (2, -100.0), (3, 100.0))
    actual = run("price_intervals", "run_no valid_to quotes", silver_odds=rows)
    assert actual == [(1, at(2), 2), (2, at(3), 1), (3, None, 1)]


def test_board_price_expires_at_exactly_three_hours(run):
    rows = series((0, EVEN), market="a") + series((MICROSECOND, EVEN), market="b")
    expected = [
        (market, at(3600 * (first_hour + hour)))
        for first_hour, market in enumerate("ab")
        for hour in range(3)
    ]
    assert run("hourly_price_board", "market board_ts", silver_odds=rows) == expected


def test_closing_line_excludes_quote_at_game_start(run):
    tables = {
        "silver_odds": series(
            (0, LOW), (1000 - MICROSECOND, EVEN), (1000, HIGH), team_id="H"
        ),
        "games": [GAME],
    }
    assert run("opening_closing_lines", "quotes open_p close_p", **tables) == [
        (2, 0.25, 0.5)
    ]
    assert run("closing_line_accuracy", "games brier payout", **tables) == [
        (1, 0.25, 2)
    ]


def test_last_price_has_zero_time_weight(run):
    rows = series((0, LOW), (30, HIGH), (40, EVEN)) + series(
        (5, LOW), (5, HIGH), market="instant"
    )
    assert run(
        "time_weighted_probability", "span_seconds weighted_p", silver_odds=rows
    ) == [(0, None), (40, 0.375)]


def test_top_twenty_moves_break_ties_by_earliest_event_time(run):
    rows = series((-1, LOW), *[(n, HIGH if n % 2 else LOW) for n in range(22)])
    assert run("top_line_moves", "move_rank event_ts", silver_odds=rows) == [
        (n, at(n)) for n in range(1, 21)
    ]


def test_volatility_window_includes_move_exactly_fifteen_minutes_old(run):
    rows = series((-5000, LOW), (0, HIGH), (900, HIGH), (900 + MICROSECOND, HIGH))
    actual = run("rolling_volatility", "event_ts moves volatility", silver_odds=rows)
    assert [row[1:] for row in actual] == [(0, 0), (1, 0.5), (2, 0.5), (2, 0)]


def test_sides_pair_within_five_minutes_and_overround_of_one_is_not_arbitrage(run):
    rows = series((0, EVEN), market="total_over_3_5")
    rows += series(
        (1, EVEN), (300, LOW), (300 + MICROSECOND, LOW), market="total_under_3_5"
    )
    assert run(
        "two_way_margin", "pairs min_overround arbitrages", silver_odds=rows
    ) == [(2, 0.75, 1)]


def test_ladder_violation_requires_higher_probability_within_ten_minutes_of_lower_line(
    run,
):
    rows = series((0, EVEN), market="reb_over_1_5")
    rows += series(
        (1, -100.0), (600, HIGH), (600 + MICROSECOND, HIGH), market="reb_over_2_5"
    )
    assert run("line_ladder_violations", "event_ts lower_ts", silver_odds=rows) == [
        (at(600), at())
    ]


def test_model_versions_are_compared_only_within_same_window(run):
    rows = series((0, LOW), (1, EVEN), model_version="a") + series(
        (300 - MICROSECOND, HIGH), (300, LOW), model_version="b"
    )
    assert run(
        "model_version_divergence", "version_a pairs max_gap", silver_odds=rows
    ) == [("a", 1, 0.25)]


def test_price_gap_of_exactly_five_minutes_is_not_stale(run):
    rows = series((300, EVEN), (600 + MICROSECOND, EVEN), (900, EVEN))
    states = [state(1, 0, "live"), state(2, 900, "final")]
    actual = run(
        "stale_live_prices",
        "gap_start gap_seconds",
        silver_odds=rows,
        game_states=states,
    )
    assert actual == [(at(300), 300.000001)]


def test_score_reaction_uses_half_open_five_minute_window(run):
    rows = series((0, LOW), (10, EVEN), (400, HIGH), team_id="H")
    states = [state(1, 0, "live"), state(2, 10, "live", 3), state(3, 100, "live", 3, 2)]
    columns = "lead_change p_before p_after reaction_seconds"
    actual = run(
        "score_reaction", columns, silver_odds=rows, games=[GAME], game_states=states
    )
    assert actual == [(-2, 0.5, None, None), (3, 0.25, 0.5, 0)]


def test_correlation_uses_only_changes_between_consecutive_windows(run):
    home = series(
        (0, EVEN), (900, HIGH), (2700 - MICROSECOND, LOW), (3600, EVEN), team_id="H"
    )
    away = series((0, EVEN), (900, LOW), (1800, HIGH), (3600, HIGH), team_id="A")
    actual = run(
        "same_game_correlation",
        "side pairs correlation",
        silver_odds=home + away,
        games=[GAME],
    )
    assert actual == [("away", 2, -1)]


def test_bets_settle_on_half_point_lines_using_latest_complete_final_score(run):
    bets = {
        ("G1", "moneyline", "A"): ("lost", 0),
        ("G1", "moneyline", "X"): ("unsettled", None),
        ("G1", "spread_minus_2_5", "H"): ("won", 4),
        ("G1", "spread_minus_3_5", "H"): ("lost", 0),
        ("G1", "spread_plus_003_5", "A"): ("won", 4),
        ("G1", "total_over_17_5", None): ("lost", 0),
        ("G1", f"total_under_{'9' * 400}_5", None): ("won", 4),
        ("G1", "total_under_17_5\n", None): ("unsettled", None),
        ("G2", "moneyline", "H"): ("push", 1),
    }
    rows = [
        update(str(bet), odds=LOW, **dict(zip(("game_id", "market", "team_id"), bet)))
        for bet in bets
    ]
    states = [
        state(1, 5, "final"),
        state(2, 5, "final", 10, 7),
        state(3, 9, "final", None),
    ]
    states.append(state(4, 0, "final", game="G2"))
    tables = {
        "silver_odds": rows,
        "games": [GAME, ("G2", *GAME[1:])],
        "game_states": states,
    }
    assert {
        row[:3]: row[3:]
        for row in run(
            "settle_quotes", "game_id market team_id outcome payout", **tables
        )
    } == bets


def test_consumer_lag_equal_to_threshold_is_not_flagged(run):
    commits = [
        ("at", "t", 0, 1000, at()),
        ("rewound", "t", 0, 2000, at()),
        ("rewound", "t", 0, 999, at(1)),
    ]
    tables = {
        "vendor_records": [make_record("t", 1999, None)],
        "consumer_commits": commits,
    }
    actual = run("consumer_lag", "total_lag over_threshold", **tables)
    assert actual == [(1000, False), (1001, True)]


def test_lag_timeline_includes_events_at_sample_timestamp(run):
    messages = [
        make_record("t", 2999, None, OPENING + 300),
        make_record("t", 3000, None, OPENING + 300 + MICROSECOND),
    ]
    commits = [("g", "t", 0, 0, at()), ("g", "t", 0, 3001, at(OPENING + 900))]
    actual = run(
        "consumer_lag_timeline",
        "mark_ts total_lag workers",
        vendor_records=messages,
        consumer_commits=commits,
    )
    assert [row[1:] for row in actual[:3]] == [(3000, 3), (3001, 4), (0, 3)] and actual[
        -1
    ][0] == at(CLOSING)


def test_consume_delay_of_exactly_twelve_hours_is_within_retention(run):
    half_day = DAY_SECONDS // 2
    times = [-0.001, 0, CLOSING - half_day - MICROSECOND, CLOSING - half_day]
    messages = [
        make_record("t", offset, None, time) for offset, time in enumerate(times)
    ]
    tables = {
        "vendor_records": messages,
        "consumer_commits": [("g", "t", 0, 2, at(half_day))],
    }
    assert run("consume_delay", "unread max_wait_ms past_retention", **tables) == [
        (2, 1000 * half_day + 1, 2)
    ]


def test_latency_of_exactly_five_seconds_misses_target(run):
    rows = [
        update("a", ingest_ts=at(5)),
        update("b", 3600, ingest_ts=at(3600)),
        update("c", 3600, ingest_ts=at(3605)),
    ]
    assert run("latency_p99", "p99_ms meets_target", silver_odds=rows) == [
        (4950, True),
        (5000, False),
    ]
    prices = [price(1, 4.999, event_id="v1"), price(2, 5, event_id="v2")]
    tables = {
        "vendor_records": [quote(1), quote(2), quote(3)],
        "internal_records": prices,
    }
    actual = run("event_to_price_latency", "events priced on_time", **tables)
    assert actual == [(3, 2, 1)]


def test_counter_decrease_is_treated_as_reset(run):
    labels = ("container_memory_failcnt", "c", "kubernetes-nodes", "p", "app")
    samples = [
        (1, *labels, at(time), value)
        for time, value in [(0, 7.0), (300 - MICROSECOND, 7.0), (300, 3.0)]
    ]
    assert run(
        "counter_rate_alert", "increase rate firing", metric_samples=samples
    ) == [(0, 0, False), (3, 0.01, True)]


def test_cpu_usage_at_exactly_seventy_percent_of_request_is_not_over_target(run):
    labels = ("container_cpu_usage_seconds_total", "c", "j", "p", "odds-compute")
    samples = [
        (1, *labels, at(time), value)
        for time, value in [(100, 0.0), (200, 14.0), (300, 28.02)]
    ]
    actual = run(
        "cpu_utilization_alert", "utilization over_target", metric_samples=samples
    )
    assert actual == [(0.7, False), (0.701, True)]


def test_partition_skew_breaks_ties_by_smallest_key_and_ignores_duplicate_reads(run):
    offset_keys = [(1, b"\xff"), (1, b"\xff"), (2, b"\x01"), (3, None)]
    keyed_messages = [
        make_record("t", offset, b"ab", record_key=key) for offset, key in offset_keys
    ]
    messages = [*keyed_messages, make_record("t", 1, None, record_partition=1)]
    actual = run(
        "partition_skew",
        "value_bytes load_ratio top_key_hex top_key_records",
        internal_records=messages,
    )
    assert actual == [(0, 0.5, None, 0), (6, 1.5, "01", 1)]


def test_minute_and_hour_lateness_thresholds_are_exclusive(run):
    messages = [
        price(n, event_ts=millis(-delay))
        for n, delay in enumerate([0, 0, 60, 60.001, 3600, 3600.001])
    ]
    assert run(
        "out_of_order_report",
        "out_of_order over_minute over_hour",
        internal_records=messages,
    ) == [(4, 3, 1)]
