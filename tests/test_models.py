"""Test the fitted models against a reference solver or held-out outcomes."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, when

from linelake.analytics.quotes import extract_quotes
from linelake.expected import get_expected_sql
from linelake.models import logistic, movement, outcomes, queries
from linelake.monitoring.anomalies import SEVERITY_THRESHOLDS, detect_feed_anomalies
from linelake.monitoring.queries import feed_anomalies
from linelake.plans.queries import reprice_history
from linelake.schemas import POSITION_COLUMNS, SERIES_KEYS, SILVER
from tests.building import (
    COMMITS_SCHEMA,
    GAMES_SCHEMA,
    INTERNAL_NBA,
    STATES_SCHEMA,
    at,
    millis,
    price,
    make_record,
    records,
    collect_rows,
    table,
    update,
)
from tests.comparing import assert_matches_sql, connect_duckdb


def query_to_pandas(tables_dir: str, sql: str) -> pd.DataFrame:
    return connect_duckdb(tables_dir).sql(sql).to_arrow_table().to_pandas()


def fit_ridge_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit L2-regularized logistic regression using a fixed Hessian bound. Slow, but guaranteed to converge."""
    weights = np.zeros(features.shape[1])
    inv_bound = np.linalg.inv(features.T @ features / 4 + np.eye(features.shape[1]))
    for _ in range(5000):
        weights += inv_bound @ (
            features.T @ (labels - 1 / (1 + np.exp(-features @ weights))) - weights
        )
    return weights


def test_team_ratings_maximize_penalized_likelihood(spark, tables):
    games = query_to_pandas(
        tables, "FROM games WHERE home_won IS NOT NULL AND home_team_id <> away_team_id"
    )
    teams = np.array(sorted({*games.home_team_id, *games.away_team_id}))
    home_won = games.home_won.to_numpy(float)
    home, away = (
        games[column].to_numpy(str)[:, None] == teams
        for column in ("home_team_id", "away_team_id")
    )
    weights = np.exp(
        fit_ridge_logistic(
            np.column_stack([1.0 * home - away, np.ones(len(games))]), home_won
        )
    )

    ratings = queries.team_ratings(spark, tables).toPandas().sort_values("team_id")
    assert ratings.team_id.tolist() == teams.tolist()
    np.testing.assert_array_equal(ratings.games, (home | away).sum(axis=0))
    np.testing.assert_array_equal(ratings.wins, home_won @ home + (1 - home_won) @ away)
    np.testing.assert_allclose(ratings.strength, weights[:-1], rtol=1e-9)
    np.testing.assert_allclose(ratings.home_factor, weights[-1], rtol=1e-9)


def test_calibration_maximizes_penalized_likelihood(spark, tables):
    sql = f"SELECT model_version, p, home_won FROM ({get_expected_sql('home_moneylines')}) WHERE home_won IS NOT NULL"
    expected = {}
    for model, quotes in query_to_pandas(tables, sql).groupby("model_version"):
        log_odds, labels = np.log(
            quotes.p / (1 - quotes.p)
        ).to_numpy(), quotes.home_won.to_numpy(float)
        intercept, slope = fit_ridge_logistic(
            np.column_stack([np.ones(len(labels)), log_odds]), labels
        )
        losses = [
            np.logaddexp(0, (1 - 2 * labels) * logit).mean()
            for logit in (log_odds, intercept + slope * log_odds)
        ]
        expected[model] = pytest.approx(
            [len(labels), slope, math.exp(intercept), *losses], rel=1e-7
        )
    assert {
        model: stats
        for model, *stats in collect_rows(
            queries.price_calibration_model(spark, tables)
        )
    } == expected


def test_per_key_calibration_scales_to_thousands_of_versions(spark):
    version = floor(col("id") / 2)
    x = col("id") % 2 * 3.0 - 1
    train_df = spark.range(6000).select(
        version, x, lit(4), when(x > 0, version % 5).otherwise(1)
    )
    fits = collect_rows(
        logistic.fit_logistic_per_key(
            train_df.toDF("version", "x", "trials", "wins"), "version"
        )
    )
    features = np.repeat([[1, -1.0], [1, 2.0]], 4, axis=0)
    expected = [
        fit_ridge_logistic(
            features, np.concatenate([np.arange(4) < 1, np.arange(4) < wins])
        )
        for wins in range(5)
    ]
    np.testing.assert_allclose([fit[1:] for fit in fits], expected * 600, atol=1e-9)


def test_weights_match_when_hessian_is_too_large_to_collect(spark, monkeypatch):
    rows = [([("a", 1.0), ("b", -1.0)], 5, 4), ([("b", 2.0)], 3, 1)]
    train_df = table(
        spark, "terms map<string,double>, trials int, wins int", rows
    ).coalesce(1)
    expected = logistic.fit_logistic(train_df).by_term
    monkeypatch.setattr(logistic, "_COLLECTED_CELLS", 1)
    assert logistic.fit_logistic(train_df).by_term == pytest.approx(expected)


def test_win_model_beats_chance_on_held_out_games(spark, data_dir):
    tables_dir = str(data_dir / "sf0.1")
    predictions = queries.win_probability_model(spark, tables_dir).toPandas()
    sql = f"""SELECT DISTINCT state_id, home_won::DOUBLE AS won FROM game_states JOIN games USING (game_id)
              WHERE status = 'live' AND home_score + away_score IS NOT NULL AND share_left BETWEEN 0 AND 1
                AND start_ts >= TIMESTAMPTZ '{queries.WIN_MODEL_CUTOFF}'"""
    labeled = predictions.merge(
        query_to_pandas(tables_dir, sql), how="outer", validate="1:1", indicator="side"
    )
    assert (labeled.side == "both").all() and labeled.home_win_prob.between(0, 1).all()
    assert ((labeled.home_win_prob - labeled.won) ** 2).mean() <= 0.19


def test_next_price_model_beats_current_price_baseline_on_held_out_days(
    spark, data_dir
):
    tables_dir = str(data_dir / "sf0.1")
    predictions = queries.next_price_model(spark, tables_dir).toPandas()
    sql = f"""SELECT event_uid, league, dt, lead(p) OVER (PARTITION BY series_no ORDER BY n) AS target
              FROM ({get_expected_sql("numbered_quotes")}) WHERE event_ts >= TIMESTAMP '2025-09-06'"""
    labeled = predictions.merge(
        query_to_pandas(tables_dir, sql), how="outer", validate="1:1", indicator="side"
    )
    assert (labeled.side == "both").all() and labeled.predicted_p.between(0, 1).all()
    assert ((labeled.predicted_p - labeled.target) ** 2).mean() <= 0.99 * (
        (labeled.p - labeled.target) ** 2
    ).mean()


def test_next_price_prediction_does_not_leak_future_quotes(spark, tmp_path):
    history = [update(f"u{n:02}", 60 * n, odds=100.0 + 37 * n % 90) for n in range(60)]
    full_df, truncated_df = (
        extract_quotes(table(spark, SILVER, rows)) for rows in (history, history[:50])
    )
    movement.train_next_price(full_df, at(60 * 40), str(tmp_path))
    full_pred_df, truncated_pred_df = (
        movement.predict_next_price(df, at(60 * 40), str(tmp_path))
        for df in (full_df, truncated_df)
    )
    assert collect_rows(full_pred_df)[:10] == collect_rows(truncated_pred_df)


def test_clusters_explain_at_least_half_of_variance(spark, tables):
    clustered_df = queries.series_clusters(spark, tables)
    sql = f"""SELECT {", ".join(SERIES_KEYS)}, count(*) AS quotes, avg(p) AS mean_p, max(p) - min(p) AS range_p,
                     avg(move) AS mean_move
              FROM (SELECT *, abs(p - lag(p) OVER (PARTITION BY series_no ORDER BY n)) AS move
                    FROM ({get_expected_sql("numbered_quotes")}))
              GROUP BY ALL HAVING count(*) >= 5"""
    assert_matches_sql(clustered_df.drop("cluster_no"), sql, tables)

    series = clustered_df.toPandas()
    features = series[["quotes", "mean_p", "range_p", "mean_move"]].assign(
        quotes=np.log(series.quotes)
    )
    scaled = (features - features.mean()) / features.std(ddof=0)
    residuals = scaled - scaled.groupby(series.cluster_no).transform("mean")
    assert series.cluster_no.between(0, 4).all()
    assert (residuals**2).to_numpy().sum() <= 0.5 * (scaled**2).to_numpy().sum()


def test_models_handle_empty_or_constant_training_data(spark, tmp_path):
    games_df = table(spark, GAMES_SCHEMA, [{"game_id": "G1", "start_ts": at()}])
    states_df = outcomes.get_live_game_states(
        table(spark, STATES_SCHEMA, [(1, "G1", at(), "live", 1, 0.5, 3, 0)]), games_df
    )
    outcomes.train_win_model(states_df, str(tmp_path / "win"))
    assert collect_rows(outcomes.predict_wins(states_df, str(tmp_path / "win"))) == [
        (1, "G1", 0.5)
    ]
    assert outcomes.fit_team_ratings(games_df).count() == 0

    constant_df = extract_quotes(
        table(spark, SILVER, [update(f"u{n}", n, odds=100.0) for n in range(5)])
    )
    movement.train_next_price(constant_df, at(), str(tmp_path / "next"))
    assert collect_rows(
        movement.predict_next_price(constant_df, at(4), str(tmp_path / "next")),
        "predicted_p",
    ) == [(0.5,)]
    assert collect_rows(movement.cluster_series(constant_df), "cluster_no") == [(0,)]


def test_repricing_matches_live_enrichment_and_adds_margin(spark, tables):
    repriced_df = reprice_history(spark, tables)
    shared_cols = [
        *POSITION_COLUMNS,
        "event_uid",
        "event_ts",
        "league",
        *SERIES_KEYS,
        "venue",
        "home_score",
        "away_score",
    ]
    sql = f"SELECT {', '.join(shared_cols)}, odds AS fair_odds FROM ({get_expected_sql('enrich_and_publish')})"
    assert_matches_sql(repriced_df.select(*shared_cols, "fair_odds"), sql, tables)
    min_shift, max_shift = repriced_df.agg(F.min("p_shift"), F.max("p_shift")).first()
    assert 0 < min_shift < max_shift < 0.08


def test_detects_exactly_the_injected_anomalies(spark):
    outage_window = 3
    error_window = 6
    slow_window = 9
    spike_window = 10
    period = 900
    times = list(
        enumerate(
            seconds
            for seconds in range(0, 12 * period, 9)
            if seconds // period != outage_window
        )
    )

    def get_fault_overrides(seconds: int) -> dict:
        return {
            error_window: {"odds": "n/a"},
            slow_window: {"event_ts": millis(seconds - 30)},
        }.get(seconds // period, {})

    messages = [
        price(n, seconds, **get_fault_overrides(seconds)) for n, seconds in times
    ]
    messages += [
        make_record("raw.events.dlq", n, b"{", (n if n < 12 else spike_window) * period)
        for n in range(60)
    ]
    commits_df = table(
        spark,
        COMMITS_SCHEMA,
        [("pricing", INTERNAL_NBA, 0, n + 1, at(seconds)) for n, seconds in times],
    )
    games_df = table(
        spark, GAMES_SCHEMA, [{"game_id": "G1", "league": "nba", "start_ts": at()}]
    )
    alerts_df = detect_feed_anomalies(
        records(spark, []), records(spark, messages), commits_df, games_df
    )
    expected = [
        (at(outage_window * period), "volume"),
        (at(error_window * period), "error_share"),
        (at(slow_window * period), "latency"),
    ]
    assert collect_rows(alerts_df, "window_start", "measure") == [
        *expected,
        (at(spike_window * period), "volume"),
    ]


def test_low_volume_topic_is_monitored_over_full_range_and_single_slow_record_is_ignored(
    spark,
):
    def get_delay(offset: int) -> int:
        return 60 if offset // 3 == 400 or offset == 30 else 1

    messages = [
        price(n, 300 * n, event_ts=millis(300 * n - get_delay(n)))
        for n in range(1500)
        if n not in (31, 32)
    ]
    messages.append(price(-1, -1e9, event_ts=millis(-1e9 - 1)))
    alerts_df = detect_feed_anomalies(
        records(spark, []),
        records(spark, messages),
        table(spark, COMMITS_SCHEMA, []),
        table(spark, GAMES_SCHEMA, []),
    )
    assert collect_rows(alerts_df, "window_start", "measure") == [
        (at(400 * 900), "latency")
    ]


def test_real_traffic_raises_few_alerts(spark, tables):
    alerts = feed_anomalies(spark, tables).toPandas()
    assert set(alerts.severity) <= set(SEVERITY_THRESHOLDS) and len(alerts) < 100
    assert not alerts.duplicated(["topic", "window_start", "measure"]).any()
