"""Queries that train and apply the models on a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linelake.analytics.quotes import extract_quotes
from linelake.models import movement, outcomes
from linelake.sources.storage import new_scratch_path
from linelake.sources.tables import read_table, read_tables

# Cutoffs that split the extract into training and prediction sets.
WIN_MODEL_CUTOFF = "2025-09-10T12:00:00Z"
NEXT_PRICE_CUTOFF = "2025-09-06T00:00:00Z"


def team_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each team's strength, adjusted for its opponents and for home advantage."""
    return outcomes.fit_team_ratings(read_table(spark, tables_dir, "games"))


def price_calibration_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a calibration for each pricing model and report its log loss before and after."""
    silver, games = read_tables(spark, tables_dir, "silver_odds", "games")
    return outcomes.calibrate_prices(extract_quotes(silver), games)


def win_probability_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on games before the cutoff and predict the home win probability for each live state of later games."""
    states = outcomes.get_live_game_states(
        *read_tables(spark, tables_dir, "game_states", "games")
    )
    is_training = outcomes.starts_before(WIN_MODEL_CUTOFF)
    model_dir = new_scratch_path(spark, "win-model")
    outcomes.train_win_model(states.filter(is_training), model_dir)
    return outcomes.predict_wins(states.filter(~is_training), model_dir)


def next_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on quotes before the cutoff and predict the next price for each later quote."""
    quotes = extract_quotes(read_table(spark, tables_dir, "silver_odds"))
    model_dir = new_scratch_path(spark, "next-price-model")
    movement.train_next_price(quotes, NEXT_PRICE_CUTOFF, model_dir)
    return movement.predict_next_price(quotes, NEXT_PRICE_CUTOFF, model_dir)


def series_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group series with at least five quotes into five clusters by price behavior."""
    return movement.cluster_series(
        extract_quotes(read_table(spark, tables_dir, "silver_odds"))
    )
