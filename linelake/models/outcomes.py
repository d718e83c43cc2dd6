"""Win probability models based on past results, live game state, and the feed's own prices.

Examples with identical features are pre-aggregated, so each training iteration scans a small table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    create_map,
    exp,
    lit,
    signum,
    sqrt,
    stack,
)

from linelake.analytics.quotes import get_home_moneyline_quotes
from linelake.functions.prices import log_odds, sigmoid, log_loss_from_logit
from linelake.functions.times import instant
from linelake.models.logistic import fit_logistic_per_key, fit_logistic
from linelake.models.weights import Weights
from linelake.operators.cleaning import filter_required
from linelake.operators.enrichment import with_game
from linelake.operators.joins import null_safe_join
from linelake.sources.storage import materialize
from linelake.windows import as_utc

_HOME = "home"


def fit_team_ratings(games: DataFrame) -> DataFrame:
    """Fit Bradley-Terry strengths with a shared home advantage, shrunk towards 1 by a ridge penalty."""
    home, away, trials, wins = map(
        col, ("home_team_id", "away_team_id", "trials", "wins")
    )
    matchups = (
        filter_required(games, ["home_won"])
        .filter(home != away)
        .groupBy(home, away)
        .agg(*_outcome_aggregates())
    )
    terms = create_map(
        _term_name("team", home),
        lit(1.0),
        _term_name("team", away),
        lit(-1.0),
        lit(_HOME),
        lit(1.0),
    )
    model = fit_logistic(matchups.withColumn("terms", terms))
    team_results = matchups.select(
        "trials", stack(lit(2), home, wins, away, trials - wins).alias("team_id", "won")
    )
    return (
        team_results.groupBy("team_id")
        .agg(F.sum("trials").alias("games"), F.sum("won").alias("wins"))
        .withColumn("strength", exp(model.of(_term_name("team", "team_id"))))
        .withColumn("home_factor", exp(model.of(lit(_HOME))))
    )


def calibrate_prices(quotes: DataFrame, games: DataFrame) -> DataFrame:
    """Fit the slope and odds factor that calibrate each pricing model's home team odds."""
    home_quotes = get_home_moneyline_quotes(
        filter_required(quotes, ["model_version"]),
        filter_required(games, ["home_won"]),
        "home_won",
    )
    prices = materialize(
        home_quotes.groupBy("model_version", "odds").agg(*_outcome_aggregates())
    )
    quoted_logit = log_odds(col("odds"))
    fitted = null_safe_join(
        prices,
        fit_logistic_per_key(prices.withColumn("x", quoted_logit), "model_version"),
        ["model_version"],
        "inner",
    )

    def log_loss(logit: Column) -> Column:
        losses = col("trials") - col("wins")
        return F.sum(
            col("wins") * log_loss_from_logit(logit)
            + losses * log_loss_from_logit(-logit)
        ) / F.sum("trials")

    return fitted.groupBy("model_version").agg(
        F.sum("trials").alias("quotes"),
        F.max("slope").alias("slope"),
        exp(F.max("shift")).alias("odds_factor"),
        log_loss(quoted_logit).alias("log_loss_before"),
        log_loss(col("shift") + col("slope") * quoted_logit).alias("log_loss_after"),
    )


def get_live_game_states(states: DataFrame, games: DataFrame) -> DataFrame:
    """Return the complete, deduplicated states of live games with each game's league, start time and result."""
    states_with_scores = filter_required(states, ["home_score", "away_score"])
    live_states = states_with_scores.filter(
        (col("status") == "live") & col("share_left").between(0, 1)
    )
    distinct_states = live_states.select(
        "state_id", "game_id", "home_score", "away_score", "share_left"
    ).distinct()
    return with_game(
        distinct_states,
        filter_required(games, ["start_ts"]),
        "league",
        "start_ts",
        "home_won",
        how="inner",
    )


def starts_before(cutoff: datetime | str) -> Column:
    return col("start_ts") < instant(as_utc(cutoff))


def train_win_model(states: DataFrame, folder: str) -> None:
    """Train a home win probability model on the states of games with a result, and save it to a new folder."""
    labeled_states = _with_features(filter_required(states, ["home_won"]))
    examples = (
        labeled_states.groupBy("league", "safety", "open")
        .agg(*_outcome_aggregates())
        .withColumn("terms", _game_state_terms())
    )
    fit_logistic(examples).save(states.sparkSession, folder)


def predict_wins(states: DataFrame, folder: str) -> DataFrame:
    """Predict the home win probability for each game state independently, using the saved model."""
    model = Weights.load(states.sparkSession, folder)
    home_win_prob = sigmoid(model.score(_game_state_terms())).alias("home_win_prob")
    return _with_features(states).select("state_id", "game_id", home_win_prob)


def _with_features(states: DataFrame) -> DataFrame:
    """Add model features. Scores follow a random walk, so the lead is divided by the square root of the time left."""
    lead = col("home_score").cast("double") - col("away_score")
    sqrt_time_left = sqrt(col("share_left") + 0.02)
    return states.withColumns(
        {
            "safety": F.round(lead / sqrt_time_left, 1),
            "open": F.round(sqrt_time_left, 1),
        }
    )


def _game_state_terms() -> Column:
    """Build the term map. The lead's size is weighted per league, while its sign generalizes to unseen leagues."""
    league_lead_term = _term_name("safety", coalesce("league", lit("")))
    return create_map(
        lit(_HOME), "open", lit("leads"), signum("safety"), league_lead_term, "safety"
    )


def _term_name(prefix: str, name: Column | str) -> Column:
    return concat(lit(f"{prefix}:"), name)


def _outcome_aggregates() -> list[Column]:
    return [count("*").alias("trials"), count_if("home_won").alias("wins")]
