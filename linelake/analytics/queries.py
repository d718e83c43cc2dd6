"""Entry points that run the price analytics on a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linelake.analytics import games, markets, series
from linelake.analytics.quotes import extract_quotes
from linelake.sources.tables import read_table, read_tables


def market_activity_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize pricing activity by league, day and market family, with subtotals."""
    return markets.build_activity_rollup(read_table(spark, tables_dir, "silver_odds"))


def price_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build five-minute OHLC bars of implied probability for each series."""
    return series.build_ohlc_bars(_read_quotes(spark, tables_dir))


def price_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the validity interval of each price."""
    return series.build_validity_intervals(_read_quotes(spark, tables_dir))


def hourly_price_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot each series' latest price on the hour, keeping prices less than three hours old."""
    return series.board(_read_quotes(spark, tables_dir))


def time_weighted_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the time-weighted average probability of each series."""
    return series.compute_time_weighted_average(_read_quotes(spark, tables_dir))


def top_line_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the 20 largest price moves per league and day."""
    return series.find_largest_moves(_read_quotes(spark, tables_dir))


def rolling_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each series' trailing 15-minute volatility at every quote."""
    return series.volatility(_read_quotes(spark, tables_dir))


def two_way_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the overround of over/under markets and count arbitrage opportunities."""
    return markets.compute_two_way_margins(_read_quotes(spark, tables_dir))


def line_ladder_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find over quotes that imply a higher probability than the next lower line."""
    return markets.find_ladder_violations(_read_quotes(spark, tables_dir))


def model_version_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the divergence between pricing models that ran concurrently."""
    return markets.compute_model_divergence(_read_quotes(spark, tables_dir))


def opening_closing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the first and last pre-game price for each market."""
    return games.get_opening_and_closing_quotes(
        _read_quotes(spark, tables_dir), read_table(spark, tables_dir, "games")
    )


def closing_line_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backtest each model's closing prices against game results."""
    return games.compute_closing_accuracy(
        _read_quotes(spark, tables_dir), read_table(spark, tables_dir, "games")
    )


def settle_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the unit-stake payout for each moneyline, spread and total quote."""
    return games.settle_bets(
        _read_quotes(spark, tables_dir),
        *read_tables(spark, tables_dir, "games", "game_states"),
    )


def stale_live_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find intervals longer than five minutes in which a live game had no quotes."""
    return games.find_stale_intervals(
        *read_tables(spark, tables_dir, "silver_odds", "game_states")
    )


def score_reaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the latency and size of the home moneyline's reaction to each score change."""
    return games.compute_score_reactions(
        _read_quotes(spark, tables_dir),
        *read_tables(spark, tables_dir, "games", "game_states"),
    )


def same_game_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlate price changes in a game's other markets with those in its home moneyline."""
    return games.compute_moneyline_correlations(
        _read_quotes(spark, tables_dir), read_table(spark, tables_dir, "games")
    )


def _read_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_quotes(read_table(spark, tables_dir, "silver_odds"))
