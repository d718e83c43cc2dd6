"""Helpers for quotes: Silver rows with valid odds and a non-null game and market.

A series consists of the quotes for one game, market, team and player. `QUOTE_ORDER` ends with Silver's
unique key as a tie-breaker, so results are deterministic regardless of input order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64

from linelake.functions.prices import implied_probability, is_valid_american_odds
from linelake.operators.cleaning import filter_required
from linelake.operators.enrichment import with_game
from linelake.operators.ordered import OrderedGroups
from linelake.schemas import SERIES_KEYS

QUOTE_KEY = ("event_uid", "league", "dt")
QUOTE_ORDER = ("event_ts", "ingest_ts", "source_offset", *QUOTE_KEY)


def extract_quotes(silver: DataFrame) -> DataFrame:
    """Select valid quotes from Silver and add their implied probability as `p`."""
    odds = col("odds")
    valid_rows = filter_required(silver, ["game_id", "market"]).filter(
        is_valid_american_odds(odds)
    )
    return valid_rows.select(
        *SERIES_KEYS,
        *QUOTE_ORDER,
        "model_version",
        "odds",
        implied_probability(odds).alias("p"),
    )


def group_by_series(quotes: DataFrame) -> OrderedGroups:
    return OrderedGroups(quotes, SERIES_KEYS, QUOTE_ORDER)


def summarize(
    quotes: DataFrame, keys: Sequence[Column | str], /, **measures: Column
) -> DataFrame:
    """Aggregate quotes by key, optimized for measures that include `first_quote` or `last_quote`.

    These require a sort-based aggregation, and Spark's fast prefix comparison covers only the first eight
    bytes of the first key. IDs often share that prefix, so a hash of the full key is the first grouping column.
    """
    groups = quotes.groupBy(xxhash64(*keys).alias("_hash"), *keys)
    return groups.agg(
        *[measure.alias(name) for name, measure in measures.items()]
    ).drop("_hash")


def first_quote(*columns: str) -> Column:
    """Aggregate a group to its earliest quote, as a struct of the ordering columns and `columns`."""
    return F.min(struct(*QUOTE_ORDER, *columns))


def last_quote(*columns: str) -> Column:
    """Aggregate a group to its latest quote, as a struct of the ordering columns and `columns`."""
    return F.max(struct(*QUOTE_ORDER, *columns))


def is_home_moneyline() -> Column:
    """Return a predicate matching home moneyline rows. Requires the `home_team_id` column."""
    is_moneyline = (col("market") == "moneyline") & col("player_id").isNull()
    return (
        is_moneyline
        & col("team_id").isNotNull()
        & col("team_id").eqNullSafe(col("home_team_id"))
    )


def get_home_moneyline_quotes(
    quotes: DataFrame, games: DataFrame, *game_columns: Column | str
) -> DataFrame:
    """Return home moneyline quotes enriched with `game_columns` from `games`."""
    return with_game(quotes, games, "home_team_id", *game_columns, how="inner").filter(
        is_home_moneyline()
    )
