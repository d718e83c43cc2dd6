"""Price analytics relative to game start times, live game states and final results."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    desc,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    regexp_extract,
    rtrim,
    signum,
    stack,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from linelake.analytics.quotes import (
    QUOTE_ORDER,
    first_quote,
    get_home_moneyline_quotes,
    is_home_moneyline,
    last_quote,
    extract_quotes,
    summarize,
)
from linelake.functions.prices import round_probability, log_odds, log_loss_from_logit
from linelake.functions.times import (
    MINUTE,
    SECOND,
    elapsed,
    shift_timestamp,
    slot_index,
)
from linelake.operators.cleaning import filter_required
from linelake.operators.dedupe import first_per_key
from linelake.operators.enrichment import with_game
from linelake.operators.joins import null_safe_join
from linelake.operators.ordered import OrderedGroups, first_after, last_before
from linelake.schemas import SERIES_KEYS

# Matches markets with a line, e.g. spread_minus_3_5. Captures the bet type and the line's integer part.
_MARKET_WITH_LINE_PATTERN = (
    r"\A(spread_minus|spread_plus|total_over|total_under)_([0-9]+)_5\z"
)


def get_opening_and_closing_quotes(quotes: DataFrame, games: DataFrame) -> DataFrame:
    """Return the first and last pre-game quote for each series."""
    pre_game = with_game(quotes, games, "start_ts", how="inner").filter(
        col("event_ts") < col("start_ts")
    )
    quote_aggs = {"open": first_quote("odds", "p"), "close": last_quote("odds", "p")}
    fields = {"ts": "event_ts", "odds": "odds", "p": "p"}
    price_aggs = {
        f"{prefix}_{name}": quote[field]
        for prefix, quote in quote_aggs.items()
        for name, field in fields.items()
    }
    return summarize(pre_game, SERIES_KEYS, quotes=count("*"), **price_aggs)


def compute_closing_accuracy(quotes: DataFrame, games: DataFrame) -> DataFrame:
    """Evaluate closing home moneyline prices against game results, per league and model version."""
    games_with_result = filter_required(games, ["home_won"])
    home_quotes = get_home_moneyline_quotes(
        quotes,
        games_with_result,
        col("league").alias("game_league"),
        "start_ts",
        "home_won",
    )
    closing_quotes = (
        home_quotes.filter(col("event_ts") < col("start_ts"))
        .groupBy("game_id", "game_league", "home_won", "model_version")
        .agg(last_quote("odds", "p").alias("quote"))
    )
    p = col("quote.p")
    won = col("home_won").cast("int")
    return closing_quotes.groupBy(
        col("game_league").alias("league"), "model_version"
    ).agg(
        count("*").alias("games"),
        avg(p).alias("mean_p"),
        avg(won).alias("win_rate"),
        avg((p - won) ** 2).alias("brier"),
        avg(log_loss_from_logit((2 * won - 1) * log_odds(col("quote.odds")))).alias(
            "log_loss"
        ),
        avg(won / p).alias("payout"),
    )


def settle_bets(quotes: DataFrame, games: DataFrame, states: DataFrame) -> DataFrame:
    """Compute each quote's outcome (won, lost or push) and unit-stake payout from the game's latest final score.

    Player props, unsupported markets, bets on a team not in the game, and games without a result stay unsettled.
    """
    final_states = filter_required(
        states.filter(col("status") == "final"), ["home_score", "away_score"]
    )
    latest_states = first_per_key(
        final_states, ["game_id"], [desc("state_ts"), desc("state_id")]
    )
    results = with_game(
        latest_states.select("game_id", "home_score", "away_score"),
        games,
        "home_team_id",
        "away_team_id",
    )

    home_score = col("home_score").cast("bigint")
    away_score = col("away_score")
    team_id = col("team_id")
    odds = col("odds")
    margin = when(team_id == col("home_team_id"), home_score - away_score).when(
        team_id == col("away_team_id"), away_score - home_score
    )
    bet_type, line = col("kind"), col("line")
    cover_margin = (
        when(col("market") == "moneyline", margin)
        .when(bet_type == "spread_minus", margin - line)
        .when(bet_type == "spread_plus", margin + line)
        .when(bet_type == "total_over", home_score + away_score - line)
        .when(bet_type == "total_under", line - home_score - away_score)
    )
    market_parts = [
        regexp_extract("market", _MARKET_WITH_LINE_PATTERN, group) for group in (1, 2)
    ]
    parsed_quotes = quotes.withColumns(
        {"kind": market_parts[0], "line": market_parts[1].try_cast("double") + 0.5}
    )
    bets = null_safe_join(parsed_quotes, results, ["game_id"])
    sign = col("sign")
    return bets.withColumn(
        "sign", when(isnull("player_id"), signum(cover_margin))
    ).select(
        *(
            "event_uid",
            "league",
            "dt",
            "game_id",
            "team_id",
            "market",
            "model_version",
            "odds",
        ),
        when(sign > 0, "won")
        .when(sign < 0, "lost")
        .when(sign == 0, "push")
        .otherwise("unsettled")
        .alias("outcome"),
        when(sign > 0, 1 + when(odds > 0, odds / 100).otherwise(-100 / odds))
        .otherwise(1 + sign)
        .alias("payout"),
    )


def find_stale_intervals(
    silver: DataFrame, states: DataFrame, max_gap: timedelta = 5 * MINUTE
) -> DataFrame:
    """Find quote gaps longer than `max_gap` during live games, excluding games that end after Silver's last event.

    Quotes are bucketed into slots of width `max_gap`. A longer gap can't fit inside one slot, so only each
    slot's first and last timestamps are needed. This leaves one row per game and slot regardless of quote volume.
    """

    def first_status_ts(status: str) -> Column:
        return F.min(when(col("status") == status, col("state_ts")))

    start, end = col("start"), col("end")
    live_intervals = states.groupBy("game_id").agg(
        first_status_ts("live").alias("start"), first_status_ts("final").alias("end")
    )
    finished_games = live_intervals.filter(
        (start < end) & (end <= silver.agg(F.max("event_ts")).scalar())
    )
    slots = (
        extract_quotes(silver)
        .groupBy("game_id", slot_index("event_ts", max_gap).alias("slot"))
        .agg(F.min("event_ts").alias("first"), F.max("event_ts").alias("last"))
    )
    clamped_slots = slots.join(finished_games, "game_id").withColumns(
        {name: least(greatest(name, start), end) for name in ("first", "last")}
    )
    game_window = Window.partitionBy("game_id").orderBy("slot")
    with_previous = clamped_slots.withColumns(
        {
            "since": coalesce(lag("last").over(game_window), start),
            "is_last": lead("slot").over(game_window).isNull(),
        }
    )
    gaps = with_previous.select(
        "game_id",
        stack(lit(2), "since", "first", "last", when(col("is_last"), end)).alias(
            "gap_start", "gap_end"
        ),
    )
    long_gaps = gaps.filter(col("gap_end") > shift_timestamp("gap_start", max_gap))
    return long_gaps.withColumn("gap_seconds", elapsed("gap_start", "gap_end", SECOND))


def compute_score_reactions(
    quotes: DataFrame,
    games: DataFrame,
    states: DataFrame,
    max_delay: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Return the last home moneyline price before each score change and the first within `max_delay` after it."""
    scores = (
        filter_required(states, ["home_score", "away_score"])
        .groupBy("game_id", col("state_ts").alias("event_ts"))
        .agg(max_by(struct("home_score", "away_score"), "state_id").alias("score"))
        .withColumn("is_quote", lit(False))
    )
    prices = get_home_moneyline_quotes(quotes, games).select(
        "game_id",
        *QUOTE_ORDER,
        struct("event_ts", "p").alias("quote"),
        lit(True).alias("is_quote"),
    )
    timeline = scores.unionByName(prices, allowMissingColumns=True)
    with_adjacent_quotes = OrderedGroups(
        timeline, ["game_id"], ["event_ts", "is_quote", *QUOTE_ORDER[1:]]
    ).scan(
        old_score=last_before("score"),
        before=last_before("quote"),
        after=first_after("quote"),
    )

    def home_margin(score_column: str) -> Column:
        return col(f"{score_column}.home_score").cast("bigint") - col(
            f"{score_column}.away_score"
        )

    reaction = when(
        col("after.event_ts") < shift_timestamp("event_ts", max_delay), col("after")
    )
    return with_adjacent_quotes.filter(
        (col("score") != col("old_score")) & coalesce("before", "after").isNotNull()
    ).select(
        "game_id",
        col("event_ts").alias("state_ts"),
        (home_margin("score") - home_margin("old_score")).alias("lead_change"),
        col("before.p").alias("p_before"),
        reaction["p"].alias("p_after"),
        elapsed("event_ts", reaction["event_ts"], SECOND).alias("reaction_seconds"),
    )


def compute_moneyline_correlations(
    quotes: DataFrame, games: DataFrame, width: timedelta = 15 * MINUTE
) -> DataFrame:
    """Correlate each market type's close-to-close probability changes with those of the same game's home moneyline."""
    closing_prices = summarize(
        quotes,
        [*SERIES_KEYS, slot_index("event_ts", width).alias("slot")],
        p=last_quote("p")["p"],
    )
    previous_close = lag(struct("slot", "p")).over(
        Window.partitionBy(*SERIES_KEYS).orderBy("slot")
    )
    change = when(
        previous_close["slot"] == col("slot") - 1, col("p") - previous_close["p"]
    )
    changes = filter_required(closing_prices.withColumn("change", change), ["change"])
    enriched = with_game(
        changes, games, "league", "home_team_id", "away_team_id", how="inner"
    )
    home_changes = enriched.filter(is_home_moneyline()).select(
        "game_id", "slot", col("change").alias("home_change")
    )
    pairs = null_safe_join(
        enriched.filter(~is_home_moneyline()),
        home_changes,
        ["game_id", "slot"],
        "inner",
    )

    def has_variance(column: str) -> Column:
        return round_probability(F.min(column)) < round_probability(F.max(column))

    team_id = col("team_id")
    side = (
        when(team_id == col("home_team_id"), "home")
        .when(team_id == col("away_team_id"), "away")
        .otherwise("none")
    )
    pearson = try_divide(
        covar_pop("change", "home_change"),
        stddev_pop("change") * stddev_pop("home_change"),
    )
    return pairs.groupBy(
        "league", rtrim("market", lit("0123456789_")).alias("kind"), side.alias("side")
    ).agg(
        count("*").alias("pairs"),
        when(has_variance("change") & has_variance("home_change"), pearson).alias(
            "correlation"
        ),
    )
