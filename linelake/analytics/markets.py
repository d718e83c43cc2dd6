"""Comparisons across price series: over/under pairs, adjacent lines and model versions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    grouping_id,
    lit,
    regexp_extract,
    regexp_replace,
    when,
)

from linelake.analytics.quotes import QUOTE_KEY, QUOTE_ORDER, last_quote, summarize
from linelake.functions.prices import round_probability, market_family
from linelake.functions.times import MINUTE, slot_index
from linelake.operators.cleaning import filter_required
from linelake.operators.joins import as_of_join, null_safe_join
from linelake.schemas import SERIES_KEYS

# Matches over/under markets, e.g. reb_over_6_5. Captures the statistic, the side and the line's integer part.
_TWO_WAY_MARKET_PATTERN = r"^([a-z]+)_(over|under)_([0-9]+)_5\z"
_OVER_LINE_PATTERN = r"^([a-z]+)_over_([1-9][0-9]{0,3})_5\z"


def build_activity_rollup(silver: DataFrame) -> DataFrame:
    """Roll up update counts and exact distinct game and player counts by league, day and market family.

    Rows are pre-aggregated per game and player because the rollup expands each input row twelve times.
    """
    dimensions = ("league", "dt", "family")
    pre_aggregated = (
        silver.withColumn("family", market_family())
        .groupBy(*dimensions, "game_id", "player_id")
        .count()
    )
    totals = pre_aggregated.rollup(*dimensions).agg(
        (len(dimensions) - bit_count(grouping_id())).alias("detail"),
        F.sum("count").alias("updates"),
        count_distinct("game_id").alias("games"),
        count_distinct("player_id").alias("players"),
    )
    # A rollup over empty input has no grand total row, so add a default one.
    default_total = silver.sparkSession.range(1).select(lit(0).alias("detail"))
    measures = ["updates", "games", "players"]
    with_default_total = totals.unionByName(
        default_total, allowMissingColumns=True
    ).fillna(0, measures)
    return with_default_total.groupBy("detail", *dimensions).agg(
        *[F.max(name).alias(name) for name in measures]
    )


def compute_two_way_margins(
    quotes: DataFrame, max_age: timedelta = 5 * MINUTE
) -> DataFrame:
    """Summarize overround per game and statistic, pairing each over/under quote with the opposite side's latest."""
    market = col("market")
    two_way_quotes = quotes.filter(market.rlike(_TWO_WAY_MARKET_PATTERN))
    replacement = when(
        regexp_extract(market, _TWO_WAY_MARKET_PATTERN, 2) == "over", "$1_under_$3_5"
    ).otherwise("$1_over_$3_5")
    opposite_market = regexp_replace(market, lit(_TWO_WAY_MARKET_PATTERN), replacement)
    rekeyed_quotes = two_way_quotes.select(*SERIES_KEYS, "event_ts", "p").withColumn(
        "market", opposite_market
    )
    paired = as_of_join(
        rekeyed_quotes,
        two_way_quotes,
        SERIES_KEYS,
        "event_ts",
        QUOTE_ORDER,
        ["p"],
        max_age,
    )
    overround = col("p") + col("match.p")
    return (
        filter_required(paired, ["match"])
        .groupBy("game_id", market_family().alias("stat"))
        .agg(
            count("*").alias("pairs"),
            avg(overround).alias("mean_overround"),
            F.min(overround).alias("min_overround"),
            count_if((overround < 1) & (round_probability(overround) < 1)).alias(
                "arbitrages"
            ),
        )
    )


def find_ladder_violations(
    quotes: DataFrame, max_age: timedelta = 10 * MINUTE
) -> DataFrame:
    """Find over quotes with a higher implied probability than the latest quote for the next lower line."""
    market = col("market")
    lower_line = (
        regexp_extract(market, _OVER_LINE_PATTERN, 2).try_cast("int") - 1
    ).cast("string")
    candidates = quotes.filter(market.rlike(_OVER_LINE_PATTERN)).select(
        *SERIES_KEYS, *QUOTE_KEY, "event_ts", "odds", "p", market.alias("own")
    )
    candidates = candidates.withColumn(
        "market", concat(market_family(), lit("_over_"), lower_line, lit("_5"))
    )
    over_quotes = quotes.filter(market.contains("_over_"))
    paired = as_of_join(
        candidates,
        over_quotes,
        SERIES_KEYS,
        "event_ts",
        QUOTE_ORDER,
        ["odds", "p"],
        max_age,
    )
    return paired.filter(col("p") > col("match.p")).select(
        *QUOTE_KEY,
        "event_ts",
        "game_id",
        col("own").alias("market"),
        "odds",
        market.alias("lower_market"),
        col("match.odds").alias("lower_odds"),
        col("match.event_ts").alias("lower_ts"),
    )


def compute_model_divergence(
    quotes: DataFrame, width: timedelta = 5 * MINUTE
) -> DataFrame:
    """Compare the latest probabilities of each pair of models that priced a series in the same window.

    Quotes are pre-aggregated to one per model before the self-join, so join cost per window is independent of volume.
    """
    join_keys = (*SERIES_KEYS, "slot")
    versioned_quotes = filter_required(quotes, ["model_version"]).withColumn(
        "slot", slot_index("event_ts", width)
    )
    closing_prices = summarize(
        versioned_quotes, [*join_keys, "model_version"], p=last_quote("p")["p"]
    )
    left, right = (
        closing_prices.toDF(*join_keys, f"version_{suffix}", f"p_{suffix}")
        for suffix in "ab"
    )
    abs_diff = F.abs(col("p_a") - col("p_b"))
    return (
        null_safe_join(
            left, right, join_keys, "inner", where=col("version_a") < col("version_b")
        )
        .groupBy(market_family().alias("family"), "version_a", "version_b")
        .agg(
            count("*").alias("pairs"),
            avg(abs_diff).alias("mean_gap"),
            F.max(abs_diff).alias("max_gap"),
        )
    )
