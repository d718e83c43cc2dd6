"""Per-series price analytics: OHLC bars, validity intervals, snapshots, averages and price moves.

Aggregations are used where possible. Calculations that need adjacent quotes use
`OrderedGroups`, which splits a very long series across multiple tasks.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    sqrt,
    try_divide,
    when,
)

from linelake.analytics.quotes import (
    QUOTE_KEY,
    first_quote,
    group_by_series,
    last_quote,
    summarize,
)
from linelake.functions.prices import round_probability
from linelake.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    elapsed,
    floor_time,
    shift_timestamp,
    ceil_slot_index,
    slot_start,
)
from linelake.operators.ordered import (
    OrderedGroups,
    following,
    group_sum,
    previous,
    sum_before,
)
from linelake.schemas import SERIES_KEYS


def build_ohlc_bars(quotes: DataFrame, width: timedelta = 5 * MINUTE) -> DataFrame:
    """Compute the open, high, low and close implied probability per series and non-empty window."""
    return summarize(
        quotes,
        [*SERIES_KEYS, floor_time("event_ts", width).alias("bar_start")],
        open_p=first_quote("p")["p"],
        high_p=F.max("p"),
        low_p=F.min("p"),
        close_p=last_quote("p")["p"],
        quotes=count("*"),
    )


def build_validity_intervals(quotes: DataFrame) -> DataFrame:
    """Collapse each run of equal odds in a series into an interval from its first quote to the start of the next run."""
    series, one = group_by_series(quotes), lit(1)
    numbered = series.scan(
        before=previous("odds"), index=sum_before(one), length=group_sum(one)
    )
    run_starts = numbered.filter(~col("odds").eqNullSafe(col("before.odds")))
    runs = series.scan(
        run_starts, earlier_runs=sum_before(one), next=following("event_ts", "index")
    )
    return runs.select(
        *SERIES_KEYS,
        (col("earlier_runs") + 1).alias("run_no"),
        "odds",
        col("event_ts").alias("valid_from"),
        col("next.event_ts").alias("valid_to"),
        (coalesce("next.index", "length") - col("index")).alias("quotes"),
    )


def board(
    quotes: DataFrame, interval: timedelta = HOUR, fill_periods: int = 3
) -> DataFrame:
    """Snapshot each series' latest price at every `interval` boundary, forward-filling up to `fill_periods` snapshots."""
    first_snapshot = ceil_slot_index("event_ts", interval).alias("first")
    closing_quotes = summarize(
        quotes, [*SERIES_KEYS, first_snapshot], quote=last_quote("odds")
    )
    snapshot_index = explode(sequence("first", col("first") + fill_periods - 1))
    snapshots = summarize(
        closing_quotes.withColumn("board", snapshot_index),
        [*SERIES_KEYS, "board"],
        quote=F.max("quote"),
    )
    return snapshots.select(
        *SERIES_KEYS,
        slot_start(col("board"), interval).alias("board_ts"),
        "quote.odds",
        "quote.event_uid",
        col("quote.event_ts").alias("quoted_ts"),
    )


def compute_time_weighted_average(quotes: DataFrame) -> DataFrame:
    """Compute each series' mean probability, both unweighted and weighted by the time until the next quote."""
    quote_duration = elapsed("event_ts", "next.event_ts", SECOND)
    total_duration = elapsed(F.min("event_ts"), F.max("event_ts"), SECOND)
    return (
        group_by_series(quotes)
        .scan(next=following("event_ts"))
        .groupBy(*SERIES_KEYS)
        .agg(
            count("*").alias("quotes"),
            total_duration.alias("span_seconds"),
            avg("p").alias("mean_p"),
            try_divide(F.sum(col("p") * quote_duration), total_duration).alias(
                "weighted_p"
            ),
        )
    )


def find_largest_moves(quotes: DataFrame, top_n: int = 20) -> DataFrame:
    """Find the largest moves between consecutive quotes per league and day. Each task takes a local top N first."""
    with_previous = group_by_series(quotes).scan(before=previous("p", "odds"))
    moves = with_previous.withColumn(
        "move_size", round_probability(F.abs(col("p") - col("before.p")))
    ).filter(col("move_size") > 0)
    rank = row_number().over(
        Window.partitionBy("league", "dt").orderBy(
            desc("move_size"), "event_ts", "event_uid"
        )
    )
    top_moves = moves.withColumn("move_rank", rank).filter(col("move_rank") <= top_n)
    previous_odds = col("before.odds").alias("previous_odds")
    return top_moves.select(
        "league",
        "dt",
        "move_rank",
        "event_uid",
        "event_ts",
        *SERIES_KEYS,
        previous_odds,
        "odds",
        "move_size",
    )


def volatility(quotes: DataFrame, lookback: timedelta = 15 * MINUTE) -> DataFrame:
    """At each quote, compute the count and root sum of squares of its series' moves over the trailing `lookback`.

    A sliding window would re-aggregate the entire frame for every quote. Instead, each squared move is added
    to a running sum at its event time and subtracted after `lookback`, and each quote reads that sum. The sum
    is a decimal, so expired values cancel exactly, without floating-point drift.
    """
    add_phase, read_phase, expire_phase = phases = (0, 1, 2)
    phase = col("phase")

    def explode_phases(df: DataFrame) -> DataFrame:
        phase_ts = when(
            phase == expire_phase, shift_timestamp("event_ts", lookback)
        ).otherwise(col("event_ts"))
        return df.withColumn("phase", explode(lit(list(phases)))).withColumn(
            "at", phase_ts
        )

    move = col("p") - col("before.p")
    moves = (
        group_by_series(quotes)
        .scan(before=previous("p"))
        .withColumn("square", (move * move).cast("decimal(26,24)"))
    )
    squared_move = col("square")
    timeline = OrderedGroups(
        explode_phases(quotes), SERIES_KEYS, ["at", "phase", *QUOTE_KEY]
    ).scan(
        explode_phases(moves),
        moves=sum_before(when(squared_move.isNotNull(), read_phase - phase)),
        squares=sum_before(
            when(phase == add_phase, squared_move).when(
                phase == expire_phase, -squared_move
            )
        ),
    )
    realized_volatility = sqrt(col("squares").cast("double")).alias("volatility")
    return timeline.filter(phase == read_phase).select(
        *QUOTE_KEY, "event_ts", "p", "moves", realized_volatility
    )
