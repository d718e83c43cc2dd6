"""Anomaly detection on each topic's volume, error rate, latency and lag, with alerts by severity.

Baselines are estimated per topic from the data itself. Volume and lag depend on the game schedule, so they
are normalized by expected activity: the live and upcoming games in the topic's league, or in all leagues
if it has none. Topics uncorrelated with game activity, such as heartbeats, are assumed to be steady.
Medians are used instead of means throughout, so that an incident doesn't inflate its own baseline.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    covar_pop,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    percentile_approx,
    sequence,
    sqrt,
    stddev_pop,
    struct,
    substring_index,
    try_divide,
    when,
)

from linelake.functions.times import (
    DAY,
    EPOCH,
    HOUR,
    MILLISECOND,
    MINUTE,
    elapsed,
    slot_index,
    slot_start,
)
from linelake.monitoring.lag import LAG_THRESHOLD, compute_lag_by_topic
from linelake.monitoring.latency import TARGET_MS
from linelake.operators.cleaning import filter_required
from linelake.operators.records import is_valid, validate_schema
from linelake.schemas import POSITION_COLUMNS, PRICE_UPDATE, VENDOR_EVENT
from linelake.sources.storage import materialize, staged
from linelake.windows import TimeWindow

# Minimum score, in standard deviations, for each severity level.
SEVERITY_THRESHOLDS = {"page": 12.0, "critical": 7.0, "warning": 4.0}

# A live game has an activity of 1. Pregame activity halves for every two hours before the start.
GAME_LENGTH = 3 * HOUR
RUN_UP = 24 * HOUR
RUN_UP_ACTIVITY = 0.3
RUN_UP_HALF_LIFE = 2 * HOUR

# A topic is game-driven if the correlation between its volume and game activity exceeds this threshold.
_GAME_ACTIVITY_THRESHOLD = 0.2
# Sentinel league that cannot collide with a topic name suffix.
_ALL_LEAGUES = "."
# A longer gap across all topics is treated as a service break or an outlier timestamp, not an incident.
_OUT_OF_SERVICE_GAP = 7 * DAY
# The median absolute deviation of a normal distribution, in standard deviations.
_NORMAL_MAD = 0.6745
# Significance level for a high median latency in a small sample, and the sample size at which the correction is capped.
_LUCK, _FEW_RECORDS = 0.001, 32
_MEASUREMENT_SCHEMA = (
    "struct<measure:string,observed:double,expected:double,noise:double>"
)


def detect_feed_anomalies(
    vendor: DataFrame,
    internal: DataFrame,
    commits: DataFrame,
    games: DataFrame,
    period: timedelta = 15 * MINUTE,
) -> DataFrame:
    """Return one alert per anomalous topic, period and metric. Volume alerts in both directions, the rest only when high."""
    scored = score_anomalies(
        compute_feed_health(vendor, internal, commits, games, period)
    )
    score = when(col("measure") == "volume", F.abs("score")).otherwise(col("score"))
    severity = coalesce(
        *[
            when(score >= threshold, level)
            for level, threshold in SEVERITY_THRESHOLDS.items()
        ]
    )
    window_start = slot_start(col("slot"), period).alias("window_start")
    alerts = filter_required(scored.withColumn("severity", severity), ["severity"])
    return alerts.select(
        "topic", window_start, "measure", "observed", "expected", "score", "severity"
    )


def compute_feed_health(
    vendor: DataFrame,
    internal: DataFrame,
    commits: DataFrame,
    games: DataFrame,
    period: timedelta,
) -> DataFrame:
    """Compute health metrics for every topic and in-service period, including periods with no records."""
    latency = when(is_valid(), elapsed("event_ts", "record_ts", MILLISECOND)).alias(
        "latency_ms"
    )
    slot = slot_index("record_ts", period).alias("slot")
    events, prices = (
        validate_schema(records, schema).select(
            *POSITION_COLUMNS, slot, "reason", latency
        )
        for records, schema in ((vendor, VENDOR_EVENT), (internal, PRICE_UPDATE))
    )
    # The median reaches a quantile whenever half of the records do, so smaller samples need a higher upper bound.
    tail_quantiles = [
        1 - _LUCK ** (1 / (sample_size // 2 + 1)) / 2
        for sample_size in range(_FEW_RECORDS + 1)
    ]
    with staged(events.unionByName(prices).distinct()) as validated:
        tail_latencies = validated.groupBy("topic").agg(
            percentile_approx("latency_ms", tail_quantiles).alias("tails")
        )
        period_stats = validated.groupBy("topic", "slot").agg(
            count("*").alias("records"),
            count("reason").alias("errors"),
            percentile_approx("latency_ms", 0.5).alias("latency_ms"),
        )
        capped_sample_size = least(
            col("records") - col("errors"), lit(_FEW_RECORDS)
        ).cast("int")
        traffic = materialize(
            period_stats.join(tail_latencies, "topic")
            .withColumn("lucky_ms", get("tails", capped_sample_size))
            .drop("tails")
        )

    spans = _find_active_spans(traffic, period)
    windows = [
        TimeWindow(EPOCH + first * period, EPOCH + (last + 1) * period)
        for first, last in spans
    ]
    lags = compute_lag_by_topic(vendor.unionByName(internal), commits, windows, period)
    max_lags = lags.groupBy(
        "topic", (slot_index("mark_ts", period) - 1).alias("slot")
    ).agg(F.max("lag").alias("lag"))
    slots = concat(
        array().cast("array<bigint>"), *[sequence(*map(lit, span)) for span in spans]
    )
    activity = materialize(_compute_game_activity(games, period))
    topic_suffixes = traffic.select(
        "topic", substring_index("topic", ".", -1).alias("suffix")
    ).distinct()
    return (
        topic_suffixes.join(
            activity.select("league").distinct(), col("suffix") == col("league"), "left"
        )
        .select(
            "topic",
            coalesce("league", lit(_ALL_LEAGUES)).alias("league"),
            explode(slots).alias("slot"),
        )
        .join(traffic, ["topic", "slot"], "left")
        .join(max_lags, ["topic", "slot"], "left")
        .join(activity, ["league", "slot"], "left")
        .fillna(0, ["records", "errors", "activity"])
    )


def _find_active_spans(traffic: DataFrame, period: timedelta) -> list[list[int]]:
    """Return the first and last slot of each in-service span, collecting only one row per week to the driver."""
    max_gap_slots = _OUT_OF_SERVICE_GAP // period
    weekly_bounds = traffic.groupBy(floor(col("slot") / max_gap_slots)).agg(
        F.min("slot"), F.max("slot")
    )
    spans: list[list[int]] = []
    for _, first, last in sorted(weekly_bounds.collect()):
        if spans and first - spans[-1][1] <= max_gap_slots:
            spans[-1][1] = last
        else:
            spans.append([first, last])
    return spans


def score_anomalies(health: DataFrame) -> DataFrame:
    """Return the `observed` value, `expected` value and anomaly `score` for each period and `measure`.

    The score is the residual divided by the metric's expected noise, or by its MAD-based dispersion if
    that is larger. The window functions process one row per period, however many records a topic has.
    """
    topic_window = Window.partitionBy("topic")
    records = col("records")
    activity = col("activity")

    def topic_median(value: Column) -> Column:
        return coalesce(percentile_approx(value, 0.5).over(topic_window), lit(0.0))

    error_rate = try_divide("errors", records)
    stddev_product = stddev_pop(records).over(topic_window) * stddev_pop(activity).over(
        topic_window
    )
    is_game_driven = (
        covar_pop(records, activity).over(topic_window)
        > _GAME_ACTIVITY_THRESHOLD * stddev_product
    )
    baselines = health.withColumn(
        "activity", when(is_game_driven, activity).otherwise(1.0)
    ).withColumns(
        {
            "usual_volume": topic_median(try_divide(records, activity)) * activity,
            "usual_errors": topic_median(error_rate),
            "usual_latency": topic_median(col("latency_ms")),
            "usual_lag": least(
                topic_median(try_divide("lag", activity)) * activity,
                lit(LAG_THRESHOLD) + records,
            ),
        }
    )
    expected_volume = col("usual_volume")
    expected_error_rate = col("usual_errors")
    sampling_noise = (
        greatest(col("lucky_ms") - col("usual_latency"), lit(0))
        / SEVERITY_THRESHOLDS["warning"]
    )
    metrics = {
        "volume": (
            records,
            expected_volume,
            sqrt(expected_volume + 4) + 0.1 * expected_volume,
        ),
        "error_share": (
            error_rate,
            expected_error_rate,
            try_divide(sqrt(expected_error_rate * records + 1), records) + 0.002,
        ),
        "latency": (
            col("latency_ms"),
            col("usual_latency"),
            TARGET_MS / 10 + sampling_noise,
        ),
        "lag": (
            col("lag"),
            col("usual_lag"),
            LAG_THRESHOLD / 4 + 0.1 * col("usual_lag"),
        ),
    }
    metric_structs = [
        struct(lit(name), *[field.cast("double") for field in fields])
        for name, fields in metrics.items()
    ]
    unpivoted = baselines.select(
        "topic",
        "slot",
        inline(array(*[metric.cast(_MEASUREMENT_SCHEMA) for metric in metric_structs])),
    )
    scaled_residual = (col("observed") - col("expected")) / col("noise")
    robust_stddev = (
        percentile_approx(F.abs(scaled_residual), 0.5).over(
            Window.partitionBy("topic", "measure")
        )
        / _NORMAL_MAD
    )
    return filter_required(unpivoted, ["observed"]).withColumn(
        "score", scaled_residual / greatest(robust_stddev, lit(1.0))
    )


def _compute_game_activity(games: DataFrame, period: timedelta) -> DataFrame:
    steps = explode(sequence(lit(-(RUN_UP // period)), lit(GAME_LENGTH // period - 1)))
    step = col("step")
    weight = when(step >= 0, 1.0).otherwise(
        RUN_UP_ACTIVITY * F.pow(lit(2.0), step * (period / RUN_UP_HALF_LIFE))
    )
    exploded_games = games.withColumn(
        "league", explode(array(lower("league"), lit(_ALL_LEAGUES)))
    )
    start_counts = exploded_games.groupBy(
        "league", slot_index("start_ts", period).alias("start")
    ).count()
    by_league_slot = start_counts.withColumn("step", steps).groupBy(
        "league", (col("start") + step).alias("slot")
    )
    return by_league_slot.agg(F.sum(weight * col("count")).alias("activity"))
