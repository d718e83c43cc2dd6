"""Consumer group lag, measured in records and in time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from linelake.functions.times import (
    EPOCH,
    HOUR,
    MILLISECOND,
    MINUTE,
    elapsed_floor,
    instant,
    ceil_slot_index,
    slot_start,
)
from linelake.operators.joins import broadcast_if_small, null_safe_join
from linelake.operators.ordered import OrderedGroups, min_after
from linelake.schemas import POSITION_COLUMNS
from linelake.windows import TimeWindow, as_utc

# A consumer group scales to one worker per LAG_THRESHOLD records of lag, within the bounds below.
LAG_THRESHOLD = 1000
MIN_WORKERS, MAX_WORKERS = 3, 12
UPDATE_RETENTION = 12 * HOUR

_PARTITION_KEYS = ["topic", "record_partition"]
_ASSIGNMENT_KEYS = ["consumer_group", *_PARTITION_KEYS]


def compute_current_lag(
    records: DataFrame, commits: DataFrame, threshold: int = LAG_THRESHOLD
) -> DataFrame:
    """Compute the offset lag per consumer group and topic. Partitions with no commits contribute no lag."""
    end_offsets = records.groupBy(_PARTITION_KEYS).agg(_end_offset())
    committed_offsets = commits.groupBy(_ASSIGNMENT_KEYS).agg(_position())
    lag = _offset_lag(col("end"), col("position"))
    return (
        committed_offsets.join(end_offsets, _PARTITION_KEYS, "left")
        .groupBy("consumer_group", "topic")
        .agg(
            count("*").alias("committed_partitions"),
            F.sum(lag).alias("total_lag"),
            F.max(lag).alias("max_lag"),
        )
        .withColumn("over_threshold", col("total_lag") > threshold)
    )


def compute_lag_by_topic(
    records: DataFrame,
    commits: DataFrame,
    windows: Sequence[TimeWindow],
    interval: timedelta,
) -> DataFrame:
    """Sample `lag` per group and topic at every interval boundary (`mark_ts`) in each window's (start, end].

    The windows must be sorted and non-overlapping. Records and commits are pre-aggregated to one row
    per partition and sample time before any join or sort.
    """
    bounds = [
        ((window.start - EPOCH) // interval + 1, (window.end - EPOCH) // interval)
        for window in windows
    ]
    spans = [(lit(first), lit(last)) for first, last in bounds if first <= last]

    def aggregate_by_slot(
        df: DataFrame, ts_col: str, keys: list[str], agg_expr: Column
    ) -> DataFrame:
        slot = col("mark")
        next_sample_slot = coalesce(
            *[when(slot <= last, greatest(slot, first)) for first, last in spans], slot
        )
        return (
            df.withColumn("mark", ceil_slot_index(ts_col, interval))
            .groupBy(*keys, next_sample_slot.alias("mark"))
            .agg(agg_expr)
        )

    sample_slots = explode(
        concat(
            array().cast("array<bigint>"),
            *[sequence(first, last) for first, last in spans],
        )
    )
    grid = (
        commits.select(_ASSIGNMENT_KEYS)
        .distinct()
        .withColumn("mark", sample_slots)
        .join(
            aggregate_by_slot(records, "record_ts", _PARTITION_KEYS, _end_offset()),
            [*_PARTITION_KEYS, "mark"],
            "left",
        )
        .join(
            aggregate_by_slot(commits, "commit_ts", _ASSIGNMENT_KEYS, _position()),
            [*_ASSIGNMENT_KEYS, "mark"],
            "left",
        )
    )
    running_window = Window.partitionBy(_ASSIGNMENT_KEYS).orderBy("mark")
    lags = grid.withColumn(
        "lag",
        _offset_lag(
            F.max("end").over(running_window),
            F.last("position", ignorenulls=True).over(running_window),
        ),
    )
    mark_ts = slot_start(col("mark"), interval).alias("mark_ts")
    return lags.groupBy("consumer_group", "topic", mark_ts).agg(
        F.sum("lag").alias("lag")
    )


def compute_lag_timeline(
    records: DataFrame,
    commits: DataFrame,
    window: TimeWindow,
    interval: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Compute each consumer group's total lag and desired worker count over time."""
    by_topic = compute_lag_by_topic(records, commits, [window], interval)
    totals = by_topic.groupBy("consumer_group", "mark_ts").agg(
        F.sum("lag").alias("total_lag")
    )
    desired_workers = ceil(col("total_lag") / LAG_THRESHOLD)
    return totals.withColumn(
        "workers",
        least(greatest(desired_workers, lit(MIN_WORKERS)), lit(MAX_WORKERS)).cast(
            "int"
        ),
    )


def compute_wait_times(
    records: DataFrame,
    commits: DataFrame,
    now: datetime | str,
    retention: timedelta = UPDATE_RETENTION,
) -> DataFrame:
    """Compute record wait times per group and topic, and count records not consumed within the retention period.

    A record counts as consumed at the earliest commit past its offset. With a partition's records and a
    group's commits sorted together by offset, that is a reverse running minimum of the commit time.
    """
    subscriptions = broadcast_if_small(
        commits.select("consumer_group", "topic").distinct()
    )
    by_offset = commits.groupBy(
        *_ASSIGNMENT_KEYS, col("next_offset").alias("record_offset")
    )
    earliest_commits = by_offset.agg(F.min("commit_ts").alias("commit_ts"))

    def union_with_commits(df: DataFrame) -> DataFrame:
        return null_safe_join(df, subscriptions, ["topic"], "inner").unionByName(
            earliest_commits, allowMissingColumns=True
        )

    # A commit has a null record_ts, so it sorts before the record at the same offset, which it doesn't cover.
    ordered = OrderedGroups(
        union_with_commits(records), _ASSIGNMENT_KEYS, ["record_offset", "record_ts"]
    )
    deduped_records = records.groupBy(*POSITION_COLUMNS).agg(
        F.min("record_ts").alias("record_ts")
    )
    with_read_ts = ordered.scan(
        union_with_commits(deduped_records), read_ts=min_after("commit_ts")
    ).filter(col("record_ts").isNotNull())

    is_read = col("read_ts").isNotNull()
    wait_ms = when(
        is_read, greatest(elapsed_floor("record_ts", "read_ts", MILLISECOND), lit(0))
    )
    is_expired = coalesce(
        wait_ms > retention // MILLISECOND,
        col("record_ts") < instant(as_utc(now) - retention),
    )
    return with_read_ts.groupBy("consumer_group", "topic").agg(
        count("*").alias("records"),
        count_if(~is_read).alias("unread"),
        avg(wait_ms).alias("mean_wait_ms"),
        F.max(wait_ms).alias("max_wait_ms"),
        count_if(is_expired).alias("past_retention"),
    )


def _end_offset() -> Column:
    return (F.max("record_offset") + 1).alias("end")


def _position() -> Column:
    """Return the latest committed offset rather than the highest, so that offset rewinds are reflected."""
    return F.max(struct("commit_ts", "next_offset"))["next_offset"].alias("position")


def _offset_lag(end_offset: Column, committed_offset: Column) -> Column:
    return greatest(end_offset - committed_offset, lit(0))
