"""Bronze audits: row count reconciliation, column profiling, late arrivals and offset gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    getbit,
    length,
    lit,
    lower,
    sequence,
    shiftleft,
    trim,
    try_subtract,
    when,
)

from linelake.functions.casts import converted
from linelake.functions.times import HOUR, folder_start, slot_index
from linelake.operators.cleaning import filter_required, in_window, normalize
from linelake.operators.dedupe import dedupe_latest
from linelake.operators.fences import with_pushdown_barrier
from linelake.operators.ordered import OrderedGroups, previous
from linelake.plans.curation import clean_updates
from linelake.schemas import ODDS_UPDATE
from linelake.sources.storage import materialize
from linelake.windows import TimeWindow

# A row's rejection reason in curation is determined by the first of these columns that is null after casting.
REJECTION_REASON_COLUMNS = {
    "no_uid": "event_uid",
    "bad_time": "event_ts",
    "bad_odds": "odds",
}

_FOLDER_COLUMNS = ["dt", "hour"]
_TOPIC_PARTITION_COLUMNS = ("source_topic", "source_partition")


def get_rejected_rows(bronze: DataFrame) -> DataFrame:
    """Return the rows that curation rejects, with their original values and a `reason` column."""

    def is_null_after_cast(name: str) -> Column:
        return converted(
            name, bronze.schema[name].dataType, ODDS_UPDATE[name].dataType
        ).isNull()

    reason = coalesce(
        *[
            when(is_null_after_cast(name), reason)
            for reason, name in REJECTION_REASON_COLUMNS.items()
        ]
    )
    return filter_required(with_pushdown_barrier(bronze, reason=reason), ["reason"])


def reconcile(bronze: DataFrame, window: TimeWindow, quarantine_path: str) -> DataFrame:
    """Count a run's input rows by outcome per Bronze partition, and write rejected rows to a new quarantine directory."""
    rejected = materialize(get_rejected_rows(bronze), quarantine_path)
    reason_aggs = [
        count_if(col("reason") == name).alias(name) for name in REJECTION_REASON_COLUMNS
    ]
    rejected_counts = rejected.groupBy(_FOLDER_COLUMNS).agg(*reason_aggs)
    deduped_counts = (
        dedupe_latest(clean_updates(bronze, keep=_FOLDER_COLUMNS), then=_FOLDER_COLUMNS)
        .groupBy(_FOLDER_COLUMNS)
        .agg(
            count_if(~in_window(window)).alias("outside_window"),
            count_if(in_window(window)).alias("kept"),
        )
    )
    totals = bronze.groupBy(_FOLDER_COLUMNS).agg(count("*").alias("bronze_rows"))
    counts = (
        totals.join(rejected_counts, _FOLDER_COLUMNS, "left")
        .join(deduped_counts, _FOLDER_COLUMNS, "left")
        .fillna(0)
    )
    superseded = col("bronze_rows") - sum(
        map(col, [*REJECTION_REASON_COLUMNS, "outside_window", "kept"])
    )
    return counts.select(
        *_FOLDER_COLUMNS,
        "bronze_rows",
        *REJECTION_REASON_COLUMNS,
        superseded.alias("superseded"),
        "outside_window",
        "kept",
    )


def profile_text_columns(bronze: DataFrame) -> DataFrame:
    """Count null, empty, space-padded and distinct values in each raw string column, per day.

    Values are pre-aggregated, so each distinct value is measured and normalized only once.
    """
    string_columns = [
        name
        for name, dtype in bronze.dtypes
        if dtype == "string" and name not in _FOLDER_COLUMNS
    ]
    value = col("value")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    metrics = {
        "row_count": F.sum("count"),
        "null_count": count_rows_where(value.isNull()),
        "empty_count": count_rows_where(value == ""),
        "padded_count": count_rows_where(value.startswith(" ") | value.endswith(" ")),
        "distinct_count": count(value),
    }
    value_counts = (
        bronze.unpivot("dt", string_columns, "column_name", "value")
        .groupBy("dt", "column_name", "value")
        .count()
    )
    normalized_stats = value_counts.groupBy(
        "dt", "column_name", trim(lower(value)).alias("folded")
    ).agg(
        *[metric.alias(name) for name, metric in metrics.items()],
        F.max(length(value)).alias("max_length"),
    )
    return normalized_stats.groupBy("dt", "column_name").agg(
        *[F.sum(name).alias(name) for name in metrics],
        count("folded").alias("distinct_folded"),
        F.max("max_length").alias("max_length"),
    )


def summarize_late_arrivals(bronze: DataFrame) -> DataFrame:
    """Count the latest versions of updates by league and arrival delay in hours, with the cumulative share."""
    latest_updates = dedupe_latest(
        normalize(bronze, keep=_FOLDER_COLUMNS), then=_FOLDER_COLUMNS
    )
    hours_late = (
        slot_index(folder_start(), HOUR) - slot_index("event_ts", HOUR)
    ).alias("hours_late")
    counts = latest_updates.groupBy("league", hours_late).agg(
        count("*").alias("updates")
    )
    league_window = Window.partitionBy("league")
    cumulative_share = F.sum("updates").over(
        league_window.orderBy("hours_late")
    ) / F.sum("updates").over(league_window)
    return counts.withColumn("covered_share", cumulative_share)


def find_offset_gaps(bronze: DataFrame) -> DataFrame:
    """Find ranges of missing offsets between the observed offsets of each topic partition.

    Offsets are packed into 64-bit bitmaps before the shuffle. A gap ends just before each set bit whose
    preceding bit is unset, and starts after the previous set bit, which may be in an earlier bitmap.
    """
    offset = col("source_offset")
    bits = col("bits")
    bit_index = col("bit")
    bucketed = filter_required(
        bronze, [*_TOPIC_PARTITION_COLUMNS, "source_offset"]
    ).withColumn("base", offset.bitwiseAND(~63))
    bitmaps = materialize(
        bucketed.groupBy(*_TOPIC_PARTITION_COLUMNS, "base").agg(
            bit_or(_bit_mask(offset.bitwiseAND(63))).alias("bits")
        )
    )
    with_previous = OrderedGroups(bitmaps, _TOPIC_PARTITION_COLUMNS, ["base"]).scan(
        before=previous("base", "bits")
    )

    run_starts = bits.bitwiseAND(bitwise_not(shiftleft(bits, 1)))
    runs = with_previous.withColumn("bit", explode(sequence(lit(0), lit(63)))).filter(
        getbit(run_starts, bit_index) == 1
    )
    lower_bits = bits.bitwiseAND(
        bitwise_not(call_function("shiftleft", lit(-1).cast("bigint"), bit_index))
    )
    previous_offset = when(
        lower_bits != 0, col("base") + _highest_bit(lower_bits)
    ).otherwise(col("before.base") + _highest_bit(col("before.bits")))
    gap_bounds = with_pushdown_barrier(runs, low=previous_offset).withColumn(
        "high", col("base") + bit_index
    )
    low, high = col("low"), col("high")
    return gap_bounds.filter(low + 1 < high).select(
        *_TOPIC_PARTITION_COLUMNS,
        (low + 1).alias("gap_start"),
        (high - 1).alias("gap_end"),
        try_subtract(high - 1, low).alias("missing"),
    )


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), position.cast("int"))


def _highest_bit(bits: Column) -> Column:
    return length(F.bin(bits)) - 1
