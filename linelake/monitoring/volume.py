"""Approximate Bronze volume metrics, using sketches whose size is bounded regardless of row count."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    xxhash64,
)

from linelake.operators.cleaning import filter_required
from linelake.schemas import BIGINT, BINARY, STRING, table_schema
from linelake.sources.folder_table import PartitionedTable

# 2^14 HyperLogLog registers: about 8 KB per hour, with a standard error below 1%.
_HLL_PRECISION = 14
_HOUR_KEYS = ("dt", "hour")


def id_sketches_table(spark: SparkSession, root: str) -> PartitionedTable:
    return PartitionedTable(
        spark,
        root,
        table_schema(hour=STRING, row_count=BIGINT, ids=BINARY, dt=STRING),
        ("dt",),
    )


def update_id_sketches(sketches: PartitionedTable, bronze: DataFrame) -> None:
    """Upsert a HyperLogLog sketch of the ids in each dt/hour partition of `bronze`."""
    # Hash the ids first, because the sketch ignores empty strings.
    id_sketch = hll_sketch_agg(xxhash64("event_uid"), _HLL_PRECISION).alias("ids")
    hourly_sketches = (
        filter_required(bronze, ["event_uid"])
        .groupBy(*_HOUR_KEYS)
        .agg(count("*").alias("row_count"), id_sketch)
    )
    sketches.upsert(hourly_sketches, _HOUR_KEYS)


def distinct_ids(sketches: DataFrame) -> DataFrame:
    """Roll up row counts and estimated distinct ids per hour (detail 2), per day (1) and overall (0)."""
    totals = sketches.rollup(*_HOUR_KEYS).agg(
        (len(_HOUR_KEYS) - bit_count(grouping_id())).alias("detail"),
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("ids")).alias("distinct_ids"),
    )
    return totals.select("detail", *_HOUR_KEYS, "row_count", "distinct_ids")


def find_hot_games(bronze: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy hitters: every game with at least `min_share` of its day's rows, and none with less than half of that.

    A frequent-items sketch with k counters has an error below 4/k of the row count. It is sized for an
    error of a quarter of `min_share`, and the cutoff is set at three quarters of `min_share`.
    """
    num_counters = math.ceil(16 / min_share)
    max_games = math.ceil(2 / min_share)
    daily_top_games = (
        filter_required(bronze, ["game_id"])
        .groupBy("dt")
        .agg(
            call_function(
                "approx_top_k", col("game_id"), lit(max_games), lit(num_counters)
            ).alias("games"),
            count("*").alias("day_rows"),
        )
    )
    games = daily_top_games.select(
        "dt", inline("games").alias("game_id", "estimated_rows"), "day_rows"
    )
    return games.filter(col("estimated_rows") >= 0.75 * min_share * col("day_rows"))
