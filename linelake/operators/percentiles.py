"""Exact percentiles over groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from linelake.operators.ordered import OrderedGroups, group_sum, sum_before
from linelake.sources.storage import materialize


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    **extra_aggs: Column,
) -> DataFrame:
    """Return one row per group with the named, linearly interpolated percentiles of its non-null values.

    Spark's `percentile` holds all distinct values of a group in one task's memory. This function builds
    a histogram instead and looks up the target ranks in its cumulative counts. `extra_aggs` are
    additional aggregates over that histogram, which has the `value_col` and `occurrences` columns.
    """
    histogram = materialize(
        df.groupBy(*keys, value_col).agg(count("*").alias("occurrences"))
    )
    non_null_count = when(col(value_col).isNotNull(), col("occurrences")).otherwise(0)
    ranked = OrderedGroups(histogram, keys, [value_col]).scan(
        _below=sum_before(non_null_count), _size=group_sum(non_null_count)
    )

    def value_at(rank: Column) -> Column:
        return F.max(
            when(
                rank.between(col("_below"), col("_below") + non_null_count - 1),
                col(value_col),
            )
        )

    def percentile(fraction: float) -> Column:
        position = fraction * (col("_size") - 1)
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    aggregates = {
        name: percentile(fraction) for name, fraction in fractions.items()
    } | extra_aggs
    return ranked.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
