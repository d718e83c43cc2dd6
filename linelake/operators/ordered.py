"""Skew-tolerant window functions over groups of any size.

`Window.partitionBy(key)` sorts each group in one task, which becomes a straggler when one game or
topic partition holds a third of a table. This module detects large groups by sampling and splits
them into contiguous slices, each evaluated with a regular window. State needed from other slices,
such as the last value or the running sum, comes from one summary row per slice.

Sampling only determines the slice boundaries; results are exact for any boundaries. Small groups
are not split, and if there are no large groups the plan is a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    desc,
    from_json,
    get,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

# Session config key for the minimum number of rows per slice. Smaller groups are not split.
SLICE_ROWS_SETTING = "spark.linelake.sliceRows"
DEFAULT_SLICE_ROWS = 25_000
# Limits the boundaries embedded in the plan and the broadcast summaries. Beyond it, slices grow instead.
MAX_SLICES = 20_000

# Assumed row size, used to skip sampling for inputs estimated at under one slice, as micro-batches often are.
_TYPICAL_ROW_BYTES = 64
_SAMPLES_PER_SLICE = 25
_SLICES_PER_TASK = 4
_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class WindowFrames:
    """Window specifications partitioned by `keys` and sorted by `order`."""

    keys: Sequence[str]
    order: Sequence[str]

    @property
    def whole(self) -> WindowSpec:
        return Window.partitionBy(*self.keys)

    @property
    def ordered(self) -> WindowSpec:
        return self.whole.orderBy(*self.order)

    @property
    def before(self) -> WindowSpec:
        return self.ordered.rowsBetween(Window.unboundedPreceding, -1)

    @property
    def after(self) -> WindowSpec:
        """The following rows in reverse order, because Spark evaluates a shrinking frame in quadratic time."""
        return self.whole.orderBy(*map(desc, self.order)).rowsBetween(
            Window.unboundedPreceding, -1
        )


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be computed slice by slice.

    `over` is applied to `value` within a slice, and again to the slice summaries within a group.
    `summarize` aggregates a slice, given its values and sort keys. `combine` merges the within-slice
    and cross-slice results.
    """

    value: Column | str
    over: Callable[[Column, WindowFrames], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]

    @property
    def column(self) -> Column:
        return col(self.value) if isinstance(self.value, str) else self.value


def previous(*columns: Column | str) -> SlicedWindowFunction:
    """Return a struct of `columns` from the previous row, or null for a group's first row."""
    return SlicedWindowFunction(
        struct(*columns),
        lambda v, frames: lag(v).over(frames.ordered),
        max_by,
        coalesce,
    )


def following(*columns: Column | str) -> SlicedWindowFunction:
    """Return a struct of `columns` from the next row, or null for a group's last row."""
    return SlicedWindowFunction(
        struct(*columns),
        lambda v, frames: lead(v).over(frames.ordered),
        min_by,
        coalesce,
    )


def last_before(value: Column | str) -> SlicedWindowFunction:
    """Return the last non-null value among the preceding rows."""
    return SlicedWindowFunction(
        value,
        lambda v, frames: last(v, ignorenulls=True).over(frames.before),
        lambda v, sort_key: max_by(v, when(v.isNotNull(), sort_key)),
        coalesce,
    )


def first_after(value: Column | str) -> SlicedWindowFunction:
    """Return the first non-null value among the following rows."""
    return SlicedWindowFunction(
        value,
        lambda v, frames: last(v, ignorenulls=True).over(frames.after),
        lambda v, sort_key: min_by(v, when(v.isNotNull(), sort_key)),
        coalesce,
    )


def max_before(value: Column | str) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        value,
        lambda v, frames: F.max(v).over(frames.before),
        lambda v, _: F.max(v),
        greatest,
    )


def min_before(value: Column | str) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        value,
        lambda v, frames: F.min(v).over(frames.before),
        lambda v, _: F.min(v),
        least,
    )


def min_after(value: Column | str) -> SlicedWindowFunction:
    return SlicedWindowFunction(
        value,
        lambda v, frames: F.min(v).over(frames.after),
        lambda v, _: F.min(v),
        least,
    )


def sum_before(value: Column | str) -> SlicedWindowFunction:
    """Return the sum over the preceding rows, or 0 if there are none."""
    return SlicedWindowFunction(
        value,
        lambda v, frames: coalesce(F.sum(v).over(frames.before), lit(0)),
        lambda v, _: F.sum(v),
        lambda partial, carry: partial + coalesce(carry, lit(0)),
    )


def group_sum(value: Column | str) -> SlicedWindowFunction:
    """Return the sum over the whole group."""
    return SlicedWindowFunction(
        value,
        lambda v, frames: F.sum(v).over(frames.whole),
        lambda v, _: F.sum(v),
        lambda partial, carry: coalesce(carry, partial),
    )


def group_max(value: Column | str) -> SlicedWindowFunction:
    """Return the maximum over the whole group."""
    return SlicedWindowFunction(
        value,
        lambda v, frames: F.max(v).over(frames.whole),
        lambda v, _: F.max(v),
        greatest,
    )


class OrderedGroups:
    """Rows grouped by `keys` (null-safe) and sorted by `order_cols` (ascending, nulls first).

    The constructor samples these columns of `rows` to detect large groups. Tied rows stay in one
    slice, in arbitrary order, so `order_cols` should distinguish all rows that are not duplicates.
    Passing an approximate `row_count` saves one pass over the data.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        row_count: int | None = None,
    ) -> None:
        self._rows = rows
        self._keys = list(keys)
        self._order = list(order_cols)
        self._group = xxhash64(*keys)
        self._position = struct(self._group.alias("_group"), *order_cols)
        self._cuts = self._find_cuts(row_count)

    @property
    def is_sliced(self) -> bool:
        return bool(self._cuts)

    @property
    def is_large(self) -> Column:
        """Whether a row belongs to a group that is split into slices."""
        return self._group.isin(sorted({group_hash for group_hash, _ in self._cuts}))

    def scan(
        self,
        rows: DataFrame | None = None,
        summary_input: DataFrame | None = None,
        /,
        **window_funcs: SlicedWindowFunction,
    ) -> DataFrame:
        """Add one column per window function.

        Pass `rows` to process another DataFrame with the same key and order columns as the sampled one.
        This avoids sampling twice, or sampling an expensive input. Rows of large groups are read twice,
        so they must be deterministic. The second read uses `summary_input` if given: a cheaper version
        of the same rows, with the columns needed for the keys, the ordering and the window functions.
        """
        rows = self._rows if rows is None else rows
        if not self.is_sliced:
            frames = WindowFrames(self._keys, self._order)
            return rows.withColumns(
                {
                    name: func.over(func.column, frames)
                    for name, func in window_funcs.items()
                }
            )

        summary_input = rows if summary_input is None else summary_input
        slice_number = when(self.is_large, self._slice_number(rows))
        sliced = rows.withColumn("_slice", slice_number)
        slice_frames = WindowFrames([*self._keys, "_slice"], self._order)
        partials = sliced.withColumns(
            {
                name: func.over(func.column, slice_frames)
                for name, func in window_funcs.items()
            }
        )
        carry = self._carried(
            summary_input.withColumn("_slice", slice_number).filter(self.is_large),
            window_funcs,
        )
        joined = partials.join(
            broadcast(carry), struct(*slice_frames.keys) == col("_slice_key"), "left"
        )
        combined = {
            name: func.combine(col(name), col("_carried")[name])
            for name, func in window_funcs.items()
        }
        return joined.withColumns(combined).drop("_slice", "_slice_key", "_carried")

    def _carried(
        self, sliced: DataFrame, window_funcs: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        """Compute the state carried into each slice from the rest of its group (at most two rows per boundary)."""
        sort_key = struct(*self._order)
        summaries = sliced.groupBy(*self._keys, "_slice").agg(
            *[
                func.summarize(func.column, sort_key).alias(name)
                for name, func in window_funcs.items()
            ]
        )
        summary_frames = WindowFrames(self._keys, ["_slice"])
        carry_cols = [
            func.over(col(name), summary_frames).alias(name)
            for name, func in window_funcs.items()
        ]
        return summaries.select(
            struct(*self._keys, "_slice").alias("_slice_key"),
            struct(*carry_cols).alias("_carried"),
        )

    def _find_cuts(self, row_count: int | None) -> list[tuple[int, str]]:
        """Return up to MAX_SLICES boundaries, evenly spaced within the large groups, as (group hash, JSON)."""
        candidates = self._rows.select(*self._keys, *self._order)
        if row_count is None:
            large_groups, slice_rows = self._find_large_groups()
            if not large_groups:
                return []
            candidates = candidates.filter(self._group.isin(large_groups))
        else:
            # Sample all groups. Small groups have too few sampled rows to produce a boundary.
            min_rows, max_slices = self._slice_limits()
            slice_rows = max(min_rows, round(row_count / max_slices))
            if row_count <= slice_rows:
                return []
        samples_per_slice = min(_SAMPLES_PER_SLICE, slice_rows)
        sample = candidates.sample(samples_per_slice / slice_rows, seed=1).select(
            self._position.alias("position")
        )
        group_hash = col("position._group")
        ranked = sample.withColumn(
            "rank",
            row_number().over(Window.partitionBy(group_hash).orderBy("position")),
        )
        boundaries = ranked.filter(col("rank") % samples_per_slice == 0).select(
            group_hash, to_json("position", _JSON_OPTIONS)
        )
        return [tuple(boundary) for boundary in boundaries.limit(MAX_SLICES).collect()]

    def _find_large_groups(self) -> tuple[list[int], int]:
        """Return the hashes of groups larger than one slice, and the rows per slice. Reads only the keys."""
        min_rows, max_slices = self._slice_limits()
        if (
            self._rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
            < min_rows * _TYPICAL_ROW_BYTES
        ):
            return [], min_rows
        fraction = min(1.0, _SAMPLES_PER_SLICE / min_rows)
        sample = (
            self._rows.select(*self._keys)
            .sample(fraction, seed=0)
            .select(self._group.alias("group"))
        )
        # The rollup adds the grand total under the key None.
        counts = dict(
            sample.rollup("group")
            .count()
            .orderBy(desc("count"))
            .limit(max_slices + 1)
            .collect()
        )
        slice_rows = max(min_rows, round(counts.pop(None, 0) / fraction / max_slices))
        return [
            group_hash
            for group_hash, count in counts.items()
            if count / fraction > slice_rows
        ], slice_rows

    def _slice_limits(self) -> tuple[int, int]:
        """Return the minimum rows per slice and the maximum slice count for the session's parallelism."""
        spark = self._rows.sparkSession
        min_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
        num_tasks = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            spark.sparkContext.defaultParallelism,
        )
        return min_rows, min(_SLICES_PER_TASK * num_tasks, MAX_SLICES)

    def _slice_number(self, rows: DataFrame) -> Column:
        """Count the boundaries at or before each row, using binary search over a constant array."""
        boundaries_json = "[" + ",".join(position for _, position in self._cuts) + "]"
        array_type = rows.select(array(self._position)).schema[0].dataType
        boundaries = sort_array(
            from_json(lit(boundaries_json), array_type, _JSON_OPTIONS)
        )
        strides = lit(
            [1 << bit for bit in reversed(range(len(self._cuts).bit_length()))]
        )

        def advance(index: Column, stride: Column) -> Column:
            return when(
                get(boundaries, index + stride - 1) <= self._position, index + stride
            ).otherwise(index)

        return aggregate(strides, lit(0), advance)
