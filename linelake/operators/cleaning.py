"""Row-level cleaning that converts any Bronze schema variant into typed odds updates, without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, trim
from pyspark.sql.types import StructType

from linelake.functions.casts import EpochUnit, converted
from linelake.functions.times import instant, utc_date, utc_hour
from linelake.operators.fences import with_pushdown_barrier
from linelake.schemas import ODDS_UPDATE, TIMESTAMP
from linelake.windows import TimeWindow

REQUIRED_COLUMNS = ("event_uid", "event_ts", "odds")
TIMESTAMP_COLUMNS = ("event_ts", "ingest_ts")
CATEGORY_COLUMNS = ("league", "market")
ID_COLUMNS = ("event_uid", "game_id", "team_id", "player_id")


def normalize(
    raw_df: DataFrame, keep: Sequence[str] = (), epoch_unit: EpochUnit = "auto"
) -> DataFrame:
    """Return typed odds updates plus the `keep` columns, dropping rows with a null id, event time or price."""
    return filter_required(
        with_pushdown_barrier(
            cast_to_updates(raw_df, keep, epoch_unit),
            event_ts=col("event_ts"),
            odds=col("odds"),
        )
    )


def cast_to_updates(
    raw_df: DataFrame, keep: Sequence[str] = (), epoch_unit: EpochUnit = "auto"
) -> DataFrame:
    """Cast every row to the odds update schema, retaining the `keep` columns. Invalid values become null."""
    schema = StructType([*ODDS_UPDATE, *(raw_df.schema[name] for name in keep)])
    return lowercase_categories(
        cast_to_schema(conform_missing_columns(raw_df), schema, epoch_unit)
    )


def conform_missing_columns(
    df: DataFrame, schema: StructType = ODDS_UPDATE
) -> DataFrame:
    """Add any missing columns of `schema` as typed nulls."""
    existing_columns = {name.lower() for name in df.columns}
    missing_fields = [
        field for field in schema if field.name.lower() not in existing_columns
    ]
    return df.select(
        "*",
        *[lit(None).cast(field.dataType).alias(field.name) for field in missing_fields],
    )


def cast_to_schema(
    df: DataFrame, schema: StructType = ODDS_UPDATE, epoch_unit: EpochUnit = "auto"
) -> DataFrame:
    """Select the columns of `schema` in order and cast them to its types. Failed casts become null."""
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    return df.select(
        [
            converted(f.name, source_types[f.name.lower()], f.dataType, epoch_unit)
            for f in schema
        ]
    )


def normalize_timestamps(
    df: DataFrame,
    columns: Sequence[str] = TIMESTAMP_COLUMNS,
    epoch_unit: EpochUnit = "auto",
) -> DataFrame:
    """Convert columns of timestamps, ISO strings or epoch numbers to timestamps."""
    source_schema = df.schema
    return df.withColumns(
        {
            name: converted(name, source_schema[name].dataType, TIMESTAMP, epoch_unit)
            for name in columns
        }
    )


def lowercase_categories(
    df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    return df.withColumns({name: lower(name) for name in columns})


def trim_ids(df: DataFrame, columns: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """Trim spaces from ids. `normalize` skips this step because it changes which rows are duplicates."""
    return df.withColumns({name: trim(name) for name in columns})


def filter_required(
    df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this keeps NaN."""
    for name in columns:
        df = df.filter(col(name).isNotNull())
    return df


def in_window(window: TimeWindow, ts_col: str = "event_ts") -> Column:
    return (col(ts_col) >= instant(window.start)) & (col(ts_col) < instant(window.end))


def filter_event_window(
    df: DataFrame, window: TimeWindow, ts_col: str = "event_ts"
) -> DataFrame:
    """Keep the rows between the window's start (inclusive) and end (exclusive)."""
    return df.filter(in_window(window, ts_col))


def derive_partition_columns(
    df: DataFrame, ts_col: Column | str = "event_ts", columns: Sequence[str] = ("dt",)
) -> DataFrame:
    """Set `dt` and `hour` to the UTC date and hour of `ts_col`, each only if listed in `columns`."""
    partition_funcs = {"dt": utc_date, "hour": utc_hour}
    return df.withColumns(
        {
            name: derive(ts_col)
            for name, derive in partition_funcs.items()
            if name in columns
        }
    )


def first_non_null(
    df: DataFrame, output_col: str, columns: Sequence[Column | str]
) -> DataFrame:
    return df.withColumn(output_col, coalesce(*columns))
