"""Readers for Bronze: raw price updates partitioned by league and time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import starmap
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from linelake.functions.times import DAY, HOUR, MICROSECOND
from linelake.operators.cleaning import cast_to_schema, conform_missing_columns
from linelake.schemas import LANDED_BRONZE, LEGACY_BRONZE, ODDS_UPDATE, TEXT_BRONZE
from linelake.sources import storage
from linelake.sources.catalog import infer_schema
from linelake.windows import TimeWindow, as_utc


@dataclass(frozen=True)
class BronzeLayout:
    """A Bronze table's partition columns and stored schema. If omitted, the schema is inferred from the files."""

    folder_columns: tuple[str, ...] = ("league", "dt", "hour")
    schema: StructType | None = None

    def __post_init__(self) -> None:
        if [name for name in self.folder_columns if name in ("dt", "hour")] not in (
            ["dt"],
            ["dt", "hour"],
        ):
            raise ValueError(
                f"Bronze needs dt folders, with any hour folders below them, not {self.folder_columns}"
            )

    @property
    def is_hourly(self) -> bool:
        return "hour" in self.folder_columns


LANDED_LAYOUT = BronzeLayout(schema=LANDED_BRONZE)
TEXT_LAYOUT = BronzeLayout(schema=TEXT_BRONZE)
LEGACY_LAYOUT = BronzeLayout(("league", "dt"), LEGACY_BRONZE)


def scan_bronze(
    spark: SparkSession, root: str, window: TimeWindow, layout: BronzeLayout
) -> DataFrame:
    """Read all rows in the partitions that overlap the window, across all leagues. Missing partitions are ignored.

    Only files in those partitions are listed, so the cost of a run does not grow with table history.
    A table that another program wrote with a streaming file sink is read through the sink's metadata
    log instead, which excludes files from failed tasks.
    """
    has_sink_log = storage.exists(spark, f"{root}/_spark_metadata")
    paths = (
        [root] if has_sink_log else _list_window_partitions(spark, root, window, layout)
    )
    schema = layout.schema or infer_schema(
        spark,
        paths,
        layout.folder_columns,
        fallback=ODDS_UPDATE,
        basePath=root,
        mergeSchema=True,
    )
    df = storage.read_partitions(spark, root, paths, schema, layout.folder_columns)
    return df.filter(in_window_partitions(window, layout.is_hourly))


def in_window_partitions(window: TimeWindow, hourly: bool = True) -> Column:
    """Return a predicate matching the dt/hour partitions (dt only if not `hourly`) that overlap the window."""
    if window.is_empty:
        return lit(False)
    first_ts = window.start
    last_ts = window.end - MICROSECOND
    dt, hour = col("dt"), col("hour")
    first_day = first_ts.date().isoformat()
    last_day = last_ts.date().isoformat()
    dt_filter = dt.between(first_day, last_day)
    if not hourly:
        return dt_filter
    return (
        dt_filter
        & ((dt > first_day) | (hour >= f"{first_ts:%H}"))
        & ((dt < last_day) | (hour <= f"{last_ts:%H}"))
    )


def read_evolved_schema(
    spark: SparkSession,
    roots: Sequence[str],
    schema: StructType = ODDS_UPDATE,
    defaults: Mapping[str, object] | None = None,
) -> DataFrame:
    """Read tables written with different schema versions into one DataFrame that conforms to `schema`.

    Versions may be mixed within a root. A column missing from a file gets its default, or null if it
    has none. Stored nulls are preserved, and columns not in `schema` are ignored. This makes reads
    both backward and forward compatible.
    """
    defaults = defaults or {}

    def read_file_group(
        reader: DataFrameReader, paths: list[str], file_schema: StructType
    ) -> DataFrame:
        read_schema = StructType(
            [
                _with_default(spark, field, defaults.get(field.name))
                for field in file_schema
            ]
        )
        missing_columns = {
            name: lit(value)
            for name, value in defaults.items()
            if name not in file_schema.names
        }
        df = reader.schema(read_schema).parquet(*paths).withColumns(missing_columns)
        return cast_to_schema(conform_missing_columns(df, schema), schema)

    file_groups = [
        group
        for root in roots
        for group in _group_files_by_schema(spark, root, [storage.literal_glob(root)])
    ]
    return reduce(DataFrame.unionByName, starmap(read_file_group, file_groups))


def _group_files_by_schema(
    spark: SparkSession, root: str, paths: list[str]
) -> list[tuple[DataFrameReader, list[str], StructType]]:
    """Group files with compatible schemas, returning each group's reader, paths and merged schema.

    Spark tasks read the schemas from the Parquet footers. A single scan cannot read a column that is
    a string in some files and numeric in others, so on a conflict the files are sorted by name (which
    is chronological) and recursively split in half until each group's schemas can be merged.
    """
    reader = (
        spark.read
        if paths == [storage.literal_glob(root)]
        else spark.read.option("basePath", root)
    )
    try:
        return [(reader, paths, reader.parquet(*paths, mergeSchema=True).schema)]
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
    input_files = (
        spark.read.schema("any int")
        .option("basePath", root)
        .parquet(*paths)
        .inputFiles()
    )
    files = sorted(storage.literal_glob(unquote(file)) for file in input_files)
    return _group_files_by_schema(
        spark, root, files[: len(files) // 2]
    ) + _group_files_by_schema(spark, root, files[len(files) // 2 :])


def _with_default(
    spark: SparkSession, field: StructField, default: object
) -> StructField:
    """Set the field's existence default, which Spark's Parquet reader applies only to files that lack the field."""
    if default is None:
        return field
    default_hex = (
        spark.range(1)
        .select(F.hex(lit(default).try_cast(field.dataType).cast("string")))
        .first()[0]
    )
    if default_hex is None:
        raise ValueError(f"the default {default!r} doesn't fit {field.simpleString()}")
    default_sql = (
        f"CAST(CAST(X'{default_hex}' AS STRING) AS {field.dataType.simpleString()})"
    )
    return StructField(
        field.name, field.dataType, metadata={"EXISTS_DEFAULT": default_sql}
    )


def _list_window_partitions(
    spark: SparkSession, root: str, window: TimeWindow, layout: BronzeLayout
) -> list[str]:
    """List the partition paths that overlap the window: whole days, or individual hours for partially covered days."""
    level_globs = [f"{name}=*" for name in layout.folder_columns]
    day_depth = level_globs.index("dt=*") + 1
    paths = []
    for day_path in storage.glob_paths(spark, root, "/".join(level_globs[:day_depth])):
        day = as_utc(_parse_partition_value(day_path))
        if not window.overlaps(day, DAY):
            continue
        if window.covers(day, DAY) or not layout.is_hourly:
            paths.append(day_path)
            continue
        hour_paths = storage.glob_paths(
            spark,
            day_path,
            "/".join(level_globs[day_depth : level_globs.index("hour=*") + 1]),
        )
        overlapping = [
            path
            for path in hour_paths
            if window.overlaps(day + int(_parse_partition_value(path)) * HOUR, HOUR)
        ]
        paths += [day_path] if overlapping == hour_paths else overlapping
    return paths


def _parse_partition_value(path: str) -> str:
    return path.rpartition("=")[2]
