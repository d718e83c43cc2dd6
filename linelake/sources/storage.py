"""Hadoop file system utilities and scratch directories accessible to all executors.

The library deletes files only through `ScratchFolder`, and only under paths that it generated itself.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    md5,
    octet_length,
    regexp_extract,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from linelake.session import is_local, set_defaults

_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\[\\\]^{]""")
# Escaping can triple a value's length, and most file systems limit names to 255 bytes.
_MAX_PARTITION_VALUE_BYTES = 80
# A surrogate partition value is a prefix of the original value, followed by a separator and a hash.
STAND_IN_PREFIX = r"\A[A-Za-z0-9._-]{0,40}"
_STAND_IN_MARK = "~"
# The partition value that Spark uses for nulls and empty strings.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Partition columns whose values are generated by the library.
_SYSTEM_PARTITION_COLUMNS = ("dt", "hour", "days", "batch")


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    file_system.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under `folder` that match a glob pattern, sorted by name."""
    file_system, hadoop_path = _resolve_filesystem(
        spark, f"{literal_glob(folder)}/{pattern}"
    )
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def literal_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def escape_partition_value(value: str) -> str:
    """Escape a value the way Spark does in a `column=value` partition directory name."""
    return _PARTITION_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are pruned from the plan."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(null_columns).filter(lit(False))


def safe_partition_value(column: Column | str) -> Column:
    """Return the value to partition by: the original, or a short surrogate if it is invalid in a directory name."""
    value = (col(column) if isinstance(column, str) else column).cast("string")
    is_invalid = (
        (octet_length(value) > _MAX_PARTITION_VALUE_BYTES)
        | value.contains("\0")
        | (value == NULL_PARTITION)
    )
    surrogate = concat(
        regexp_extract(value, STAND_IN_PREFIX, 0), lit(_STAND_IN_MARK), md5(value)
    )
    return when(is_invalid, surrogate).otherwise(value)


def may_be_surrogate(column: str) -> Column:
    return col(column).contains(_STAND_IN_MARK)


def encode_partition_values(
    rows: DataFrame, folder_columns: Sequence[str]
) -> DataFrame:
    """Replace invalid partition values with surrogates, preserving the originals in `<column>_in_full`."""
    for name in _free_text_partition_columns(rows.schema, folder_columns):
        encoded = safe_partition_value(name)
        rows = rows.withColumns(
            {f"{name}_in_full": when(encoded != col(name), col(name)), name: encoded}
        )
    return rows


def stored_schema(schema: StructType, folder_columns: Sequence[str]) -> StructType:
    """Return the schema extended with the columns that `encode_partition_values` adds."""
    extra_fields = [
        StructField(f"{name}_in_full", StringType())
        for name in _free_text_partition_columns(schema, folder_columns)
    ]
    return StructType(
        [*(field for field in extra_fields if field.name not in schema.names), *schema]
    )


def decode_partition_values(df: DataFrame) -> DataFrame:
    """Restore the original partition values. This is the inverse of `encode_partition_values`."""
    originals = {
        name: f"{name}_in_full"
        for name in df.columns
        if f"{name}_in_full" in df.columns
    }
    return df.withColumns(
        {name: coalesce(original, name) for name, original in originals.items()}
    ).drop(*originals.values())


def read_partitions(
    spark: SparkSession,
    root: str,
    folders: list[str],
    schema: StructType,
    folder_columns: Sequence[str] = (),
) -> DataFrame:
    """Read the given partitions of a Parquet table without listing files in other partitions.

    A column is decoded only if the table has surrogates for it, since decoding disables partition pruning on it.
    """
    if not folders:
        return empty_dataframe(spark, schema)
    patterns = {
        name: "*=*/" * level + f"{name}=*{_STAND_IN_MARK}*"
        for level, name in enumerate(folder_columns)
    }
    encoded_cols = [
        name
        for name in _free_text_partition_columns(schema, folder_columns)
        if glob_paths(spark, root, patterns[name])
    ]
    reader = spark.read.schema(stored_schema(schema, encoded_cols)).option(
        "basePath", root
    )
    df = reader.parquet(*map(literal_glob, folders))
    return (decode_partition_values(df) if encoded_cols else df).select(schema.names)


def append_idempotent(
    spark: SparkSession, writer: DataFrameWriter, root: str, batch: str
) -> bool:
    """Append a batch's Parquet files to a table exactly once across retries. Return whether this attempt wrote them.

    Files are written to a staging directory hidden from readers, and moved into the table only after
    a completion marker is written. A retry finds the marker and moves any remaining files. There is
    no metadata log of the table's files, so readers list only the partitions they need.
    """
    query, _, batch_id = batch.rpartition("-")
    commit_dir = f"{root}/_landing/{query}/{int(batch_id) // 1000}"
    if existing_markers := glob_paths(spark, commit_dir, f"{batch_id}-*.complete"):
        _move_files(spark, existing_markers[0].removesuffix(".complete"), root)
        return False
    staging_dir = ScratchFolder(spark, batch_id, parent=commit_dir)
    writer.parquet(staging_dir.path)
    write_text(spark, f"{staging_dir.path}.complete")
    _move_files(spark, staging_dir.path, root)
    staging_dir.remove()
    return True


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="linelake-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return ScratchFolder(spark, label).path


class ScratchFolder:
    """A uniquely named scratch directory. As a context manager, it returns its path and is deleted on exit."""

    def __init__(
        self, spark: SparkSession, label: str, parent: str | None = None
    ) -> None:
        self._spark = spark
        self._path = (
            f"{parent or get_checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"
        )

    @property
    def path(self) -> str:
        return self._path

    def remove(self) -> None:
        file_system, hadoop_path = _resolve_filesystem(self._spark, self._path)
        file_system.delete(hadoop_path, True)

    def __enter__(self) -> str:
        return self._path

    def __exit__(self, *exc_info: object) -> None:
        self.remove()


def materialize(rows: DataFrame, path: str | None = None, **options: str) -> DataFrame:
    """Write `rows` to shared storage and read them back. This truncates lineage and survives executor loss.

    The upstream shuffle files are no longer needed, so Spark is configured to clean them up immediately.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "rows")
    applied_keys = set_defaults(spark, _SHUFFLE_CLEANUP_CONFIG)
    try:
        rows.write.options(compression="zstd", **options).parquet(path)
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
    return spark.read.schema(rows.schema).parquet(literal_glob(path))


Materializer = Callable[[DataFrame], DataFrame]


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function like `materialize` whose output is deleted when the context exits."""
    with ScratchFolder(spark, label) as scratch_dir:
        yield lambda rows: materialize(rows, f"{scratch_dir}/{uuid.uuid4().hex}")


@contextmanager
def staged(rows: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """Yield a Parquet copy of `rows` that is deleted on exit, read with `spark` or by default their own session."""
    spark = spark or rows.sparkSession
    with ScratchFolder(spark, "staged") as path:
        rows.write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(literal_glob(path))


def _move_files(spark: SparkSession, source: str, target: str) -> None:
    """Recursively move data files, preserving relative paths. Directories missing from `target` are renamed whole."""
    file_system, _ = _resolve_filesystem(spark, source)
    for path in glob_paths(spark, source, "[!_.]*"):
        target_path = f"{target}/{path.rpartition('/')[2]}"
        if exists(spark, target_path):
            _move_files(spark, path, target_path)
        elif not file_system.rename(
            _resolve_filesystem(spark, path)[1],
            _resolve_filesystem(spark, target_path)[1],
        ):
            raise OSError(f"{path} could not be moved to {target_path}")


def _free_text_partition_columns(
    schema: StructType, folder_columns: Sequence[str]
) -> list[str]:
    return [
        name
        for name in folder_columns
        if name not in _SYSTEM_PARTITION_COLUMNS
        and schema[name].dataType == StringType()
    ]


def _resolve_filesystem(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
