"""Arrow batch helpers for Spark tasks: size-bounded chunking and zero-copy buffer access."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linelake.llm.arrays import split_by_weight
from linelake.session import set_defaults

# Tasks process about this much text at a time so that their arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 19

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[np.ndarray | pa.Array | list]


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB unless already configured. Both the JVM and Python buffer several batches."""
    set_defaults(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)})


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run `func` with `mapInArrow`, naming and casting the columns it yields to match `schema`."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def to_array(values: np.ndarray | pa.Array | list, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype, safe=False)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(
                [
                    to_array(*pair)
                    for pair in zip(columns, arrow_schema.types, strict=True)
                ],
                schema=arrow_schema,
            )
        # The Python worker is reused and would otherwise retain this task's peak memory.
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_bytes(df.sparkSession)
    return df.mapInArrow(process_partition, spark_schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to chunks of rows with about `chunk_bytes` bytes in the `text` column."""
    return map_batches(
        df, lambda batches: map(func, iter_chunks(batches, chunk_bytes)), schema
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    chunk_bytes: int = CHUNK_BYTES,
    column: str = "text",
) -> Batches:
    """Split batches at row boundaries into non-empty chunks with about `chunk_bytes` bytes in `column`."""
    for batch in batches:
        for row_slice in split_by_weight(
            pc.binary_length(batch[column]).to_numpy(), chunk_bytes
        ):
            yield batch[row_slice]


def sum_counts_by_key(
    tables: Iterable[pa.Table], keys: Sequence[str], flush_rows: int = 1 << 19
) -> Iterator[Columns]:
    """Yield `keys` and partial sums of `count`, buffering tables until they reach `flush_rows` rows in total."""

    def aggregate(buffer: list[pa.Table]) -> Columns:
        sums = (
            pa.concat_tables(buffer)
            .group_by(keys, use_threads=False)
            .aggregate([("count", "sum")])
        )
        return [sums[name].combine_chunks() for name in (*keys, "count_sum")]

    buffer = []
    for table in tables:
        buffer.append(table)
        if sum(map(len, buffer)) >= flush_rows:
            yield aggregate(buffer)
            buffer = []
    if buffer:
        yield aggregate(buffer)


def numbers(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def lookup_indices(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is not found."""
    return pc.index_in(values, value_set=value_set).fill_null(-1).to_numpy()


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from concatenated bytes and offsets. The inverse of `flatten_binary`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_lengths(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


def flatten_struct_lists(lists: pa.Array) -> list[np.ndarray]:
    """Explode lists of structs into an array of parent row indices, followed by one array per field."""
    return [
        np.repeat(np.arange(len(lists)), list_lengths(lists)),
        *map(numbers, lists.flatten().flatten()),
    ]
