"""Exact streaming deduplication by log offset, with no state expiry and at most about one bit per offset.

Offsets are dense, so the state is a compressed bitmap per *block* of consecutive offsets rather than
a key per record. A fully consumed block takes a few bytes, and the blocks of a high-volume log are
distributed across tasks.

Spark passes rows to a stateful function through pandas, which would lose precision on large integers in
columns with nulls and overflow on out-of-range timestamps. Rows are therefore passed as serialized Arrow *chunks*.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    isnotnull,
    lit,
    pmod,
    shiftright,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

_BLOCK_BITS = 12
OFFSETS_PER_BLOCK = 1 << _BLOCK_BITS
_CHUNK_BYTES = 16 << 10
# Spark buffers a stateful function's output in Python until it has 10,000 rows, regardless of their size.
# Emitting one padding row per this many bytes limits the buffer to about 2 MB.
_BYTES_PER_ROW = 200

_Batches = Iterator[pa.RecordBatch]


def deduplicate_by_offset(
    stream: DataFrame,
    log_keys: Sequence[Column],
    offset: Column,
    columns: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Return `columns` from the first row per `log_keys` and `offset`, regardless of arrival order or batching.

    Nulls compare equal. Each task drops duplicates within its Arrow batches before the shuffle,
    so a retry storm doesn't overload a single task.
    """
    block_keys = [*log_keys, shiftright(offset, _BLOCK_BITS)]
    keyed = stream.select(
        to_json(struct(*[key.alias(str(i)) for i, key in enumerate(block_keys)])).alias(
            "block"
        ),
        coalesce(pmod(offset, lit(OFFSETS_PER_BLOCK)), lit(0)).alias("place"),
        struct(*columns).alias("row"),
    )
    schema = keyed.select("row").schema.toNullable()
    arrow_schema = to_arrow_schema(schema)
    chunks = keyed.mapInArrow(
        partial(_pack_chunks, layout=arrow_schema),
        "block string, places binary, rows binary",
    )
    flagged = chunks.groupBy("block").applyInPandasWithState(
        _mark_new,
        "is_new binary, rows binary",
        "seen binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return (
        flagged.where(isnotnull("rows"))
        .mapInArrow(partial(_unpack_new, layout=arrow_schema), schema)
        .select("row.*")
    )


def _pack_chunks(batches: _Batches, layout: pa.Schema) -> _Batches:
    """Deduplicate each Arrow batch by offset and serialize it into chunks that each hold rows from one block."""
    for batch in filter(len, batches):
        blocks = batch["block"].dictionary_encode()
        keys = (
            blocks.indices.to_numpy().astype(np.int64) * OFFSETS_PER_BLOCK
            + batch["place"].to_numpy()
        )
        unique_keys, first_indices = np.unique(keys, return_index=True)
        (block_ids, positions), rows = np.divmod(
            unique_keys, OFFSETS_PER_BLOCK
        ), batch.select(["row"]).take(first_indices).cast(layout)
        rows_per_chunk = _CHUNK_BYTES * len(rows) // rows.nbytes + 1
        starts = np.union1d(
            np.flatnonzero(np.diff(block_ids)) + 1,
            np.arange(0, len(rows), rows_per_chunk),
        )
        spans = [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(rows)])]
        yield pa.record_batch(
            {
                "block": blocks.dictionary.take(block_ids[starts]),
                "places": [positions[span].astype("<u2").tobytes() for span in spans],
                "rows": [rows[span].serialize().to_pybytes() for span in spans],
            }
        )


def _mark_new(
    _: tuple, parcels: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Flag rows with unseen offsets in one block's chunks and update its bitmap. Pad the output with null rows."""
    bitmap = (
        zlib.decompress(state.get[0]) if state.exists else bytes(OFFSETS_PER_BLOCK // 8)
    )
    seen = np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool)
    for pdf in parcels:
        flags = []
        for packed in pdf["places"]:
            positions = np.frombuffer(packed, "<u2")
            flags.append((~seen[positions]).tobytes())
            seen[positions] = True
        padding = [None] * (sum(map(len, pdf["rows"])) // _BYTES_PER_ROW)
        yield pd.DataFrame(
            {"is_new": flags + padding, "rows": [*pdf["rows"], *padding]}
        )
    state.update((zlib.compress(np.packbits(seen)),))


def _unpack_new(batches: _Batches, layout: pa.Schema) -> _Batches:
    for batch in filter(len, batches):
        rows = pa.concat_batches(
            [
                pa.ipc.read_record_batch(chunk.as_buffer(), layout)
                for chunk in batch["rows"]
            ]
        )
        yield rows.filter(np.frombuffer(b"".join(batch["is_new"].to_pylist()), bool))
