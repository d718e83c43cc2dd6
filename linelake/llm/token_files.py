"""Binary token files for training: a flat array of token ids with Elias-Fano encoded document boundaries.

A folder contains `*.tokens` files and `manifest`, a Parquet table that lists them in order. Each file
has the following layout, with all integers little-endian:

    token ids    all documents concatenated, 2 bytes per id or 4 for a larger vocabulary
    boundaries   the start offset of each document in tokens, plus the final end offset (`elias_fano`)
    doc ids      in ascending order (`elias_fano`)
    footer       the byte sizes of these sections (8, 4 and 4 bytes), the id width (1 byte), and `LLTOKEN`

A trainer can memory-map the token ids directly. Each task attempt writes uniquely named files,
and only files from attempts that Spark commits are listed in the manifest.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    make_valid_utf8,
    octet_length,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from linelake.llm.arrays import lengths_to_offsets
from linelake.llm.batches import (
    Batches,
    Columns,
    binary_array,
    iter_chunks,
    map_batches,
    numbers,
)
from linelake.llm.corpus import compute_running_values, text_or_empty
from linelake.llm.elias_fano import EliasFano, encode
from linelake.llm.tokenizing import load_encoder
from linelake.operators.ordered import sum_before
from linelake.sources.storage import (
    exists,
    literal_glob,
    make_folder,
    materialize,
    qualify_path,
    scratch_tables,
)

_FOOTER, _MAGIC = "<QIIB7s", b"LLTOKEN"
_FOOTER_BYTES = struct.calcsize(_FOOTER)
_MANIFEST_SCHEMA = "task int, number int, file string, first_doc_id bigint, last_doc_id bigint, n_docs bigint, n_tokens bigint"
# Target text size per task. Larger tasks get a higher hit rate in the encoder's word cache.
_TASK_BYTES = 256 << 20
_CHUNK_BYTES = 4 << 20
_DOCS_PER_READ = 1024


class TokenFile:
    """Random-access reader for a token file. Only the encoded boundaries and doc ids are held in memory."""

    def __init__(self, source: pa.NativeFile) -> None:
        footer = source.read_at(_FOOTER_BYTES, source.size() - _FOOTER_BYTES)
        token_bytes, boundary_bytes, doc_id_bytes, self._width, magic = struct.unpack(
            _FOOTER, footer
        )
        if magic != _MAGIC:
            raise ValueError("not a token file, or one that was cut off")
        self._source = source
        self.boundaries = EliasFano(source.read_at(boundary_bytes, token_bytes))
        self.doc_ids = EliasFano(
            source.read_at(doc_id_bytes, token_bytes + boundary_bytes)
        )

    def __len__(self) -> int:
        return len(self.doc_ids)

    def __getitem__(self, index: int) -> np.ndarray:
        return self.ids_between(*self.boundaries.between(index, index + 2))

    def ids_between(self, start: int, end: int) -> np.ndarray:
        return np.frombuffer(
            self._source.read_at((end - start) * self._width, start * self._width),
            f"<u{self._width}",
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    file_tokens: int = 1 << 24,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and write the token ids to a new `folder` in ascending `doc_id` order.

    Returns the manifest, which lists each `file` with its documents, `n_tokens` (roughly
    `file_tokens`) and global token offset `start`. PyArrow must be able to write to the folder
    from every executor. `tokenizer_file` is read on the driver.

    Null or empty text produces only `end_id`, and invalid UTF-8 is replaced with U+FFFD. Documents
    are never split or truncated. Rows with duplicate ids are all written, as data mixing requires,
    ordered by text hash. Rows with a null id are dropped, other columns are ignored, and empty
    input produces an empty manifest.
    """
    spark = docs.sparkSession
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    width = (
        2
        if max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) < 1 << 16
        else 4
    )
    make_folder(spark, folder)
    tokenize = partial(
        _encode_batches,
        definition=spark.sparkContext.broadcast(definition),
        end_id=end_id,
        width=width,
    )
    write = partial(
        _write_files, folder=qualify_path(spark, folder), file_tokens=file_tokens
    )
    with scratch_tables(spark, "files") as save:
        files = save(
            map_batches(
                _range_partition_by_doc_id(docs),
                lambda batches: write(tokenize(batches)),
                _MANIFEST_SCHEMA,
            )
        )
        manifest = compute_running_values(
            files, [], ["task", "number"], start=sum_before("n_tokens")
        )
        return materialize(manifest.drop("task", "number"), f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: `doc_id`, global token offset `start`, `n_tokens`, and `ids` as little-endian uint32."""
    manifest = spark.read.parquet(literal_glob(f"{folder}/manifest")).select(
        "file", "start"
    )
    partitioned = manifest.repartition(max(manifest.count(), 1))
    read = partial(_read_files, folder=qualify_path(spark, folder))
    return map_batches(
        partitioned, read, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _range_partition_by_doc_id(docs: DataFrame) -> DataFrame:
    """Range-partition and sort the texts by `doc_id`, adding the partition id as `task`."""
    texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("bigint"), text_or_empty()
    )
    total_bytes = texts.agg(F.sum(octet_length("text") + 16)).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        total_bytes // _TASK_BYTES + 1,
        min(total_bytes // _CHUNK_BYTES + 1, parallelism),
    )
    # Break ties by source partition so that heavily duplicated rows can be spread out, reducing skew.
    sort_keys = ["doc_id", xxhash64("text"), "origin"]
    partitioned = texts.withColumn("origin", spark_partition_id()).repartitionByRange(
        num_partitions, *sort_keys
    )
    sorted_texts = partitioned.sortWithinPartitions(sort_keys)
    return sorted_texts.select(
        spark_partition_id().alias("task"),
        "doc_id",
        make_valid_utf8("text").alias("text"),
    )


_EncodedChunk = tuple[int, np.ndarray, np.ndarray, np.ndarray]


def _encode_batches(
    batches: Batches, definition: Broadcast[str], end_id: int, width: int
) -> Iterator[_EncodedChunk]:
    """Tokenize each chunk and yield its partition id, doc ids, per-document token counts and token ids."""
    encoder = load_encoder(definition.value)
    for docs in iter_chunks(batches, _CHUNK_BYTES):
        token_ids, bounds = encoder(docs["text"])
        terminated_ids = np.insert(token_ids.astype(f"<u{width}"), bounds[1:], end_id)
        yield docs["task"][0].as_py(), numbers(docs["doc_id"]).copy(), np.diff(
            bounds
        ) + 1, terminated_ids


def _write_files(
    parts: Iterator[_EncodedChunk], folder: str, file_tokens: int
) -> Iterator[Columns]:
    filesystem, path = _resolve_filesystem(folder)
    file_idx, part = 0, next(parts, None)
    while part is not None:
        file_name = f"{part[0]:05}-{file_idx:05}-{uuid.uuid4().hex}.tokens"
        doc_ids = []
        lengths = []
        tokens_written = 0
        with filesystem.open_output_stream(f"{path}/{file_name}") as file:
            while part is not None and tokens_written < file_tokens:
                partition_id, part_doc_ids, part_lengths, token_ids = part
                file.write(token_ids)
                doc_ids.append(part_doc_ids)
                lengths.append(part_lengths)
                tokens_written, part = tokens_written + len(token_ids), next(
                    parts, None
                )
            index_sections = encode(
                lengths_to_offsets(np.concatenate(lengths))
            ), encode(np.concatenate(doc_ids))
            footer = struct.pack(
                _FOOTER,
                tokens_written * token_ids.itemsize,
                *map(len, index_sections),
                token_ids.itemsize,
                _MAGIC,
            )
            file.write(b"".join([*index_sections, footer]))
        entry = (
            partition_id,
            file_idx,
            file_name,
            doc_ids[0][0],
            doc_ids[-1][-1],
            sum(map(len, doc_ids)),
            tokens_written,
        )
        yield [[value] for value in entry]
        file_idx += 1


def _read_files(batches: Batches, folder: str) -> Iterator[Columns]:
    filesystem, path = _resolve_filesystem(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with filesystem.open_input_file(f"{path}/{entry['file']}") as source:
            file = TokenFile(source)
            for start_doc in range(0, len(file), _DOCS_PER_READ):
                end_doc = min(start_doc + _DOCS_PER_READ, len(file))
                bounds = file.boundaries.between(start_doc, end_doc + 1)
                token_ids = binary_array(
                    file.ids_between(bounds[0], bounds[-1]).astype("<u4"),
                    4 * (bounds - bounds[0]),
                )
                yield file.doc_ids.between(start_doc, end_doc), entry["start"] + bounds[
                    :-1
                ], np.diff(bounds), token_ids


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), folder.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", folder))
