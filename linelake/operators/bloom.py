"""A blocked Bloom filter stored as a table, so that it never has to fit on a single machine.

Each value sets eight bits in one block of four 64-bit words, and each block is a row. The filter is
built by an aggregation and probed by a join on the block index (Putze, Sanders and Singler,
"Cache-, Hash- and Space-Efficient Bloom Filters", 2007).
"""

from __future__ import annotations

import json
import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from linelake.operators.joins import null_safe_join
from linelake.sources import storage

# Gives a false positive rate of about 0.3%.
BITS_PER_VALUE = 14

_WORD_COLUMNS = [f"_word_{i}" for i in range(4)]
_BITS_PER_WORD = 2


def save_bloom_filter(
    df: DataFrame, column: str, root: str, bits_per_value: int = BITS_PER_VALUE
) -> None:
    """Build a Bloom filter from the column's values and write it to a new directory."""
    num_blocks = max(
        1, math.ceil(df.count() * bits_per_value / (64 * len(_WORD_COLUMNS)))
    )
    words = [
        bit_or(mask).alias(word)
        for word, mask in zip(_WORD_COLUMNS, _bit_masks(column))
    ]
    blocks = df.groupBy(_block(column, num_blocks).alias("_block")).agg(*words)
    blocks.sortWithinPartitions("_block").write.parquet(
        f"{root}/blocks", compression="zstd"
    )
    storage.write_text(
        df.sparkSession, f"{root}/filter.json", json.dumps({"blocks": num_blocks})
    )


def probe_bloom_filter(df: DataFrame, column: str, root: str, into: str) -> DataFrame:
    """Add the boolean column `into`: true if the filter might contain the value, false if it definitely doesn't."""
    spark = df.sparkSession
    num_blocks = json.loads(storage.read_text(spark, f"{root}/filter.json"))["blocks"]
    probed = null_safe_join(
        df.withColumn("_block", _block(column, num_blocks)),
        spark.read.parquet(f"{root}/blocks"),
        ["_block"],
    )
    word_matches = [
        col(word).bitwiseAND(mask).eqNullSafe(mask)
        for word, mask in zip(_WORD_COLUMNS, _bit_masks(column))
    ]
    return probed.select(*df.columns, reduce(operator.and_, word_matches).alias(into))


def _block(column: str, num_blocks: int) -> Column:
    return pmod(xxhash64(lit("block"), column), lit(num_blocks))


def _bit_masks(column: str) -> list[Column]:
    """Return a value's bit mask for each word. Each 6-bit slice of its hash selects one bit position."""
    hash_value = xxhash64(lit("bits"), column)
    single_bit_masks = [
        call_function(
            "shiftleft",
            lit(1).cast("bigint"),
            shiftright(hash_value, 6 * i).bitwiseAND(63).cast("int"),
        )
        for i in range(_BITS_PER_WORD * len(_WORD_COLUMNS))
    ]
    return [
        reduce(
            lambda a, b: a.bitwiseOR(b), single_bit_masks[word :: len(_WORD_COLUMNS)]
        )
        for word in range(len(_WORD_COLUMNS))
    ]
