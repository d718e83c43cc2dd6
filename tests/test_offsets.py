"""Test bitmap-based tracking of consumed offsets. Records are synthetic, and some are deliberately corrupted."""

from __future__ import annotations

import random
from datetime import UTC, datetime

from linelake.sources.topics import FolderTopics
from linelake.streaming.offsets import OFFSETS_PER_BLOCK
from linelake.streaming.redelivery import deduplicate_records
from linelake.streaming.runner import start_batches
from tests.building import make_record, records, collect_rows, with_headers


def start_dedup_copy(spark, feed):
    return start_batches(
        deduplicate_records(feed.topics.stream(spark)),
        FolderTopics(feed.out).publish,
        feed.checkpoint,
        None,
    )


def test_each_record_is_emitted_once_and_unchanged_regardless_of_arrival_order(
    spark, feed
):
    offsets = [
        None,
        -(2**63),
        -OFFSETS_PER_BLOCK,
        -1,
        0,
        1,
        OFFSETS_PER_BLOCK - 1,
        OFFSETS_PER_BLOCK,
        2**53 + 1,
        2**63 - 1,
    ]
    timestamps = [
        None,
        datetime(1901, 1, 1, tzinfo=UTC),
        datetime(9999, 12, 30, 0, 0, 0, 1, UTC),
    ]
    rng = random.Random(0)
    values = [None, b"", b"\xff\0", b"long" * 20_000]
    rows = [
        make_record(
            topic,
            offset,
            rng.choice(values),
            record_partition=partition,
            record_ts=rng.choice(timestamps),
        )
        for topic in ("a", 'a","2":0')
        for partition in (None, 0, 1)
        for offset in offsets
    ]
    rows = [
        rng.choice(
            [row, with_headers(row), with_headers(row, ("k", None), ("k", b"\xfe"))]
        )
        for row in rows
    ]
    feed.play(
        lambda: start_dedup_copy(spark, feed),
        rng.choices(rows, k=50),
        rng.choices(rows, k=50),
        rows + rows,
    )
    deduplicated_df = FolderTopics(feed.out).read(spark)
    columns = records(spark, []).columns
    assert collect_rows(deduplicated_df, *columns) == collect_rows(records(spark, rows))


def test_state_store_has_one_row_per_block_and_retains_first_offset(spark, feed):
    count = 3 * OFFSETS_PER_BLOCK
    for offsets in (range(0, count, 2), range(count), [0]):
        feed.deliver(*[make_record("a", offset, b"{}") for offset in offsets])
        query = start_dedup_copy(spark, feed)
        query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 3
    assert FolderTopics(feed.out).read(spark).count() == count
