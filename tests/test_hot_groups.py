"""The operators that spread a large group over many tasks, against brute force."""

from __future__ import annotations

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from linelake.audits.bronze import find_offset_gaps
from linelake.operators import ordered
from linelake.operators.graphs import find_roots, connected_components
from linelake.operators.joins import as_of_join, null_safe_join
from linelake.operators.ordered import SLICE_ROWS_SETTING, OrderedGroups
from linelake.operators.percentiles import exact_percentiles
from tests.building import at, collect_rows, table
from tests.comparing import assert_has_rows

SKEWED_KEYS = ["hot"] * 6 + [None] * 3 + ["", "cold"]


@pytest.fixture(params=[5, 100_000], ids=["sliced", "whole"])
def slice_rows(request, configure) -> int:
    configure(SLICE_ROWS_SETTING, request.param)
    return request.param


def test_every_step_equals_brute_force(spark, slice_rows):
    pick = random.Random(1).choice
    rows = [
        (pick(SKEWED_KEYS), at(n // 3), n, pick([None] * 30 + [-3, 5, 8, 13]))
        for n in range(400)
    ]
    groups = OrderedGroups(
        table(spark, "key string, ts timestamp, n int, value bigint", rows),
        ["key"],
        ["ts", "n"],
    )
    extremes = [ordered.max_before, ordered.min_before, ordered.min_after]
    steps = [ordered.last_before, ordered.first_after, *extremes, ordered.sum_before]
    scanned = groups.scan(
        previous=ordered.previous("n"),
        following=ordered.following("n"),
        size=ordered.group_sum(lit(1)),
        **{step.__name__: step("value") for step in steps},
    )

    def by_hand(key: str | None, n: int) -> tuple:
        group = [
            (other, value) for other_key, _, other, value in rows if other_key == key
        ]
        before = [value for other, value in group if other < n and value is not None]
        after = [value for other, value in group if other > n and value is not None]
        return (
            n,
            max((other for other, _ in group if other < n), default=None),
            min((other for other, _ in group if other > n), default=None),
            len(group),
            before[-1] if before else None,
            after[0] if after else None,
            max(before, default=None),
            min(before, default=None),
            min(after, default=None),
            sum(before),
        )

    assert groups.is_sliced == (slice_rows == 5)
    columns = [
        "n",
        "previous.n",
        "following.n",
        "size",
        *(step.__name__ for step in steps),
    ]
    assert collect_rows(scanned, *columns) == [by_hand(key, n) for key, _, n, _ in rows]


def test_no_task_gets_much_of_a_group_that_holds_a_third_of_the_rows(spark, configure):
    configure(SLICE_ROWS_SETTING, 500)
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = spark.range(90_000).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    )
    scanned = OrderedGroups(rows, ["key"], ["id"]).scan(
        index=ordered.sum_before(lit(1))
    )
    tasks = scanned.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"), F.max("index").alias("index")
    )
    busiest, last_index = tasks.agg(F.max("rows"), F.max("index")).first()
    assert last_index == 29_999 and busiest < 9_000


def test_hot_key_of_a_lookup_is_split_even_between_aggregations(
    spark, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k")
    rows = spark.range(0, 300_000, numPartitions=8).withColumn(
        "key", when(col("id") % 3 > 0, col("id") % 1000)
    )
    joined = (
        null_safe_join(rows, rows.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.sum(col("id") / col("count")))
    )
    assert len(joined.collect()) == 1001
    joined.explain()
    assert "skew=true" in capsys.readouterr().out


def test_as_of_join_equals_brute_force(spark, slice_rows):
    chance = random.Random(2)
    history = [
        (chance.choice(SKEWED_KEYS), at(chance.randrange(60)), n) for n in range(120)
    ]
    asking = [
        (chance.choice([*SKEWED_KEYS, "unknown"]), at(chance.randrange(-5, 90)), n)
        for n in range(200)
    ]
    max_age = timedelta(seconds=10)
    joined = as_of_join(
        table(spark, "key string, ts timestamp, n int", asking + asking[:9]),
        table(
            spark,
            "key string, since timestamp, version int",
            [*history, ("hot", None, 999)],
        ),
        ["key"],
        "ts",
        ["since", "version"],
        ["version"],
        max_age,
    )

    def by_hand(key: str | None, ts) -> int | None:
        held = [
            (since, version)
            for other, since, version in history
            if other == key and ts - max_age <= since <= ts
        ]
        return max(held)[1] if held else None

    expected = [(n, by_hand(key, ts)) for key, ts, n in asking + asking[:9]]
    assert_has_rows(joined.select("n", "match.version"), expected)


def test_percentiles_equal_numpy(spark, slice_rows):
    chance = random.Random(3)
    rows = [
        (chance.choice(SKEWED_KEYS), float(chance.randrange(-20, 200)))
        for _ in range(500)
    ] + [("single", 4.0)]
    values = table(
        spark, "key string, value double", [*rows, ("hot", None), ("nulls", None)]
    )
    found = exact_percentiles(values, ["key"], "value", {"p50": 0.5, "p99": 0.99})
    groups = {key: [value for other, value in rows if other == key] for key, _ in rows}
    expected = [
        (key, *np.percentile(group, [50, 99]).tolist()) for key, group in groups.items()
    ]
    assert_has_rows(found, [*expected, ("nulls", None, None)])


def test_offset_gaps_equal_brute_force(spark, slice_rows):
    offsets = sorted(
        {*random.Random(4).sample(range(-200, 3000), 1500), *range(4096, 4224), 2**62}
    )
    columns = "source_topic string, source_partition bigint, source_offset bigint"
    gaps = find_offset_gaps(
        table(
            spark,
            columns,
            [("t", 0, offset) for offset in [*offsets, *offsets[:5], None]],
        )
    )
    expected = [
        (low + 1, high - 1) for low, high in zip(offsets, offsets[1:]) if high - low > 1
    ]
    assert collect_rows(gaps, "gap_start", "gap_end") == expected


def test_components_follow_long_chains_and_large_stars(spark):
    chain = [(n, n + 1) for n in range(40)]
    star = [(500, n) for n in range(100, 300)]
    found = connected_components(
        table(
            spark, "a int, b int", [*chain, *star, (900, 901), (901, 900), (950, 950)]
        )
    )
    components = [range(41), [*range(100, 300), 500], [900, 901]]
    assert collect_rows(found) == [
        (node, min(nodes), len(nodes)) for nodes in components for node in nodes
    ]


def test_chain_ends_tell_long_chains_from_loops(spark):
    chain = [(n + 1, n) for n in range(37)]
    loops = [(100, 100), (101, 102), (102, 103), (103, 101), (104, 101)]
    ends = find_roots(table(spark, "node int, parent int", chain + loops))
    assert collect_rows(ends) == [(node, 0, node) for node, _ in chain] + [
        (node, None, None) for node, _ in loops
    ]


def test_graphs_without_links_are_empty(spark):
    assert connected_components(table(spark, "a int, b int", [])).count() == 0
    assert find_roots(table(spark, "node int, parent int", [])).count() == 0
