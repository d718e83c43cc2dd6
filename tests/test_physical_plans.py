"""Tests for the physical plan properties that performance at scale depends on."""

from __future__ import annotations

import re

import pytest

from linelake.operators import joins
from linelake.registry import discover_queries
from linelake.sources.storage import empty_dataframe


@pytest.fixture
def plan_of(spark, tables, configure, capsys):
    configure("spark.sql.maxMetadataStringLength", 2000)
    configure("spark.sql.debug.maxToStringFields", 200)

    def explain_query(name: str, mode: str = "simple") -> str:
        discover_queries()[name](spark, tables).explain(mode)
        return capsys.readouterr().out

    return explain_query


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange (?:hash|range|Single)", plan))


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("normalize_bronze", 0),
        ("dedupe_latest", 1),
        ("silver_latest_view", 1),
        ("price_bars", 1),
        ("price_intervals", 1),
        ("rolling_volatility", 1),
    ],
)
def test_number_of_shuffles(plan_of, name, expected):
    plan = plan_of(name)
    assert count_shuffles(plan) == expected
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)


def test_validation_avoids_shuffles_and_uses_python_udf_only_as_fallback(plan_of):
    plan = plan_of("validate_schema")
    [python_node] = re.findall(r"\w*Python.*", plan)
    assert (
        count_shuffles(plan) == 0
        and python_node.startswith("ArrowEvalPython")
        and "CASE WHEN ((isnull(_sealed" in python_node
    )


def test_duplicates_are_dropped_before_the_shuffle(plan_of):
    assert re.search(
        r"Exchange.*WindowGroupLimit.*Partial", plan_of("dedupe_latest"), re.DOTALL
    )


def test_normalization_prunes_free_text_column_and_pushes_down_filter(plan_of):
    plan = plan_of("normalize_bronze")
    assert (
        "internal_notes" not in plan and "PushedFilters: [IsNotNull(event_uid)]" in plan
    )


@pytest.mark.parametrize(
    "name", ["validate_schema", "header_payload_audit", "internal_field_leak_audit"]
)
def test_payload_is_parsed_once(plan_of, name):
    assert plan_of(name).count("parseJson") == 1


@pytest.mark.parametrize(
    "name", ["normalize_bronze", "headers_from_value", "header_payload_audit"]
)
def test_generated_methods_are_small_enough_for_the_jit_compiler(
    plan_of, configure, name
):
    configure("spark.sql.adaptive.enabled", "false")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan_of(name, "codegen"))))
        <= 8000
    )


def test_input_with_a_split_per_core_is_not_repartitioned(plan_of, configure):
    configure("spark.sql.files.maxPartitionBytes", 256)
    assert "Exchange" not in plan_of("validate_schema")


def test_join_with_empty_dataframe_is_optimized_away(spark, capsys):
    df = spark.range(9)
    joins.null_safe_join(
        df, empty_dataframe(spark, df.schema), ["id"], "left_anti"
    ).explain()
    assert "Join" not in capsys.readouterr().out


def test_lag_queries_prune_payload_column(plan_of):
    assert "record_value" not in plan_of("consumer_lag") + plan_of("consume_delay")
