"""Tests for resolving the active schema version from the registry and validating synthetic records against it."""

from __future__ import annotations

import pytest

from linelake.functions.headers import ERROR_FIELDS, ERROR_REASON, header_text
from linelake.operators.schema_versions import Compatibility, resolve_schema_version
from linelake.operators.stages import to_public_records
from tests.building import (
    INTERNAL_NBA,
    REGISTRY_SCHEMA,
    make_record,
    records,
    collect_rows,
    table,
)

VERSIONS = {
    1: {"id": ("string", True), "odds": ("integer", True)},
    2: {"id": ("string", True), "odds": ("integer", True), "live": ("boolean", False)},
    3: {"id": ("string", True), "odds": ("integer", True), "meta": ("object", True)},
    4: {"id": ("string", False), "odds": ("number", True), "live": ("boolean", False)},
    5: {"odds": ("string", True)},
}


@pytest.fixture
def registry(spark):
    rows = [
        ("internal", version, name, *field_spec)
        for version, fields in VERSIONS.items()
        for name, field_spec in fields.items()
    ]
    return table(spark, REGISTRY_SCHEMA, rows)


def test_incompatible_version_is_skipped_and_next_is_checked_against_last_accepted(
    registry,
):
    assert resolve_schema_version(registry, "internal").number == 4
    assert resolve_schema_version(registry, "internal", Compatibility.FULL).number == 2
    assert resolve_schema_version(registry, "internal", chosen=5).number == 5
    assert resolve_schema_version(registry, "unregistered").number is None
    with pytest.raises(ValueError, match="not 6"):
        resolve_schema_version(registry, "internal", chosen=6)


@pytest.mark.parametrize(
    ("subject", "chosen", "verdicts"),
    [
        (
            "internal",
            2,
            [("mistyped", "odds"), ("mistyped", "live"), ("missing_field", "id,odds")],
        ),
        (
            "internal",
            3,
            [("mistyped", "odds"), (None, None), ("missing_field", "id,meta,odds")],
        ),
        (
            "internal",
            4,
            [(None, None), ("mistyped", "live"), ("missing_field", "odds")],
        ),
        ("unregistered", None, [(None, None)] * 3),
    ],
)
def test_validation_results_depend_on_schema_version(
    spark, registry, subject, chosen, verdicts
):
    payloads = [
        {"odds": 110.0, "pii_temp": "x"},
        {"id": "a", "odds": 10**30, "live": 1, "meta": {}},
    ]
    payloads += [{"odds": None}, b"{"]
    input_df = records(
        spark,
        [
            make_record(INTERNAL_NBA, *offset_and_value)
            for offset_and_value in enumerate(payloads)
        ],
    )
    published_df = to_public_records(
        input_df, version=resolve_schema_version(registry, subject, chosen=chosen)
    )
    actual = collect_rows(
        published_df,
        "record_offset",
        header_text(ERROR_REASON),
        header_text(ERROR_FIELDS),
        "record_value",
    )
    assert [row[1:3] for row in actual] == [*verdicts, ("malformed", None)]
    assert all(
        value is None if reason else b"pii_temp" not in value
        for _, reason, _, value in actual
    )
