"""Resolve a subject's active payload schema version and validate records against it.

The schema registry is a table with one row per subject, version and top-level field.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    collect_set,
    lit,
    map_from_entries,
    size,
    struct,
    when,
)

from linelake.functions import headers
from linelake.functions.payloads import integer_fields, is_present, json_type, type_code
from linelake.operators.fences import with_pushdown_barrier
from linelake.operators.records import MALFORMED, MISSING_FIELD, MISTYPED

_BASIC_TYPES = ("string", "number", "boolean", "object")


class Compatibility(StrEnum):
    """Schema compatibility modes.

    BACKWARD: a new version can read all data valid under the previous version.
    FULL: the previous version can also read all data valid under the new version.
    """

    BACKWARD = "BACKWARD"
    FULL = "FULL"


@dataclass(frozen=True)
class SchemaVersion:
    """The field types and required fields of a schema version. `number` is None for an empty registry."""

    number: int | None = None
    types: Mapping[str, str] = field(default_factory=dict)
    required: frozenset[str] = frozenset()

    def reads(self, writer_schema: SchemaVersion) -> bool:
        """Return whether this version can read data written with `writer_schema`.

        It must require no additional fields, and shared fields must keep their type or widen from integer to number.
        """
        type_pairs = {
            (writer_schema.types[name], self.types[name])
            for name in writer_schema.types.keys() & self.types.keys()
        }
        types_compatible = all(
            old == new or (old, new) == ("integer", "number") for old, new in type_pairs
        )
        return self.required <= writer_schema.required and types_compatible


def resolve_schema_version(
    registry: DataFrame,
    subject: str,
    compatibility: Compatibility = Compatibility.BACKWARD,
    chosen: int | None = None,
) -> SchemaVersion:
    """Return the `chosen` version if given, otherwise the latest compatible version.

    Versions are checked in order, each against the most recently accepted one.
    """
    versions = (
        registry.filter(col("subject") == subject)
        .groupBy("schema_version")
        .agg(
            map_from_entries(collect_set(struct("field_name", "field_type"))),
            collect_set(when(col("is_required"), col("field_name"))),
        )
    )
    registered = {
        number: SchemaVersion(number, types, frozenset(required))
        for number, types, required in versions.collect()
    }
    if chosen is not None:
        if chosen not in registered:
            raise ValueError(
                f"{subject} has the versions {sorted(registered)}, not {chosen}"
            )
        return registered[chosen]
    last_accepted = SchemaVersion()
    for _, version in sorted(registered.items()):
        passes_forward_check = (
            compatibility == Compatibility.BACKWARD or last_accepted.reads(version)
        )
        if last_accepted.number is None or (
            version.reads(last_accepted) and passes_forward_check
        ):
            last_accepted = version
    return last_accepted


def enforce_schema_version(parsed: DataFrame, version: SchemaVersion) -> DataFrame:
    """Validate each record's `document`, adding `reason` and headers for the schema version and invalid fields.

    JSON null counts as missing, unregistered fields are allowed, and a field declared with an unknown
    type rejects every value.
    """
    document = col("document")
    field_names = sorted(version.types)
    has_integers = "integer" in version.types.values()
    integer_field_names = (
        integer_fields(document, col("record_value"))
        if has_integers
        else _string_array_literal([])
    )

    def is_mistyped(name: Column, index: Column) -> Column:
        declared_type = _string_array_literal(
            [version.types[name] for name in field_names]
        )[index]
        matches_basic_type = declared_type.isin(*_BASIC_TYPES) & (
            declared_type == json_type(type_code(document[name]))
        )
        return is_present(document[name]) & ~(
            matches_basic_type
            | (declared_type == "integer") & array_contains("_integers", name)
        )

    mistyped = col("_mistyped")
    missing = col("_missing")
    validated = with_pushdown_barrier(
        with_pushdown_barrier(parsed, document=document).withColumn(
            "_integers", integer_field_names
        ),
        _mistyped=F.filter(_string_array_literal(field_names), is_mistyped),
        _missing=F.filter(
            _string_array_literal(sorted(version.required)),
            lambda name: ~is_present(document[name]),
        ),
    )
    reason = (
        when(document.isNull(), MALFORMED)
        .when(size(mistyped) > 0, MISTYPED)
        .when(size(missing) > 0, MISSING_FIELD)
    )
    error_fields = when(col("reason") == MISTYPED, mistyped).when(
        col("reason") == MISSING_FIELD, missing
    )
    schema_headers = {
        headers.SCHEMA_VERSION: lit(version.number),
        headers.ERROR_FIELDS: array_join(error_fields, ","),
    }
    with_reason = validated.withColumns(
        {"reason": reason, "headers": headers.headers_without(*schema_headers)}
    )
    return with_reason.withColumn(
        "headers", headers.upsert_headers(schema_headers)
    ).drop("_integers", "_mistyped", "_missing")


def _string_array_literal(values: list[str]) -> Column:
    return lit(values).cast("array<string>")
