"""Stateless transforms of topic records, for both batch and streaming jobs."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    lower,
    nullif,
    regexp_replace,
    when,
)

from linelake.functions import headers, payloads
from linelake.functions.casts import empty_to_null
from linelake.functions.payloads import (
    PayloadSchema,
    has_type_mismatch,
    is_present,
    typed_value,
)
from linelake.operators.fences import with_pushdown_barrier, add_codegen_barrier
from linelake.schemas import INTERNAL_FIELDS, POSITION_COLUMNS

# Failure reasons for rejected records.
MALFORMED = "malformed"
MISTYPED = "mistyped"
MISSING_FIELD = "missing_field"
NO_LEAGUE = "no_league"


def filter_tombstones(records: DataFrame) -> DataFrame:
    """Drop tombstones (records with a null value)."""
    return records.filter(col("record_value").isNotNull())


def parse_documents(records: DataFrame) -> DataFrame:
    """Add `document`: a map of the payload's top-level fields, or null if the payload is malformed."""
    document = payloads.extract_verified_document(col("_sealed"), col("record_value"))
    return with_pushdown_barrier(
        _with_wrapped_payload(records), document=document
    ).drop("_sealed")


def parse_payloads(records: DataFrame, schema: PayloadSchema) -> DataFrame:
    """Add `document`, `members` (the schema's fields as variants) and one typed column per field.

    A typed column is null unless the field matches its declared type. Unused columns are not computed.
    """
    return _with_typed_fields(_with_variant_fields(records, schema), schema)


def validate_schema(records: DataFrame, schema: PayloadSchema) -> DataFrame:
    """Parse the payloads and add `reason`: malformed, mistyped, missing_field, or null if valid."""
    validated = _with_variant_fields(records, schema).withColumn(
        "reason", _failure_reason(schema)
    )
    return _with_typed_fields(add_codegen_barrier(validated, through="reason"), schema)


def is_valid() -> Column:
    return isnull("reason")


def is_absent(field: str) -> Column:
    return ~is_present(col("members")[field])


def is_mistyped(field: str, schema: PayloadSchema) -> Column:
    return has_type_mismatch(col("members")[field], schema.fields[field])


def key_from_value(validated: DataFrame, field: str = "game_id") -> DataFrame:
    """Key valid records by a payload field. Invalid records get a null key, spreading them across partitions."""
    return validated.withColumn(
        "record_key", when(is_valid(), col(field).cast("string").cast("binary"))
    )


def headers_from_value(validated: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Upsert payload fields of valid records into headers of the same name. Missing fields are skipped."""
    return validated.withColumn("headers", _with_field_headers(tuple(fields)))


def strip_internal_fields(
    parsed: DataFrame,
    fields: Sequence[str] = INTERNAL_FIELDS,
    only: Column | None = None,
) -> DataFrame:
    """Remove the given top-level fields from each payload, preserving all other bytes.

    Malformed payloads can't be sanitized and become null, as do any that fail the stricter `only` condition.
    """
    value = when(isnotnull("document") if only is None else only, col("record_value"))
    masked = with_pushdown_barrier(parsed, record_value=value)
    return masked.withColumn(
        "record_value", payloads.drop_fields(col("record_value"), fields)
    )


def route_topic_regex(records: DataFrame, pattern: str, replacement: str) -> DataFrame:
    """Rename only the topics that fully match `pattern`. In `replacement`, `$1` is the first capture group."""
    return records.withColumn(
        "topic", regexp_replace("topic", rf"\A(?:{pattern})\z", replacement)
    )


def route_topic_by_league(validated: DataFrame, prefix: str) -> DataFrame:
    """Route each record to `<prefix>.<league>`. Otherwise valid records without a league fail with no_league.

    The league "dlq" is treated as missing: it names the dead-letter topic, which no price consumer reads.
    """
    league = nullif(empty_to_null(lower("league")), lit("dlq"))
    reason = coalesce("reason", when(league.isNull(), NO_LEAGUE))
    return validated.withColumns(
        {"topic": concat(lit(f"{prefix}."), league), "reason": reason}
    )


def attach_lineage(records: DataFrame) -> DataFrame:
    """Add the record's topic, partition and offset as the lineage columns used in Bronze and Silver."""
    return records.withColumns(
        {
            "source_topic": col("topic"),
            "source_partition": col("record_partition"),
            "source_offset": col("record_offset"),
        }
    )


def drop_context_headers(records: DataFrame) -> DataFrame:
    """Drop origin and error headers from external records to prevent spoofing."""
    return records.withColumn(
        "headers", headers.headers_without(*headers.CONTEXT_HEADERS)
    )


def add_origin_headers(records: DataFrame) -> DataFrame:
    """Add the record's topic, partition and offset as origin headers, unless an upstream stage set them."""
    return records.withColumn("headers", _with_origin_headers())


def add_error_headers(validated: DataFrame, stage: str) -> DataFrame:
    """Add the stage and failure reason to the headers of failed records."""
    return validated.withColumn("headers", _with_error_headers(stage))


def route_dead_letters(validated: DataFrame, dead_letter_topic: str) -> DataFrame:
    """Route failed records to the dead-letter topic, so one write delivers both valid and failed records."""
    return validated.withColumn(
        "topic", when(is_valid(), col("topic")).otherwise(dead_letter_topic)
    )


def redact_dead_letters(validated: DataFrame) -> DataFrame:
    """Redact all but the context headers of failed records, as keys and other headers also hold payload data."""
    context_headers = headers.headers_named(*headers.CONTEXT_HEADERS)
    return validated.withColumns(
        {
            "record_key": when(is_valid(), col("record_key")),
            "record_value": when(is_valid(), col("record_value")),
            "headers": when(is_valid(), col("headers")).otherwise(context_headers),
        }
    )


def _with_wrapped_payload(records: DataFrame) -> DataFrame:
    value = col("record_value")
    parsed = with_pushdown_barrier(records, _sealed=payloads.parse_with_checksum(value))
    return parsed.withColumn(
        "_sealed", payloads.parse_with_fallback(value, col("_sealed"))
    )


def _with_variant_fields(records: DataFrame, schema: PayloadSchema) -> DataFrame:
    return with_pushdown_barrier(
        _with_wrapped_payload(records),
        members=payloads.extract_verified_document(
            col("_sealed"), col("record_value"), schema.fields
        ),
    )


def _with_typed_fields(parsed: DataFrame, schema: PayloadSchema) -> DataFrame:
    document = payloads.extract_verified_document(col("_sealed"), col("record_value"))
    return parsed.withColumns({"document": document, **_typed_fields(schema)}).drop(
        "_sealed"
    )


# Cache these expressions: they are slow to build and identical for every micro-batch.
@cache
def _typed_fields(schema: PayloadSchema) -> dict[str, Column]:
    return {
        name: typed_value(col("members")[name], field_type)
        for name, field_type in schema.fields.items()
    }


@cache
def _failure_reason(schema: PayloadSchema) -> Column:
    return (
        when(isnull("members"), MALFORMED)
        .when(_any(is_mistyped(field, schema) for field in schema.checked), MISTYPED)
        .when(_any(map(is_absent, schema.required)), MISSING_FIELD)
    )


@cache
def _with_field_headers(fields: tuple[str, ...]) -> Column:
    updated_headers = headers.upsert_headers({field: col(field) for field in fields})
    return when(is_valid(), updated_headers).otherwise(col("headers"))


@cache
def _with_origin_headers() -> Column:
    origin_headers = headers.build_headers(
        dict(zip(headers.ORIGIN_HEADERS, map(col, POSITION_COLUMNS)))
    )
    existing_headers = headers.headers_or_empty()
    return when(headers.has_header(headers.ORIGIN_TOPIC), existing_headers).otherwise(
        concat(existing_headers, origin_headers)
    )


@cache
def _with_error_headers(stage: str) -> Column:
    updated_headers = headers.upsert_headers(
        {headers.ERROR_STAGE: lit(stage), headers.ERROR_REASON: col("reason")}
    )
    return when(is_valid(), col("headers")).otherwise(updated_headers)


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))
