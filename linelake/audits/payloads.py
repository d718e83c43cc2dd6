"""Payload audits for topic records: validation failures, schema drift and internal field leaks.

Each payload is parsed once and projected to its audit columns before deduplication, so raw
payloads are never shuffled or returned.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_intersect,
    arrays_zip,
    col,
    collect_set,
    count,
    exists,
    explode,
    explode_outer,
    inline,
    isnull,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    regexp_count,
    size,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from linelake.functions.headers import header_count, header_value
from linelake.functions.payloads import (
    integer_fields,
    json_type,
    find_leaked_paths,
    type_code,
)
from linelake.operators.cleaning import filter_required
from linelake.operators.fences import with_pushdown_barrier
from linelake.operators.joins import null_safe_join
from linelake.operators.records import (
    MISSING_FIELD,
    MISTYPED,
    is_absent,
    is_mistyped,
    parse_documents,
)
from linelake.operators.stages import INGEST, PUBLIC, UPDATE_HEADERS, Stage
from linelake.schemas import INTERNAL_FIELDS, POSITION_COLUMNS

_ESCAPED_ASCII_PATTERN = r"\\u00[2-7]"


def summarize_dead_letter_causes(
    vendor_df: DataFrame, internal_df: DataFrame
) -> DataFrame:
    """Count dead letters by stage, topic, reason and field, with their share of the topic's records."""
    results_df = _get_validation_results(INGEST, vendor_df).unionByName(
        _get_validation_results(PUBLIC, internal_df)
    )
    counts_df = _count_records(results_df, "stage", "topic", "reason", "fields")
    with_totals_df = counts_df.withColumn(
        "taken", F.sum("records").over(Window.partitionBy("stage", "topic"))
    )
    causes_df = filter_required(with_totals_df, ["reason"]).withColumn(
        "field_name", explode_outer("fields")
    )
    return causes_df.groupBy("stage", "topic", "reason", "field_name").agg(
        *_summary_aggregates(), (F.sum("records") / F.max("taken")).alias("topic_share")
    )


def profile_payload_fields(
    vendor_df: DataFrame, internal_df: DataFrame, registry_df: DataFrame
) -> DataFrame:
    """Profile top-level fields and JSON types per topic, flagging fields registered in any schema version."""
    shapes_df = _extract_payload_shapes(vendor_df, "vendor").unionByName(
        _extract_payload_shapes(internal_df, "internal")
    )
    counts_df = _count_records(
        shapes_df.drop("integers"), "subject", "topic", "names", "types"
    )
    fields_df = counts_df.select("*", inline(_field_type_pairs()))
    profile_df = fields_df.groupBy("subject", "topic", "field_name", "json_type").agg(
        *_summary_aggregates()
    )
    registered_df = registry_df.groupBy("subject", "field_name").agg(
        lit(True).alias("registered")
    )
    return null_safe_join(profile_df, registered_df, ["subject", "field_name"]).fillna(
        {"registered": False}
    )


def check_schema_compatibility(
    vendor_df: DataFrame, internal_df: DataFrame, registry_df: DataFrame
) -> DataFrame:
    """Count the payloads that each registered schema version can read.

    Records are pre-aggregated by shape, so each version is checked once per shape rather than per record.
    """
    shapes_df = _extract_payload_shapes(INGEST.taken(vendor_df), "vendor").unionByName(
        _extract_payload_shapes(PUBLIC.taken(internal_df), "internal")
    )
    version_keys = ["subject", "schema_version"]
    versions_df = registry_df.groupBy(version_keys).agg(
        map_from_entries(collect_set(struct("field_name", "field_type"))).alias(
            "declared"
        ),
        collect_set(when(col("is_required"), col("field_name"))).alias("required"),
    )

    def has_type_mismatch(field: Column) -> Column:
        declared_type = try_element_at("declared", field["field_name"])
        type_matches = declared_type.isin("string", "number", "boolean", "object") & (
            declared_type == field["json_type"]
        )
        integer_matches = (declared_type == "integer") & array_contains(
            "integers", field["field_name"]
        )
        return declared_type.isNotNull() & ~(type_matches | integer_matches)

    def count_records_where(condition: Column) -> Column:
        return F.sum(when(condition, col("records")))

    non_null_fields = F.filter(
        _field_type_pairs(), lambda field: field["json_type"] != "null"
    )
    counts_df = _count_records(
        shapes_df, "subject", "names", "types", "integers"
    ).withColumn("present", non_null_fields)
    field_names = col("present.field_name")
    has_mistyped = exists("present", has_type_mismatch)
    has_missing = size(array_except("required", field_names)) > 0
    is_readable = ~has_mistyped & ~has_missing
    has_unknown = size(array_except(field_names, map_keys("declared"))) > 0
    compatibility_df = (
        null_safe_join(counts_df, versions_df, ["subject"], "inner")
        .groupBy(version_keys)
        .agg(
            F.sum("records").alias("records"),
            count_records_where(has_mistyped).alias("mistyped"),
            count_records_where(~has_mistyped & has_missing).alias("missing_required"),
            count_records_where(is_readable).alias("readable"),
            count_records_where(is_readable & has_unknown).alias("with_unknown_fields"),
        )
    )
    return (
        versions_df.select(version_keys)
        .join(compatibility_df, version_keys, "left")
        .fillna(0)
    )


def find_leaked_fields(
    internal_df: DataFrame, fields: Sequence[str] = INTERNAL_FIELDS
) -> DataFrame:
    """Find the paths of internal fields that sanitization misses because they are nested or differ in case."""
    names_pattern = "|".join(map(re.escape, fields))
    payload_text = col("record_value").cast("string")
    # Only traverse payloads with more name matches than stripped fields, or with Unicode escapes that could hide a name.
    stripped_count = size(array_intersect(map_keys("document"), lit(list(fields))))
    candidates_df = PUBLIC.valid(internal_df).filter(
        regexp_count(
            payload_text, lit(f'"(?i:{names_pattern})"|{_ESCAPED_ASCII_PATTERN}')
        )
        > stripped_count
    )
    scanned_df = with_pushdown_barrier(
        candidates_df, paths=find_leaked_paths(col("record_value"), fields)
    )
    leaks_df = scanned_df.select(*POSITION_COLUMNS, "paths").distinct()
    paths_df = leaks_df.select(*POSITION_COLUMNS, explode("paths").alias("field_path"))
    return paths_df.groupBy(*POSITION_COLUMNS, "field_path").agg(
        count("*").alias("occurrences")
    )


def check_envelope_consistency(internal_df: DataFrame) -> DataFrame:
    """Count, per topic, how often the key and each routing header match the payload of a valid record."""
    envelope_values = {"key": col("record_key")} | {
        name: header_value(name) for name in UPDATE_HEADERS
    }
    values_df = PUBLIC.valid(internal_df).select(
        *POSITION_COLUMNS,
        array(*envelope_values.values()).alias("carried"),
        array("game_id", *UPDATE_HEADERS).cast("array<binary>").alias("own"),
        array(lit(False), *[header_count(name) > 1 for name in UPDATE_HEADERS]).alias(
            "repeated"
        ),
    )
    flags_df = values_df.select(
        *POSITION_COLUMNS,
        zip_with(
            "carried", "own", lambda actual, expected: actual.eqNullSafe(expected)
        ).alias("agrees"),
        transform("carried", isnull).alias("is_absent"),
        "repeated",
    )
    counts_df = (
        flags_df.distinct().groupBy("topic", "agrees", "is_absent", "repeated").count()
    )
    labeled_df = counts_df.withColumn("check_name", lit(list(envelope_values)))
    checks_df = labeled_df.select(
        "topic",
        "count",
        inline(arrays_zip("check_name", "agrees", "is_absent", "repeated")),
    )
    is_match = col("agrees")
    is_missing = col("is_absent")
    outcome_conditions = {
        "agree": is_match,
        "missing": ~is_match & is_missing,
        "differ": ~is_match & ~is_missing,
        "repeated": col("repeated"),
    }
    return checks_df.groupBy("topic", "check_name").agg(
        *[
            F.sum(when(condition, col("count")).otherwise(0)).alias(name)
            for name, condition in outcome_conditions.items()
        ]
    )


def _count_records(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate repeated reads, then return the record count and first and last timestamps per key."""
    return (
        df.distinct()
        .groupBy(*keys)
        .agg(
            count("*").alias("records"),
            F.min("record_ts").alias("first_ts"),
            F.max("record_ts").alias("last_ts"),
        )
    )


def _summary_aggregates() -> list[Column]:
    return [
        F.sum("records").alias("records"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    ]


def _get_validation_results(stage: Stage, records_df: DataFrame) -> DataFrame:
    mistyped_fields = array(
        *[when(is_mistyped(name, stage.schema), name) for name in stage.schema.checked]
    )
    missing_fields = array(
        *[when(is_absent(name), name) for name in stage.schema.required]
    )
    invalid_fields = when(col("reason") == MISTYPED, mistyped_fields).when(
        col("reason") == MISSING_FIELD, missing_fields
    )
    return stage.checked(records_df).select(
        lit(stage.name).alias("stage"),
        *POSITION_COLUMNS,
        "record_ts",
        "reason",
        array_compact(invalid_fields).alias("fields"),
    )


def _extract_payload_shapes(records_df: DataFrame, subject: str) -> DataFrame:
    """Extract each well-formed payload's shape: top-level field `names`, their `types`, and which are `integers`."""
    return filter_required(parse_documents(records_df), ["document"]).select(
        lit(subject).alias("subject"),
        *POSITION_COLUMNS,
        "record_ts",
        map_keys("document").alias("names"),
        transform(map_values("document"), type_code).alias("types"),
        integer_fields(col("document"), col("record_value")).alias("integers"),
    )


def _field_type_pairs() -> Column:
    """Return a payload shape as an array of (field_name, json_type) structs."""

    def to_field_struct(name: Column, code: Column) -> Column:
        return struct(name.alias("field_name"), json_type(code).alias("json_type"))

    return zip_with("names", "types", to_field_struct)
