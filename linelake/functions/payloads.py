"""Strict parsing and rewriting of JSON payloads.

Each payload is parsed once, into variants. `from_json` would coerce the number 7 to the string "7"
and accept duplicate keys; a variant preserves each value's JSON type, which validation depends on.
A *member* is the variant of one top-level field, and a *document* maps field names to members.

Spark's parser rejects very deep nesting, very long numbers and very long keys. Only those payloads
fall back to Python, which applies the same validation rules. Rewrites edit the original JSON text.
"""

from __future__ import annotations

import json
import operator
import sys
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    concat,
    create_map,
    exists,
    is_valid_utf8,
    lit,
    map_filter,
    map_keys,
    map_values,
    octet_length,
    regexp_replace,
    replace,
    schema_of_variant,
    sort_array,
    substring,
    timestamp_millis,
    to_json,
    translate,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, VariantType
from pyspark.sql.variant_utils import VariantBuilder

from linelake.functions import json_text
from linelake.functions.casts import TIMESTAMP_RANGE_MILLIS

# Spark reads variants recursively, so much deeper nesting would crash the executor. Deeper payloads go to Python.
_SPARK_MAX_DEPTH = 256

# A variant's type code is the first two letters of its Spark SQL type.
STRING_CODE, NULL_CODE = "ST", "VO"
_NUMBER_CODES = BIGINT_CODE, DECIMAL_CODE, DOUBLE_CODE = "BI", "DE", "DO"
_JSON_TYPES = {
    STRING_CODE: "string",
    NULL_CODE: "null",
    "BO": "boolean",
    "OB": "object",
    "AR": "array",
    **dict.fromkeys(_NUMBER_CODES, "number"),
}

_STRING_ARRAY_TYPE = ArrayType(StringType())
_PAIRED_SURROGATES_PATTERN = (
    r"(?is)\A(?:[^\\]++|\\ud[89ab]..\\ud[c-f]..|\\(?!ud[89a-f]).)*+\z"
)
_NON_BRACKET_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"?|[^"\[\]{}]++'
_WITHIN_MAX_DEPTH_PATTERN = (
    r"\A" + "(?:<" * _SPARK_MAX_DEPTH + ">)*+" * _SPARK_MAX_DEPTH + r"\z"
)


class FieldType(Enum):
    """The expected type of a field, mapped to the variant type codes it accepts."""

    STRING = (STRING_CODE,)
    NUMBER = _NUMBER_CODES
    EPOCH_MILLIS = (BIGINT_CODE,)


@dataclass(frozen=True, eq=False)
class PayloadSchema:
    """The top-level fields that a stage reads. Extra fields are allowed.

    A type mismatch in an `unchecked` field reads as null but doesn't fail validation.
    """

    fields: Mapping[str, FieldType]
    required: tuple[str, ...] = ()
    unchecked: tuple[str, ...] = ()

    @property
    def checked(self) -> list[str]:
        return [name for name in self.fields if name not in self.unchecked]


def parse_with_checksum(payload: Column) -> Column:
    """Parse raw bytes into the variant array `[payload, checksum]`, where the checksum is their hash.

    Spark's parser ignores anything after the first value. Inside the array, trailing data fails verification.
    """
    text = payload.cast("string")
    checksum = xxhash64(payload).cast("string")
    wrapped = concat(lit("["), text, lit(","), checksum, lit("]"))
    return when(
        _is_valid_unicode(text) & _is_within_max_depth(text), try_parse_json(wrapped)
    )


def parse_with_fallback(payload: Column, parsed: Column) -> Column:
    """Return `parsed`, or parse a simplified copy in Python where it is null for a well-formed payload."""

    def parse(raw: bytes, checksum: int) -> dict[str, bytes] | None:
        if not json_text.is_strict_object(text := raw.decode()):
            return None
        variant_parts = VariantBuilder(size_limit=sys.maxsize).build(
            f"[{json_text.simplify_json(text)},{checksum}]"
        )
        return dict(zip(("value", "metadata"), variant_parts))

    # Shorter payloads can't hit any of Spark's parser limits.
    needs_fallback = (
        parsed.isNull()
        & (octet_length(payload) > 2 * _SPARK_MAX_DEPTH)
        & is_valid_utf8(payload.cast("string"))
    )
    fallback_input = when(needs_fallback, payload)
    return coalesce(
        parsed,
        _apply_udf_to_non_null(
            parse, VariantType(), fallback_input, xxhash64(fallback_input)
        ),
    )


def extract_verified_document(
    parsed: Column, payload: Column, names: Iterable[str] | None = None
) -> Column:
    """Verify the checksum and return the document or, given `names`, a struct of those members for faster access.

    The result is null unless `payload` is exactly one UTF-8 JSON object with no duplicate keys at any depth.
    """
    schema = (
        "map<string,variant>"
        if names is None
        else f"struct<{','.join(f'`{name}`:variant' for name in names)}>"
    )
    checksum_matches = try_variant_get(parsed, "$[1]", "bigint") == xxhash64(payload)
    return when(checksum_matches, try_variant_get(parsed, "$[0]", schema))


def is_present(member: Column) -> Column:
    """Return whether a field exists and is not JSON null."""
    return coalesce(type_code(member) != NULL_CODE, lit(False))


def has_type_mismatch(member: Column, field_type: FieldType) -> Column:
    """Return whether a field has a non-null value that doesn't match `field_type`, or null if it is missing."""
    if field_type is FieldType.EPOCH_MILLIS:
        return (type_code(member) != NULL_CODE) & typed_value(
            member, field_type
        ).isNull()
    return ~type_code(member).isin(NULL_CODE, *field_type.value)


def typed_value(member: Column, field_type: FieldType) -> Column:
    """Cast a member to string, double or timestamp. Return null if it is missing, JSON null or of another type."""
    type_matches = type_code(member).isin(*field_type.value)
    if field_type is FieldType.EPOCH_MILLIS:
        millis = member.try_cast("bigint")
        return when(
            type_matches & millis.between(*TIMESTAMP_RANGE_MILLIS),
            timestamp_millis(millis),
        )
    return when(
        type_matches,
        member.try_cast("string" if field_type is FieldType.STRING else "double"),
    )


def field_names(document: Column) -> Column:
    """Return a document's field names as a comma-separated string, sorted by code point."""
    return array_join(sort_array(map_keys(document)), ",")


def type_code(member: Column) -> Column:
    """Return a variant's two-letter type code, which is cheaper to group by than its `json_type`."""
    return substring(schema_of_variant(member), 1, 2)


def json_type(code: Column) -> Column:
    """Map a `type_code` to 'string', 'number', 'boolean', 'object', 'array' or 'null'."""
    return create_map(*[lit(text) for pair in _JSON_TYPES.items() for text in pair])[
        code
    ]


def integer_fields(document: Column, payload: Column) -> Column:
    """Return the names of top-level fields that hold an integer literal (no fraction or exponent).

    Variants lose the original notation of numbers beyond 64 bits, so `payload` is reparsed for those rows.
    """
    has_overflow = exists(map_values(document), _exceeds_bigint_range)
    reparsed_names = _apply_udf_to_non_null(
        lambda raw: json_text.find_integer_fields(raw.decode()),
        _STRING_ARRAY_TYPE,
        when(has_overflow, payload),
    )
    bigint_fields = map_filter(
        document, lambda _, member: type_code(member) == BIGINT_CODE
    )
    return coalesce(reparsed_names, map_keys(bigint_fields))


def find_leaked_paths(payload: Column, names: Sequence[str]) -> Column:
    """Return dotted paths matching `names` (ASCII case-insensitive) in a well-formed payload after `drop_fields`."""
    removals = dict.fromkeys(names)

    def find_paths(raw: bytes) -> list[str]:
        return json_text.find_field_paths(
            json_text.patch_fields(raw.decode(), removals), names
        )

    return _apply_udf_to_non_null(find_paths, _STRING_ARRAY_TYPE, payload)


def to_json_bytes(struct_col: Column) -> Column:
    """Serialize a struct to JSON bytes."""
    return to_json(struct_col).cast("binary")


def drop_fields(payload: Column, names: Sequence[str]) -> Column:
    """Drop top-level fields from a well-formed payload, preserving the bytes and order of the other fields."""
    removals = dict.fromkeys(names)
    text = payload.cast("string")
    prefilter_terms = [json.dumps(name, ensure_ascii=False) for name in names] + [
        "\\u",
        "\\/",
    ]
    candidate = when(reduce(operator.or_, map(text.contains, prefilter_terms)), payload)
    patched = _apply_udf_to_non_null(
        lambda raw: json_text.patch_fields(raw.decode(), removals).encode(),
        BinaryType(),
        candidate,
    )
    return coalesce(patched, payload)


def upsert_fields(payload: Column, fields: Mapping[str, Column]) -> Column:
    """Upsert serialized JSON values into a well-formed payload, skipping nulls. All other bytes are preserved."""
    names = list(fields)

    def apply_patch(raw: bytes, *values: str | None) -> bytes:
        return json_text.patch_fields(
            raw.decode(), {name: value for name, value in zip(names, values) if value}
        ).encode()

    candidate = when(coalesce(*fields.values()).isNotNull(), payload)
    return coalesce(
        _apply_udf_to_non_null(apply_patch, BinaryType(), candidate, *fields.values()),
        payload,
    )


def _apply_udf_to_non_null(
    func: Callable[..., object],
    return_type: DataType,
    payload: Column,
    *extra_cols: Column,
) -> Column:
    """Apply `func` as an Arrow UDF to rows with a non-null `payload`. Callers pass null for rows the JVM can handle."""
    arrow_type = to_arrow_type(return_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        has_value = columns[0].is_valid().to_numpy(zero_copy_only=False)
        results = pa.array(
            map(func, *(column.filter(has_value).to_pylist() for column in columns)),
            arrow_type,
        )
        return results.take(pa.array(has_value.cumsum() - 1, mask=~has_value))

    return arrow_udf(process_batch, return_type)(payload, *extra_cols)


def _exceeds_bigint_range(member: Column) -> Column:
    return when(
        type_code(member).isin(DECIMAL_CODE, DOUBLE_CODE),
        F.abs(member.try_cast("double")) >= 2.0**63,
    )


def _is_valid_unicode(text: Column) -> Column:
    """Return whether the text is valid UTF-8 with no lone surrogate escapes, which Spark would replace with '?'."""
    return is_valid_utf8(text) & (
        ~text.contains("\\u") | text.rlike(_PAIRED_SURROGATES_PATTERN)
    )


def _is_within_max_depth(text: Column) -> Column:
    """Check the nesting depth. The regex is only needed when there are more than _SPARK_MAX_DEPTH opening brackets."""
    open_count = octet_length(text) - octet_length(
        replace(replace(text, lit("{")), lit("["))
    )
    brackets = translate(regexp_replace(text, _NON_BRACKET_PATTERN, ""), "[{]}", "<<>>")
    return (open_count <= _SPARK_MAX_DEPTH) | brackets.rlike(_WITHIN_MAX_DEPTH_PATTERN)
