"""Column expressions for record headers, a nullable array of (key, value) structs that allows duplicate keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    arrays_overlap,
    coalesce,
    concat,
    get,
    lit,
    make_valid_utf8,
    reverse,
    size,
    struct,
    when,
)

# The topic, partition and offset where a record first entered the feed.
ORIGIN_TOPIC = "linelake.origin.topic"
ORIGIN_PARTITION = "linelake.origin.partition"
ORIGIN_OFFSET = "linelake.origin.offset"
# The stage that dead-lettered a record, and the rejection reason.
ERROR_STAGE = "linelake.error.stage"
ERROR_REASON = "linelake.error.reason"
# The registered schema version a record was last validated against, and the fields that failed validation.
SCHEMA_VERSION = "linelake.schema.version"
ERROR_FIELDS = "linelake.error.fields"
# Marks a repaired dead letter and holds its original rejection reason.
REPAIRED_FROM = "linelake.repaired.from"

ORIGIN_HEADERS = (ORIGIN_TOPIC, ORIGIN_PARTITION, ORIGIN_OFFSET)
CONTEXT_HEADERS = (
    *ORIGIN_HEADERS,
    ERROR_STAGE,
    ERROR_REASON,
    SCHEMA_VERSION,
    ERROR_FIELDS,
    REPAIRED_FROM,
)


def headers_or_empty() -> Column:
    """Return the record's headers, or an empty array if they are null."""
    return coalesce("headers", array())


def has_header(*names: str) -> Column:
    return coalesce(arrays_overlap("headers.key", lit(list(names))), lit(False))


def header_count(name: str) -> Column:
    keys = headers_or_empty()["key"]
    return size(keys) - size(array_remove(keys, name))


@cache
def headers_named(*names: str) -> Column:
    """Return the headers whose key is in `names`, preserving their original order."""
    return F.filter(headers_or_empty(), lambda header: header["key"].isin(*names))


@cache
def headers_without(*names: str) -> Column:
    return _filter_headers(
        names, lambda header: header["key"].isNull() | ~header["key"].isin(*names)
    )


def header_value(name: str) -> Column:
    """Return the binary value of header `name`, using the last occurrence if the key is duplicated."""
    position_from_end = array_position(reverse("headers.key"), name).cast("int")
    return get("headers", size("headers") - position_from_end)["value"]


@cache
def header_text(name: str) -> Column:
    return make_valid_utf8(header_value(name).cast("string"))


def build_headers(values: Mapping[str, Column]) -> Column:
    """Build a header array from a mapping, encoding each value as a UTF-8 string."""
    pairs = [
        (lit(name), value.cast("string").cast("binary"))
        for name, value in values.items()
    ]
    return array(
        *[struct(key.alias("key"), value.alias("value")) for key, value in pairs]
    )


def upsert_headers(values: Mapping[str, Column]) -> Column:
    """Upsert each non-null value into the record's headers, replacing all headers with the same key."""

    def should_keep(header: Column) -> Column:
        condition = lit(True)
        for name, value in values.items():
            condition = when(header["key"] == name, value.isNull()).otherwise(condition)
        return condition

    new_headers = [
        when(value.isNull(), array()).otherwise(build_headers({name: value}))
        for name, value in values.items()
    ]
    return concat(_filter_headers(values, should_keep), *new_headers)


def origin_position() -> list[Column]:
    """Extract the topic, record_partition and record_offset columns from a record's origin headers."""
    return [
        header_text(ORIGIN_TOPIC).alias("topic"),
        header_text(ORIGIN_PARTITION).try_cast("int").alias("record_partition"),
        header_text(ORIGIN_OFFSET).try_cast("bigint").alias("record_offset"),
    ]


def _filter_headers(
    names: Iterable[str], predicate: Callable[[Column], Column]
) -> Column:
    """Filter headers by `predicate`. Spark lambdas lack codegen, so records with none of `names` skip the filter."""
    return when(has_header(*names), F.filter("headers", predicate)).otherwise(
        headers_or_empty()
    )
