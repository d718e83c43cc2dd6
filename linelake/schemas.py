"""Schemas for the feed's records, payloads and tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from linelake.functions.payloads import FieldType, PayloadSchema

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
BINARY = BinaryType()


def table_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema of nullable columns from `base`, with `columns` adding fields or overriding their types."""
    types = {field.name: field.dataType for field in base or []} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


ODDS_UPDATE = table_schema(
    event_uid=STRING,
    event_ts=TIMESTAMP,
    ingest_ts=TIMESTAMP,
    league=STRING,
    game_id=STRING,
    team_id=STRING,
    player_id=STRING,
    market=STRING,
    odds=DOUBLE,
    model_version=STRING,
    source_topic=STRING,
    source_partition=INT,
    source_offset=BIGINT,
)
SILVER = table_schema(ODDS_UPDATE, dt=STRING)

# Bronze schemas for the landing stream, text-only writers and the legacy daily writer.
LANDED_BRONZE = table_schema(ODDS_UPDATE, dt=STRING, hour=STRING)
TEXT_BRONZE = table_schema(
    ODDS_UPDATE,
    event_ts=STRING,
    ingest_ts=STRING,
    odds=STRING,
    source_partition=BIGINT,
    internal_notes=STRING,
    dt=STRING,
    hour=STRING,
)
LEGACY_BRONZE = table_schema(
    event_uid=STRING,
    event_ts=BIGINT,
    ingest_ts=BIGINT,
    league=STRING,
    game_id=STRING,
    market=STRING,
    odds=DecimalType(9, 2),
    writer_name=STRING,
    dt=STRING,
)

# A record's position (topic, partition, offset) and its full envelope.
POSITION_SCHEMA = table_schema(topic=STRING, record_partition=INT, record_offset=BIGINT)
POSITION_COLUMNS = tuple(POSITION_SCHEMA.names)
RECORD_ENVELOPE = table_schema(
    POSITION_SCHEMA,
    record_ts=TIMESTAMP,
    record_key=BINARY,
    record_value=BINARY,
    headers=ArrayType(table_schema(key=STRING, value=BINARY)),
)

# Composite key that identifies a price series.
SERIES_KEYS = ("game_id", "market", "team_id", "player_id")

VENDOR_EVENT = PayloadSchema(
    fields={
        "event_id": FieldType.STRING,
        "event_ts": FieldType.EPOCH_MILLIS,
        "event_type": FieldType.STRING,
        "league": FieldType.STRING,
        "game_id": FieldType.STRING,
        "team_id": FieldType.STRING,
        "player_id": FieldType.STRING,
        "market": FieldType.STRING,
        "model_version": FieldType.STRING,
        "supersedes": FieldType.STRING,
        "prob": FieldType.NUMBER,
    },
    required=("game_id", "event_ts"),
)
PRICE_UPDATE = PayloadSchema(
    fields={
        "event_uid": FieldType.STRING,
        "event_id": FieldType.STRING,
        "event_ts": FieldType.EPOCH_MILLIS,
        "ingest_ts": FieldType.EPOCH_MILLIS,
        "league": FieldType.STRING,
        "game_id": FieldType.STRING,
        "team_id": FieldType.STRING,
        "player_id": FieldType.STRING,
        "market": FieldType.STRING,
        "odds": FieldType.NUMBER,
        "model_version": FieldType.STRING,
    },
    required=("event_uid", "event_ts", "league", "game_id", "market", "odds"),
    unchecked=("event_id",),
)

# Payload fields that must never be exposed to partners.
INTERNAL_FIELDS = ("internal_notes", "debug_fields", "pii_temp")
