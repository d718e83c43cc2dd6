"""Queries that each apply a single operator to a full table in a table directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, octet_length, when

from linelake.functions.headers import (
    ERROR_REASON,
    ERROR_STAGE,
    header_text,
    origin_position,
)
from linelake.functions.payloads import field_names
from linelake.functions.times import folder_start
from linelake.operators import cleaning, dedupe, records
from linelake.operators.stages import INGEST, PUBLIC, RAW_HEADERS
from linelake.schemas import ODDS_UPDATE, POSITION_COLUMNS, PRICE_UPDATE, VENDOR_EVENT
from linelake.sources.tables import (
    read_all_records,
    read_for_parsing,
    read_table,
    read_tables,
)
from linelake.sources.topics import INTERNAL_TOPICS
from linelake.windows import TimeWindow


def normalize_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert Bronze rows to typed updates, dropping those without an ID, timestamp or price."""
    return cleaning.normalize(read_table(spark, tables_dir, "bronze_odds"))


def conform_missing_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the six columns missing from legacy Bronze as typed nulls."""
    return cleaning.conform_missing_columns(
        read_table(spark, tables_dir, "bronze_legacy")
    )


def cast_to_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cast every Bronze row to the thirteen-column schema, with null for failed casts."""
    return cleaning.cast_to_schema(read_table(spark, tables_dir, "bronze_odds"))


def filter_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the legacy Bronze rows that have an ID, a timestamp and a price."""
    return cleaning.filter_required(read_table(spark, tables_dir, "bronze_legacy"))


def filter_event_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter Silver to the first seven days of September 2025, with microsecond precision."""
    week = TimeWindow.between("2025-09-01", "2025-09-08")
    return cleaning.filter_event_window(
        read_table(spark, tables_dir, "silver_odds"), week
    )


def normalize_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each Bronze row's raw event time alongside its parsed event and ingest timestamps."""
    bronze = read_table(spark, tables_dir, "bronze_odds")
    return cleaning.normalize_timestamps(
        bronze.select(
            "event_uid", col("event_ts").alias("raw_ts"), *cleaning.TIMESTAMP_COLUMNS
        )
    )


def lowercase_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowercase each Bronze row's league and market."""
    bronze = read_table(spark, tables_dir, "bronze_odds")
    return cleaning.lowercase_categories(
        bronze.select("event_uid", *cleaning.CATEGORY_COLUMNS)
    )


def derive_partition_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive the UTC date and hour partition columns from each Silver row's event time."""
    event_times = read_table(spark, tables_dir, "silver_odds").select(
        "event_uid", "league", "event_ts"
    )
    return cleaning.derive_partition_columns(event_times, "event_ts", ("dt", "hour"))


def fill_first_non_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coalesce fallback columns into an effective timestamp and subject ID for every Bronze row."""
    df = cleaning.normalize_timestamps(read_table(spark, tables_dir, "bronze_odds"))
    df = cleaning.first_non_null(
        df, "effective_ts", ["event_ts", "ingest_ts", folder_start()]
    )
    df = cleaning.first_non_null(df, "subject_id", ["player_id", "team_id", "game_id"])
    ts_source = when(col("event_ts").isNotNull(), "event").when(
        col("ingest_ts").isNotNull(), "ingest"
    )
    return df.select(
        "event_uid",
        "source_offset",
        "effective_ts",
        ts_source.otherwise("folder").alias("ts_source"),
        "subject_id",
    )


def dedupe_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest version of each update in Bronze."""
    return dedupe.dedupe_latest(normalize_bronze(spark, tables_dir))


def dedupe_business_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest version per business key (game, update and model)."""
    return dedupe.dedupe_business_key(normalize_bronze(spark, tables_dir))


def trim_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest version per trimmed ID, with the number of distinct raw IDs that map to it."""
    with_raw_ids = normalize_bronze(spark, tables_dir).withColumn(
        "spelling", col("event_uid")
    )
    latest = dedupe.dedupe_latest_with_aggregates(
        cleaning.trim_ids(with_raw_ids), spellings=count_distinct("spelling")
    )
    return latest.select(*ODDS_UPDATE.names, "spellings")


def filter_tombstones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the position and value size of non-tombstone records. Empty values are not tombstones."""
    non_tombstones = records.filter_tombstones(read_all_records(spark, tables_dir))
    return non_tombstones.select(
        *POSITION_COLUMNS, octet_length("record_value").alias("value_bytes")
    )


def validate_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every internal record against the price update schema."""
    validated = records.validate_schema(
        read_for_parsing(spark, tables_dir, "internal_records"), PRICE_UPDATE
    )
    return validated.select(*POSITION_COLUMNS, "reason")


def strip_internal_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top-level field names remaining in each internal record's payload after sanitizing."""
    parsed = records.parse_documents(
        read_for_parsing(spark, tables_dir, "internal_records")
    )
    stripped = records.strip_internal_fields(parsed)
    return records.parse_documents(stripped).select(
        *POSITION_COLUMNS, field_names(col("document")).alias("field_names")
    )


def key_from_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive each vendor record's key from its payload."""
    keyed = records.key_from_value(_read_validated_vendor_records(spark, tables_dir))
    return keyed.select(
        *POSITION_COLUMNS, col("record_key").cast("string").alias("out_key")
    )


def headers_from_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each vendor record's routing headers after upserting them from its payload fields."""
    with_headers = records.headers_from_value(
        _read_validated_vendor_records(spark, tables_dir), RAW_HEADERS
    )
    return with_headers.select(
        *POSITION_COLUMNS,
        *[header_text(name).alias(f"header_{name}") for name in RAW_HEADERS],
    )


def attach_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each internal record's update ID with the lineage columns stored in Bronze and Silver."""
    parsed = records.parse_payloads(
        read_for_parsing(spark, tables_dir, "internal_records"), PRICE_UPDATE
    )
    with_lineage = records.attach_lineage(parsed)
    return with_lineage.select(
        "event_uid", "source_topic", "source_partition", "source_offset"
    )


def route_topic_regex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each record's destination topic after mapping internal league topics to public ones."""
    return PUBLIC.mirrored(
        records.attach_lineage(read_all_records(spark, tables_dir))
    ).select(_routing_columns())


def route_topic_by_league(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each vendor record's internal league topic, or the reason it can't be routed there."""
    validated = records.attach_lineage(
        _read_validated_vendor_records(spark, tables_dir)
    )
    return records.route_topic_by_league(validated, INTERNAL_TOPICS.prefix).select(
        *_routing_columns(), "reason"
    )


def dead_letter_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route invalid vendor records to the dead-letter topic. Valid records keep their topic."""
    validated = records.attach_lineage(
        _read_validated_vendor_records(spark, tables_dir)
    )
    return records.route_dead_letters(validated, INGEST.dead_letters).select(
        _routing_columns()
    )


def dead_letter_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each vendor record's context headers: its origin and, if it failed, the stage and reason."""
    with_headers = records.add_error_headers(
        records.add_origin_headers(_read_validated_vendor_records(spark, tables_dir)),
        INGEST.name,
    )
    error_cols = header_text(ERROR_STAGE).alias("stage"), header_text(
        ERROR_REASON
    ).alias("reason")
    return with_headers.select(*origin_position(), *error_cols)


def _read_validated_vendor_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.validate_schema(
        read_for_parsing(spark, tables_dir, "vendor_records"), VENDOR_EVENT
    )


def _routing_columns() -> list[Column | str]:
    source_topic = col("source_topic").alias("topic")
    target_topic = col("topic").alias("out_topic")
    return [source_topic, "record_partition", "record_offset", target_topic]
