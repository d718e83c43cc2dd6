"""Named audit queries that run against a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linelake.audits import bronze, corrections, delivery, orphans, payloads
from linelake.sources.bronze import in_window_partitions
from linelake.sources.storage import new_scratch_path
from linelake.sources.tables import (
    BRONZE_WINDOW,
    read_all_records,
    read_feeds,
    read_for_parsing,
    read_table,
    read_tables,
)


def curation_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile the main curation run's row counts per Bronze partition and quarantine rejected rows."""
    bronze_df = read_table(spark, tables_dir, "bronze_odds").filter(
        in_window_partitions(BRONZE_WINDOW)
    )
    return bronze.reconcile(
        bronze_df, BRONZE_WINDOW, new_scratch_path(spark, "quarantine")
    )


def bronze_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile each raw text column in Bronze by day."""
    return bronze.profile_text_columns(read_table(spark, tables_dir, "bronze_odds"))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize the arrival delay of Bronze updates in hours, per league."""
    return bronze.summarize_late_arrivals(read_table(spark, tables_dir, "bronze_odds"))


def offset_gap_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find topic offset ranges that are missing from Bronze."""
    return bronze.find_offset_gaps(read_table(spark, tables_dir, "bronze_odds"))


def correction_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the changes made by each correction to an update."""
    return corrections.build_version_history(
        read_table(spark, tables_dir, "bronze_odds")
    )


def duplicate_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find clusters of duplicate updates sent under different IDs."""
    return corrections.find_resend_clusters(
        read_table(spark, tables_dir, "bronze_odds")
    )


def correction_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve each vendor correction to the original event it supersedes."""
    return corrections.resolve_supersession_chains(
        read_for_parsing(spark, tables_dir, "vendor_records")
    )


def reference_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find IDs in Silver that are missing from the games and rosters tables."""
    return orphans.find_orphan_ids(
        *read_tables(spark, tables_dir, "silver_odds", "games", "rosters")
    )


def dead_letter_triage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the fields that cause dead letters per stage and topic, and when each first failed."""
    return payloads.summarize_dead_letter_causes(*read_feeds(spark, tables_dir))


def payload_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile observed payload fields and types, flagging unregistered fields."""
    return payloads.profile_payload_fields(
        *read_feeds(spark, tables_dir), read_table(spark, tables_dir, "schema_fields")
    )


def schema_version_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the observed payloads that each registered schema version can read."""
    return payloads.check_schema_compatibility(
        *read_feeds(spark, tables_dir), read_table(spark, tables_dir, "schema_fields")
    )


def internal_field_leak_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find internal fields that would leak to partners despite sanitization."""
    return payloads.find_leaked_fields(
        read_for_parsing(spark, tables_dir, "internal_records")
    )


def header_payload_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check record keys and headers against their payloads on the internal topics."""
    return payloads.check_envelope_consistency(
        read_for_parsing(spark, tables_dir, "internal_records")
    )


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count re-read and resent records per topic, with their delay since the first delivery."""
    return delivery.summarize_redeliveries(read_all_records(spark, tables_dir))


def split_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find keys that span multiple partitions of an internal topic and so have no ordering guarantee."""
    return delivery.find_split_keys(read_table(spark, tables_dir, "internal_records"))


def consumer_rewinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find commits that rewound a consumer group's offset and count the records it re-read."""
    return delivery.find_offset_rewinds(
        read_table(spark, tables_dir, "consumer_commits")
    )
