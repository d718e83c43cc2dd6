"""Referential integrity audit of Silver IDs against the games and rosters tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, trim

from linelake.operators.cleaning import filter_required
from linelake.operators.joins import null_safe_join

_ID_COLUMNS = ("id_column", "id_value")


def find_orphan_ids(
    silver: DataFrame, games: DataFrame, rosters: DataFrame
) -> DataFrame:
    """Find game, team and player IDs missing from the reference tables, and flag those that match after trimming.

    Silver is scanned once and aggregated to distinct IDs before the join.
    """
    id_occurrences = filter_required(
        silver.unpivot("event_ts", ["game_id", "team_id", "player_id"], *_ID_COLUMNS),
        ["id_value"],
    )
    id_stats = id_occurrences.groupBy(*_ID_COLUMNS).agg(
        count("*").alias("row_count"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
    )
    reference_ids = (
        games.unpivot([], ["game_id"], *_ID_COLUMNS)
        .union(rosters.unpivot([], ["team_id", "player_id"], *_ID_COLUMNS))
        .distinct()
    )
    orphans = null_safe_join(
        id_stats, reference_ids, _ID_COLUMNS, "left_anti"
    ).withColumn("trimmed", trim("id_value"))
    candidates = reference_ids.toDF("id_column", "trimmed").withColumn(
        "found", lit(True)
    )
    flagged_orphans = null_safe_join(orphans, candidates, ["id_column", "trimmed"])
    return flagged_orphans.select(
        *id_stats.columns, col("found").isNotNull().alias("matches_trimmed")
    )
