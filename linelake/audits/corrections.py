"""Audits of correction history hidden by deduplication, and of duplicate updates resent under new IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, isnull, lit, when

from linelake.operators.cleaning import filter_required, normalize
from linelake.operators.graphs import find_roots, connected_components
from linelake.operators.joins import null_safe_join
from linelake.operators.ordered import OrderedGroups, min_before, previous, sum_before
from linelake.operators.stages import INGEST
from linelake.schemas import SERIES_KEYS
from linelake.sources.storage import materialize

# VERSIONED_COLUMNS distinguishes versions of one ID; CONTENT_KEY identifies duplicate updates across IDs.
VERSIONED_COLUMNS = ("event_ts", "league", "game_id", "market", "odds", "model_version")
CONTENT_KEY = (*SERIES_KEYS, "model_version", "event_ts", "odds")


def build_version_history(bronze: DataFrame) -> DataFrame:
    """Return every version of each update after the first, with the names of the columns that changed."""
    version_groups = _normalize_rows_with_uid(bronze).groupBy(
        "event_uid", *VERSIONED_COLUMNS
    )
    versions = materialize(version_groups.agg(F.min("ingest_ts").alias("first_seen")))
    numbered = OrderedGroups(
        versions, ["event_uid"], ["event_ts", "first_seen", *VERSIONED_COLUMNS[1:]]
    ).scan(before=previous(*VERSIONED_COLUMNS), earlier=sum_before(lit(1)))
    changed_columns = [
        when(~col(name).eqNullSafe(col("before")[name]), name)
        for name in VERSIONED_COLUMNS
    ]
    return filter_required(numbered, ["before"]).select(
        "event_uid",
        (col("earlier") + 1).alias("version_no"),
        "event_ts",
        "odds",
        col("before.odds").alias("previous_odds"),
        concat_ws(",", *changed_columns).alias("changed"),
    )


def find_resend_clusters(bronze: DataFrame) -> DataFrame:
    """Cluster IDs that are linked, directly or transitively, by identical update content.

    Each ID gets an edge to the lowest ID with the same content. This yields the same connected
    components as linking all pairs, with only one edge per ID.
    """
    updates = materialize(
        filter_required(_normalize_rows_with_uid(bronze), ["game_id", "market"]).select(
            "event_uid", *CONTENT_KEY
        )
    )
    with_min_uid = OrderedGroups(updates, CONTENT_KEY, ["event_uid"]).scan(
        updates.distinct(), least=min_before("event_uid")
    )
    edges = (
        filter_required(with_min_uid, ["least"])
        .select("least", "event_uid")
        .toDF("a", "b")
    )
    return connected_components(edges).toDF("event_uid", "cluster_id", "cluster_size")


def resolve_supersession_chains(vendor_records: DataFrame) -> DataFrame:
    """Trace each superseding event to its root and classify the chain as resolved, dangling or a cycle."""
    valid_events = filter_required(INGEST.valid(vendor_records), ["event_id"])
    nodes = materialize(
        valid_events.groupBy(col("event_id").alias("node")).agg(
            F.min("supersedes").alias("parent")
        )
    )
    roots = nodes.filter(isnull("parent")).select(
        col("node").alias("end"), lit("resolved").alias("known")
    )
    chains = null_safe_join(
        find_roots(filter_required(nodes, ["parent"])), roots, ["end"]
    )
    outcome = when(col("end").isNull(), "cycle").otherwise(
        coalesce("known", lit("dangling"))
    )
    return chains.select("node", outcome, "end", "depth").toDF(
        "event_id", "outcome", "root_id", "depth"
    )


def _normalize_rows_with_uid(bronze: DataFrame) -> DataFrame:
    return normalize(bronze).filter(col("event_uid") != "")
