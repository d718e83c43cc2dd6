"""Iterative graph algorithms whose iteration count is logarithmic in the path length.

Each iteration is materialized to shared storage, which keeps query plans short and limits
recomputation after an executor failure to one iteration. The intermediate tables are deleted once
the result is written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from linelake.operators.joins import null_safe_join
from linelake.sources.storage import Materializer, materialize, scratch_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated `node` of edges (a, b) with its `component` (minimum node ID) and component `size`."""
    with scratch_tables(edges.sparkSession, "components") as checkpoint:
        labels = label_components(edges, checkpoint)
        sizes = labels.groupBy("component").agg(count("*").alias("size"))
        return materialize(null_safe_join(labels, sizes, ["component"], "inner"))


def label_components(edges: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Label each non-isolated `node` of edges (a, b) with its `component` (minimum node ID).

    Each iteration contracts the graph by merging every node into the lowest-ranked of itself and its
    neighbours (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    The first iteration ranks by node ID, which immediately collapses a star centred on its minimum
    node. Later ones rank by a freshly salted hash, which roughly halves even a chain of sorted IDs.
    The result is materialized with `checkpoint`.
    """
    mappings: list[DataFrame] = []
    edges = checkpoint(_canonicalize_edges(edges))
    while not edges.isEmpty():
        mapping = checkpoint(_find_merge_targets(edges, salt=len(mappings)))
        mappings.append(mapping)
        # Relabel the larger endpoint first, so a star collapses before the join on its hub node.
        contracted = _relabel_endpoint(edges, "b", mapping).distinct()
        edges = checkpoint(
            _canonicalize_edges(_relabel_endpoint(contracted, "a", mapping))
        )

    if len(mappings) < 2:
        return (mappings[0] if mappings else edges).toDF("node", "component")
    labels = checkpoint(reduce(_compose_mappings, reversed(mappings)))
    component_ids = labels.groupBy("into").agg(F.min("node").alias("component"))
    return checkpoint(
        null_safe_join(labels, component_ids, ["into"], "inner").select(
            "node", "component"
        )
    )


def find_roots(links: DataFrame) -> DataFrame:
    """Return each node's root (`end`) and `depth`, given one (node, parent) link per node.

    Both are null if the parent chain leads into a cycle. Pointer jumping doubles the distance covered
    in each iteration. A rooted chain has a node at every depth, so once an iteration resolves no
    nodes, no resolvable nodes remain.
    """
    with scratch_tables(links.sparkSession, "chains") as checkpoint:
        return materialize(_find_roots(links, checkpoint))


def _find_roots(links: DataFrame, checkpoint: Materializer) -> DataFrame:
    first_hop = links.select("node", "parent", lit(1).cast("bigint"), lit(False))
    pending = checkpoint(first_hop.toDF("node", "end", "depth", "done"))
    resolved = pending.limit(0)
    while True:
        next_hops = (
            resolved.unionByName(pending)
            .select("node", struct("end", "depth", "done"))
            .toDF("end", "next")
        )
        updated = checkpoint(
            null_safe_join(pending, next_hops, ["end"]).select(
                "node",
                coalesce("next.end", "end").alias("end"),
                (col("depth") + coalesce("next.depth", lit(0))).alias("depth"),
                coalesce("next.done", lit(True)).alias("done"),
            )
        )
        resolved = resolved.unionByName(updated.filter("done"))
        pending = updated.filter(~col("done"))
        any_done, all_done = updated.agg(bool_or("done"), bool_and("done")).first()
        if all_done or not any_done:
            return resolved.drop("done").unionByName(
                pending.select("node"), allowMissingColumns=True
            )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _relabel_endpoint(edges: DataFrame, endpoint: str, mapping: DataFrame) -> DataFrame:
    return (
        null_safe_join(edges, mapping.toDF(endpoint, "into"), [endpoint], "inner")
        .drop(endpoint)
        .withColumnRenamed("into", endpoint)
    )


def _find_merge_targets(edges: DataFrame, salt: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        return struct(
            (xxhash64(lit(salt), endpoint) if salt else lit(0)).alias("rank"),
            col(endpoint).alias("id"),
        )

    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        least(sort_key("a"), sort_key("b")).alias("first"),
    )
    return candidates.groupBy("node").agg(F.min("first")["id"].alias("into"))


def _compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = null_safe_join(earlier, later.toDF("into", "onward"), ["into"])
    return joined.select("node", coalesce("onward", "into").alias("into"))
