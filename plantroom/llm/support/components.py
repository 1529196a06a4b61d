"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, struct, xxhash64

from plantroom.operators.skew import join_group_summary, join_lookup
from plantroom.runtime.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the smallest node id in its ``component``.

    ``edges`` is a two-column edge list. Each iteration merges every node into the node with the
    lowest hash within two hops. A star or clique of any size takes one iteration, and a chain of
    n nodes takes O(log n).
    """
    directed = edges.toDF("node", "other")
    adjacency = _materialize_edges(directed.union(directed.select("other", "node")))
    merges: list[DataFrame] = []
    while not adjacency.isEmpty():
        merges.append(materialize(_find_merge_targets(adjacency, seed=len(merges))))
        adjacency = _materialize_edges(_contract_edges(adjacency, merges[-1]))
    if not merges:
        return adjacency.toDF("node", "component")

    # Resolve the merges in reverse order, because later iterations have fewer nodes.
    roots = merges.pop()
    for targets in reversed(merges):
        joined = join_lookup(
            targets, roots.toDF("target", "root"), ["target"], "node", "left"
        )
        roots = materialize(
            joined.select("node", coalesce("root", "target").alias("target"))
        )
    labels = roots.groupBy("target").agg(
        F.min("node").alias("component"), count("*").alias("n")
    )
    return join_group_summary(roots, labels, ["target"], "n", "node").select(
        "node", "component"
    )


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter("node != other").distinct())


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def rank_by_hash(name: str) -> Column:
        return struct(xxhash64(name, lit(seed)).alias("rank"), col(name).alias("id"))

    one_hop_min = edges.groupBy("node").agg(
        F.min(least(rank_by_hash("node"), rank_by_hash("other"))).alias("lowest"),
        count("*").alias("degree"),
    )
    propagated = join_group_summary(edges, one_hop_min, ["node"], "degree", "other")
    return propagated.groupBy("other").agg(F.min("lowest")["id"]).toDF("node", "target")


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their merge targets."""
    src_mapped = (
        join_lookup(edges, targets, ["node"], "other")
        .select("other", "target")
        .distinct()
    )
    swapped = src_mapped.toDF("node", "other")
    return join_lookup(swapped, targets, ["node"], "other").selectExpr(
        "target AS node", "other"
    )
