"""Asset hierarchy operators: roots, depths, cycles, subtrees and downstream impact.

A parent link exists when an asset's ``parent_asset_id`` matches a row in the assets table. Chains
may have any length and may contain cycles. They are traversed by pointer doubling: each iteration
is a self-join that doubles the distance covered, so a depth of a million takes twenty iterations.
Every iteration is materialized to shared storage, so these functions execute eagerly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    expr,
    least,
    lit,
    struct,
    when,
)

from plantroom.operators.rows import union_all
from plantroom.operators.skew import join_group_summary, join_lookup
from plantroom.runtime.scratch import materialize


def _get_parent_links(assets: DataFrame) -> DataFrame:
    """Return each asset with ``up``, its parent id, or null if the parent is not in ``assets``."""
    parent_refs = assets.select("asset_id", "parent_asset_id")
    parent_lookup = assets.selectExpr("asset_id AS parent_asset_id", "asset_id AS up")
    links = join_lookup(
        parent_refs.dropna(), parent_lookup, ["parent_asset_id"], "asset_id", "left"
    )
    return union_all([links, parent_refs.filter("parent_asset_id IS NULL")]).select(
        "asset_id", "up"
    )


def _join_next_paths(paths: DataFrame) -> DataFrame:
    """Join each unresolved path to ``next``, the path that starts at its ``up`` pointer."""
    next_paths = paths.select(
        col("asset_id").alias("up"), struct(*paths.columns).alias("next")
    )
    return join_lookup(paths.dropna(subset="up"), next_paths, ["up"], "asset_id")


def resolve_ancestry(assets: DataFrame, with_paths: bool = False) -> DataFrame:
    """Follow each asset's parent links to a root or a cycle.

    If the chain reaches a root (an asset with no parent link), ``top`` is that root, ``depth`` is
    the number of links, and ``path`` lists the ids from the root down. If it reaches a cycle, these
    are null and ``up`` is a member of the cycle. Every cycle member is some asset's ``up``, and a
    member's ``least`` is the minimum id in its cycle.
    """
    asset_id = col("asset_id")
    initial_cols = {
        "top": asset_id,
        "least": asset_id,
        "depth": col("up").isNotNull().cast("long"),
    }
    step_cols = {
        "up": col("next.up"),
        "top": col("next.top"),
        "least": least("least", "next.least"),
        "depth": col("depth") + col("next.depth"),
    }
    if with_paths:
        # Two segments with the same minimum id share an asset, so the path contains a cycle.
        no_cycle_detected = col("least") != col("next.least")
        initial_cols["path"] = asset_id
        step_cols["path"] = when(
            no_cycle_detected, concat("next.path", lit("/"), "path")
        )

    paths = materialize(
        _get_parent_links(assets).withColumns({**initial_cols, "improved": lit(False)})
    )
    prev_pointer_count = None
    while True:
        extended = _join_next_paths(paths).withColumns(
            {**step_cols, "improved": col("next.least") < col("least")}
        )
        paths = materialize(
            paths.filter("up IS NULL").unionByName(extended.drop("next"))
        )
        progress = (
            paths.filter("up IS NOT NULL")
            .agg(
                count_distinct("up").alias("positions"),
                F.max("improved").alias("improved"),
            )
            .first()
        )
        # The set of distinct ``up`` pointers shrinks each iteration until only cycle members remain.
        if progress.positions == 0 or (
            progress.positions == prev_pointer_count and not progress.improved
        ):
            break
        prev_pointer_count = progress.positions

    root_cols = [name for name in initial_cols if name != "least"]
    has_root = col("up").isNull()
    return paths.withColumns(
        {name: when(has_root, col(name)) for name in root_cols}
    ).drop("improved")


def _find_cycle_members(ancestry: DataFrame) -> DataFrame:
    """Return the assets that are in a cycle, with ``loop_id``, the minimum id in that cycle."""
    member_ids = (
        ancestry.filter("up IS NOT NULL").select(col("up").alias("asset_id")).distinct()
    )
    return ancestry.join(member_ids, "asset_id").select(
        "asset_id", col("least").alias("loop_id")
    )


def build_site_asset_tree(assets: DataFrame, sites: DataFrame) -> DataFrame:
    """Return each known site's assets with their root, depth and path (null in or below a cycle)."""
    ancestry = resolve_ancestry(assets, with_paths=True).select(
        "asset_id",
        col("top").alias("root_asset_id"),
        col("depth").cast("int"),
        col("path").alias("asset_path"),
    )
    site_names = sites.select("site_id", "site_name")
    site_assets = join_lookup(
        assets.select("site_id", "asset_id"), site_names, ["site_id"], "asset_id"
    )
    return site_assets.join(ancestry, "asset_id").select(
        "site_id", "site_name", *ancestry.columns
    )


def find_detached_assets(assets: DataFrame) -> DataFrame:
    """Return assets that are not part of a valid tree, with the reason in ``status``.

    An ``orphan`` references a missing parent, and an ``isolated`` asset has no parent or children.
    The other statuses are ``below_orphan``, ``in_loop`` and ``below_loop``.
    """
    ancestry = resolve_ancestry(assets)
    nodes = assets.select("asset_id", "site_id", "parent_asset_id")
    has_parent = col("parent_asset_id").isNotNull()

    orphan_candidates = nodes.filter(has_parent).select(col("asset_id").alias("top"))
    orphaned = join_lookup(ancestry, orphan_candidates, ["top"], "asset_id").select(
        "asset_id",
        when(col("depth") == 0, "orphan").otherwise("below_orphan").alias("status"),
    )
    cycle_status = when(col("loop_id").isNull(), "below_loop").otherwise("in_loop")
    cyclic = (
        ancestry.filter("up IS NOT NULL")
        .join(_find_cycle_members(ancestry), "asset_id", "left")
        .select("asset_id", cycle_status.alias("status"))
    )
    parents = (
        nodes.filter(has_parent)
        .select(col("parent_asset_id").alias("asset_id"))
        .distinct()
    )
    isolated = nodes.filter(~has_parent).join(parents, "asset_id", "left_anti")
    return nodes.join(orphaned.unionByName(cyclic), "asset_id").unionByName(
        isolated.withColumn("status", lit("isolated"))
    )


def find_connected_components(assets: DataFrame) -> DataFrame:
    """Return each asset with the minimum id, size and site count of its connected component.

    An asset has at most one parent, so each component leads to a single root or a single cycle.
    """
    ancestry = resolve_ancestry(assets)
    rooted = ancestry.filter("up IS NULL").select(
        "asset_id", col("top").alias("system")
    )
    cyclic = _join_next_paths(ancestry).select(
        "asset_id", col("next.least").alias("system")
    )
    members = rooted.unionByName(cyclic)
    components = (
        members.join(assets.select("asset_id", "site_id"), "asset_id")
        .groupBy("system")
        .agg(
            F.min("asset_id").alias("group_id"),
            count("*").alias("group_size"),
            count_distinct("site_id").alias("site_count"),
        )
    )
    return join_group_summary(
        members, components, ["system"], "group_size", "asset_id"
    ).drop("system")


def compute_transitive_closure(assets: DataFrame) -> DataFrame:
    """Pair each asset with every ``ancestor_id`` other than itself and the minimum ``hops`` to it.

    Each iteration extends the frontier (the pairs at the current maximum distance) by all known
    pairs. This can only produce a duplicate pair when there is a cycle.
    """
    is_not_self = col("asset_id") != col("ancestor_id")
    links = (
        _get_parent_links(assets)
        .withColumnRenamed("up", "ancestor_id")
        .filter(is_not_self)
    )
    pairs = materialize(links.withColumn("hops", lit(1)))
    max_hops = 1
    frontier = pairs
    while not frontier.isEmpty():
        prefixes = frontier.select("asset_id", col("ancestor_id").alias("via"))
        extended = (
            join_lookup(
                prefixes,
                pairs.withColumnRenamed("asset_id", "via"),
                ["via"],
                "asset_id",
            )
            .select("asset_id", "ancestor_id", (col("hops") + max_hops).alias("hops"))
            .filter(is_not_self)
        )
        new_pairs = materialize(
            extended.join(pairs, ["asset_id", "ancestor_id"], "left_anti")
        )
        pairs = pairs.unionByName(new_pairs)
        max_hops = 2 * max_hops
        frontier = new_pairs.filter(col("hops") == max_hops)
    return pairs


def find_marked_ancestors(
    assets: DataFrame, marked: DataFrame, doublings: int
) -> DataFrame:
    """Collect each marked asset's nearest 2^``doublings`` marked ancestors into ``line``.

    Assets with no marked ancestor are omitted. Each array element has ``ancestor_id`` and ``hops``.
    ``up`` is the last ancestor if the array is full, and null otherwise. Ancestors repeat in a
    cycle. Every intermediate result has at most one row per asset.
    """
    paths = _get_parent_links(assets).join(
        marked.withColumn("is_marked", lit(True)), "asset_id", "left"
    )
    paths = materialize(paths.withColumn("hops", lit(1).cast("long")))
    unresolved_count = None
    # Skip unmarked assets. If an iteration resolves no paths, the rest are in unmarked cycles.
    while True:
        unmarked = paths.filter("is_marked IS NULL").selectExpr(
            "asset_id AS up", "struct(*) next"
        )
        joined = join_lookup(
            paths.dropna(subset="up"), unmarked, ["up"], "asset_id", "left"
        )
        prev_count = unresolved_count
        unresolved_count = joined.filter("next IS NOT NULL").count()
        if unresolved_count in (0, prev_count):
            break
        step_cols = {
            "up": expr("nvl2(next, next.up, up)"),
            "hops": expr("hops + nvl(next.hops, 0)"),
        }
        advanced = joined.withColumns(step_cols).drop("next")
        paths = materialize(paths.filter("up IS NULL").unionByName(advanced))

    nearest_sql = "array(struct(up AS ancestor_id, hops)) AS line"
    resolved = joined.filter("is_marked AND next IS NULL")
    chains = materialize(resolved.selectExpr("asset_id", "up", nearest_sql))
    extension_sql = "transform(next.line, a -> struct(a.ancestor_id, a.hops + array_max(line.hops) hops))"
    for _ in range(doublings):
        next_chains = chains.selectExpr("asset_id AS up", "struct(*) AS next")
        extended = join_lookup(
            chains, next_chains, ["up"], "asset_id", "left"
        ).selectExpr(
            "asset_id",
            "next.up",
            f"coalesce(concat(line, {extension_sql}), line) AS line",
        )
        chains = materialize(extended)
    return chains


def compute_downstream_impact(assets: DataFrame) -> DataFrame:
    """Pair each asset with every downstream asset its failure would affect, at any depth."""
    impacted = compute_transitive_closure(assets).join(assets, "asset_id")
    return impacted.select(
        col("ancestor_id").alias("source_asset_id"),
        col("asset_id").alias("impacted_asset_id"),
        "hops",
        col("asset_type").alias("impacted_asset_type"),
        col("site_id").alias("impacted_site_id"),
    )


def subtree_energy(assets: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute each asset's own energy and the total including all its descendants.

    Links within cycles are removed to leave a forest. Each cycle member then gets the totals for
    the whole cycle, since all the other members are downstream of it.
    """
    own_energy = readings.groupBy("asset_id").agg(
        F.sum("power_consumption").alias("own")
    )
    forest = materialize(
        _get_parent_links(assets)
        .join(_find_cycle_members(resolve_ancestry(assets)), "asset_id", "left")
        .join(own_energy, "asset_id", "left")
        .select(
            "asset_id",
            "loop_id",
            when(col("loop_id").isNull(), col("up")).alias("up"),
            coalesce("own", lit(0)).alias("own"),
        )
    )
    subtrees = _sum_subtrees(
        forest.selectExpr("asset_id", "up", "1L AS size", "own AS energy")
    )
    asset_groups = forest.select(
        "asset_id", "own", coalesce("loop_id", "asset_id").alias("unit")
    )
    totals = (
        asset_groups.join(subtrees, "asset_id").groupBy("unit").agg(*_subtree_totals())
    )
    return join_lookup(asset_groups, materialize(totals), ["unit"], "asset_id").select(
        "asset_id",
        (col("size") - 1).alias("descendant_count"),
        col("own").cast("double").alias("own_energy"),
        col("energy").cast("double").alias("subtree_energy"),
    )


def _subtree_totals() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("size", "energy")]


def _sum_subtrees(nodes: DataFrame) -> DataFrame:
    """Sum ``size`` and ``energy`` over each subtree of a forest without enumerating descendants.

    Invariant: each node holds the totals for the first n levels of its subtree, and ``up`` is its
    nth ancestor. Adding every node's totals to that ancestor extends the totals to 2n levels.
    """
    while not nodes.filter("up IS NOT NULL").isEmpty():
        contributions = nodes.filter("up IS NOT NULL").selectExpr(
            "up AS asset_id", "size", "energy"
        )
        next_pointers = _join_next_paths(nodes).select("asset_id", "next.up")
        nodes = materialize(
            nodes.drop("up")
            .unionByName(contributions)
            .unionByName(next_pointers, allowMissingColumns=True)
            .groupBy("asset_id")
            .agg(F.max("up").alias("up"), *_subtree_totals())
        )
    return nodes
