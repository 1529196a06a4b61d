"""Find exact similarity edges within buckets, without capping bucket size or listing all pairs.

Comparisons are split into *tiles*: a task indexes a small block of documents, probes the index
with another block, and emits only the edges that connect two different groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    ln,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from plantroom.llm.shingles import (
    SetIndex,
    SimilarityConfig,
    WeightedSet,
    compute_shingles,
)
from plantroom.llm.support.arrays import parent_indices
from plantroom.llm.support.batches import (
    Batches,
    Columns,
    map_groups,
    map_texts,
    split_text_blocks,
)
from plantroom.operators.skew import join_group_summary, join_lookup
from plantroom.runtime.scratch import materialize

# Approximate documents per tile on the build side (in memory) and the probe side (streamed).
HELD_PER_TILE = 128
PROBES_PER_TILE = 128

# Approximate relative width of the size bins (the "shelf" column) that subdivide a bucket.
_SHELF_WIDTH = 0.002
# Floating-point tolerance, so that a similarity equal to the threshold still passes.
_ROUNDING = 1e-9


def find_star_edges(
    members_df: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find similarity edges between each ``doc_id`` and the ``centre`` of each of its buckets."""
    pairs_df = materialize(
        members_df.filter("doc_id != centre").select("centre", "doc_id").distinct()
    )
    star_sizes_df = pairs_df.groupBy("centre").agg(group_size())
    block_id, all_block_ids = _assign_blocks("size", PROBES_PER_TILE)
    build_df = star_sizes_df.select(
        "centre", all_block_ids, expr("centre AS doc_id"), expr("centre AS group")
    )
    probe_df = with_summary(pairs_df, star_sizes_df, "centre").select(
        "*", block_id, expr("doc_id AS group")
    )
    tiles_df = _placed(build_df, False, "centre", "each").union(
        _placed(probe_df, True, "centre", "own")
    )
    return _check(tiles_df, texts, similarity)


def find_cross_group_edges(
    members_df: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find similarity edges between different ``group`` values within each ``bucket``.

    Documents in different groups can only share shingles that occur in more than one group. This
    prunes most documents, such as those that only share a license, and bounds the size of a match
    for the rest. Only sizes within that bound are compared, so an edited copy that is too far from
    its original is not compared with every other copy. ``texts`` must also have the ``n_shingles``
    and ``weight`` columns.
    """
    # Near-duplicates share a bucket in every band. Merge those buckets to avoid repeat comparisons.
    unresolved_df = (
        _filter_multi_group_buckets(members_df)
        .selectExpr("main AS bucket", "doc_id", "group")
        .distinct()
    )
    candidates_df = unresolved_df.join(
        _find_candidates(unresolved_df, texts, similarity), "doc_id"
    )
    size_bin = xxhash64("bucket", floor(ln("weight") / _SHELF_WIDTH))
    binned_df = materialize(
        candidates_df.join(texts.drop("text"), "doc_id").withColumn("shelf", size_bin)
    )
    return _check(_build_comparison_tiles(binned_df), texts, similarity)


def group_size() -> Column:
    return count("*").alias("size")


def with_summary(df: DataFrame, summary_df: DataFrame, key: str) -> DataFrame:
    """Join a per-group summary with a `group_size` column onto ``df``, handling skewed keys."""
    return join_group_summary(df, summary_df, [key], "size", "doc_id")


def _filter_multi_group_buckets(members_df: DataFrame) -> DataFrame:
    """Keep members of buckets that span multiple groups, adding the largest group as ``main``."""
    summary_df = (
        members_df.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            count("*").alias("groups"),
            max_by("group", struct("count", "group")).alias("main"),
        )
    )
    return with_summary(members_df, summary_df.filter("groups > 1"), "bucket")


def _find_candidates(
    members_df: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find documents that could match one in another group. ``stretch`` is the maximum size of
    such a match, as a multiple of the document's own size.
    """

    def explode_shingles(block: pa.RecordBatch) -> Columns:
        shingle_sets = list(
            map(
                WeightedSet.of,
                compute_shingles(block["text"], similarity.shingle_words),
            )
        )
        row_indices = parent_indices([len(s.elements) for s in shingle_sets])
        shingles = np.concatenate([s.elements for s in shingle_sets]).view(np.int64)
        shares = np.concatenate([s.shares for s in shingle_sets])
        return (
            block["doc_id"].take(row_indices),
            block["group"].take(row_indices),
            shingles,
            shares,
        )

    member_texts_df = texts.join(
        members_df.select("doc_id", "group").distinct(), "doc_id"
    )
    shingles_df = map_texts(
        member_texts_df,
        explode_shingles,
        "doc_id long, group long, shingle long, share double",
    )
    is_cross_group = (F.min("group") < F.max("group")).alias("is_mixed")
    cross_group_df = (
        shingles_df.groupBy("shingle")
        .agg(is_cross_group, group_size())
        .filter("is_mixed")
    )
    overlap_df = (
        with_summary(shingles_df.drop("group"), cross_group_df, "shingle")
        .groupBy("doc_id")
        .sum("share")
    )
    max_overlap = col("sum(share)") + 2 * _ROUNDING
    max_size_ratio = (max_overlap / similarity.threshold + max_overlap - 1).alias(
        "stretch"
    )
    return overlap_df.filter(max_overlap >= similarity.threshold).select(
        "doc_id", max_size_ratio
    )


def _build_comparison_tiles(members_df: DataFrame) -> DataFrame:
    """Tile each size bin against the size-compatible documents outside its bucket's main group."""
    size_cols = ("n_shingles", "weight")
    bins_df = members_df.groupBy("bucket", "shelf").agg(
        count("*").alias("residents"),
        *(F.min(name).alias(f"least_{name}") for name in size_cols),
        *(expr(f"max({name} * stretch) AS most_{name}") for name in size_cols),
    )
    size_filter = " OR ".join(
        f"least_{c} <= {c} * stretch AND {c} <= most_{c}" for c in size_cols
    )
    non_main_df = members_df.filter("group != bucket").drop("shelf")
    doc_bins_df = materialize(
        join_lookup(non_main_df, bins_df, ["bucket"], "doc_id").filter(size_filter)
    )
    bin_counts_df = doc_bins_df.groupBy("shelf", "residents").agg(
        count("*").alias("visitors")
    )
    both_sides_df = doc_bins_df.selectExpr(
        "shelf", "doc_id", "group", "false AS is_probe"
    ).union(members_df.selectExpr("shelf", "doc_id", "group", "true"))
    with_counts_df = with_summary(
        both_sides_df,
        bin_counts_df.selectExpr("*", "residents + visitors AS size"),
        "shelf",
    )
    build_block_id, all_build_block_ids = _assign_blocks("visitors", HELD_PER_TILE)
    probe_block_id, all_probe_block_ids = _assign_blocks("residents", PROBES_PER_TILE)
    build_df = with_counts_df.filter("NOT is_probe").select(
        "*", build_block_id, all_probe_block_ids
    )
    probe_df = with_counts_df.filter("is_probe").select(
        "*", probe_block_id, all_build_block_ids
    )
    return _placed(build_df, False, "shelf", "own", "each").union(
        _placed(probe_df, True, "shelf", "each", "own")
    )


def _assign_blocks(size_col: str, block_size: int) -> tuple[Column, Column]:
    """Return columns for a row's hashed block id and for exploding over all block ids.

    The number of blocks is the document count in ``size_col`` over ``block_size``, rounded up.
    """
    n_blocks = ceil(col(size_col) / block_size)
    block_id = pmod(xxhash64("doc_id"), n_blocks)
    return block_id.alias("own"), explode(sequence(lit(0), n_blocks - 1)).alias("each")


def _placed(df: DataFrame, is_probe: bool, *tile_cols: str) -> DataFrame:
    tile_id = xxhash64(*tile_cols).alias("tile")
    return df.select(tile_id, lit(is_probe).alias("is_probe"), "doc_id", "group")


def _check(
    tiles_df: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    tile_texts_df = join_lookup(
        tiles_df, texts.select("doc_id", "text"), ["doc_id"], "tile"
    )
    order = ["is_probe", "doc_id"]
    find_edges = partial(_find_tile_edges, similarity)
    return materialize(
        map_groups(tile_texts_df, "tile", order, find_edges, "a long, b long")
    )


def _find_tile_edges(
    similarity: SimilarityConfig, _tile: int, batches: Batches
) -> Iterator[Columns]:
    """Yield edges between groups. Groups connected by a probe are merged for later probes."""
    build_sets = []
    build_groups = []
    index = None
    edges = []
    for block in split_text_blocks(batches):
        shingle_sets = map(
            WeightedSet.of, compute_shingles(block["text"], similarity.shingle_words)
        )
        probe_flags = block["is_probe"].to_pylist()
        groups = block["group"].to_pylist()
        for is_probe, group, shingles in zip(probe_flags, groups, shingle_sets):
            if not is_probe:
                build_sets.append(shingles)
                build_groups.append(group)
                continue
            if not build_sets:
                return
            if index is None:
                index = SetIndex(build_sets)
                build_groups = np.array(build_groups)
            is_match = index.similarities(shingles) >= similarity.threshold - _ROUNDING
            if matched_groups := sorted(set(build_groups[is_match].tolist()) - {group}):
                edges += [(group, other) for other in matched_groups]
                build_groups[np.isin(build_groups, [group, *matched_groups])] = (
                    matched_groups[0]
                )
    if edges:
        yield np.array(edges).T.copy()
