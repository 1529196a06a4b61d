"""Near-duplicate detection with locality-sensitive hashing (LSH) over DartMinHash signatures.

Two texts share an edge if the weighted or unweighted Jaccard similarity of their word shingles
meets a threshold. Groups are the connected components of that graph. Every edge is verified
exactly, and is missed only if the texts share no band in either their weighted or unweighted
signatures. With the default settings, the false negative rate is 3 in a million at a similarity of
0.8 by either measure, and far lower above it.

LSH buckets are never capped or expanded into all pairs:

1. Exact duplicates are reduced to one representative each.
2. The members of each bucket are compared with its most central member. This resolves a cluster
   of near-duplicates of any size in linear time.
3. In buckets that still contain several groups, exact bounds prune nearly all remaining pairs.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from plantroom.llm.bucket_links import (
    group_size,
    find_cross_group_edges,
    find_star_edges,
    with_summary,
)
from plantroom.llm.dart_minhash import band_keys, compute_signatures
from plantroom.llm.shingles import SimilarityConfig, WeightedSet, compute_shingles
from plantroom.llm.support.arrays import lengths_to_offsets
from plantroom.llm.support.batches import (
    Columns,
    map_texts,
    select_id_and_text,
    sanitized_text,
)
from plantroom.llm.support.components import connected_components
from plantroom.operators.skew import join_lookup
from plantroom.runtime.scratch import materialize

_ROW_KEY = ["doc_id", "text_hash"]
_SKETCH_SCHEMA = "text_hash long, fingerprint binary, n_shingles long, weight double, buckets array<long>"
_BITMAP_WORDS = 1 << 21
_SKETCH_BLOCK_BYTES = 256 << 10


def near_duplicate_groups(
    docs_df: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its group's minimum id as ``class_id`` and a ``kept`` flag.

    Matching ignores case and spacing. Texts shorter than a shingle match only exact duplicates, and
    all null, empty and blank texts form one group. Rows with a null id are dropped. When rows share
    an id, the one with the smallest text hash is used.
    """
    groups_df = _assign_groups(docs_df, similarity)
    return groups_df.select(
        "doc_id", "class_id", expr("doc_id = class_id").alias("kept")
    )


def drop_near_duplicates(
    docs_df: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per group from `near_duplicate_groups`, preserving all columns."""
    groups_df = _assign_groups(docs_df, similarity)
    keyed_df = docs_df.select(
        col("doc_id").cast("long"), _text_hash(), struct("*").alias("row")
    )
    keyed_df, duplicates_df = keyed_df.dropna(subset="doc_id"), groups_df.filter(
        "doc_id != class_id OR rows > 1"
    )
    # Most rows have neither a duplicate text nor a repeated id. Prefilter to avoid shuffling them.
    unique_df, candidates_df = (
        _prefilter_by_bitmap(keyed_df, duplicates_df, how)
        for how in ("left_anti", "left_semi")
    )
    deduped_df = candidates_df.dropDuplicates(_ROW_KEY).join(
        groups_df.filter("doc_id = class_id"), _ROW_KEY, "semi"
    )
    return unique_df.unionByName(deduped_df).select("row.*")


def _text_hash() -> Column:
    return xxhash64(sanitized_text()).alias("text_hash")


def _assign_groups(docs_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts_df = (
        select_id_and_text(docs_df).dropna(subset="doc_id").select("*", _text_hash())
    )
    sketch_fn = partial(_sketch_block, similarity)
    raw_sketches_df = map_texts(
        texts_df, sketch_fn, f"doc_id long, {_SKETCH_SCHEMA}", _SKETCH_BLOCK_BYTES
    )
    min_sketch = F.min(struct(*raw_sketches_df.columns[1:])).alias("sketch")
    by_id_df = raw_sketches_df.groupBy("doc_id").agg(
        count("*").alias("rows"), min_sketch
    )
    sketches_df = materialize(by_id_df.select("doc_id", "rows", "sketch.*"))

    fingerprint_stats_df = sketches_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("group"), group_size()
    )
    fingerprints_df = sketches_df.drop("buckets")
    exact_groups_df = materialize(
        with_summary(fingerprints_df, fingerprint_stats_df, "fingerprint").drop(
            "fingerprint"
        )
    )
    representatives_df = sketches_df.join(
        exact_groups_df.filter("doc_id = group"), "doc_id", "left_semi"
    )
    members_df = materialize(_shared_buckets(representatives_df))
    candidate_keys_df = materialize(
        exact_groups_df.join(members_df, "doc_id", "left_semi")
    )
    matched_df = (
        _prefilter_by_bitmap(texts_df, candidate_keys_df)
        .dropDuplicates(_ROW_KEY)
        .join(candidate_keys_df, _ROW_KEY)
    )
    candidates_df = materialize(
        matched_df.select("doc_id", "text", "n_shingles", "weight")
    )

    components_df = materialize(
        connected_components(find_star_edges(members_df, candidates_df, similarity))
    )
    non_centres_df = members_df.filter("doc_id != centre").selectExpr(
        "bucket", "doc_id", "doc_id AS group"
    )
    cross_edges_df = find_cross_group_edges(
        _relabel_groups(non_centres_df, components_df), candidates_df, similarity
    )
    groups_df = _relabel_groups(
        _relabel_groups(exact_groups_df, components_df),
        connected_components(cross_edges_df),
    )
    return groups_df.selectExpr("doc_id", "text_hash", "rows", "group AS class_id")


def _sketch_block(similarity: SimilarityConfig, block: pa.RecordBatch) -> Columns:
    shingles = compute_shingles(block["text"], similarity.shingle_words)
    sets = list(map(WeightedSet.of, shingles))
    keys = _compute_lsh_bands(sets, similarity)
    # The weighted and unweighted signatures are identical unless a shingle repeats.
    rows_with_repeats = [row for row, s in enumerate(sets) if s.weights.max() > 1]
    unweighted_sets = [
        WeightedSet(sets[row].elements, np.ones_like(sets[row].weights))
        for row in rows_with_repeats
    ]
    for row, unweighted_keys in zip(
        rows_with_repeats, _compute_lsh_bands(unweighted_sets, similarity)
    ):
        keys[row] = np.union1d(keys[row], unweighted_keys)
    offsets = lengths_to_offsets(list(map(len, keys))).astype(np.int32)
    buckets = pa.ListArray.from_arrays(offsets, np.concatenate(keys))
    fingerprints = list(map(xxhash.xxh3_128_digest, shingles))
    sizes = [len(s.elements) for s in sets]
    total_weights = [s.weights.sum() for s in sets]
    return (
        block["doc_id"],
        block["text_hash"],
        fingerprints,
        sizes,
        total_weights,
        buckets,
    )


def _compute_lsh_bands(
    sets: list[WeightedSet], similarity: SimilarityConfig
) -> list[np.ndarray]:
    """Return the LSH band keys of each set's signature."""
    if not sets:
        return []
    elements, weights = zip(*sets)
    sizes = list(map(len, elements))
    length = similarity.bands * similarity.band_length
    signatures = compute_signatures(
        np.concatenate(elements), np.concatenate(weights), sizes, length
    )
    return list(band_keys(signatures, similarity.bands))


def _prefilter_by_bitmap(
    df: DataFrame, ids_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Match rows to ``ids_df`` via a bounded broadcast bitmap, allowing only false positives."""
    word = pmod(xxhash64("doc_id"), lit(_BITMAP_WORDS))
    bit = expr("shiftleft(1L, pmod(hash(doc_id), 64))")
    bitmap_df = ids_df.groupBy(word.alias("word")).agg(bit_or(bit).alias("bits"))
    is_set = (word == col("word")) & (bit.bitwiseAND(col("bits")) != 0)
    return df.join(broadcast(bitmap_df), is_set, how)


def _relabel_groups(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Replace each ``group`` with its connected component id, if it has one."""
    joined_df = join_lookup(
        df, components_df.toDF("group", "component"), ["group"], "doc_id", "left"
    )
    relabelled_df = joined_df.withColumn("group", coalesce("component", "group"))
    return materialize(relabelled_df.drop("component"))


def _shared_buckets(sketches_df: DataFrame) -> DataFrame:
    """Return the members of multi-document buckets, with each bucket's ``size`` and ``centre``.

    The centre is the member with the most collisions across all its bands. In a cluster of edited
    copies, this is the one closest to the original.
    """
    members_df = sketches_df.select("doc_id", explode("buckets").alias("bucket"))
    sizes_df = members_df.groupBy("bucket").agg(group_size())
    shared_df = with_summary(members_df, sizes_df.filter("size > 1"), "bucket")
    collision_count = F.sum(col("size") - 1).over(Window.partitionBy("doc_id"))
    scored_df = materialize(
        shared_df.select("bucket", "doc_id", collision_count.alias("meetings"))
    )
    centre = max_by("doc_id", struct("meetings", "doc_id")).alias("centre")
    centres_df = scored_df.groupBy("bucket").agg(centre, group_size())
    return with_summary(scored_df.drop("meetings"), centres_df, "bucket")
