"""Tests for DartMinHash similarity estimates and for duplicate groups against brute force."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from plantroom.llm import bucket_links
from plantroom.llm.dart_minhash import compute_signatures
from plantroom.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from plantroom.llm.queries import duplicate_groups
from plantroom.llm.shingles import SimilarityConfig
from plantroom.llm.support.components import connected_components
from tests.llm.corpora import documents, generate_text


def find_connected_components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_duplicate_groups(texts: dict[int, str | None]) -> dict[int, int]:
    def compute_shingle_weights(text: str | None) -> Counter:
        words = (text or "").lower().split()
        counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        return Counter(
            {shingle: 1 + math.log(count) for shingle, count in counts.items()}
        )

    def is_near_duplicate(left: Counter, right: Counter) -> bool:
        intersection = sum(
            min(left[key], right[key]) for key in left.keys() & right.keys()
        )
        jaccard = len(left.keys() & right.keys()) / len(left.keys() | right.keys())
        return (
            max(jaccard, intersection / (left.total() + right.total() - intersection))
            >= 0.8 - 1e-9
        )

    weights = {doc_id: compute_shingle_weights(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingles in weights.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    return find_connected_components(
        texts, [(a, b) for a, b in pairs if is_near_duplicate(weights[a], weights[b])]
    )


def collect_class_ids(groups_df) -> dict[int, int]:
    rows = groups_df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows)
    return {row.doc_id: row.class_id for row in rows}


@pytest.mark.parametrize(
    ("size", "scale"), [(2, 1.0), (40, 0.001), (40, 500.0), (5000, 1.0)]
)
def test_signature_match_rate_estimates_weighted_jaccard_similarity(size, scale):
    weights = np.random.default_rng(size).uniform(0.1, 3, (2, size)) * scale
    elements = np.tile(np.arange(size, dtype=np.uint64), 2)
    left, right = compute_signatures(elements, weights.ravel(), [size, size], 4096)
    exact_similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert np.mean(left == right) == pytest.approx(exact_similarity, abs=0.03)
    assert np.array_equal(
        compute_signatures(elements[:size], weights[0], [size], 4096)[0], left
    )


def test_connected_components_of_chains_stars_and_cycles(spark, few_heavy_keys):
    edges = [(n, n + 1) for n in range(40)] + [(500, n) for n in range(100, 160)]
    edges += [(900, 901), (901, 902), (902, 900), (900, 901)]
    components_df = connected_components(
        spark.createDataFrame([*edges, (7000, 7000)], "a long, b long")
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(components_df.collect()) == sorted(expected.items())


def test_sample_groups_match_brute_force(spark, sample_folder, sample_documents):
    texts = dict(sample_documents.select("doc_id", "text").collect())
    assert collect_class_ids(
        duplicate_groups(spark, sample_folder)
    ) == brute_force_duplicate_groups(texts)


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(bands=8, band_length=1)]
)
def test_finds_all_duplicates_in_skewed_buckets(
    spark, monkeypatch, few_heavy_keys, similarity
):
    monkeypatch.setattr(bucket_links, "HELD_PER_TILE", 7)
    monkeypatch.setattr(bucket_links, "PROBES_PER_TILE", 11)
    rng = random.Random(5)
    base_words = generate_text(0, 100).split()
    chain_words = generate_text(1, 400).split()

    def make_variant(num_edits: int) -> str:
        positions = rng.sample(range(100), num_edits)
        return " ".join(
            f"x{rng.random()}" if n in positions else w
            for n, w in enumerate(base_words)
        )

    variants = [make_variant(rng.randint(1, 3)) for _ in range(50)]
    chain = [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 10)]
    boilerplate = [
        f"{generate_text(2, 80)} {generate_text(n // 2 + 9, 25)} end{n}"
        for n in range(60)
    ]
    texts = dict(enumerate(rng.sample(variants + chain + boilerplate, 140)))
    class_ids = collect_class_ids(
        near_duplicate_groups(documents(spark, texts.items()), similarity)
    )
    assert class_ids == brute_force_duplicate_groups(texts)
    assert 30 < len(set(class_ids.values())) < 100


def test_cluster_with_many_dissimilar_variants_scales_linearly(spark, monkeypatch):
    rng = random.Random(1)
    base_words = generate_text(0, 200).split()
    row_counts = []
    original_check = bucket_links._check

    def make_variant(doc_id: int) -> str:
        positions = rng.sample(range(200), doc_id % 9)
        return " ".join(
            f"x{doc_id}" if n in positions else word
            for n, word in enumerate(base_words)
        )

    def check_spy(tiles_df, *args):
        row_counts.append(tiles_df.count())
        return original_check(tiles_df, *args)

    monkeypatch.setattr(bucket_links, "_check", check_spy)
    monkeypatch.setattr(bucket_links, "HELD_PER_TILE", 1)
    class_ids = collect_class_ids(
        near_duplicate_groups(
            documents(spark, [(n, make_variant(n)) for n in range(900)])
        )
    )
    assert (
        all(class_ids[n] == 0 for n in range(900) if n % 9 <= 4)
        and len(set(class_ids.values())) > 200
    )
    # Comparing each dissimilar variant with the whole cluster would check over 100,000 texts.
    assert sum(row_counts) < 10 * 900


def test_groups_texts_that_differ_only_in_repeat_count(spark):
    repeat_counts = [(1, 2), (1, 3), (1, 10), (2, 40)] * 10
    texts = {
        2 * n + side: " ".join([generate_text(n, 60)] * count)
        for n, pair in enumerate(repeat_counts)
        for side, count in enumerate(pair)
    }
    class_ids = collect_class_ids(
        near_duplicate_groups(documents(spark, texts.items()))
    )
    assert len(set(class_ids.values())) == len(repeat_counts)
    assert class_ids == brute_force_duplicate_groups(texts)


def test_deduplication_handles_threshold_boundary_and_edge_cases(spark):
    words = [f"w{n}" for n in range(104)]
    long_text = generate_text(3, 30_000)
    other_words = [f"v{n}" for n in range(104)]
    rows = [
        *[(1, " ".join(words)), (2, " ".join(words[:84]))],
        *[(3, " ".join(other_words)), (4, " ".join(other_words[:83]))],
        *[(5, None), (6, ""), (7, " \n")],
        *[(8, "Two  words"), (8, "Two  words"), (9, "two words"), (10, "words two")],
        *[(11, long_text), (12, f"{long_text} and more"), (None, "no id")],
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        1,
        3,
        4,
        5,
        8,
        10,
        11,
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
