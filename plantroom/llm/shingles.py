"""Weighted sets of word shingles and their exact Jaccard similarity."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from plantroom.llm.support.arrays import mix64, parent_indices, positions, run_starts
from plantroom.llm.support.words import split_words

_MULTIPLIER = np.uint64(0xD1342543DE82EF95)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, similarity threshold and LSH banding for near-duplicate detection."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_length: int = 5


class WeightedSet(NamedTuple):
    """Distinct shingles in ascending order. A shingle that occurs n times has weight 1 + ln n."""

    elements: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, shingles: bytes) -> WeightedSet:
        hashes = np.frombuffer(shingles, np.uint64)
        starts = run_starts(hashes)
        return cls(hashes[starts], 1 + np.log(np.diff(starts, append=len(hashes))))

    @property
    def shares(self) -> np.ndarray:
        """Upper bound on each shingle's contribution to the similarity with another set."""
        return np.maximum(self.weights / self.weights.sum(), 1 / len(self.weights))


def compute_shingles(texts: pa.Array, width: int) -> list[bytes]:
    """Return the sorted 64-bit hashes of each text's lowercased shingles of ``width`` words.

    A text with fewer words, including an empty one, produces a single shingle.
    """
    words = split_words(texts)
    encoded = words.values.dictionary_encode()
    vocabulary = (
        pc.utf8_lower(encoded.dictionary)
        .cast(pa.binary())
        .to_numpy(zero_copy_only=False)
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    hashes = hashes[encoded.indices.to_numpy()]
    windows = _hash_windows(hashes, width)

    def get_shingles(start: int, end: int) -> np.ndarray:
        if end - start < width:
            return _hash_windows(hashes[start:end], end - start)
        return np.sort(windows[start : end - width + 1])

    return [
        get_shingles(start, end).tobytes()
        for start, end in pairwise(words.offsets.to_pylist())
    ]


def _hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    windows = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for shift in range(width):
        windows = windows * _MULTIPLIER + hashes[shift : shift + len(windows)]
    return mix64(windows)


class SetIndex:
    """An inverted index over a small number of weighted sets."""

    def __init__(self, sets: Sequence[WeightedSet]) -> None:
        elements = np.concatenate([weighted_set.elements for weighted_set in sets])
        order = np.argsort(elements, kind="stable")
        self._elements = elements[order]
        self._weights = np.concatenate([weighted_set.weights for weighted_set in sets])[
            order
        ]
        self._sizes = np.array([len(weighted_set.elements) for weighted_set in sets])
        self._owners = parent_indices(self._sizes)[order]
        self._totals = np.bincount(self._owners, self._weights)

    def similarities(self, query: WeightedSet) -> np.ndarray:
        """Return the greater of weighted and unweighted Jaccard similarity to each indexed set."""
        starts = np.searchsorted(self._elements, query.elements)
        match_counts = (
            np.searchsorted(self._elements, query.elements, side="right") - starts
        )
        postings = np.repeat(starts, match_counts) + positions(match_counts)
        min_weights = np.minimum(
            self._weights[postings], np.repeat(query.weights, match_counts)
        )
        overlap_weight = np.bincount(
            self._owners[postings], min_weights, len(self._sizes)
        )
        overlap_count = np.bincount(self._owners[postings], minlength=len(self._sizes))
        return np.maximum(
            overlap_weight / (self._totals + query.weights.sum() - overlap_weight),
            overlap_count / (self._sizes + len(query.elements) - overlap_count),
        )
