"""DartMinHash signatures for sparse weighted sets (Christiani, 2020).

Each element's hash seeds a unit-rate Poisson process on the (height, time) quarter-plane, whose
points the paper calls darts. A dart hits a set if its height is below the element's weight in that
set. Each dart is hashed to one signature coordinate, which keeps its earliest hit. Two sets then
match in a coordinate with probability equal to their weighted Jaccard similarity.

The plane is partitioned into regions that double in height and time, and each region into cells of
unit area. Regardless of its weights, a set therefore visits about one cell per element plus one per
required dart, rather than one per (element, coordinate) pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np

from plantroom.llm.support.arrays import mix64, parent_indices, positions

# CDF of the number of darts in a cell, which is Poisson(1).
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])
_HALF_BITS = np.uint64(32)
_HALF_MASK = np.uint64(2**32 - 1)


def compute_signatures(
    elements: np.ndarray,
    weights: np.ndarray,
    sizes: np.ndarray | list[int],
    length: int,
) -> np.ndarray:
    """Return one row of ``length`` dart hashes per set. Sets must be concatenated and non-empty."""
    if not (np.all(sizes) and np.all(np.isfinite(weights) & (weights > 0))):
        raise ValueError("each set needs elements, and each element a positive weight")
    set_idx = parent_indices(sizes)
    # Most sets fill every coordinate within this limit. The rest retry with the limit doubled.
    time_limits = length * (math.log(length) + 2) / np.bincount(set_idx, weights)
    min_times = np.full(len(sizes) * length, np.inf)
    signatures = np.zeros(len(min_times), np.uint64)
    while len(set_idx):
        for element_idx, dart_hashes, times in _generate_darts(
            elements, weights, time_limits[set_idx]
        ):
            slots = set_idx[element_idx] * length + (
                mix64(dart_hashes, 1) % np.uint64(length)
            ).astype(np.int64)
            np.minimum.at(min_times, slots, times)
            is_earliest = min_times[slots] == times
            signatures[slots[is_earliest]] = dart_hashes[is_earliest]
        needs_retry = np.isinf(min_times).reshape(-1, length).any(axis=1)[set_idx]
        elements = elements[needs_retry]
        weights = weights[needs_retry]
        set_idx = set_idx[needs_retry]
        time_limits *= 2
    return signatures.reshape(-1, length)


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one 64-bit key per LSH band. Different bands produce different keys."""
    bands = signatures.reshape(len(signatures), num_bands, -1)
    return bands.sum(axis=2, dtype=np.uint64).view(np.int64)


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, time_limits: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (element indices, hashes, times) per region for darts within weight and time limits."""
    for height_level, candidate_idx in _levels(weights, np.arange(len(elements))):
        for time_level, active_idx in _levels(time_limits, candidate_idx):
            height = 2.0**height_level
            duration = 2.0**time_level
            cell_duration = duration / height
            # Extent of each element within the region, measured in cells.
            row_limits = (
                np.minimum(weights[active_idx] - (height - 1), height) * cell_duration
            )
            column_limits = (
                np.minimum(time_limits[active_idx] - (duration - 1), duration)
                / cell_duration
            )
            row_counts = np.ceil(row_limits).astype(np.int64)
            cell_counts = row_counts * np.ceil(column_limits).astype(np.int64)
            parent_idx = parent_indices(cell_counts)
            column, row = np.divmod(positions(cell_counts), row_counts[parent_idx])
            region_hashes = mix64(elements[active_idx], height_level << 16 | time_level)
            cell_hashes = mix64(
                region_hashes[parent_idx] + (row << 32 | column).view(np.uint64)
            )

            dart_counts = np.searchsorted(_POISSON_CDF, cell_hashes / 2.0**64)
            cell_idx = parent_indices(dart_counts)
            dart_hashes = mix64(
                cell_hashes[cell_idx] + positions(dart_counts).view(np.uint64)
            )
            y = row[cell_idx] + (dart_hashes >> _HALF_BITS) / 2.0**32
            x = column[cell_idx] + (dart_hashes & _HALF_MASK) / 2.0**32
            parent_idx = parent_idx[cell_idx]
            is_hit = (y < row_limits[parent_idx]) & (x < column_limits[parent_idx])
            times = duration - 1 + x[is_hit] * cell_duration
            yield active_idx[parent_idx[is_hit]], dart_hashes[is_hit], times


def _levels(
    extents: np.ndarray, indices: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each level n (2^n - 1 to 2^(n+1) - 1) with the indices whose extents overlap it."""
    for level in count():
        indices = indices[extents[indices] > 2.0**level - 1]
        if not len(indices):
            return
        yield level, indices
