"""Exact top-k inner product search using a Voronoi kNN join (Lu et al., VLDB 2012).

An extra dimension projects all vectors onto a unit sphere, where a higher score means a smaller
distance. Pivots partition the sphere into cells. Per-cell statistics give an upper bound on the
k-th neighbor distance for each query cell, which in turn gives a lower bound on a candidate's
distance from its own pivot. Nearby query cells are grouped, and each group receives only its
candidate vectors. Each task searches a block of a group's queries against a block of its
candidates, so a skewed cell does not overload a single task.

Distances are used only for pruning, with a tolerance for rounding. Scores are exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    exists,
    explode,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    xxhash64,
)

from plantroom.llm.support.arrays import parent_indices, positions
from plantroom.llm.support.batches import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    shuffle_partitions,
    split_runs,
)
from plantroom.runtime.scratch import materialize

_PLACED = "id long, vector array<long>, cell int, distance double"
_MATCHES = "query_id long, vec_id long, score long"
_SLACK = 1e-5
_ROWS_PER_PRODUCT = 512
_LONG = np.iinfo(np.int64)


@dataclass(frozen=True)
class JoinConfig:
    """Partitioning settings, which never affect the result. Only the pivots are broadcast."""

    pivots: int = 256
    queries_per_task: int = 4096
    vectors_per_task: int = 1 << 18


def top_inner_products(
    queries: DataFrame, data: DataFrame, k: int = 10, config: JoinConfig = JoinConfig()
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and an integer ``vector``. A query never matches the row with its
    own ID, and ties go to the smaller ID. Rows with a null in the ID or vector are dropped, and
    duplicate IDs keep the lexicographically smallest vector. Short vectors are zero-padded.
    Scores that overflow are clamped to the int64 range.
    """
    queries = materialize(_prepare_vectors(queries))
    data = materialize(_prepare_vectors(data))
    projection = _SphereProjection.fit(data, config.pivots)
    broadcast = data.sparkSession.sparkContext.broadcast(projection)
    queries = _placed(queries, broadcast, is_data=False)
    data = _placed(data, broadcast, is_data=True)
    # Plan for k + 1 neighbors because one of them may be the query itself.
    routes = _RoutingTable.plan(
        projection, queries, data, k + 1, config.queries_per_task
    )
    tiles_df = _assign_tiles(queries, data, routes, config)
    sort_keys = ["is_data", "cell", "distance"]
    matches_df = map_groups(
        tiles_df, "tile", sort_keys, partial(_search_tile, broadcast, k), _MATCHES
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.selectExpr(
        "CAST(vec_id AS long) AS id", "CAST(vector AS array<long>) AS vector"
    )
    valid_df = typed_df.dropna().filter(~exists("vector", isnull))
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


@dataclass(frozen=True)
class _SphereProjection:
    """Projects vectors onto the unit sphere and stores the projected pivots."""

    width: int
    longest: float
    pivots: np.ndarray

    @classmethod
    def fit(cls, data: DataFrame, pivots: int) -> _SphereProjection:
        """Fit the projection, sampling the vectors with the lowest ID hashes as pivots."""
        squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
        max_dim, max_norm = data.agg(
            F.max(size("vector")), sqrt(F.max(squared_norm))
        ).first()
        projection = cls(max_dim or 0, max_norm or 1.0, np.empty(0))
        pivot_rows = data.orderBy(xxhash64("id")).limit(pivots).collect()
        vectors = pa.array(
            [row.vector for row in pivot_rows] or [[]], pa.list_(pa.int64())
        )
        points = np.unique(projection.data_points(projection.matrix(vectors)), axis=0)
        return cls(projection.width, projection.longest, points)

    def matrix(self, vectors: pa.ListArray) -> np.ndarray:
        """Stack vectors as rows, padded or truncated to the data dimension. Scores are unaffected."""
        truncated = pc.list_slice(vectors, 0, max(self.width, 1))
        lengths = truncated.value_lengths().to_numpy()
        matrix = np.zeros((len(vectors), max(self.width, 1)), np.int64)
        matrix[parent_indices(lengths), positions(lengths)] = (
            truncated.flatten().to_numpy()
        )
        return matrix

    def data_points(self, matrix: np.ndarray) -> np.ndarray:
        scaled = matrix / self.longest
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
        )

    def query_points(self, matrix: np.ndarray) -> np.ndarray:
        """L2-normalize queries. A zero vector maps to the origin, equidistant from all data points."""
        norms = np.linalg.norm(matrix.astype(float), axis=1, keepdims=True)
        return np.column_stack([matrix / np.maximum(norms, 1), np.zeros(len(matrix))])

    def to_pivots(self, points: np.ndarray) -> np.ndarray:
        squared_distances = (
            np.square(points).sum(axis=1, keepdims=True)
            + 1
            - 2 * points @ self.pivots.T
        )
        return np.sqrt(np.maximum(squared_distances, 0))


def _placed(df: DataFrame, shared: Broadcast, is_data: bool) -> DataFrame:
    """Add each vector's nearest pivot as its ``cell``, and its ``distance`` from that pivot."""

    def assign_cells(batches: Batches) -> Iterator[Columns]:
        projection = shared.value
        project = projection.data_points if is_data else projection.query_points
        for batch in batches:
            distances = projection.to_pivots(
                project(projection.matrix(batch["vector"]))
            )
            yield *batch.columns, distances.argmin(axis=1), distances.min(axis=1)

    return materialize(map_batches(df, assign_cells, _PLACED)).withColumn(
        "is_data", lit(is_data)
    )


@dataclass(frozen=True)
class _RoutingTable:
    """The group ID of each query cell, the query count of each group, and for each (group, cell)
    pair the pivot distance below which data vectors can be pruned."""

    group_of: np.ndarray
    group_sizes: np.ndarray
    needed_from: np.ndarray

    @classmethod
    def plan(
        cls,
        projection: _SphereProjection,
        queries: DataFrame,
        data: DataFrame,
        k: int,
        group_size: int,
    ) -> _RoutingTable:
        pivot_distances = projection.to_pivots(projection.pivots)
        counts = np.zeros(len(pivot_distances), np.int64)
        radii = np.zeros(len(pivot_distances))
        cell_stats_df = queries.groupBy("cell").agg(F.count("*"), F.max("distance"))
        for cell, count, radius in cell_stats_df.collect():
            counts[cell], radii[cell] = count, radius
        distance_rank = row_number().over(
            Window.partitionBy("cell").orderBy("distance")
        )
        nearest = (
            data.select("cell", "distance", distance_rank.alias("n"))
            .filter(f"n <= {k}")
            .toArrow()
        )

        # Upper bound on the distance from any query in a cell to its k-th nearest neighbor.
        upper_bounds = np.full(len(pivot_distances), np.inf)
        if len(nearest) >= k:
            distances_via_pivot = (
                pivot_distances[:, nearest["cell"].to_numpy()]
                + nearest["distance"].to_numpy()
            )
            upper_bounds = (
                radii + np.partition(distances_via_pivot, k - 1, axis=1)[:, k - 1]
            )
        group_ids = _group_cells(pivot_distances, counts, group_size)
        group_lower_bounds = np.full(
            (group_ids.max() + 1, len(pivot_distances)), np.inf
        )
        cell_lower_bounds = pivot_distances - (radii + upper_bounds + _SLACK)[:, None]
        np.minimum.at(
            group_lower_bounds, group_ids[counts > 0], cell_lower_bounds[counts > 0]
        )
        return cls(group_ids, np.bincount(group_ids, counts), group_lower_bounds)


def _group_cells(
    pivot_distances: np.ndarray, counts: np.ndarray, group_size: int
) -> np.ndarray:
    """Greedily group a seed cell with its nearest unassigned cells, up to ``group_size`` queries."""
    group_ids = np.zeros(len(counts), np.int64)
    unassigned = np.flatnonzero(counts)
    group = 0
    while len(unassigned):
        unassigned = unassigned[
            np.argsort(pivot_distances[unassigned[-1], unassigned], kind="stable")
        ]
        num_cells = max(
            np.searchsorted(np.cumsum(counts[unassigned]), group_size, side="right"), 1
        )
        group_ids[unassigned[:num_cells]] = group
        unassigned = unassigned[num_cells:]
        group = group + 1
    return group_ids


def _assign_tiles(
    queries: DataFrame, data: DataFrame, routes: _RoutingTable, config: JoinConfig
) -> DataFrame:
    """Replicate each group's queries and candidate vectors across the group's tiles."""

    def lookup_by_group(values: np.ndarray) -> Column:
        return lit(values.astype(np.int64))[col("group")]

    def hash_to_block(block_counts: np.ndarray) -> Column:
        return pmod(xxhash64("id"), lookup_by_group(block_counts))

    def explode_blocks(block_counts: np.ndarray) -> Column:
        return explode(sequence(lit(0), lookup_by_group(block_counts) - 1))

    grouped_queries = queries.withColumn(
        "group", lit(routes.group_of.astype(np.int32))[col("cell")]
    )
    candidates = _with_groups(data, routes)
    candidate_counts = np.zeros(len(routes.group_sizes))
    for group, count in candidates.groupBy("group").count().collect():
        candidate_counts[group] = count
    num_query_blocks = np.maximum(
        np.ceil(routes.group_sizes / config.queries_per_task), 1
    )
    min_data_blocks = shuffle_partitions(data.sparkSession) / num_query_blocks.sum()
    num_data_blocks = np.ceil(
        np.maximum(candidate_counts / config.vectors_per_task, min_data_blocks)
    )
    combined_df = grouped_queries.select(
        "*",
        hash_to_block(num_query_blocks).alias("share"),
        explode_blocks(num_data_blocks).alias("block"),
    ).unionByName(
        candidates.select(
            "*",
            explode_blocks(num_query_blocks).alias("share"),
            hash_to_block(num_data_blocks).alias("block"),
        )
    )
    return combined_df.select(
        xxhash64("group", "share", "block").alias("tile"), *data.columns
    )


def _with_groups(data: DataFrame, routes: _RoutingTable) -> DataFrame:
    """Replicate each vector to every ``group`` that needs it. There are no more groups than pivots."""
    group, cell = np.indices(routes.needed_from.shape, np.int32).reshape(2, -1)
    bounds = pa.table(
        {"group": group, "cell": cell, "least": routes.needed_from.ravel()}
    )
    joined_df = data.join(
        F.broadcast(data.sparkSession.createDataFrame(bounds)), "cell"
    )
    return joined_df.filter("distance >= least").drop("least")


def _search_tile(
    shared: Broadcast, k: int, _tile: int, batches: Batches
) -> Iterator[Columns]:
    query_batches, search = [], None
    for batch in batches:
        is_data = batch["is_data"].to_numpy(zero_copy_only=False)
        for chunk in split_runs(
            batch, is_data + np.arange(len(batch)) // _ROWS_PER_PRODUCT
        ):
            if not chunk["is_data"][0].as_py():
                query_batches.append(chunk)
            elif query_batches:
                search = search or _TopKSearch(
                    shared.value, pa.concat_batches(query_batches), k
                )
                search.visit(chunk.sort_by("id"))
    if search:
        yield search.matches()


class _TopKSearch:
    """Tracks the running top k for each query in a tile, with an extra slot for a self-match."""

    def __init__(
        self, projection: _SphereProjection, queries: pa.RecordBatch, k: int
    ) -> None:
        self._sphere = projection
        self._query_ids = queries["id"].to_numpy()
        self._queries = projection.matrix(queries["vector"])
        self._to_pivots = projection.to_pivots(projection.query_points(self._queries))
        self._scales = (
            np.linalg.norm(self._queries.astype(float), axis=1) * projection.longest
        )
        # Axis 0 holds each slot's is-empty flag, score and vector ID.
        self._best = np.ones((3, len(queries), k + 1), np.int64)

    def visit(self, batch: pa.RecordBatch) -> None:
        """Merge a batch into the top k of each unpruned query. It must be sorted by ascending ID."""
        if not len(active := np.flatnonzero(self._may_gain(batch))):
            return
        scores = _exact_products(
            self._queries[active], self._sphere.matrix(batch["vector"])
        )
        top_indices = _top_k_indices(scores, min(self._best.shape[2], len(batch)))
        candidates = (
            0 * top_indices,
            np.take_along_axis(scores, top_indices, 1),
            batch["id"].to_numpy()[top_indices],
        )
        merged = np.concatenate([self._best[:, active], candidates], axis=2)
        order = np.lexsort((merged[2], ~merged[1], merged[0]))[
            None, :, : self._best.shape[2]
        ]
        self._best[:, active] = np.take_along_axis(merged, order, axis=2)

    def matches(self) -> Columns:
        is_empty, scores, ids = self._best
        query_idx, slot_idx = np.nonzero(
            (is_empty == 0) & (ids != self._query_ids[:, None])
        )
        return (
            self._query_ids[query_idx],
            ids[query_idx, slot_idx],
            scores[query_idx, slot_idx],
        )

    def _may_gain(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return a mask of the queries whose top k this batch could improve.

        Bounds the scores by applying the triangle inequality to each cell's pivot distance range.
        """
        cells, cell_indices = np.unique(batch["cell"].to_numpy(), return_inverse=True)
        min_radii = np.full(len(cells), np.inf)
        max_radii = np.zeros(len(cells))
        np.minimum.at(min_radii, cell_indices, batch["distance"].to_numpy())
        np.maximum.at(max_radii, cell_indices, batch["distance"].to_numpy())
        pivot_distances = self._to_pivots[:, cells]
        min_distances = np.maximum(
            np.maximum(pivot_distances - max_radii, min_radii - pivot_distances).min(
                axis=1
            )
            - _SLACK,
            0,
        )
        max_scores = self._scales * (1 - np.square(min_distances) / 2 + _SLACK)
        is_empty, worst_scores, _ = self._best[:, :, -1]
        return (
            (is_empty == 1) | (max_scores >= worst_scores) | (worst_scores == _LONG.min)
        )


def _exact_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using doubles if no sum can exceed 2^53, else Python ints."""
    left = queries.astype(float)
    right = vectors.astype(float)
    if np.abs(left).sum(axis=1).max() * np.abs(right).max() < 2**52:
        return (left @ right.T).astype(np.int64)
    products = queries.astype(object) @ vectors.astype(object).T
    return np.clip(products, _LONG.min, _LONG.max).astype(np.int64)


def _top_k_indices(scores: np.ndarray, count: int) -> np.ndarray:
    """Return the column indices of each row's top ``count`` scores. Ties go to the lowest index."""
    cutoff = np.partition(scores, -count, axis=1)[:, [-count]]
    is_above = scores > cutoff
    is_tied = scores == cutoff
    remaining_slots = count - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(
        is_above | (is_tied & (is_tied.cumsum(axis=1) <= remaining_slots))
    )[1].reshape(-1, count)
