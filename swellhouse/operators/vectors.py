"""Nearest-neighbour search for vectors with too many dimensions for bounding boxes.

The space is partitioned into Voronoi cells around a bounded sample of the points. A query first
searches its own cell to get an upper bound on its search radius, then probes only the cells within
that radius: all of them for an exact search, or a limited number of the nearest. Distances are
computed between pairs of blocks with numpy, and dense cells are split into more blocks.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import arrow_udf, broadcast, ceil, col, count, lit, xxhash64

from swellhouse.operators.frames import with_columns, union_all
from swellhouse.operators.keyed import get_top_n_per_key
from swellhouse.storage.scratch import checkpoint

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_ROWS = 1024
BLOCK_ROWS = 2048
MAX_CELLS = 65_536

_MAX_MATRIX_ENTRIES = 2**22
_ROUNDING_MARGIN = 1e-6


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances as one matrix product. Rounding can give slightly negative values."""
    left = np.column_stack([x, (x**2).sum(axis=1), np.ones(len(x))])
    right = np.column_stack([-2 * y, np.ones(len(y)), (y**2).sum(axis=1)])
    return left @ right.T


def _find_probe_cells(
    vectors: np.ndarray, radii: np.ndarray, centres: np.ndarray, probes: int
) -> Iterator[list[int]]:
    """Yield each vector's own cell, then those of its `probes` nearest whose boundary with it is within the radius."""
    batch_size = max(1, _MAX_MATRIX_ENTRIES // len(centres))
    for start in range(0, len(vectors), batch_size):
        sq_dists = _squared_distances(vectors[start : start + batch_size], centres)
        own_cells = sq_dists.argmin(axis=1)
        centre_dists = np.sqrt(np.abs(_squared_distances(centres[own_cells], centres)))
        probe_mask = (
            sq_dists - sq_dists.min(axis=1, keepdims=True)
            < 2 * centre_dists * radii[start : start + batch_size, None]
        )
        if probes < len(centres):
            probe_mask &= (
                sq_dists <= np.partition(sq_dists, probes - 1, axis=1)[:, [probes - 1]]
            )
        probe_mask[np.arange(len(own_cells)), own_cells] = False
        yield from (
            [own_cell, *np.flatnonzero(mask)]
            for own_cell, mask in zip(own_cells, probe_mask, strict=True)
        )


def _find_nearest_in_block(queries: pa.Table, points: pa.Table, k: int) -> pa.Table:
    """Return each query's `k` nearest points in one block, limited to its search radius (`reach`)."""
    if not queries.num_rows or not points.num_rows:
        return pa.table(
            {
                "id": queries["id"][:0],
                "neighbour": points["id"][:0],
                "distance": np.empty(0),
            }
        )
    query_vectors, point_vectors = (
        _to_matrix(block["vector"].combine_chunks()) for block in (queries, points)
    )
    radii = queries["reach"].to_numpy()
    k = min(k, len(point_vectors))
    sq_dists = _squared_distances(query_vectors, point_vectors)
    query_indices = np.flatnonzero(sq_dists.min(axis=1) <= radii**2 + _ROUNDING_MARGIN)
    nearest_indices = np.argpartition(sq_dists[query_indices], k - 1, axis=1)[:, :k]
    distances = np.linalg.norm(
        query_vectors[query_indices, None] - point_vectors[nearest_indices], axis=2
    )
    matches = np.nonzero(distances <= radii[query_indices, None])
    ids = queries["id"].take(query_indices[matches[0]])
    neighbours = points["id"].take(nearest_indices[matches])
    return pa.table(
        {"id": ids, "neighbour": neighbours, "distance": distances[matches]}
    )


def _assign_cells(
    centres: Broadcast, radius: Column, probes: int = MAX_CELLS
) -> Column:
    @arrow_udf("ARRAY<INT>")
    def find_cells(vectors: pa.Array, radii: pa.Array) -> pa.Array:
        probe_cells = _find_probe_cells(
            _to_matrix(vectors), radii.to_numpy(), centres.value, probes
        )
        return pa.array(probe_cells, pa.list_(pa.int32()))

    return find_cells("vector", radius)


def _search_cells(queries: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """Return each query's nearest points in every block of its assigned `cell`."""

    def count_blocks(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy("cell").agg(
            ceil(count("*") / BLOCK_ROWS).alias(f"{side}_blocks")
        )

    # Safe to broadcast: this has at most MAX_CELLS rows.
    block_counts = broadcast(
        checkpoint(
            count_blocks(queries, "query").join(count_blocks(points, "point"), "cell")
        )
    )

    def group_by_block_pair(df: DataFrame, side: str, other_side: str) -> GroupedData:
        replicated = df.join(block_counts, "cell").selectExpr(
            *df.columns,
            f"pmod(xxhash64(id), {side}_blocks) AS {side}_block",
            f"explode(sequence(0L, {other_side}_blocks - 1)) AS {other_side}_block",
        )
        return replicated.groupBy("cell", "query_block", "point_block")

    schema = f"id {dict(queries.dtypes)['id']}, neighbour {dict(points.dtypes)['id']}, distance DOUBLE"
    cogrouped = group_by_block_pair(queries, "query", "point").cogroup(
        group_by_block_pair(points, "point", "query")
    )
    return cogrouped.applyInArrow(
        lambda left, right: _find_nearest_in_block(left, right, k), schema
    )


def find_nearest_vectors(
    queries: DataFrame,
    points: DataFrame,
    k: int,
    cell_rows: int = CELL_ROWS,
    probes: int = MAX_CELLS,
) -> DataFrame:
    """Return each query's `k` nearest points by Euclidean distance. Both inputs are (`id`, `vector`) tables.

    The result has the query's `id`, the point's id as `neighbour`, their `distance` and its `rank`.
    A query searches at most `max(probes, k)` cells. By default the search is exact.
    """
    # At most `k` points with identical vectors can appear in a query's result.
    points = checkpoint(get_top_n_per_key(points, ["vector"], ["id"], k, "copy"))
    num_cells = min(math.ceil(points.count() / cell_rows), MAX_CELLS)
    sample = (
        points.filter("copy = 1")
        .orderBy(xxhash64("vector"))
        .limit(num_cells)
        .select("vector")
        .collect()
    )
    centres = points.sparkSession.sparkContext.broadcast(
        np.array([row.vector for row in sample])
    )
    own_cell = _assign_cells(centres, lit(0.0))[0]
    points = checkpoint(with_columns(points.drop("copy"), cell=own_cell))
    queries = checkpoint(
        with_columns(queries.filter(lit(num_cells > 0)), reach="1E100", cell=own_cell)
    )

    candidates = checkpoint(_search_cells(queries, points, k))
    if len(sample) > 1:
        bounds = get_top_n_per_key(candidates, ["id"], ["distance"], k, "rank").filter(
            col("rank") == k
        )
        bounded = queries.join(bounds, "id", "left").selectExpr(
            "id", "vector", "coalesce(distance, reach) AS reach"
        )
        probe_cells = _assign_cells(
            centres, col("reach") + _ROUNDING_MARGIN, max(probes, k)
        )
        routed = checkpoint(with_columns(bounded, cells=probe_cells))
        probe_queries = with_columns(
            routed, cell="explode(slice(cells, 2, size(cells)))"
        ).drop("cells")
        candidates = union_all([candidates, _search_cells(probe_queries, points, k)])
    return get_top_n_per_key(candidates, ["id"], ["distance", "neighbour"], k, "rank")
