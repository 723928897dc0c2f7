"""Exact near-duplicate clustering of embeddings, prefiltered by tiled int8 matrix products.

Each unit vector u is stored as s*q, with q in int8 and quantisation error e = |u - s*q|. By the
Cauchy-Schwarz inequality, cos(u, v) <= s_u*s_v*dot(q_u, q_v) + e_u + e_v + e_u*e_v. Only pairs whose upper
bound reaches the threshold are recomputed in double precision, with no false negatives or false positives.

Each vector is quantised once, and only its codes are shuffled to every tile pair it belongs to. The
original vector is joined back only for tile pairs in which it still has a candidate match.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
)

from swellhouse.llm.arrays import UnionFind, concat_bytes
from swellhouse.llm.corpus import settle
from swellhouse.llm.embeddings import Vectors, validate_embeddings, group_by_dimension
from swellhouse.operators.components import connected_components
from swellhouse.operators.frames import with_columns, join_lookup, union_all
from swellhouse.session import get_shuffle_partitions

TILE_ROWS = 32_768
TILE_COMPONENTS = 1 << 22

_SMALL_TILE_ROWS = 4096
_TILE_PAIRS_PER_TASK = 4
# Sized so that a subtile's matrix product fits in the CPU cache.
_SUBTILE_ROWS = 256
# Allows for rounding error in the upper bound, which is evaluated in single precision.
_ROUNDING_MARGIN = 1e-5


def _packed_dtype(dimension: int) -> np.dtype:
    return np.dtype([("scale", "<f4"), ("error", "<f4"), ("codes", "i1", (dimension,))])


def quantise(vectors: Vectors) -> pa.Array:
    """Quantise each vector and pack its scale, error and int8 codes into a binary value."""
    unit_vectors = vectors.values / vectors.norms[:, None]
    packed = np.empty(len(unit_vectors), _packed_dtype(unit_vectors.shape[1]))
    packed["scale"] = np.abs(unit_vectors).max(axis=1) / 127
    scales = packed["scale"].astype(np.float64)[:, None]
    packed["codes"] = np.rint(unit_vectors / scales)
    packed["error"] = np.linalg.norm(unit_vectors - packed["codes"] * scales, axis=1)
    rows = pa.Array.from_buffers(
        pa.binary(packed.itemsize), len(packed), [None, pa.py_buffer(packed.tobytes())]
    )
    return rows.cast(pa.binary())


class QuantisedVectors:
    """Unit vectors unpacked into int8 `codes`, dequantisation `scales` and quantisation `errors`."""

    def __init__(self, packed: pa.Array):
        fields = concat_bytes(packed).view(
            _packed_dtype(len(packed[0].as_py()) - _packed_dtype(0).itemsize)
        )
        self.scales, self.errors, self.codes = (
            fields[name].copy() for name in fields.dtype.names
        )

    def cosine_ceilings(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return an upper bound on the cosine similarity of every (row, column) pair."""
        # BLAS has no integer matmul, but float32 represents these sums exactly below 2^24.
        dtype = np.float32 if self.codes.shape[1] * 127**2 < 2**24 else np.float64
        upper_bounds = (
            self.codes[rows].astype(dtype) @ self.codes[columns].astype(dtype).T
        )
        upper_bounds *= self.scales[rows, None].astype(dtype)
        upper_bounds *= self.scales[columns].astype(dtype)
        upper_bounds += np.outer(
            1 + self.errors[rows].astype(dtype), 1 + self.errors[columns].astype(dtype)
        )
        return upper_bounds - (1 - _ROUNDING_MARGIN)


def _iter_subtiles(tile_ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield subtile row and column indices covering two tiles' cross product, or a single tile's upper triangle."""
    rows = np.flatnonzero(tile_ids == tile_ids.min())
    columns = np.flatnonzero(tile_ids == tile_ids.max())
    for row_start in range(0, len(rows), _SUBTILE_ROWS):
        for col_start in range(
            row_start if rows[0] == columns[0] else 0, len(columns), _SUBTILE_ROWS
        ):
            yield rows[row_start : row_start + _SUBTILE_ROWS], columns[
                col_start : col_start + _SUBTILE_ROWS
            ]


def _iter_candidate_pairs(
    tile_pair: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row pairs whose upper bound reaches `threshold`, across two tiles or within a single tile."""
    quantised = QuantisedVectors(tile_pair["packed"].combine_chunks())
    for rows, columns in _iter_subtiles(tile_pair["tile"].to_numpy()):
        is_candidate = quantised.cosine_ceilings(rows, columns) >= threshold
        flat_indices = np.flatnonzero(
            np.triu(is_candidate, 1) if rows[0] == columns[0] else is_candidate
        )
        if len(flat_indices):
            yield rows[flat_indices // len(columns)], columns[
                flat_indices % len(columns)
            ]


def _filter_candidates(tile_pair: pa.Table, threshold: float) -> pa.Table:
    """Keep rows with a candidate match in this tile pair. The candidate pairs could be too numerous to emit."""
    has_candidate = np.zeros(len(tile_pair), bool)
    for left, right in _iter_candidate_pairs(tile_pair, threshold):
        has_candidate[left] = has_candidate[right] = True
    return tile_pair.filter(has_candidate)


def _verify_candidates(candidates: pa.Table, threshold: float) -> pa.Table:
    """Return each linked vector's link count (including duplicates) and union-find `root` within this tile pair."""
    ids = candidates["id"].to_numpy()
    copies = candidates["copies"].to_numpy()
    vectors = Vectors(candidates["vector"])
    link_counts = np.zeros(len(ids), np.int64)
    union_find = UnionFind(len(ids))
    for left, right in _iter_candidate_pairs(candidates, threshold):
        is_match = vectors.cosines(left, vectors, right) >= threshold
        left, right = left[is_match], right[is_match]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        union_find.link(left, right)
    return pa.table(
        {"id": ids, "links": link_counts, "root": ids[union_find.roots()]}
    ).filter(link_counts > 0)


def tile_count(
    row_count: Column, dimension: Column, tasks: int, tile_rows: int = TILE_ROWS
) -> Column:
    """Return the number of tiles for a block of `row_count` vectors of the given `dimension`.

    A vector's codes are shuffled once per tile in its block, so tiles are as large as memory allows and
    shrink only as needed to keep all `tasks` busy.
    """
    tiles_for_memory = ceil(
        greatest(row_count / tile_rows, row_count * dimension / TILE_COMPONENTS)
    )
    tiles_for_parallelism = least(
        ceil(row_count / _SMALL_TILE_ROWS),
        lit(math.isqrt(2 * _TILE_PAIRS_PER_TASK * tasks)),
    )
    return greatest(tiles_for_memory, tiles_for_parallelism)


def _compare_tiles(
    distinct_vectors: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Split each block into tiles and compare each tile with itself and every other tile in its block."""
    tasks = get_shuffle_partitions(distinct_vectors.sparkSession)
    num_tiles = tile_count(count("*"), col("block.length"), tasks, tile_rows)
    tile_counts = distinct_vectors.groupBy("block").agg(num_tiles.alias("tiles"))

    def quantise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, vectors in group_by_dimension(batches):
            yield batch.drop_columns("vector").append_column(
                "packed", quantise(vectors)
            )

    packed_schema = distinct_vectors.selectExpr(
        "block", "serial", "binary(NULL) AS packed"
    ).schema
    codes = distinct_vectors.select("block", "serial", "vector").mapInArrow(
        quantise_batches, packed_schema
    )
    tiled = with_columns(
        join_lookup(codes, settle(tile_counts), ["block"]),
        tile="pmod(xxhash64(serial), tiles)",
    )
    tile_pairs = with_columns(
        tiled, other="explode(sequence(0L, tiles - 1))"
    ).selectExpr(
        "struct(block, least(tile, other), greatest(tile, other)) AS meeting",
        "tile",
        "serial",
        "packed",
    )

    def group_by_tile_pair(df: DataFrame) -> GroupedData:
        return df.repartition(tasks, "meeting").groupBy("meeting")

    candidates = settle(
        group_by_tile_pair(tile_pairs).applyInArrow(
            lambda table: _filter_candidates(table, threshold), tile_pairs.schema
        )
    )
    candidate_groups = group_by_tile_pair(
        candidates.join(
            distinct_vectors.select("serial", "id", "copies", "vector"), "serial"
        )
    )
    return candidate_groups.applyInArrow(
        lambda table: _verify_candidates(table, threshold),
        "id LONG, links LONG, root LONG",
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    block_by: str = "label",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Link vectors with the same non-null `block_by` value and cosine similarity of at least `threshold` (up to 1).

    Returns one row per input row: `vec_id`, `n_links` to other rows, `component_id` (the minimum id in its
    connected component) and `kept` (whether it has that id). Exact duplicates are compared once. A task holds
    about two tiles regardless of block size and emits only link counts and a spanning forest.

    Rows with a null id or an invalid vector (null, zero, or with a null or non-finite component) have no
    links and are kept. Vectors of different dimensions never link. Duplicate rows link like any identical vectors;
    different vectors with the same id share their links. Other columns are ignored. Empty input gives empty output.
    """
    validated = validate_embeddings(
        embeddings, f"struct({block_by} AS label, size(embedding) AS length) AS block"
    )
    is_eligible = expr("usable AND block.label IS NOT NULL")
    distinct_vectors = validated.filter(is_eligible).groupBy("block", "vector")
    distinct_vectors = distinct_vectors.agg(
        F.min("id").alias("id"), count("*").alias("copies")
    )
    distinct_vectors = settle(
        distinct_vectors.withColumn("serial", monotonically_increasing_id())
    )

    matches = settle(_compare_tiles(distinct_vectors, threshold, tile_rows))
    link_counts = matches.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(
        matches.selectExpr("id AS source", "root AS target")
    ).toDF("id", "component")
    assignments = (
        distinct_vectors.join(link_counts, "id", "left")
        .join(components, "id", "left")
        .selectExpr(
            "block",
            "vector",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(component, id) AS component_id",
        )
    )
    eligible = validated.filter(is_eligible).join(assignments, ["block", "vector"])
    ineligible = with_columns(
        validated.filter(~is_eligible), n_links="0L", component_id="id"
    )
    result = union_all([eligible, ineligible])
    return result.selectExpr(
        "id AS vec_id", "n_links", "component_id", "id <=> component_id AS kept"
    )
