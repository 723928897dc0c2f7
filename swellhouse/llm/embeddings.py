"""Shared helpers for vector operators: embedding validation and exact cosine similarity."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

_CELLS_IN_CACHE = 1 << 14


def validate_embeddings(embeddings: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select `id`, `vector`, a `usable` flag and any extra SQL expressions.

    A row is not usable if its id is null, or its vector is null, empty or zero, or contains a null or
    non-finite component.
    """
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    is_usable = f"coalesce(vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0), false)"
    return embeddings.selectExpr(
        "bigint(vec_id) AS id",
        "embedding AS vector",
        f"{is_usable} AS usable",
        *extra_exprs,
    )


def group_by_dimension(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, "Vectors"]]:
    """Group each batch of usable rows by `vector` dimension and yield each group with its `Vectors`."""
    for batch in batches:
        dimensions = batch["vector"].value_lengths()
        for group in (
            batch.filter(pc.equal(dimensions, dimension))
            for dimension in dimensions.unique()
        ):
            yield group, Vectors(pa.chunked_array([group["vector"]]))


class Vectors:
    """Usable vectors of the same dimension, stored in double precision."""

    def __init__(self, column: pa.ChunkedArray):
        values = (
            column.combine_chunks()
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(len(column), -1)
        )
        # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt((self.values**2).sum(axis=1))

    def cosines(
        self, rows: np.ndarray, other: "Vectors", other_rows: np.ndarray | int
    ) -> np.ndarray:
        """Return the cosine similarity of each row pair. Pairs are summed independently, so equal vectors tie exactly."""
        other_rows = np.broadcast_to(other_rows, rows.shape)
        dot_products = np.empty(len(rows))
        chunk_size = 1 + _CELLS_IN_CACHE // self.values.shape[1]
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(rows), chunk_size)
        ):
            dot_products[chunk] = np.einsum(
                "ij,ij->i",
                self.values.take(rows[chunk], 0),
                other.values.take(other_rows[chunk], 0),
            )
        return dot_products / (self.norms[rows] * other.norms[other_rows])
