"""Approximate nearest neighbour search by cosine similarity, using an LSH forest.

Each tree is a sorted array of long random-hyperplane hashes (Bawa et al., "LSH Forest", 2005). A query
starts at its longest matching prefix, then shortens the prefix in all trees together, one bit at a time.
It stops once any vector closer than its current neighbours would have been found with the target probability
(Aumüller et al., "PUFFINN", 2019). The recall guarantee therefore holds for any data distribution:
searches stop early on clustered vectors and scan more candidates on unclustered ones.

All trees share their first few bits, and the forest is sharded by that prefix. A query first searches
the shard for its own prefix. Those results bound the distance to its true neighbours, so it then probes
only the prefixes that are likely to contain a closer vector.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, lit
from pyspark.sql.pandas.types import from_arrow_schema

from swellhouse.llm.arrays import concat_ranges
from swellhouse.llm.corpus import settle
from swellhouse.llm.embeddings import Vectors, validate_embeddings, group_by_dimension
from swellhouse.operators.frames import with_columns, join_lookup
from swellhouse.operators.keyed import get_first_per_key, get_top_n_per_key
from swellhouse.session import get_shuffle_partitions

HASH_BITS = 32

# Offsets to subtract from a span's start and exclusive end to index the keys just outside it.
_OUTER_NEIGHBOUR_OFFSETS = np.array([[1], [0]])

# A query near a prefix boundary gets a loose initial bound, so probe this many prefixes first to tighten it.
_NEXT_PREFIXES = 4

_PREFIX_KEY = ["length", "prefix"]
_SHARD_KEY = [*_PREFIX_KEY, "part"]
_SHARD_RESULT_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "vec_ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
        "compared": pa.int64(),
    }
)


@dataclass(frozen=True)
class SearchConfig:
    """Search targets and LSH forest layout settings."""

    count: int = 5
    recall: float = 0.95
    """Minimum probability of finding each true neighbour; 1 makes the search exact."""
    trees: int = 128
    shard_rows: int = 16_384
    """Prefixes with more vectors than this are salted by id, so duplicate vectors cannot cause task skew."""
    block_rows: int = 16_384
    """Approximate number of a shard's queries processed per task."""
    seed: int = 0


class LshForest:
    """LSH trees for one shard of vectors, concatenated into a single sorted array of `tree << 32 | hash`."""

    def __init__(self, ids: np.ndarray, vectors: Vectors, trees: int, seed: int):
        self._ids, self._vectors = ids, vectors
        self._rough_units = (vectors.values / vectors.norms[:, None]).astype(np.float32)
        self._planes = np.random.default_rng(seed).standard_normal(
            (trees, vectors.values.shape[1], HASH_BITS), "f4"
        )
        keys = self.keys(vectors).T
        order = np.argsort(keys, axis=1)
        self._keys = np.take_along_axis(keys, order, axis=1).ravel()
        self._rows = order.ravel()

    def keys(self, vectors: Vectors) -> np.ndarray:
        """Compute each vector's hash key in each tree."""
        values = vectors.values.astype(np.float32)
        hashes = [
            np.packbits(values @ planes > 0).view(">u4") for planes in self._planes
        ]
        return (
            np.arange(len(hashes))[:, None] << HASH_BITS | np.array(hashes, np.int64)
        ).T

    def _ascend(self, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each prefix length and the rows newly matched in any tree, from the longest match up to the roots."""
        spans = np.tile(np.searchsorted(self._keys, keys), (2, 1))
        shift = 0
        while shift <= HASH_BITS:
            # A span can only grow if the adjacent key in sort order shares the shorter prefix.
            differences = (
                self._keys.take(spans - _OUTER_NEIGHBOUR_OFFSETS, mode="clip") ^ keys
            )
            shift = min(max(shift, int(differences.min()).bit_length()), HASH_BITS)
            can_grow = differences >> shift == 0
            expanded = spans.copy()
            expanded[can_grow] = np.searchsorted(
                self._keys,
                ((keys >> shift) + 1 - _OUTER_NEIGHBOUR_OFFSETS)[can_grow] << shift,
            )
            yield HASH_BITS - shift, self._rows[
                concat_ranges(
                    np.minimum(spans, expanded)[can_grow],
                    abs(expanded - spans)[can_grow],
                )
            ]
            spans, shift = expanded, shift + 1

    def search(
        self,
        queries: Vectors,
        query_index: int,
        keys: np.ndarray,
        query_id: int,
        k: int,
        recall: float,
        min_score: float = -2,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and cosine similarities of a query's top `k` matches, and the number of vectors compared.

        Candidates are scored in single precision. Those within rounding error of the top `k` are then re-ranked
        exactly, with ties broken by smallest id. `min_score` is a known lower bound used to prune candidates.
        """
        unit_query = (queries.values[query_index] / queries.norms[query_index]).astype(
            np.float32
        )
        tolerance = 2 * (len(unit_query) + 2) * np.finfo(np.float32).eps
        unseen = self._ids != query_id
        rows = self._rows[:0]
        approx_scores = unit_query[:0]
        num_compared = 0
        for prefix_bits, matched_rows in self._ascend(keys):
            unseen_before = unseen.copy()
            unseen[matched_rows] = False
            new_rows = np.flatnonzero(unseen_before != unseen)
            rows = np.concatenate([rows, new_rows])
            approx_scores = np.concatenate(
                [approx_scores, self._rough_units.take(new_rows, 0) @ unit_query]
            )
            num_compared += len(new_rows)
            threshold = (
                max(
                    min_score,
                    (
                        np.partition(approx_scores, -k)[-k]
                        if len(approx_scores) >= k
                        else min_score
                    ),
                )
                - tolerance
            )
            rows = rows[approx_scores >= threshold]
            approx_scores = approx_scores[approx_scores >= threshold]
            if _miss_probability(threshold, prefix_bits, len(keys)) < 1 - recall:
                break
        ids = self._ids[rows]
        scores = self._vectors.cosines(rows, queries, query_index)
        top_k = np.lexsort([ids, -scores])[:k]
        return ids[top_k], scores[top_k], num_compared


def _miss_probability(cosine: float, prefix_bits: int, trees: int) -> float:
    """Return the probability that a vector with similarity `cosine` fails to match the query's prefix in every tree."""
    collision_prob = 1 - math.acos(min(max(cosine, -1.0), 1.0)) / math.pi
    return (1 - collision_prob**prefix_bits) ** trees


def select_probe_prefixes(
    projections: np.ndarray, cosine: float, miss: float, max_probes: int | None = None
) -> np.ndarray:
    """Select prefixes that contain a vector with similarity `cosine` or higher, with failure probability `miss`.

    `projections` are the normalized query's projections for the prefix's Gaussian hyperplanes. The larger a
    projection's magnitude, the less likely a neighbour differs in that bit. The least likely prefixes are
    pruned after each bit. If `max_probes` is set, at most that many of the most likely prefixes are returned.
    """
    cotangent = max(cosine, 0) / math.sqrt(max(1 - cosine**2, np.finfo(float).eps))
    prefixes = np.zeros(1, np.int64)
    probs = np.ones(1)
    for prefix_bits, projection in enumerate(projections, 1):
        flip_prob = math.erfc(abs(projection) * cotangent / math.sqrt(2)) / 2
        prefixes = np.concatenate(
            [2 * prefixes + (projection > 0), 2 * prefixes + (projection <= 0)]
        )
        probs = np.concatenate([probs * (1 - flip_prob), probs * flip_prob])
        order = np.argsort(-probs)
        preceding_mass = np.cumsum(probs[order]) - probs[order]
        selected = order[
            (preceding_mass < 1 - miss * prefix_bits / len(projections)) | (miss == 0)
        ][:max_probes]
        prefixes = prefixes[selected]
        probs = probs[selected]
    return prefixes


def _with_projection_column(
    df: DataFrame,
    prefix_bits: int,
    seed: int,
    name: str,
    data_type: str,
    column_fn: Callable,
) -> DataFrame:
    """Add a column computed by `column_fn` from each batch and its unit vectors' shared hyperplane projections."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, vectors in group_by_dimension(batches):
            planes = np.random.default_rng([seed, 1]).standard_normal(
                (vectors.values.shape[1], prefix_bits)
            )
            yield batch.append_column(
                name,
                pa.array(
                    column_fn(batch, vectors.values @ planes / vectors.norms[:, None])
                ),
            )

    return df.mapInArrow(project, df.withColumn(name, lit(None).cast(data_type)).schema)


def _probe_shards(
    probes: DataFrame, shards: DataFrame, config: SearchConfig, recall: float
) -> DataFrame:
    """Return the matching `vec_ids`, their `scores` and the `compared` count for each query and probed shard."""

    def search_shard(queries: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(queries) or not len(shard):
            return _SHARD_RESULT_SCHEMA.empty_table()
        forest = LshForest(
            shard["id"].to_numpy(), Vectors(shard["vector"]), config.trees, config.seed
        )
        ids = queries["id"].to_numpy()
        min_scores = queries["floor"].to_pylist()
        query_vectors = Vectors(queries["vector"])
        results = (
            forest.search(
                query_vectors, i, keys, ids[i], config.count, recall, min_scores[i]
            )
            for i, keys in enumerate(forest.keys(query_vectors))
        )
        return pa.table(
            [ids, *map(list, zip(*results, strict=True))], schema=_SHARD_RESULT_SCHEMA
        )

    block_counts = settle(
        probes.groupBy(*_SHARD_KEY).agg(
            ceil(F.count("*") / config.block_rows).alias("blocks")
        )
    )
    group_key = [*_SHARD_KEY, "block"]
    num_partitions = get_shuffle_partitions(probes.sparkSession)
    queries, vectors = (
        with_columns(join_lookup(df, block_counts, _SHARD_KEY), block=block_expr)
        .drop("blocks")
        .repartition(num_partitions, *group_key)
        for df, block_expr in (
            (probes, "pmod(hash(id), blocks)"),
            (shards, "explode(sequence(0L, blocks - 1))"),
        )
    )
    cogrouped = queries.groupBy(*group_key).cogroup(vectors.groupBy(*group_key))
    return settle(
        cogrouped.applyInArrow(search_shard, from_arrow_schema(_SHARD_RESULT_SCHEMA))
    )


def _get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    deduplicated = get_first_per_key(
        validate_embeddings(embeddings).where("usable"), ["id"], ["vector"]
    )
    return settle(deduplicated.selectExpr("id", "vector", "size(vector) AS length"))


def search_shards(
    queries: DataFrame, embeddings: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return one row per query `id` and probed shard, with the top `vec_ids`, their `scores` and the `compared` count."""
    query_df = _get_valid_vectors(queries)
    index_df = _get_valid_vectors(embeddings)
    prefix_bits = (index_df.count() // config.shard_rows).bit_length()
    # Split the allowed miss probability between prefix selection and the search within each shard.
    miss = (1 - config.recall) / (2 if prefix_bits else 1)

    def with_prefix(df: DataFrame) -> DataFrame:
        bit_weights = 1 << np.arange(prefix_bits)[::-1]
        return _with_projection_column(
            df,
            prefix_bits,
            config.seed,
            "prefix",
            "LONG",
            lambda _, projections: (projections > 0) @ bit_weights,
        )

    def assign_shard(df: DataFrame) -> DataFrame:
        return with_columns(
            df.join(part_counts, _PREFIX_KEY), part="pmod(xxhash64(id), parts)"
        ).drop("parts")

    query_df = with_prefix(query_df)
    index_df = settle(with_prefix(index_df))
    part_counts = settle(
        index_df.groupBy(*_PREFIX_KEY).agg(
            ceil(F.count("*") / config.shard_rows).alias("parts")
        )
    )
    results = _probe_shards(
        with_columns(assign_shard(query_df), floor="-2D"),
        assign_shard(index_df),
        config,
        1 - miss,
    )
    query_df = with_columns(
        query_df.withColumnRenamed("prefix", "home"),
        tried="CAST(array() AS ARRAY<LONG>)",
    )

    def select_batch_prefixes(
        max_probes: int, batch: pa.RecordBatch, projections: np.ndarray
    ) -> list[np.ndarray]:
        min_scores = batch["floor"].to_pylist()
        return [
            select_probe_prefixes(*query, miss, max_probes)
            for query in zip(projections, min_scores, strict=True)
        ]

    for max_probes in sorted(
        {min(_NEXT_PREFIXES, 1 << prefix_bits), 1 << prefix_bits} - {1}
    ):
        min_scores = _rank_neighbours(results, config.count).where(
            col("rank") == config.count
        )
        bounded = query_df.join(
            min_scores.selectExpr("query_id AS id", "score AS floor"), "id", "left"
        ).fillna(-2.0, "floor")
        routed = settle(
            _with_projection_column(
                bounded,
                prefix_bits,
                config.seed,
                "likely",
                "ARRAY<LONG>",
                partial(select_batch_prefixes, max_probes),
            )
        )
        probes = with_columns(
            routed, prefix="explode(array_except(likely, tried))"
        ).drop("likely", "tried")
        probes = with_columns(
            probes.join(part_counts, _PREFIX_KEY),
            part="explode(sequence(0L, parts - 1))",
        )
        new_probes = probes.where(
            "prefix <> home OR part <> pmod(xxhash64(id), parts)"
        ).drop("home", "parts")
        results = results.unionByName(
            _probe_shards(new_probes, assign_shard(index_df), config, 1 - miss)
        )
        query_df = with_columns(routed, tried="likely").drop("likely", "floor")
    return results


def _rank_neighbours(shard_results: DataFrame, k: int) -> DataFrame:
    candidates = shard_results.selectExpr(
        "id AS query_id", "inline(arrays_zip(vec_ids, scores)) AS (vec_id, score)"
    )
    return get_top_n_per_key(
        candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )


def nearest_neighbours(
    queries: DataFrame, embeddings: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each query's nearest neighbours, excluding itself, as `query_id`, `rank`, `vec_id` and exact `score`.

    All embeddings are indexed, and ties are broken by smallest id. Rows with a null id or an invalid vector
    (null, zero, or with a null or non-finite component) are excluded, and only vectors of the same dimension
    are compared. Rows are deduplicated by id, keeping the smallest vector. A query with fewer than `config.count`
    candidates returns them all, so empty input produces no rows. Other columns are ignored.
    """
    ranked = _rank_neighbours(search_shards(queries, embeddings, config), config.count)
    return ranked.select("query_id", "rank", "vec_id", "score")
