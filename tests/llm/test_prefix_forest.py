import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from swellhouse.llm import queries
from swellhouse.llm.embeddings import Vectors
from swellhouse.llm.prefix_forest import (
    LshForest,
    SearchConfig,
    select_probe_prefixes,
    nearest_neighbours,
    search_shards,
)
from tests.llm.corpora import EMBEDDINGS_SCHEMA, with_conflicting_columns


def brute_force_neighbors(
    embeddings: np.ndarray, query_stride: int
) -> dict[tuple[int, int], float]:
    """Map (query, neighbour) to cosine similarity for the five nearest neighbours of every `query_stride`-th row."""
    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    neighbours = {}
    for query in range(0, len(embeddings), query_stride):
        cosines = unit_vectors @ unit_vectors[query]
        cosines[query] = -2
        neighbours |= {
            (query, int(row)): cosines[row] for row in np.argsort(-cosines)[:5]
        }
    return neighbours


def test_recall_on_sample_embeddings(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").sort_by("vec_id")
    ground_truth = brute_force_neighbors(np.array(table["embedding"].to_pylist()), 50)
    rows = queries.embedding_neighbours(spark, str(data_root / "sf0.1")).collect()
    hits = [row for row in rows if (row.query_id, row.vec_id) in ground_truth]
    assert len(rows) == len(ground_truth)
    assert len(hits) >= 0.95 * len(ground_truth)
    assert [row.score for row in hits] == pytest.approx(
        [ground_truth[row.query_id, row.vec_id] for row in hits], abs=1e-14
    )


def test_full_recall_over_many_shards_and_blocks_is_exact(spark):
    embeddings = np.random.default_rng(0).normal(size=(300, 12))
    df = spark.createDataFrame(
        [(i, vector.tolist(), 0) for i, vector in enumerate(embeddings)],
        EMBEDDINGS_SCHEMA,
    )
    config = SearchConfig(recall=1, trees=4, shard_rows=70, block_rows=8)
    neighbours_df = nearest_neighbours(df.where("vec_id % 10 = 0"), df, config)
    assert [
        (row.query_id, row.vec_id) for row in sorted(neighbours_df.collect())
    ] == list(brute_force_neighbors(embeddings, 10))


def test_clustered_vectors_need_few_comparisons():
    rng = np.random.default_rng(0)
    embeddings = np.repeat(rng.normal(size=(400, 32)), 10, axis=0) + 0.2 * rng.normal(
        size=(4000, 32)
    )
    vectors = Vectors(pa.chunked_array([list(embeddings)]))
    forest = LshForest(np.arange(4000), vectors, trees=32, seed=0)
    keys = forest.keys(vectors)
    results = {
        query: forest.search(vectors, query, keys[query], query, 5, 0.95)
        for query in range(0, 4000, 40)
    }
    retrieved_pairs = {
        (query, row) for query, (rows, _, _) in results.items() for row in rows
    }
    assert len(
        retrieved_pairs & brute_force_neighbors(embeddings, 40).keys()
    ) >= 0.95 * len(retrieved_pairs)
    assert max(n_comparisons for _, _, n_comparisons in results.values()) < 100


def test_sharded_search_needs_few_probes_and_comparisons(spark):
    rng = np.random.default_rng(2)
    embeddings = np.repeat(rng.normal(size=(200, 32)), 40, axis=0) + 0.2 * rng.normal(
        size=(8000, 32)
    )
    df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(8000), "embedding": list(embeddings)})
    )
    probes = search_shards(
        df.where("vec_id % 50 = 0"), df, SearchConfig(trees=32, shard_rows=400)
    ).toPandas()
    ground_truth = brute_force_neighbors(embeddings, 50)
    probes_by_query = probes.groupby("id")
    retrieved_pairs = {
        (probe.id, vec_id) for probe in probes.itertuples() for vec_id in probe.vec_ids
    }
    assert len(retrieved_pairs & ground_truth.keys()) >= 0.95 * len(ground_truth)
    assert probes_by_query.size().mean() < 32 / 4
    assert probes_by_query.compared.sum().mean() < 0.05 * len(embeddings)


@pytest.mark.parametrize("cosine", [0.5, 0.9, 0.99])
def test_probe_prefixes_meet_target_recall(cosine):
    rng = np.random.default_rng(3)
    bit_weights = 1 << np.arange(10)[::-1]
    query_projections = rng.normal(size=10)
    neighbour_projections = cosine * query_projections + math.sqrt(
        1 - cosine**2
    ) * rng.normal(size=(20_000, 10))
    prefixes = select_probe_prefixes(query_projections, cosine, miss=0.05)
    assert np.isin((neighbour_projections > 0) @ bit_weights, prefixes).mean() >= 0.945
    assert len(prefixes) <= 1024 * (1 - cosine) ** 0.8


def test_ranking_resolves_differences_below_float32_precision():
    rng = np.random.default_rng(1)
    embeddings = rng.normal(size=64) + 1e-5 * rng.normal(size=(500, 64))
    vectors = Vectors(pa.chunked_array([list(embeddings)]))
    forest = LshForest(np.arange(500), vectors, trees=8, seed=0)
    keys = forest.keys(vectors)
    results = {
        query: forest.search(vectors, query, keys[query], query, 5, 1)
        for query in range(0, 500, 50)
    }
    assert [
        (query, row) for query, (rows, _, _) in results.items() for row in rows
    ] == list(brute_force_neighbors(embeddings, 50))


def test_edge_case_rows_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [(i, [0.3, 0.7], None) for i in range(20, 0, -1)] * 2 + [
        (None, [0.3, 0.7], 1)
    ]
    rows += [(30, [1.0, 0.0, 0.0], 1), (31, [-2.0, 0.0, 0.0], 1), (40, [1.0], 1)]
    rows += [(-i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    df = with_conflicting_columns(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA))
    neighbours_df = nearest_neighbours(
        df.where("vec_id IN (3, 30, 40, 0, -2, -4)"), df, SearchConfig(shard_rows=8)
    )
    expected_duplicates = [
        (3, rank, vec_id, pytest.approx(1))
        for rank, vec_id in enumerate([1, 2, 4, 5, 6], 1)
    ]
    assert [tuple(row) for row in sorted(neighbours_df.collect())] == [
        *expected_duplicates,
        (30, 1, 31, -1.0),
    ]


def test_empty_input(spark):
    empty_df = spark.createDataFrame([], EMBEDDINGS_SCHEMA)
    assert nearest_neighbours(empty_df, empty_df).collect() == []
