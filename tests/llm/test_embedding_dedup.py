import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from swellhouse.llm import queries
from swellhouse.llm.embedding_dedup import (
    QuantisedVectors,
    find_near_duplicate_vectors,
    quantise,
    tile_count,
)
from swellhouse.llm.embeddings import Vectors
from tests.comparison import assert_same_rows, connect, run_reference_sql
from tests.llm.corpora import EMBEDDINGS_SCHEMA, sort_rows, with_conflicting_columns


@pytest.mark.parametrize("length", [1, 3, 64, 1100])
def test_cosine_upper_bounds_are_valid_and_tight(length):
    embeddings = np.random.default_rng(length).standard_t(3, (200, length))
    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    indices = np.arange(len(embeddings))
    packed = quantise(Vectors(pa.chunked_array([list(embeddings)])))
    slack = (
        QuantisedVectors(packed).cosine_ceilings(indices, indices)
        - unit_vectors @ unit_vectors.T
    )
    assert len(packed[0].as_py()) == length + 8
    assert slack.min() >= 0
    assert np.median(slack) < 0.07


def test_tiling_skewed_label_matches_all_pairs_comparison(spark, data_dir):
    rng = np.random.default_rng(0)
    embeddings = rng.normal(size=(12, 16))[
        rng.integers(12, size=400)
    ] + 0.33 * rng.normal(size=(400, 16))
    embeddings[300:] = embeddings[rng.integers(5, size=100)]
    rows = [
        (1000 - i, vector.tolist(), int(i % 5 == 0))
        for i, vector in enumerate(embeddings)
    ]
    df = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    expected = run_reference_sql(
        connect(data_dir, {"embeddings": df.toArrow()}), "embedding_dedup"
    )
    assert 20 < sum(expected["kept"].to_pylist()) < 250
    assert_same_rows(find_near_duplicate_vectors(df, tile_rows=50), expected)


@pytest.mark.parametrize("tile_rows", [700, 2000])
def test_large_tiles_count_every_link_once(spark, tile_rows):
    rng = np.random.default_rng(1)
    embeddings = rng.normal(size=(5, 16))[
        rng.integers(5, size=1300)
    ] + 0.3 * rng.normal(size=(1300, 16))
    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    df = spark.createDataFrame(
        [(i, vector.tolist(), 0) for i, vector in enumerate(embeddings)],
        EMBEDDINGS_SCHEMA,
    )
    actual = sorted(find_near_duplicate_vectors(df, tile_rows=tile_rows).collect())
    assert [row.n_links for row in actual] == list(
        (unit_vectors @ unit_vectors.T >= 0.93).sum(axis=1) - 1
    )


def test_tile_size_is_maximised_within_memory_and_parallelism_limits(spark):
    cases = {
        (100, 64): 1,
        (12_000, 64): 3,
        (200_000, 64): 8,
        (1 << 20, 64): 32,
        (1 << 20, 4096): 1024,
    }
    blocks_df = spark.createDataFrame(list(cases), "rows LONG, length INT")
    counts_df = blocks_df.select(tile_count(col("rows"), col("length"), tasks=8))
    assert [row[0] for row in counts_df.collect()] == list(cases.values())


def test_edge_case_rows_and_cosine_threshold_boundary(spark):
    def make_unit_vector(cosine: float, sign: int) -> list[float]:
        return [cosine, sign * math.sqrt(1 - cosine**2)]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [
        (1, [1e-200, 0.0], 1),
        (2, make_unit_vector(0.93 + 1e-12, 1), 1),
        (3, make_unit_vector(0.93 - 1e-12, -1), 1),
        (4, [1e200, 0.0], 1),
    ]
    rows += [
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], None),
        (7, [1.0, 0.0, 0.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    rows += [(8, [1.0, 0.0], 2)] * 2 + [
        (10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)
    ]
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA))
    )

    expected_duplicates = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (4, 2, 1, False),
        (8, 1, 8, True),
        (8, 1, 8, True),
    ]
    expected_singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (3, 5, 6, 7, None, *range(10, 22))
    ]
    assert sort_rows(result_df.collect()) == sort_rows(
        expected_duplicates + expected_singletons
    )


def test_query_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        queries.embedding_dedup(spark, data_dir),
        run_reference_sql(connect(data_dir), "embedding_dedup"),
    )


def test_empty_input(spark):
    assert (
        find_near_duplicate_vectors(
            spark.createDataFrame([], EMBEDDINGS_SCHEMA)
        ).collect()
        == []
    )
