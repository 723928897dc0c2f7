"""Test the generic operators against brute-force results on data with skewed keys or dense clusters."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from swellhouse.operators.asof import asof_join
from swellhouse.operators.components import connected_components
from swellhouse.operators.frames import join_lookup
from swellhouse.operators.intervals import find_overlapping_pairs
from swellhouse.operators.keyed import get_latest_per_key
from swellhouse.operators.neighbours import PointIndex, z_order
from swellhouse.operators.ranking import (
    compute_exact_quantiles,
    with_row_index,
    with_ranks,
)
from swellhouse.operators.series import (
    SeriesMax,
    Next,
    Previous,
    Series,
    SumAfter,
    SumBefore,
)
from swellhouse.operators.stretches import sessionize_events, with_trailing_totals
from swellhouse.operators.vectors import find_nearest_vectors
from tests.rows import at, make_df, collect_tuples
from tests.settings import configured


@pytest.fixture
def rng():
    return random.Random(7)


def skewed_keys(rng, count):
    return [
        rng.choice(["hot", "hot", "hot", "warm", f"cold {rng.randrange(9)}"])
        for _ in range(count)
    ]


def test_get_latest_per_key_keeps_entire_latest_row(spark):
    df = make_df(
        spark,
        "k INT, loaded INT, id INT, v INT",
        [(1, 2, 1, None), (1, 1, 9, 5), (1, 2, 0, 6), (1, 2, 1, None)],
    )
    assert collect_tuples(get_latest_per_key(df, ["k"], ["loaded", "id"])) == [
        (1, 2, 1, None)
    ]


def test_scans_match_brute_force(spark, rng, either_scan):
    keys = [*skewed_keys(rng, 300), None, None]
    rows = [
        (key, step, rng.randrange(99) if rng.random() < 0.06 else None)
        for step, key in enumerate(keys)
    ]
    scanned_df = Series(["k"], ["step"], len(rows)).scan(
        make_df(spark, "k STRING, step INT, v LONG", rows),
        previous=Previous("v"),
        following=Next("v"),
        greatest=SeriesMax("v"),
        before=SumBefore("v"),
        after=SumAfter("v"),
    )
    expected = set()
    for key, step, value in rows:
        earlier = [v for k, s, v in rows if k == key and s < step and v is not None]
        later = [v for k, s, v in rows if k == key and s > step and v is not None]
        max_value = max(
            (v for k, _, v in rows if k == key and v is not None), default=None
        )
        adjacent_values = (
            earlier[-1] if earlier else None,
            later[0] if later else None,
        )
        expected.add(
            (key, step, value, *adjacent_values, max_value, sum(earlier), sum(later))
        )
    assert sorted(collect_tuples(scanned_df), key=str) == sorted(expected, key=str)


def test_asof_join_is_inclusive_backwards_and_strict_forwards(spark, rng, either_scan):
    left_rows = [(key, rng.randrange(60)) for key in skewed_keys(rng, 200)]
    right_rows = sorted({(key, rng.randrange(60)) for key in skewed_keys(rng, 25)})
    joined_df = asof_join(
        make_df(spark, "k STRING, t INT", left_rows),
        make_df(spark, "k STRING, t INT", right_rows),
        Series(["k"], ["t"], 300),
    )
    expected = [
        (
            key,
            time,
            max((t for k, t in right_rows if k == key and t <= time), default=None),
            min((t for k, t in right_rows if k == key and t > time), default=None),
        )
        for key, time in sorted(left_rows)
    ]
    assert collect_tuples(joined_df, "k", "t", "before.t", "after.t") == expected


def test_tied_values_get_same_rank(spark, rng, either_scan):
    rows = [(key, rng.randrange(20)) for key in skewed_keys(rng, 150)]
    expected = []
    for key, value in sorted(rows):
        smaller_values = [v for k, v in rows if k == key and v < value]
        expected.append(
            (key, value, len(smaller_values) + 1, len(set(smaller_values)) + 1)
        )
    assert (
        collect_tuples(
            with_ranks(make_df(spark, "k STRING, v INT", rows), ["k"], ["v"])
        )
        == expected
    )


def test_row_index_is_contiguous(spark):
    indexed_df, count = with_row_index(
        spark.range(0, 5000, 1, 5).selectExpr("-id AS v"), ["v"]
    )
    assert count == 5000
    assert indexed_df.filter("position <> v + 4999").isEmpty()


def test_quantiles_interpolate_like_numpy(spark, rng, either_scan):
    rows = [(key, rng.choice([None, *range(15)])) for key in skewed_keys(rng, 200)] + [
        ("single", 3),
        ("empty", None),
    ]
    result = compute_exact_quantiles(
        make_df(spark, "k STRING, v DOUBLE", rows),
        ["k"],
        "v",
        {"low": 0.25, "high": 0.9},
    ).collect()
    assert {row.k for row in result} == {
        key for key, value in rows if value is not None
    }
    for row in result:
        values = [value for key, value in rows if key == row.k and value is not None]
        assert [row.value_count, row.low, row.high] == pytest.approx(
            [len(values), *np.quantile(values, [0.25, 0.9])]
        )


def test_sessions_split_only_when_gap_is_exceeded(spark, either_scan):
    events_df = make_df(
        spark,
        "k INT, t TIMESTAMP_NTZ",
        [(1, at(h)) for h in (0, 0.5, 3.5, 6.5, 9.5001, 20)] + [(2, at(8))],
    )
    assert collect_tuples(sessionize_events(events_df, ["k"], "t", 3)) == [
        (1, at(0), at(6.5), 4),
        (1, at(9.5001), at(9.5001), 1),
        (1, at(20), at(20), 1),
        (2, at(8), at(8), 1),
    ]


def test_trailing_totals_keep_precision_after_outlier(spark, rng, either_scan):
    key_timestamps = sorted(
        {(key, at(rng.randrange(1, 96) / 4)) for key in skewed_keys(rng, 200)}
        | {("hot", at(0))}
    )
    rows = [
        (key, time, 1e36 if time == at(0) else rng.random())
        for key, time in key_timestamps
    ]
    result = with_trailing_totals(
        make_df(spark, "k STRING, t TIMESTAMP_NTZ, v DOUBLE", rows), ["k"], "t", "v", 3
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        window_values = [
            v
            for k, t, v in rows
            if k == row.k and row.t - timedelta(hours=3) <= t < row.t
        ]
        assert (row.trailing_count, row.trailing_sum) == (
            len(window_values),
            pytest.approx(sum(window_values), rel=1e-12),
        )


def test_overlaps_include_unbounded_empty_and_reversed_intervals(spark, rng):
    def random_bound():
        return rng.choice(
            [None, *[at(rng.randrange(12) * scale) for scale in (1e-4, 1, 1, 1, 9000)]]
        )

    rows = [
        (key, row_id, random_bound(), random_bound())
        for row_id, key in enumerate(skewed_keys(rng, 120))
    ]
    pairs_df = find_overlapping_pairs(
        make_df(spark, "k STRING, n INT, a TIMESTAMP_NTZ, b TIMESTAMP_NTZ", rows),
        ["k"],
        "n",
        "a",
        "b",
    )

    def is_before(start, end):
        return start is None or end is None or start < end

    assert collect_tuples(
        pairs_df, "least(first.n, second.n)", "greatest(first.n, second.n)"
    ) == [
        (left[1], right[1])
        for left, right in combinations(rows, 2)
        if left[0] == right[0]
        and is_before(left[2], right[3])
        and is_before(right[2], left[3])
    ]


def test_connected_components_of_chain_star_and_ring(spark, rng):
    nodes = list(range(400))
    rng.shuffle(nodes)
    chain = nodes[:250]
    star = nodes[250:380]
    ring = nodes[380:399]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((star[0], leaf) for leaf in star),
        *zip(ring, ring[1:] + ring[:1], strict=True),
    ]
    components_df = connected_components(
        make_df(spark, "source INT, target INT", edges + edges[:9])
    )
    assert collect_tuples(components_df) == sorted(
        (node, min(component))
        for component in (chain, star, ring)
        for node in sorted(component)[1:]
    )


@pytest.fixture(scope="module")
def crowded_plane(spark):
    rng = random.Random(3)
    points = [(rng.random(), rng.random()) for _ in range(400)]
    points += [
        (0.3 + rng.random() / 100, 0.6 + rng.random() / 100) for _ in range(300)
    ] + [(0.8, 0.2)] * 40
    points_df = make_df(
        spark,
        "n INT, x DOUBLE, y DOUBLE",
        [(point_id, *point) for point_id, point in enumerate(points)],
    )
    return (
        points,
        points_df,
        PointIndex(points_df, ["x", "y"], [z_order("x", "y")], tag="n"),
    )


def test_range_search_matches_dense_clusters_by_bounding_box(crowded_plane):
    points, queries_df, index = crowded_plane
    boxes_df = index.matching_boxes(queries_df, index.within(0.05))
    actual = collect_tuples(
        boxes_df.groupBy("n").agg(F.sum("box.points"), F.max("box.tag"), F.count("*"))
    )
    neighbour_ids = [
        [m for m, other in enumerate(points) if math.dist(point, other) <= 0.05]
        for point in points
    ]
    assert [row[:3] for row in actual] == [
        (point_id, len(ids), max(ids)) for point_id, ids in enumerate(neighbour_ids)
    ]
    assert sum(row[3] for row in actual) < sum(map(len, neighbour_ids)) / 4


def test_nearest_candidates_include_true_neighbours(crowded_plane):
    points, queries_df, index = crowded_plane
    distances = defaultdict(list)
    for point_id, distance in collect_tuples(
        index.nearest_candidates(queries_df, ["n"], 5), "n", "distance"
    ):
        distances[point_id].append(distance)
    for point_id, point in enumerate(points):
        assert distances[point_id][:5] == pytest.approx(
            sorted(math.dist(point, other) for other in points)[:5]
        )
    assert sum(map(len, distances.values())) < len(points) ** 2 / 5


@pytest.mark.parametrize("point_count", [0, 3, 1500])
def test_nearest_vectors_are_exact_across_cells(spark, point_count):
    generator = np.random.default_rng(point_count)
    points = generator.normal(size=(point_count, 6))
    queries = generator.normal(size=(2500, 6))
    points[::3], queries[::2], queries[1] = 0.5, 0.4, -999

    def make_vector_df(vectors):
        return make_df(
            spark, "id INT, vector ARRAY<DOUBLE>", enumerate(vectors.tolist())
        )

    actual = collect_tuples(
        find_nearest_vectors(
            make_vector_df(queries), make_vector_df(points), 5, cell_rows=8
        ),
        "id",
        "rank",
        "neighbour",
        "distance",
    )
    distances = np.linalg.norm(queries[:, None] - points, axis=2)
    assert [row[3] for row in actual] == pytest.approx(
        np.sort(distances)[:, :5].ravel().tolist()
    )
    assert [row[3] for row in actual] == pytest.approx(
        [distances[query_id, point_id] for query_id, _, point_id, _ in actual]
    )
    assert len({(query_id, point_id) for query_id, _, point_id, _ in actual}) == len(
        actual
    )


def test_skewed_key_is_split_when_joined_to_own_aggregate(spark, capsys):
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with configured(spark, skew_join_settings):
        df = spark.range(0, 60_000, 1, 6).selectExpr(
            "IF(id % 9 = 0, id, -1) AS k", "id"
        )
        joined_df = join_lookup(df, df.groupBy("k").count(), ["k"])
        assert len(joined_df.collect()) == 60_000
        joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_nearest_vectors_have_high_recall_with_limited_probes(spark):
    generator = np.random.default_rng(0)
    points, queries = (
        generator.normal(size=(size, 12)).cumsum(axis=1) for size in (4000, 100)
    )
    vector_dfs = (
        make_df(spark, "id INT, vector ARRAY<DOUBLE>", enumerate(x.tolist()))
        for x in (queries, points)
    )
    actual = collect_tuples(
        find_nearest_vectors(*vector_dfs, 5, cell_rows=32, probes=12), "id", "distance"
    )
    kth_distances = np.sort(np.linalg.norm(queries[:, None] - points, axis=2))[:, 4]
    assert len(actual) == 5 * len(queries)
    assert (
        np.mean(
            [
                distance <= kth_distances[query_id] + 1e-6
                for query_id, distance in actual
            ]
        )
        >= 0.9
    )
