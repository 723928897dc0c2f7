"""Compare spatial queries with brute force for dense clusters, duplicate coordinates, a pole and the antimeridian."""

import math
import random
from datetime import date, timedelta

import pytest

from swellhouse.plans.geography import cluster_swell_days, nearest_tide_stations
from swellhouse.plans.recommendations import find_better_alternatives
from tests.rows import make_df, collect_tuples, write_tables

FIRST_DAY = date(2025, 4, 1)


def haversine_km(origin, destination):
    (lat1, lon1), (lat2, lon2) = map(math.radians, origin), map(
        math.radians, destination
    )
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term))


def random_edge_case_locations(rng, count):
    def sample_location():
        return rng.choice(
            [
                (rng.uniform(-80, 80), rng.uniform(-180, 180)),
                (rng.gauss(-17, 0.5), (rng.gauss(0, 0.5) % 360) - 180),
                (90 - rng.random(), rng.uniform(-180, 180)),
                (rng.gauss(43, 0.02), rng.gauss(-2, 0.02)),
                (rng.gauss(43, 0.02), rng.gauss(-2, 0.02)),
                (43.4, -2.0),
            ]
        )

    return [sample_location() for _ in range(count)]


@pytest.mark.parametrize("station_count", [0, 4, 600])
def test_nearest_stations_match_brute_force_at_any_distance(
    spark, tmp_path, station_count
):
    rng = random.Random(station_count)
    spots = random_edge_case_locations(rng, 80)
    stations = {
        f"net/{i}": coords
        for i, coords in enumerate(random_edge_case_locations(rng, station_count))
    }
    invalid_stations = {
        "net/null": (None, 0.0),
        "net/north": (91.0, 0.0),
        "net/east": (43.0, 358.0),
    }
    data_dir = write_tables(
        tmp_path,
        surf_spots=[
            {"spot_id": spot_id, "latitude": lat, "longitude": lon}
            for spot_id, (lat, lon) in enumerate(spots)
        ],
        tide_stations=[
            {"tide_station_id": station_id, "latitude": lat, "longitude": lon}
            for station_id, (lat, lon) in (stations | invalid_stations).items()
        ],
    )
    expected = []
    for spot_id, origin in enumerate(spots):
        nearest = sorted(
            (round(haversine_km(origin, coords), 6), station_id)
            for station_id, coords in stations.items()
        )[:10]
        expected += [
            (spot_id, rank, station_id, pytest.approx(km, abs=1e-6), None)
            for rank, (km, station_id) in enumerate(nearest, 1)
        ]
    assert collect_tuples(nearest_tide_stations(spark, data_dir)) == expected


def test_better_alternatives_match_brute_force(spark):
    rng = random.Random(1)
    spot_days = [
        (spot_id, FIRST_DAY + timedelta(offset), rng.randrange(30, 90), *coords)
        for spot_id, coords in enumerate(random_edge_case_locations(rng, 500), -9)
        for offset in range(rng.randrange(3))
    ]
    expected = []
    for spot_id, day, surf_index, *coords in spot_days:
        alternatives = [
            (-other_surf_index, other_spot_id, km)
            for other_spot_id, other_day, other_surf_index, *other_coords in spot_days
            if other_day == day
            and other_surf_index > surf_index
            and (km := haversine_km(coords, other_coords)) <= 50
        ]
        best = min(alternatives, default=None)
        best_fields = (
            (best[1], -best[0], pytest.approx(best[2], abs=1e-9))
            if best
            else (None, None, None)
        )
        expected.append((spot_id, day, surf_index, len(alternatives), *best_fields))
    schema = "spot_id LONG, local_date DATE, surf_index_avg DOUBLE, latitude DOUBLE, longitude DOUBLE"
    assert (
        collect_tuples(find_better_alternatives(make_df(spark, schema, spot_days), 50))
        == expected
    )


@pytest.mark.parametrize(("gap_km", "sizes"), [(49.99, {600}), (50.01, {300})])
def test_dense_clusters_merge_only_when_closest_pair_is_within_radius(
    spark, gap_km, sizes
):
    # The closest pair of spots across the two clusters has the highest IDs, so neither is chosen as a landmark.
    offsets_km = [
        sign * (gap_km / 2 + 0.02 * step)
        for step in reversed(range(300))
        for sign in (-1, 1)
    ]
    spot_days = [
        (spot_id, FIRST_DAY, 2.0, 10 + math.degrees(km / 6371), 30.0)
        for spot_id, km in enumerate(offsets_km)
    ]
    schema = "spot_id LONG, swell_date DATE, peak_m DOUBLE, latitude DOUBLE, longitude DOUBLE"
    assert {
        row.system_size
        for row in cluster_swell_days(make_df(spark, schema, spot_days), 50).collect()
    } == sizes


def test_swell_systems_match_connected_components(spark):
    rng = random.Random(4)
    coast_coords = [(10 + 0.4 * step, 30.0) for step in range(25)]
    spot_days = [
        (spot_id, FIRST_DAY, rng.random(), *coords)
        for spot_id, coords in enumerate(coast_coords, 1000)
    ]
    spot_days += [
        (spot_id, FIRST_DAY + timedelta(offset), rng.random(), *coords)
        for spot_id, coords in enumerate(random_edge_case_locations(rng, 300))
        for offset in rng.sample([0, 1, 3, 4, 7], 2)
    ]
    expected, unvisited = [], set(spot_days)
    while unvisited:
        component = [unvisited.pop()]
        for _, day, _, *coords in component:
            neighbours = {
                row
                for row in unvisited
                if abs((row[1] - day).days) <= 1 and haversine_km(coords, row[3:]) <= 50
            }
            unvisited -= neighbours
            component += neighbours
        summary = (
            *min((row[1], row[0]) for row in component),
            len(component),
            max(row[2] for row in component),
        )
        expected += [(*row[:2], *summary) for row in component]
    schema = "spot_id LONG, swell_date DATE, peak_m DOUBLE, latitude DOUBLE, longitude DOUBLE"
    assert collect_tuples(
        cluster_swell_days(make_df(spark, schema, spot_days), 50)
    ) == sorted(expected)
