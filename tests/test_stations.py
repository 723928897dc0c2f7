"""Tests for the station registry jobs, using a registry where many spots share few candidate stations."""

import random

import pytest

from swellhouse.jobs import stations
from swellhouse.storage.warehouse import Warehouse
from tests.comparison import assert_same_rows, connect, run_reference_sql
from tests.rows import at, response, collect_tuples, write_tables

CUT_OVER = stations.DEFAULT_CUT_OVER


def make_candidate(station_id, distance=1, commercial=True, name="Jetty"):
    return {
        "id": station_id,
        "name": name,
        "distance": distance,
        "license": {"commercial_use": commercial},
    }


@pytest.fixture(scope="module")
def contested(spark, tmp_path_factory):
    rng = random.Random(11)
    station_ids = [
        rng.choice([f"net/{number}", f"net/a/{number}", f"plain{number}"])
        for number in range(200)
    ]
    validity_bounds = [None, None, None, at(0), CUT_OVER, at(200)]

    def make_random_candidate():
        commercial_flags = [True, True, False, None]
        names = ["Jetty"] * 5 + [None]
        return make_candidate(
            rng.choice([None, *station_ids]),
            rng.choice([None, 1, 1, 2]),
            rng.choice(commercial_flags),
            rng.choice(names),
        )

    def make_registry_row(station_id):
        period = {
            "valid_from": rng.choice(validity_bounds),
            "valid_to": rng.choice(validity_bounds),
        }
        return {
            "tide_station_id": station_id,
            "spot_id": rng.randrange(120),
            "is_active": rng.random() < 0.8,
            **period,
        }

    registry = [make_registry_row(station_id) for station_id in station_ids[:110]]
    responses = [
        response(
            "stations",
            [make_random_candidate() for _ in range(rng.randrange(9))],
            spot_id=rng.randrange(150),
        )
        for _ in range(300)
    ]
    responses += [
        response(
            "stations", [make_candidate(row["tide_station_id"])], spot_id=row["spot_id"]
        )
        for row in registry[:9]
    ]
    spots = [{"spot_id": spot_id} for spot_id in range(10, 160)]
    return write_tables(
        tmp_path_factory.mktemp("stations"),
        surf_spots=spots,
        tide_stations=registry,
        api_responses=responses,
    )


def test_station_choice_matches_reference_sql(spark, contested):
    assert_same_rows(
        stations.station_choice(spark, contested),
        run_reference_sql(connect(contested), "station_choice"),
    )


@pytest.mark.parametrize(
    "job",
    [
        stations.discover_tide_stations,
        stations.active_station_upsert,
        stations.replace_tide_stations,
    ],
)
def test_registry_jobs_match_reference_sql_and_keep_ids_unique(spark, contested, job):
    warehouse = Warehouse(spark)
    assert_same_rows(
        job(spark, contested, warehouse.root),
        run_reference_sql(connect(contested), job.__name__),
    )
    station_ids = collect_tuples(
        warehouse.table("raw/tide_stations").read(), "tide_station_id"
    )
    assert len(station_ids) == len(set(station_ids)) > 110


@pytest.mark.parametrize(
    "job", [stations.discover_tide_stations, stations.replace_tide_stations]
)
def test_registry_jobs_are_idempotent(spark, contested, job):
    warehouse = Warehouse(spark)
    job(spark, contested, warehouse.root)
    first_run_df = warehouse.table("raw/tide_stations").read()
    job(spark, contested, warehouse.root)
    assert_same_rows(warehouse.table("raw/tide_stations").read(), first_run_df)


def test_inactive_station_with_open_ended_validity_blocks_switch(spark, tmp_path):
    registry = [
        {"tide_station_id": "blocked"},
        {"tide_station_id": "endless", "is_active": False},
        {"tide_station_id": "old", "spot_id": 2},
        {
            "tide_station_id": "retired",
            "spot_id": 2,
            "is_active": False,
            "valid_to": CUT_OVER,
        },
    ]
    responses = [
        response("stations", [make_candidate(f"new {spot_id}")], spot_id=spot_id)
        for spot_id in (1, 2)
    ]
    data_dir = write_tables(tmp_path, tide_stations=registry, api_responses=responses)
    warehouse = Warehouse(spark)
    result_df = stations.replace_tide_stations(spark, data_dir, warehouse.root)
    assert collect_tuples(
        result_df, "tide_station_id", "is_active", "valid_from", "valid_to", "action"
    ) == [
        ("blocked", True, None, None, "BLOCKED"),
        ("endless", False, None, None, "KEPT"),
        ("new 2", True, CUT_OVER, None, "OPENED"),
        ("old", False, None, CUT_OVER, "CLOSED"),
        ("retired", False, None, CUT_OVER, "KEPT"),
    ]
    assert collect_tuples(
        warehouse.table("reports/blocked_station_switches").read()
    ) == [(1, "blocked")]
