"""Test merging an operator's manual edits into the station registry. All stations are synthetic."""

import pytest

from swellhouse.failures import watching_failures
from swellhouse.jobs import stations
from swellhouse.sources.raw import RawTables
from swellhouse.sources.schemas import TIDE_STATIONS
from swellhouse.sources.station_registry import merge_edits
from swellhouse.storage.warehouse import StoredTable
from tests.files import list_commit_files
from tests.rows import at, make_raw_df, response, collect_tuples, write_tables

RETIRED_FIELDS = {"is_active": False, "valid_to": at(0)}


def station(name, spot_id, **columns):
    return {
        "tide_station_id": name,
        "spot_id": spot_id,
        "chart_datum": "LAT",
        "license": "open",
        **columns,
    }


def test_merge_applies_valid_edits_and_reports_conflicts_and_rejections(spark):
    # Spot ID -> (expected outcome, operator's changes, job's changes). None deletes the spot's station.
    cases = {
        1: ("UNEDITED", {}, RETIRED_FIELDS),
        2: ("APPLIED", {"chart_datum": "CD", "license": None}, RETIRED_FIELDS),
        3: ("APPLIED", RETIRED_FIELDS, RETIRED_FIELDS),
        4: (
            "CLASH",
            RETIRED_FIELDS | {"chart_datum": "CD"},
            RETIRED_FIELDS | {"valid_to": at(48)},
        ),
        5: ("APPLIED", None, {}),
        6: ("CLASH", None, {"license": "closed"}),
        7: ("CLASH", {"chart_datum": "CD"}, None),
        8: ("REFUSED", {"valid_from": at(9)}, RETIRED_FIELDS),
        9: ("APPLIED", RETIRED_FIELDS, {}),
        10: ("REFUSED", RETIRED_FIELDS, {}),
        11: ("REFUSED", {"valid_to": at(0)}, {}),
        12: ("REFUSED", {"station_name": None}, {}),
        13: ("REFUSED", {"spot_id": 14}, {}),
        14: ("REFUSED", {}, {}),
        15: ("REFUSED", RETIRED_FIELDS, {}),
    }
    added = [
        *[station("9 next", 9, valid_from=at(0))] * 2,
        station("10 early", 10, valid_from=at(-1)),
        station("11 second", 11, valid_from=at(0)),
        station("15", 15, valid_from=at(0)),
    ]
    base = [station(str(spot), spot) for spot in cases]
    edited, stored = (
        [
            station(str(spot), spot) | case[side]
            for spot, case in cases.items()
            if case[side] is not None
        ]
        for side in (1, 2)
    )
    stored.append(station("discovered", 7))
    merge_result = merge_edits(
        *(
            make_raw_df(spark, TIDE_STATIONS, rows)
            for rows in (base, edited + added, stored)
        )
    )

    merged = [
        station("2", 2, **RETIRED_FIELDS) | {"chart_datum": "CD", "license": None},
        station("3", 3, **RETIRED_FIELDS),
        station("9", 9, **RETIRED_FIELDS),
        added[0],
    ]
    expected = merged + [row for row in stored if cases[row["spot_id"]][0] != "APPLIED"]
    rows = collect_tuples(make_raw_df(spark, TIDE_STATIONS, expected))
    assert collect_tuples(merge_result.registry()) == [
        (*row, cases[row[1]][0]) for row in rows
    ]
    assert collect_tuples(merge_result.clashes()) == [
        (4, "4", "valid_to", "2025-03-30 00:00:00", "2025-04-01 00:00:00"),
        (6, "6", "license", None, "closed"),
        (7, "7", "chart_datum", "CD", None),
    ]
    assert collect_tuples(merge_result.refusals) == [
        (8, "period_not_empty"),
        (10, "periods_do_not_overlap"),
        (11, "one_active_station"),
        (12, "required_columns_filled"),
        (14, "one_active_station"),
        (14, "periods_do_not_overlap"),
        (15, "station_id_unique"),
    ]


def test_edits_in_data_dir_are_visible_to_readers_and_jobs(
    spark, tmp_path, warehouse, monkeypatch
):
    payload = [
        {
            "id": "found",
            "name": "Jetty",
            "distance": 1,
            "license": {"commercial_use": True},
        }
    ]

    def write_raw_tables(*registry_rows):
        spots = [{"spot_id": spot} for spot in (1, 2, 3)]
        api_responses = [response("stations", payload, spot_id=3)]
        return write_tables(
            tmp_path / "raw",
            surf_spots=spots,
            tide_stations=registry_rows,
            api_responses=api_responses,
        )

    def read_registry():
        registry_df = RawTables(spark, tmp_path / "raw", warehouse.root).read(
            TIDE_STATIONS
        )
        return collect_tuples(registry_df, "tide_station_id", "chart_datum")

    stations.discover_tide_stations(
        spark, write_raw_tables(station("a", 1)), warehouse.root
    )
    data_dir = write_raw_tables(
        station("a", 1) | {"chart_datum": "CD"}, station("b", 2), station("rival", 3)
    )
    expected = [("a", "CD"), ("b", "LAT"), ("found", None)]
    original_replace = StoredTable.replace

    def fail_on_registry_write(table, *args):
        if table.path.endswith("raw/tide_stations"):
            raise OSError("stopped")
        return original_replace(table, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(StoredTable, "replace", fail_on_registry_write)
        stations.merge_registry_edits(spark, data_dir, warehouse.root)
    assert read_registry() == expected

    with watching_failures() as failures:
        outcomes_df = stations.discover_tide_stations(spark, data_dir, warehouse.root)
    assert collect_tuples(outcomes_df, "outcome", "tide_station_id") == [
        ("EXISTING", name) for name, _ in expected
    ]
    assert read_registry() == expected and len(failures) == 1

    commit_files = list_commit_files(warehouse)
    rerun_df = stations.merge_registry_edits(spark, data_dir, warehouse.root)
    assert collect_tuples(rerun_df, "spot_id", "outcome") == [
        (1, "UNEDITED"),
        (2, "UNEDITED"),
        (3, "REFUSED"),
    ]
    assert list_commit_files(warehouse) == commit_files


def test_store_rejects_only_new_constraint_violations(spark, tmp_path, warehouse):
    invalid_registry = [station("a", 1), station("b", 1), station("c", 2)]
    registry = RawTables(
        spark, write_tables(tmp_path / "raw", tide_stations=invalid_registry)
    ).station_registry(warehouse)
    registry.catch_up()
    for expected_error, row in {
        "second active": station("d", 2),
        "empty period": station("d", 3, valid_from=at(0), valid_to=at(0)),
        "repeat station a": station("a", 3),
    }.items():
        with pytest.raises(ValueError, match=expected_error):
            registry.store(make_raw_df(spark, TIDE_STATIONS, [*invalid_registry, row]))
    registry.store(
        make_raw_df(spark, TIDE_STATIONS, [*invalid_registry, station("d", 3)])
    )
    assert collect_tuples(registry.read(), "tide_station_id") == [
        ("a",),
        ("b",),
        ("c",),
        ("d",),
    ]
