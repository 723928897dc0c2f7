import json
from itertools import combinations

from swellhouse.plans.catalog import MODELS, Catalog
from swellhouse.quality import checks, listed
from swellhouse.quality.audits import station_handover_offsets
from swellhouse.quality.listed import listed_checks
from swellhouse.quality.suite import DECLARED_CHECKS, declared_check_suite
from swellhouse.sources.raw import RawTables
from swellhouse.storage.warehouse import Warehouse
from tests.comparison import connect
from tests.rows import at, make_df, collect_tuples, write_tables


def test_each_check_kind_counts_and_stores_violations(spark, tmp_path):
    models = Catalog(RawTables(spark, str(tmp_path)))
    warehouse = Warehouse(spark)
    models["parent"] = make_df(spark, "k INT", [(1,)])
    child_rows = [
        (1, "A", 360),
        (1, "a", -1),
        (2, None, None),
        (None, "A", 0),
        (None, "A", 0),
    ]
    models["child"] = make_df(spark, "k INT, kind STRING, angle_deg DOUBLE", child_rows)
    model_checks = [
        *checks.not_null("k"),
        checks.unique("k"),
        checks.relationship("k", "parent"),
        checks.accepted_values("kind", ["A"]),
        checks.valid_angle("angle_deg"),
        checks.RowCheck("small", "k > 9"),
    ]
    results_df = checks.run_checks(models, {"child": model_checks}, warehouse, "trial")
    assert collect_tuples(results_df, "check_kind", "violations", "status") == [
        ("accepted_values", 1, "FAIL"),
        ("custom", 0, "PASS"),
        ("not_null", 2, "FAIL"),
        ("relationship", 1, "FAIL"),
        ("unique", 1, "FAIL"),
        ("valid_angle", 1, "FAIL"),
    ]
    failures = dict(
        collect_tuples(
            warehouse.table("checks/trial/failures").read(), "check_name", "failing_row"
        )
    )
    assert json.loads(failures["k_in_parent"]) == {
        "k": 2,
        "kind": None,
        "angle_deg": None,
    }


def test_check_observed_on_write_counts_all_violations_and_keeps_sample(
    spark, tmp_path, warehouse
):
    models = Catalog(RawTables(spark, str(tmp_path)))
    model_checks = [checks.RowCheck("small", "id >= 10")]
    for row_count, violation_count in ((1000, 990), (0, 0)):
        warehouse.table("numbers").replace(
            spark.range(row_count),
            None,
            checks.observe_row_checks(models, "numbers", model_checks),
        )
        models["numbers"] = None
        (result,) = checks.run_checks(
            models, {"numbers": model_checks}, warehouse, "trial"
        ).collect()
        assert (result.violations, len(result.sample)) == (
            violation_count,
            min(violation_count, checks.SAMPLE_ROWS),
        )
        assert all(json.loads(row)["id"] >= 10 for row in result.sample)


def test_declared_checks_have_unique_names_and_known_models():
    for model, model_checks in DECLARED_CHECKS.items():
        assert model in MODELS
        assert len({check.name for check in model_checks}) == len(model_checks)


def test_listed_checks_run_in_batches_and_report_invalid_definitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(listed, "CHECKS_PER_BATCH", 5)
    cases = [
        ({"check_kind": "not_null"}, ("PASS", 0, None)),
        ({"check_kind": "not_null", "column_names": ["license"]}, ("FAIL", 1, None)),
        *[({"check_kind": "unique"}, ("FAIL", 1, None))] * 2,
        (
            {"check_kind": "relationships", "parent_model": "surf_spots"},
            ("FAIL", 1, None),
        ),
        (
            {
                "check_kind": "accepted_values",
                "column_names": ["license"],
                "accepted": ["it's"],
            },
            ("FAIL", 1, None),
        ),
        ({"check_kind": "positive"}, ("FAIL", 1, None)),
        ({"check_kind": "custom", "check_name": "one_active"}, ("FAIL", 1, None)),
        (
            {"check_kind": "custom", "check_name": "hunch"},
            ("INVALID", None, "unknown custom check"),
        ),
        ({"check_kind": "Not_Null"}, ("INVALID", None, "unknown kind")),
        (
            {"check_kind": "unique", "model": "currents"},
            ("INVALID", None, "unknown model"),
        ),
        (
            {"check_kind": "unique", "column_names": []},
            ("INVALID", None, "wrong number of columns"),
        ),
        (
            {"check_kind": "not_null", "column_names": ["1) OR (1"]},
            ("INVALID", None, "unknown column"),
        ),
        ({"check_kind": "relationships"}, ("INVALID", None, "unknown parent")),
        (
            {"check_kind": "positive", "column_names": ["license"]},
            ("INVALID", None, "not a number column"),
        ),
    ]
    defaults = {
        "model": "tide_stations",
        "check_name": "trial",
        "column_names": ["spot_id"],
    }
    data_dir = write_tables(
        tmp_path,
        surf_spots=[{}],
        tide_stations=[{"license": "it's"}, {"license": "closed"}, {"spot_id": 0}],
        declared_checks=[
            defaults | overrides | {"check_id": check_id}
            for check_id, (overrides, _) in enumerate(cases)
        ],
    )
    actual = collect_tuples(
        listed_checks(spark, data_dir), "check_id", "status", "violations", "problem"
    )
    assert [row[1:] for row in actual] == [outcome for _, outcome in cases]


def test_station_pairs_are_compared_once_across_blocks(spark, tmp_path):
    station_ids = [f"net/{index:02}" for index in range(12)]
    data_dir = write_tables(
        tmp_path,
        tide_stations=[{"tide_station_id": station_id} for station_id in station_ids],
        tide_levels=[
            {
                "tide_station_id": station_id,
                "observation_time": at(hour),
                "water_level_m": float(index * hour),
            }
            for index, station_id in enumerate(station_ids)
            for hour in (1, 3)
        ],
    )
    pairs = combinations(enumerate(station_ids), 2)
    expected = [
        (left, right, 1, 2, 2 * (j - i), j - i, 3 * (j - i), True)
        for (i, left), (j, right) in pairs
    ]
    assert (
        collect_tuples(station_handover_offsets(spark, data_dir, block_stations=3))
        == expected
    )
