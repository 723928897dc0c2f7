"""Tests for loading manually maintained CSV files. The malformed lines are synthetic."""

import pytest

from swellhouse.__main__ import main
from swellhouse.failures import watching_failures
from swellhouse.jobs.scoring_edits import reload_scoring
from swellhouse.plans.published import PublishedFacts
from swellhouse.sources.raw import RawTables
from swellhouse.sources.schemas import SCORING_PARAMETERS, SPOT_PROFILES, SURF_SPOTS
from swellhouse.sources.seeds import validate_scoring_lines
from tests.comparison import assert_same_rows, connect, run_reference_sql
from tests.files import list_commit_files
from tests.rows import collect_tuples, write_tables

HEADER = ",".join(["spot_id", *SCORING_PARAMETERS])


def line(spot_id, first_value="1"):
    return ",".join(
        [str(spot_id), first_value, *map(str, range(2, len(SCORING_PARAMETERS) + 1))]
    )


def test_scoring_lines_are_validated_individually(spark, tmp_path):
    expected_reasons = {
        line(1): None,
        line(2, ""): None,
        line(3, '"-1.5e1"'): None,
        **dict.fromkeys(
            [line(4, value) for value in ("n/a", "NaN", "1d", '"1', "1.2.3")],
            "a value is no number",
        ),
        **dict.fromkeys([line(5, "1,5"), "5,1"], "a field is missing or surplus"),
        **dict.fromkeys(
            [line(6), line(6, "2")], "the spot has several different lines"
        ),
        line(""): "the spot is not named",
    }
    path = tmp_path / "scoring.csv"
    path.write_text(
        "\r\n".join([HEADER, *expected_reasons, "", line(1)]), encoding="utf-8-sig"
    )
    results = validate_scoring_lines(spark, str(path)).collect()
    assert {row.line: row.reason for row in results} == expected_reasons and len(
        results
    ) == len(expected_reasons) + 1
    assert {row.spot_id: row.scoring[0] for row in results if not row.reason} == {
        1: 1,
        2: None,
        3: -15,
    }

    path.write_text(f"{HEADER.replace('tide_low', 'tide_ebb')}\n{line(1)}")
    with pytest.raises(ValueError, match="lacks the header"):
        validate_scoring_lines(spark, str(path))


def test_seed_load_quarantines_invalid_lines_and_keeps_valid_rows(
    spark, tmp_path, warehouse
):
    invalid_lines = ["2,Point,,,north,0,UTC", "3,Short"]
    (tmp_path / "seeds").mkdir()
    lines = [
        "spot_id,spot_name,country,region,latitude,longitude,timezone",
        '1,"Two\nlines",,,0,0,UTC',
        *invalid_lines,
    ]
    (tmp_path / "seeds" / "surf_spots.csv").write_text(
        "\n".join([*lines, "4,Bay,,,0,0,UTC\n"])
    )
    for _ in range(2):
        with watching_failures() as failures:
            assert collect_tuples(
                RawTables(spark, tmp_path, warehouse.root).read(SURF_SPOTS), "spot_id"
            ) == [(1,), (4,)]
        assert failures == [
            "2 lines of surf_spots were rejected; see quarantine/surf_spots"
        ]
    assert collect_tuples(warehouse.table("quarantine/surf_spots").read(), "line") == [
        *zip(invalid_lines)
    ]


def test_scoring_reload_matches_full_rebuild(spark, data_root, tmp_path, warehouse):
    data_dir = str(data_root / "sf0.001")
    path = tmp_path / "scoring.csv"
    output_dir = str(tmp_path / "effects")
    spot_id = run_reference_sql(connect(data_dir), "daily_fact")["spot_id"][0].as_py()
    path.write_text("\n".join([HEADER, line(spot_id), line(404)]))
    options = [
        "--scoring-file",
        str(path),
        "--warehouse-dir",
        warehouse.root,
        "--output",
        output_dir,
    ]
    with pytest.raises(SystemExit, match="1 lines of spot_scoring were rejected"):
        main(["reload_scoring", data_dir, *options])
    outcomes = collect_tuples(
        spark.read.parquet(output_dir),
        "spot_id",
        "outcome",
        "old_surf_index_avg <> new_surf_index_avg",
    )
    assert outcomes == [(spot_id, "CHANGED", True), (404, "REJECTED", None)]
    assert collect_tuples(warehouse.table("quarantine/spot_scoring").read()) == [
        (line(404), "the spot has no profile")
    ]

    def read_profiles_and_scoring(source_dir):
        profiles_df = RawTables(spark, source_dir, warehouse.root).read(SPOT_PROFILES)
        return profiles_df, profiles_df.filter(f"spot_id = {spot_id}").first().scoring

    profiles_df, scoring = read_profiles_and_scoring(data_dir)
    assert list(scoring) == list(range(1, 25))
    rebuild_conn = connect(data_dir, {"spot_profiles": profiles_df.toArrow()})
    for name, fact_df in zip(
        ("hourly_fact", "daily_fact"), PublishedFacts(warehouse).read(), strict=True
    ):
        assert_same_rows(fact_df, run_reference_sql(rebuild_conn, name))

    commits_before = list_commit_files(warehouse)
    rerun_df = reload_scoring(spark, data_dir, str(path), warehouse.root)
    assert (collect_tuples(rerun_df, "outcome"), list_commit_files(warehouse)) == (
        [("REJECTED",), ("UNCHANGED",)],
        commits_before,
    )

    updated_profiles = [{"spot_id": spot_id, "scoring": {"tide_low_score": 9}}]
    assert (
        read_profiles_and_scoring(
            write_tables(tmp_path / "raw", spot_profiles=updated_profiles)
        )[1].tide_low_score
        == 9
    )
